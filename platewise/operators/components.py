"""Connected components of an edge list, and candidate pairs of nearby points."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from platewise.functions.geo import EARTH_RADIUS_M, haversine_m
from platewise.session import checkpoint


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex (column ``id``, any orderable type) with the smallest id of its component.

    ``edges`` has columns ``src`` and ``dst``; returns ``id`` and ``label``. Each round takes an order
    of the vertices, sends every vertex to the first of itself and its neighbours, and keeps only
    the edges between different targets. The first round orders by id, which settles groups whose
    members all link to their smallest id at once. Later rounds draw a new random order; each
    removes a constant share of the vertices on average, so even a chain of n vertices settles in
    O(log n) rounds. The rounds' mappings are then composed. Each round is checkpointed; nothing
    but an emptiness flag reaches the driver.
    """
    pairs = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    left = checkpoint(pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    mappings: list[DataFrame] = []
    while not left.isEmpty():
        def place(vertex: str, drawn: int = len(mappings)):
            return (F.xxhash64(vertex, F.lit(drawn)) if drawn else F.lit(0).cast("long")).alias("place")

        first = left.groupBy("src").agg(F.min(F.struct(place("dst"), "dst")).alias("near"))
        own = F.struct(place("src"), F.col("src").alias("dst"))
        target = checkpoint(first.select(F.col("src").alias("id"), F.least("near", own)["dst"].alias("target")))
        mappings.append(target)
        left = checkpoint(
            left.join(target.withColumnRenamed("id", "src"), "src").select(F.col("target").alias("src"), "dst")
            .join(target.withColumnRenamed("id", "dst"), "dst").select("src", F.col("target").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())
    if not mappings:
        return vertices.select("id", F.col("id").alias("label")).distinct()
    root = mappings.pop()
    while mappings:
        further = root.select(F.col("id").alias("target"), F.col("target").alias("root"))
        root = mappings.pop().join(further, "target", "left").select("id", F.coalesce("root", "target").alias("target"))
    root = checkpoint(root)
    labels = root.join(root.groupBy("target").agg(F.min("id").alias("label")), "target").select("id", "label")
    return (vertices.select("id").distinct().join(labels, "id", "left")
            .select("id", F.coalesce("label", "id").alias("label")))


def _cube_cells(lat, lon, size_m: float):
    """Integer cube coordinates of a point on the sphere, cubes of ``size_m`` metres."""
    phi, lmb = F.radians(lat), F.radians(lon)
    x = F.lit(EARTH_RADIUS_M) * F.cos(phi) * F.cos(lmb)
    y = F.lit(EARTH_RADIUS_M) * F.cos(phi) * F.sin(lmb)
    z = F.lit(EARTH_RADIUS_M) * F.sin(phi)
    return [F.floor(c / size_m).cast("long") for c in (x, y, z)]


def pairs_within(points: DataFrame, max_m: float) -> DataFrame:
    """Links (``src``, ``dst``) that chain points (``id``, ``lat``, ``lon``) at most ``max_m`` metres apart.

    Points are placed in cubes whose diagonal is ``max_m``, in Earth-centred coordinates. All points
    of a cube are near each other and are linked to its smallest id; only points of different cubes,
    at most two apart, are compared. Groups over chains of links are those of all near pairs.
    """
    cx, cy, cz = _cube_cells(F.col("lat"), F.col("lon"), 0.999999 * max_m / math.sqrt(3))
    cells = points.select("id", "lat", "lon", cx.alias("cx"), cy.alias("cy"), cz.alias("cz"))
    cube = ["cx", "cy", "cz"]
    inside = (cells.join(cells.groupBy(*cube).agg(F.min("id").alias("src")), cube)
              .where(F.col("src") != F.col("id")).select("src", F.col("id").alias("dst")))
    # Half of the neighbourhood: each pair of cubes meets once.
    near = [(a, b, c) for a in range(-2, 3) for b in range(-2, 3) for c in range(-2, 3) if (a, b, c) > (0, 0, 0)]
    offsets = F.array(*[F.array(*map(F.lit, o)) for o in near])
    probes = (cells.select(F.col("id").alias("src"), F.col("lat").alias("src_lat"), F.col("lon").alias("src_lon"),
                           *cube, F.explode(offsets).alias("o"))
              .select("src", "src_lat", "src_lon", *((F.col(c) + F.col("o")[i]).alias(c) for i, c in enumerate(cube))))
    dist = haversine_m(F.col("src_lat"), F.col("src_lon"), F.col("lat"), F.col("lon"))
    across = probes.join(cells.withColumnRenamed("id", "dst"), cube).where(dist <= max_m).select("src", "dst")
    return inside.unionByName(across)


# Mean degrees per metre, used only to sanity-check cube sizes in tests.
DEGREES_PER_METRE = 180.0 / (math.pi * EARTH_RADIUS_M)
