"""Groups of nearly parallel vectors, found with a forest of random projection trees."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from platewise.llm.grouping import in_block_pairs, map_groups, smallest_reachable
from platewise.llm.storage import stored
from platewise.llm.vectors import digest, unit_length, usable_vectors
from platewise.operators.components import connected_components

#: Most vectors from which the split thresholds are taken; every vector is indexed.
SAMPLE_ROWS = 20_000
#: A node's own median needs so many sampled vectors; deeper levels split at the median of all.
NODE_ROWS = 16
#: Pairs at the threshold, made from sampled vectors, that the trees must bring together.
PROBES = 5_000


class Forest:
    """Random projection trees whose splits overlap.

    A level of a tree projects on one random direction; each node splits at its sample median,
    and vectors within ``overlap`` of the threshold go to both sides. Two near vectors may still
    part in a tree, more often the deeper it is, so trees are added until each of PROBES pairs
    whose cosine is exactly ``cosine`` shares a leaf in one of them, and then a quarter more.
    """

    def __init__(self, sample: np.ndarray, depth: int, cosine: float, overlap: float, seed: int = 7):
        self.overlap, self.dimension = overlap, sample.shape[1]
        random = np.random.default_rng(seed)
        self.trees = [self._tree(sample, depth, random)]
        if depth:
            one = sample[random.integers(len(sample), size=PROBES)]
            two = _turned(one, cosine, random)
            apart = ~self._meet(self.trees[0], one, two)
            while apart.any():
                self.trees.append(self._tree(sample, depth, random))
                apart[apart] = ~self._meet(self.trees[-1], one[apart], two[apart])
            self.trees += [self._tree(sample, depth, random) for _ in range(len(self.trees) // 4 + 1)]

    def _tree(self, sample: np.ndarray, depth: int, random: np.random.Generator) -> tuple[np.ndarray, list[np.ndarray]]:
        directions = random.normal(size=(depth, self.dimension))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        node, levels = np.zeros(len(sample), dtype=np.int64), []
        for level, direction in enumerate(directions):
            along = sample @ direction
            threshold = np.array([np.median(along)])
            if level == 0 or NODE_ROWS << level <= len(sample):
                order = np.lexsort((along, node))
                begin = np.searchsorted(node[order], np.arange(2 ** level + 1))
                middle = np.minimum((begin[:-1] + begin[1:]) // 2, len(order) - 1)
                threshold = np.where(begin[1:] > begin[:-1], along[order][middle], threshold)
            levels.append(threshold)
            node = 2 * node + (along >= threshold[node % len(threshold)])
        return directions, levels

    def _fall(self, tree: tuple[np.ndarray, list[np.ndarray]], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        for direction, threshold in zip(*tree):
            off = (vectors @ direction)[row] - threshold[node % len(threshold)]
            left, right = off < self.overlap, off >= -self.overlap
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return row, node

    def _meet(self, tree: tuple[np.ndarray, list[np.ndarray]], one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether each row of ``one`` shares a leaf with the same row of ``two``."""
        (row, leaf), (other, its) = self._fall(tree, one), self._fall(tree, two)
        met = np.zeros(len(one), dtype=bool)
        met[row[np.isin(leaf * len(one) + row, its * len(one) + other)]] = True
        return met

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every leaf that every row falls into, rows in order, leaves rising."""
        fallen = [self._fall(tree, vectors) for tree in self.trees]
        row = np.concatenate([row for row, _ in fallen])
        code = np.concatenate([node + (number << 40) for number, (_, node) in enumerate(fallen)])
        order = np.lexsort((code, row))
        return row[order], code[order]


def _turned(units: np.ndarray, cosine: float, random: np.random.Generator) -> np.ndarray:
    """Each unit vector turned in a random direction until its cosine with the old one is ``cosine``."""
    aside = random.normal(size=units.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    return cosine * units + (1 - cosine ** 2) ** 0.5 * aside


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, vector) to (id, key, unit vector); key and unit vector are null for unusable vectors."""
    for batch in batches:
        vectors = usable_vectors(batch.column("vector"))
        units = [None if v is None else unit_length(v) for v in vectors]
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array([None if u is None else digest(v) for v, u in zip(vectors, units)], pa.binary()),
            pa.array([None if u is None else u.tobytes() for u in units], pa.binary())], names=["id", "key", "unit"])


def _placed(forest: Forest):
    """(key, unit, copies) to the same with all its leaves; other dimensions have one leaf each."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column("unit").to_pylist()
            leaves: list = [[-len(u)] for u in units]
            fitting = [i for i, u in enumerate(units) if len(u) == 8 * forest.dimension]
            if fitting:
                row, code = forest.leaves(np.frombuffer(b"".join(units[i] for i in fitting)).reshape(len(fitting), -1))
                for i, own in zip(fitting, np.split(code, np.searchsorted(row, np.arange(1, len(fitting))))):
                    leaves[i] = own
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))],
                                             names=["key", "unit", "copies", "leaves"])

    return task


def _compared(cosine: float):
    def work(group: pa.Table) -> dict[str, list] | None:
        keys, copies = group.column("key").to_pylist(), group.column("copies").to_numpy()
        units = np.frombuffer(b"".join(group.column("unit").to_pylist())).reshape(len(keys), -1)
        side, leaf = group.column("block").to_numpy(), group.column("leaf")[0].as_py()
        lo, hi = group.column("lo")[0].as_py(), group.column("hi")[0].as_py()
        one, two = np.flatnonzero(side == lo), np.flatnonzero(side == hi)
        near = units[one] @ units[two].T >= cosine
        if lo == hi:
            near = np.triu(near, 1)
        if not near.any():
            return None
        # A pair counts only in the first leaf that both vectors fall into.
        one, two, near = one[near.any(axis=1)], two[near.any(axis=0)], near[near.any(axis=1)][:, near.any(axis=0)]
        inside = _shared_columns(group.column("leaves").combine_chunks(), np.concatenate([one, two]), leaf)
        near &= inside[:len(one)] @ inside[len(one):].T == 1
        links = np.zeros(len(keys), dtype=np.int64)
        links[one] += near @ copies[two]
        links[two] += near.T @ copies[one]
        a, b = np.nonzero(near)
        label = smallest_reachable(one[a], two[b], len(keys))
        linked = np.flatnonzero(links)
        return {"src": [keys[i] for i in linked], "dst": [keys[i] for i in label[linked]], "links": links[linked].tolist()}

    return work


def _shared_columns(leaves: pa.ListArray, rows: np.ndarray, last: int) -> np.ndarray:
    """A 0/1 matrix of the given rows and the leaves up to ``last`` that they fall into."""
    own = leaves.take(pa.array(rows))
    owner, code = np.repeat(np.arange(len(rows)), own.value_lengths().to_numpy()), own.flatten().to_numpy()
    owner, code = owner[code <= last], code[code <= last]
    column = np.unique(code, return_inverse=True)[1]
    inside = np.zeros((len(rows), column.max() + 1), dtype=np.float32)
    inside[owner, column] = 1
    return inside


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95,
                 leaf_rows: int = 64, overlap: float = 0.005, block_rows: int = 1024) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them over chains of links.

    One row per input row: ``id_col``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable, its own included) and ``kept`` (whether that is its own id).

    Equal vectors are collapsed first. Every distinct vector falls into leaves of many trees;
    vectors are compared in double precision within leaves, in pairs of blocks of ``block_rows``
    where a leaf is large, so no leaf is capped and a dense group is never in one task. The number
    of trees follows their depth, so that recall holds as tables grow. A pair is counted in one
    leaf only, and tasks return counts and at most one link per vector, not pairs. Split
    thresholds come from at most SAMPLE_ROWS vectors; the number of leaves follows the row count.

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing.
    Vectors of different lengths are never linked. A null id keeps its row; rows that repeat an id
    are separate vectors. Other columns are ignored.
    """
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    keyed = stored(source.mapInArrow(_keyed, "id long, key binary, unit binary"), "unit-vectors")
    distinct = stored(keyed.where("key IS NOT NULL").groupBy("key")
                      .agg(F.min("unit").alias("unit"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    count = distinct.count()
    share = min(1.0, SAMPLE_ROWS / max(count, 1))
    sample = [bytes(r.unit) for r in distinct.where(F.rand(11) < share).select("unit").limit(SAMPLE_ROWS).collect()]
    length = Counter(map(len, sample)).most_common(1)[0][0] if sample else 8
    fitted = np.frombuffer(b"".join(u for u in sample if len(u) == length)).reshape(-1, length // 8)
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / leaf_rows)))) if len(fitted) else 0
    forest = Forest(fitted, depth, cosine, overlap)

    placed = distinct.mapInArrow(_placed(forest), "key binary, unit binary, copies long, leaves array<long>")
    members = stored(placed, "leaves").withColumn("leaf", F.explode("leaves"))
    found = stored(map_groups(in_block_pairs(members, ["leaf"], "key", block_rows), ["leaf", "lo", "hi"],
                              _compared(cosine), "src binary, dst binary, links long"), "vector-links")
    groups = connected_components(found.select(F.col("src").alias("id")), found).toDF("key", "family")
    links = found.groupBy(F.col("src").alias("key")).agg(F.sum("links").alias("links"))
    known = distinct.select("key", "copies").join(links, "key", "left").join(groups, "key", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("family", "key").alias("family"))
    labelled = keyed.select("id", "key").join(known, "key", "left")
    smallest = labelled.where("family IS NOT NULL").groupBy("family").agg(F.min("id").alias("smallest"))
    component = F.when(F.col("family").isNull(), F.col("id")).otherwise(F.col("smallest"))
    return labelled.join(smallest, "family", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
