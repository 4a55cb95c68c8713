"""Exact largest inner products, with vectors bucketed by length and pruned per bucket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from platewise.llm.grouping import map_groups
from platewise.llm.storage import stored
from platewise.llm.vectors import usable_vectors

#: Above this cosine a bucket is pruned by coordinates, below it by length alone.
COORDINATE_COSINE = 0.7


def _scaled(scale: int):
    """(row, id, vector) to whole-number vectors and their length; unusable vectors are dropped."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = usable_vectors(batch.column("vector"))
            sound = [i for i, v in enumerate(vectors) if v is not None]
            whole = [np.floor(scale * vectors[i]).astype(np.int64) for i in sound]
            at = pa.array(sound, pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("row").take(at), batch.column("id").take(at),
                pa.array([float(np.sqrt((w.astype(float) ** 2).sum())) for w in whole], pa.float64()),
                pa.array([w.tobytes() for w in whole], pa.binary())], names=["row", "id", "norm", "whole"])

    return task


def _packed(rows: int):
    """Rows sorted by length, longest first, to one row per bucket of similar length."""
    schema = pa.schema([("slab", pa.int64()), ("bucket", pa.int64()), ("rows", pa.binary()), ("ids", pa.binary()),
                        ("norms", pa.binary()), ("whole", pa.binary()), ("width", pa.int64())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        slab = bucket = None
        for batch in batches:
            for row, id_, norm, whole in zip(*(batch.column(c).to_pylist() for c in ("row", "id", "norm", "whole"))):
                if slab is None:
                    slab, bucket = row, 0  # the first row's number names the slab
                own = held.setdefault(len(whole), [])
                own.append((row, id_, norm, whole))
                if len(own) == rows:
                    yield _bucket(slab, bucket, held.pop(len(whole)), schema)
                    bucket += 1
        for own in held.values():
            yield _bucket(slab, bucket, own, schema)
            bucket += 1

    return task


def _bucket(slab: int, bucket: int, members: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    row, id_, norm, whole = zip(*members)
    missing = np.iinfo(np.int64).max
    ids = np.array([missing if i is None else i for i in id_], dtype=np.int64)
    return pa.RecordBatch.from_pydict({
        "slab": [slab], "bucket": [bucket], "rows": [np.array(row, dtype=np.int64).tobytes()], "ids": [ids.tobytes()],
        "norms": [np.array(norm).tobytes()], "whole": [b"".join(whole)], "width": [len(whole[0]) // 8]}, schema=schema)


def _matrix(raw: bytes, width: int) -> np.ndarray:
    return np.frombuffer(raw, dtype=np.int64).reshape(-1, width)


def _candidates(query: np.ndarray, norm: float, least: float, bucket: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Rows of a bucket (longest first) whose product with ``query`` can still reach ``least``."""
    slack = 1 + 1e-9
    if least <= 0 or norm == 0:
        return np.arange(len(bucket) if least <= 0 else 0)
    reach = int(np.searchsorted(-norms, -least / (norm * slack), "right"))
    cosine = least / (norm * norms[0] * slack) if norms[0] else 1.0
    if reach == 0 or cosine < COORDINATE_COSINE:
        return np.arange(reach)
    # A unit vector within the cosine of q has its focus coordinate within a band around q's.
    focus = int(np.abs(query).argmax())
    here, cosine = query[focus] / norm, min(cosine, 1.0)
    middle, spread = here * cosine, np.sqrt(max(0.0, (1 - cosine ** 2) * (1 - here ** 2))) + 1e-9
    there = bucket[:reach, focus] / np.maximum(norms[:reach], 1e-300)
    return np.flatnonzero(there >= middle - spread if here > 0 else there <= middle + spread)


def _searched(k: int):
    """Best ``k`` of a slab for a block of queries, bucket by bucket with a rising threshold."""

    def work(group: pa.Table) -> dict[str, list] | None:
        width = group.column("width")[0].as_py()
        queries = _matrix(group.column("q_whole")[0].as_py(), width)
        own, norm = (np.frombuffer(group.column(c)[0].as_py(), dtype=t) for c, t in (("q_rows", np.int64), ("q_norms", np.float64)))
        best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        least = np.full(len(queries), -np.inf)
        for at in np.argsort(group.column("bucket").to_numpy()):
            bucket = _matrix(group.column("whole")[int(at)].as_py(), width)
            rows, ids, norms = (np.frombuffer(group.column(c)[int(at)].as_py(), dtype=t)
                                for c, t in (("rows", np.int64), ("ids", np.int64), ("norms", np.float64)))
            exact = norm.max() * norms.max() < 2 ** 52
            whole = bucket.astype(np.float64) if exact else bucket
            todo = [(q, _candidates(queries[q], norm[q], least[q], bucket, norms)) for q in range(len(queries))]
            full = [q for q, c in todo if len(c) > len(bucket) // 2]
            products = dict(zip(full, (queries[full].astype(whole.dtype) @ whole.T).astype(np.int64))) if full else {}
            for q, rest in todo:
                if not len(rest):
                    continue
                score = products[q][rest] if q in products else (whole[rest] @ queries[q].astype(whole.dtype)).astype(np.int64)
                rest, score = rest[rows[rest] != own[q]], score[rows[rest] != own[q]]
                if len(score) > k:
                    cut = score >= np.partition(score, len(score) - k)[len(score) - k]
                    rest, score = rest[cut], score[cut]
                score, found = np.concatenate([best[q][0], score]), np.concatenate([best[q][1], ids[rest]])
                order = np.lexsort((found, -score))[:k]
                best[q] = score[order], found[order]
                if len(order) == k:
                    least[q] = best[q][0][-1]
        return {"row": np.repeat(own, [len(s) for s, _ in best]).tolist(), "score": np.concatenate([s for s, _ in best]).tolist(),
                "id": np.concatenate([i for _, i in best]).tolist()}

    return work


def largest_products(vectors: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
                     scale: int = 1024, bucket_rows: int = 1024, slab_rows: int = 8192, query_rows: int = 512) -> DataFrame:
    """For every row where ``is_query`` holds, the ``k`` other rows with the largest inner product.

    Components x become floor(scale * x), so scores are whole numbers and exact as long as they
    fit 64 bits. Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``; equal scores
    rank by smaller id. A query has fewer rows if there are fewer candidates.

    Rows are range-partitioned by length into slabs and packed into buckets of similar length.
    Blocks of queries meet every slab; within a slab, buckets come longest first and each query's
    k-th best score so far prunes the next bucket by length, or by its largest coordinate where
    the cosine needed is high. The products of what is left decide.

    Vectors that are null, empty or hold null or non-finite components take no part, nor do pairs
    of different lengths. Rows that repeat an id are separate rows: only a query's own row is left
    out. Null ids rank last. Other columns are ignored.
    """
    source = vectors.withColumn("_query", F.coalesce(F.expr(is_query), F.lit(False)))
    numbered = stored(source.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), "_query",
                                    F.col(vector_col).cast("array<double>").alias("vector")), "vectors")
    whole = numbered.select("row", "id", "vector").mapInArrow(_scaled(scale), "row long, id long, norm double, whole binary")
    whole = stored(whole, "whole-vectors")
    packed = "slab long, bucket long, rows binary, ids binary, norms binary, whole binary, width long"
    count = whole.count()
    slabs = whole.repartitionByRange(max(1, -(-count // slab_rows)), F.desc("norm"), "row").sortWithinPartitions(F.desc("norm"))
    slabs = slabs.mapInArrow(_packed(bucket_rows), packed)
    asked = whole.join(numbered.where("_query").select("row"), "row", "left_semi")
    asked = asked.repartition(max(1, -(-numbered.where("_query").count() // query_rows)), "row").mapInArrow(_packed(query_rows), packed)
    asked = stored(asked.select(F.col("rows").alias("q_rows"), F.col("norms").alias("q_norms"), F.col("whole").alias("q_whole"),
                                "width", F.concat_ws("-", "slab", "bucket").alias("asked")), "query-blocks")
    found = map_groups(slabs.join(asked, "width"), ["slab", "asked"], _searched(k), "row long, score long, id long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)
    missing = F.lit(np.iinfo(np.int64).max)
    return ranked.join(numbered.select("row", F.col("id").alias("query_id")), "row").select(
        "query_id", "rank", F.nullif("id", missing).alias(id_col), "score")
