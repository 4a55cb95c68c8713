"""Near-duplicate documents by SuperMinHash signatures, banding and exact confirmation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from platewise.llm.grouping import in_block_pairs, map_groups, smallest_reachable
from platewise.llm.shingles import mix, shingle_sets
from platewise.llm.storage import stored
from platewise.operators.components import connected_components

#: Signature slots: a prime, so that a start and a step visit every slot once.
SLOTS = 127
#: Chance that no band finds a pair exactly at the threshold, at most.
MISS = 1e-6


def rows_per_band(similarity: float) -> int:
    """The most slots a band can have while pairs at ``similarity`` are missed with chance <= MISS."""
    fitting = [r for r in range(1, 9) if (1 - similarity ** r) ** (SLOTS // r) <= MISS]
    return max(fitting, default=1)


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of each set: uint64, one row of SLOTS values per set.

    Each element ranks all slots by a permutation of its own and offers slot s the value
    rank(s) + a random fraction (here the upper and lower 32 bits). A slot keeps its smallest
    offer, so two sets agree in a slot with chance equal to their Jaccard similarity, and the
    ranks of one element being distinct lowers the variance. Ranks are offered in rising order;
    a set is finished once its largest slot is below the next rank, mostly after one or two.
    """
    sets = len(bounds) - 1
    best = np.full(sets * SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    seed = mix(hashes)
    start, step = (seed >> np.uint64(32)) % np.uint64(SLOTS), np.uint64(1) + (seed & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS - 1)
    for rank in range(SLOTS):
        if not len(seed):
            break
        slot = (start + np.uint64(rank) * step) % np.uint64(SLOTS)
        offer = (mix(seed + np.uint64(rank + 1)) >> np.uint64(32)) | np.uint64(rank << 32)
        np.minimum.at(best, owner * SLOTS + slot.astype(np.int64), offer)
        going = best.reshape(sets, SLOTS).max(axis=1) >= np.uint64((rank + 1) << 32)
        if not going.all():
            on = going[owner]
            seed, start, step, owner = seed[on], start[on], step[on], owner[on]
    return best.reshape(sets, SLOTS)


def _signed(words: int, rows: int):
    """Arrow task: (id, text_hash, text) to set size, digest of the set, signature and band keys."""
    bands = SLOTS // rows
    schema = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_key", pa.binary()), ("signature", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in shingle_sets(batch.column("text"), words):
                sizes = np.diff(bounds)
                best = signatures(hashes, bounds)
                keys = np.full((len(sizes), bands), np.uint64(7), dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
                for r in range(rows):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + best[:, r:bands * rows:rows])
                short = mix(best).astype(np.uint8)
                raw = hashes.tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, len(sizes)), batch.column("text_hash").slice(first, len(sizes)),
                    pa.array(sizes, pa.int64()),
                    pa.array([hashlib.blake2b(raw[8 * a:8 * b], digest_size=16).digest() if b > a else None
                              for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                    pa.array([row.tobytes() if n else None for row, n in zip(short, sizes)], pa.binary()),
                    pa.array([row if n else None for row, n in zip(keys.view(np.int64), sizes)], pa.list_(pa.int64())),
                ], schema=schema)

    return task


def _alike(similarity: float):
    """Sets of a bucket whose signatures come near enough to be worth an exact comparison.

    Six standard deviations below the threshold, so a true pair is never lost here in practice.
    """
    least = SLOTS * (similarity - 6 * (similarity * (1 - similarity) / SLOTS) ** 0.5)

    def work(group: pa.Table) -> dict[str, list] | None:
        keys = group.column("set_key").to_pylist()
        marks = np.frombuffer(b"".join(group.column("signature").to_pylist()), dtype=np.uint8).reshape(len(keys), SLOTS)
        side = group.column("block").to_numpy()
        lo, hi = group.column("lo")[0].as_py(), group.column("hi")[0].as_py()
        one, two = np.flatnonzero(side == lo), np.flatnonzero(side == hi)
        if len(keys) <= 16:
            agree = (marks[one][:, None, :] == marks[two][None, :, :]).sum(axis=2)
        else:
            agree = np.zeros((len(one), len(two)), dtype=np.int16)
            for s in range(SLOTS):
                agree += marks[one, s][:, None] == marks[two, s][None, :]
        a, b = np.nonzero(agree >= least)
        return _links(keys, one[a], two[b])

    return work


def _links(keys: list[bytes], a: np.ndarray, b: np.ndarray) -> dict[str, list] | None:
    """Links that join the same items as the pairs (a, b) do, at most one per item.

    Each item is linked to the smallest key it can reach, so that units of work which share items
    mostly return the same links.
    """
    order = sorted(range(len(keys)), key=keys.__getitem__)
    place = np.empty(len(keys), dtype=np.int64)
    place[order] = np.arange(len(keys))
    label = smallest_reachable(place[a], place[b], len(keys))
    joined = np.flatnonzero(label != np.arange(len(keys)))
    return {"src": [keys[order[i]] for i in joined], "dst": [keys[order[i]] for i in label[joined]]} if len(joined) else None


def _confirmed(percent: int):
    """Pairs of full sets with 100 * intersection >= percent * union."""

    def work(group: pa.Table) -> dict[str, list] | None:
        keys = group.column("set_key").to_pylist()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in group.column("shingles").to_pylist()]
        side = group.column("block").to_numpy()
        lo, hi = group.column("lo")[0].as_py(), group.column("hi")[0].as_py()
        size = np.array([len(x) for x in sets], dtype=np.float64)
        one, two = np.flatnonzero(side == lo), np.flatnonzero(side == hi)
        shared = _intersections(sets, one, two)
        union = size[one][:, None] + size[two][None, :] - shared
        a, b = np.nonzero(100 * shared >= percent * union)
        return _links(keys, one[a], two[b])

    return work


def _intersections(sets: list[np.ndarray], one: np.ndarray, two: np.ndarray, width: int = 4096) -> np.ndarray:
    """Sizes of all intersections between two lists of sets, as products of 0/1 matrices.

    Only elements that occur in more than one set become columns, a slice of them at a time.
    """
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], column[common]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    total = np.zeros((len(one), len(two)))
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[owner[a:b], column[a:b] - begin] = 1
        total += present[one] @ present[two].T
    return total


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, block_rows: int = 128, signature_rows: int = 1024) -> DataFrame:
    """Group documents whose sets of word shingles overlap by at least ``percent`` of their union.

    One row per input row: ``id_col``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links, its own included), ``kept`` (whether that is its own id), ``text_hash`` and
    ``group_key`` (equal within a group, null for texts without words).

    Equal sets are collapsed first, so exact copies cost one shuffle row each. SuperMinHash bands
    then propose buckets; within a bucket signatures are compared, and the families that remain
    are confirmed on their full sets. Large buckets and families are dealt out as pairs of blocks
    and return at most one link per member, never their pairs. A member meets every block of its
    bucket, so ``signature_rows`` is large, as signatures have a fixed size; ``block_rows`` is small,
    as full sets may be long.

    Texts that are null, empty or without words link with nothing. A null id keeps its row and
    takes the smallest id of its group, or none; it is kept only if its group has no id at all.
    Rows that repeat an id share its fate if they are in the same group. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = rows_per_band(percent / 100)
    source = documents.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                              F.col(text_col).alias("text"))
    signed = stored(source.mapInArrow(
        _signed(words, rows), "id long, text_hash long, n_shingles long, set_key binary, signature binary, bands array<long>"),
        "signatures")

    # One row per distinct set, with a text that has it.
    distinct = signed.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min(F.struct("text_hash", "signature", "bands")).alias("s"))
    distinct = stored(distinct.select("set_key", "s.*"), "distinct-sets")
    banded = distinct.select("set_key", F.explode("bands").alias("bucket"))
    shared = banded.join(banded.groupBy("bucket").count().where("count > 1").select("bucket"), "bucket")
    shared = shared.join(distinct.select("set_key", "signature"), "set_key")
    alike = map_groups(in_block_pairs(shared, ["bucket"], "set_key", signature_rows, banded), ["bucket", "lo", "hi"],
                       _alike(percent / 100), "src binary, dst binary")
    families = _components(alike)

    # Full sets of the members of families only, from one text each.
    wanted = distinct.select("set_key", "text_hash").join(families, "set_key")
    # Each task drops its copies of a text before any is sent on.
    texts = (source.groupBy("text_hash").agg(F.first("text").alias("text"))
             .join(wanted.select("text_hash").distinct(), "text_hash", "left_semi"))
    sets = texts.mapInArrow(_set_rows(words), "text_hash long, shingles binary").join(wanted, "text_hash")
    links = map_groups(in_block_pairs(sets, ["family"], "set_key", block_rows, wanted), ["family", "lo", "hi"],
                       _confirmed(percent), "src binary, dst binary")
    groups = _components(links)

    labelled = signed.select("id", "text_hash", "n_shingles", "set_key").join(groups, "set_key", "left")
    labelled = labelled.withColumn("family", F.coalesce("family", "set_key"))
    smallest = labelled.where("family IS NOT NULL").groupBy("family").agg(F.min("id").alias("smallest"))
    result = labelled.join(smallest, "family", "left")
    component = F.when(F.col("family").isNull(), F.col("id")).otherwise(F.col("smallest"))
    return result.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         F.col("id").eqNullSafe(component).alias("kept"), "text_hash", F.col("family").alias("group_key"))


def one_of_each_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """The documents without near-duplicates: of each group of ``near_duplicates``, one row stays.

    It is the row with the smallest id; rows without an id stay only if their group has none with
    one. A row that is repeated with the same id and text is one document. Texts without words are
    no duplicates and all stay. Columns are those of ``documents``.
    """
    grouped = near_duplicates(documents, id_col, text_col, **how).where("group_key IS NOT NULL")
    first = grouped.groupBy("group_key").agg(F.min(F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), "text_hash")).alias("r"))
    first = first.select(F.col("r.id").alias("kept_id"), F.col("r.text_hash").alias("kept_hash")).distinct()
    wordless = ~F.coalesce(text_col, F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    # As one column, a row keeps its own column names apart from those used here.
    rows = documents.where(~wordless).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.struct("*").alias("row"))
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash")), "left_semi")
    return kept.dropDuplicates(["id", "hash"]).select("row.*").unionByName(documents.where(wordless))


def _components(links: DataFrame) -> DataFrame:
    """``set_key`` and ``family`` of every linked set."""
    links = stored(links, "links")
    ends = links.select(F.col("src").alias("id")).union(links.select("dst"))
    return connected_components(ends, links).toDF("set_key", "family")


def _set_rows(words: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in shingle_sets(batch.column("text"), words):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_hash").slice(first, len(bounds) - 1),
                     pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                    names=["text_hash", "shingles"])

    return task
