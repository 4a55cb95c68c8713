"""Work on groups of rows inside Python tasks, with large groups dealt out as pairs of blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from platewise.llm.storage import stored


def in_block_pairs(members: DataFrame, group: list[str], item: str, block_rows: int,
                   counted: DataFrame | None = None) -> DataFrame:
    """Deal each group so that any two of its rows meet somewhere and no task gets it whole.

    A group of n rows is hashed by ``item`` into ceil(n / block_rows) blocks, and every pair of
    blocks becomes a unit of work (columns ``lo`` <= ``hi``); ``block`` is the row's own block.
    Only groups of more than one block are joined with their sizes, so that rows stay in place
    while there are few of those. ``counted`` may hold the same groups in rows that are cheaper to count.
    """
    large = stored((members if counted is None else counted).groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("_blocks"))
                   .where("_blocks > 1"), "large-groups")
    blocks = F.coalesce("_blocks", F.lit(1))
    return (members.join(large, group, "left")
            .withColumn("block", F.pmod(F.xxhash64(item, F.lit(17)), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("lo", F.least("block", "_other")).withColumn("hi", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))


def map_groups(rows: DataFrame, keys: list[str], work: Callable[[pa.Table], dict[str, list] | None],
               schema: str) -> DataFrame:
    """Call ``work`` once for each distinct value of ``keys`` with that group's rows.

    Rows are shuffled by key and sorted, so a task streams through its groups and holds one at a
    time. ``work`` returns columns by name, or None for no rows.
    """
    names = [part.split()[0] for part in schema.split(",")]
    types = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}
    fields = pa.schema([(part.split()[0], types[part.split()[1]]) for part in schema.split(",")])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: dict[str, list] = {n: [] for n in names}
        for group in _groups(batches, keys):
            found = work(group)
            if found is None:
                continue
            for n in names:
                ready[n].extend(found[n])
            if len(ready[names[0]]) >= 20_000:
                yield pa.RecordBatch.from_pydict(ready, schema=fields)
                ready = {n: [] for n in names}
        yield pa.RecordBatch.from_pydict(ready, schema=fields)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(task, schema)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of equal keys in sorted batches; a run may span several batches."""
    kept: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        codes = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        start = 0
        for i, code in enumerate(codes):
            if code != last:
                if i > start:
                    kept.append(table.slice(start, i - start))
                if kept:
                    yield pa.concat_tables(kept)
                kept, start, last = [], i, code
        kept.append(table.slice(start))
    if kept:
        yield pa.concat_tables(kept)


def smallest_reachable(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """For items 0..count-1 linked by the index pairs, the smallest index each can reach."""
    label = np.arange(count)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    return label
