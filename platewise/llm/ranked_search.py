"""Ranked search for texts in documents, over compressed quadtrees of terms and documents."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from platewise.llm.storage import stored

#: Cells that a step of the search looks at together.
CELLS_AT_ONCE = 8_192

#: Letters A-Z become small, other ASCII signs but digits and letters become blanks.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: How many of the children below number q a mask of children has.
_BEFORE = np.array([[bin(mask & ((1 << q) - 1)).count("1") for q in range(4)] for mask in range(16)])


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text in UTF-8: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode().translate(_TERM_BYTES).split()


class Treap:
    """Impacts on a grid of terms (rows) and documents (columns) as a quadtree without empty cells.

    A node of level l covers 2^l rows and columns and keeps the highest impact in them. Level 0
    holds the impacts themselves. The nodes of a level lie in an array, the children of one
    together, so a node needs only the mask of its children and the place of the first.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, height: int):
        self.levels = max(height - 1, int(columns.max(initial=0))).bit_length()
        key = np.zeros(len(rows), dtype=np.int64)
        for bit in range(self.levels):
            key |= ((rows >> bit) & 1) << (2 * bit + 1) | ((columns >> bit) & 1) << (2 * bit)
        order = np.argsort(key)
        key, best = key[order], impacts[order]
        self.best, self.mask, self.first = [best], [np.zeros(len(key), dtype=np.int64)], [np.zeros(len(key), dtype=np.int64)]
        for _ in range(self.levels):
            first = np.flatnonzero(np.r_[True, key[1:] >> 2 != key[:-1] >> 2][:len(key)])
            self.mask.append(np.bitwise_or.reduceat(1 << (key & 3), first) if len(first) else first)
            best = np.maximum.reduceat(best, first) if len(first) else best
            key = key[first] >> 2
            self.best.append(best)
            self.first.append(first)

    def search(self, rows: np.ndarray, weights: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """The columns with the highest weighted sums over ``rows``, and these sums, all above 0.

        The paths of all rows go down together: a range of columns holds the node of every row's
        path, and the weighted sum of their highest impacts bounds its columns. Ranges are opened in
        groups, the highest bound first, until no bound reaches the ``wanted``-th best sum found.
        Equal sums go to smaller columns.
        """
        columns, sums = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        if not len(self.best[0]):
            return columns, sums
        size = max(1, CELLS_AT_ONCE // len(rows))
        bound = int((weights * self.best[self.levels][0]).sum())
        waiting = [(-bound, 0, self.levels, np.zeros(1, dtype=np.int64), np.zeros((1, len(rows)), dtype=np.int64), np.array([bound]))]
        made, least = 1, 1
        while waiting and -waiting[0][0] >= least:
            _, _, level, ranges, nodes, bounds = heapq.heappop(waiting)
            kept = bounds >= least
            ranges, nodes, bounds = ranges[kept], nodes[kept], bounds[kept]
            if level == 0:
                columns, sums = np.append(columns, ranges), np.append(sums, bounds)
                order = np.lexsort((columns, -sums))[:wanted]
                columns, sums = columns[order], sums[order]
                least = max(1, int(sums[-1])) if len(sums) == wanted else 1
                continue
            here, below, side = nodes >= 0, level - 1, (rows >> (level - 1)) & 1
            mask, first = np.where(here, self.mask[level][nodes], 0), self.first[level][nodes]
            found = []
            for half in (0, 1):
                child = 2 * side + half
                there = (mask >> child) & 1 == 1
                node = np.where(there, first + _BEFORE[mask, child], -1)
                value = (np.where(there, self.best[below][node], 0) * weights).sum(axis=1)
                found.append((2 * ranges + half, node, value))
            ranges, nodes, bounds = (np.concatenate(part) for part in zip(*found))
            order = np.argsort(-bounds, kind="stable")
            order = order[:np.searchsorted(-bounds[order], -least, side="right")]
            for start in range(0, len(order), size):
                group = order[start:start + size]
                heapq.heappush(waiting, (-int(bounds[group[0]]), made, below, ranges[group], nodes[group], bounds[group]))
                made += 1
        return columns, sums


def _counts(number: dict[bytes, int]):
    """For every document the number of its terms, and how often it has each numbered one."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                size, terms, times = [], [], []
                for text in batch.column("text").to_pylist():
                    found = terms_of(text)
                    held = Counter(filter(None, map(number.get, found)))
                    size.append(len(found)), terms.append(list(held)), times.append(list(held.values()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(size, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                     pa.array(times, pa.list_(pa.int32()))], names=["id", "size", "terms", "times"])

    return task


def _best(items: list[np.ndarray], row: np.ndarray, weights: np.ndarray, documents: int, length: int, wanted: int, grid_documents: int):
    """The best documents of every item within each grid of a task's documents.

    ``row`` has the grid's row of every numbered term; items name rows, and ``weights`` has those of all rows.
    """
    def found_in(grid: pa.Table) -> pa.RecordBatch:
        grid = grid.take(pa.compute.sort_indices(grid, [("id", "ascending")])).combine_chunks()
        terms, times = (grid.column(c).combine_chunks() for c in ("terms", "times"))
        column = np.repeat(np.arange(len(grid)), pa.compute.list_value_length(terms).to_numpy())
        penalty = np.array([10 + 90 * n * documents // length for n in grid.column("size").to_pylist()], dtype=np.int64)
        often = times.flatten().to_numpy().astype(np.int64)
        treap = Treap(row[terms.flatten().to_numpy()], column, 1_000_000_000 * often // (1000 * often + 8 * penalty[column]), len(row))
        item, place, score = [], [], []
        for number, rows in enumerate(items):
            columns, sums = treap.search(rows, weights[rows], wanted) if len(rows) else ([], [])
            item.extend([number] * len(columns)), place.extend(columns), score.extend(sums)
        return pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), grid.column("id").combine_chunks().take(pa.array(place, pa.int64())),
             pa.array(score, pa.int64())], names=["item", "id", "score"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, grid_documents - rows)
                batch = batch.slice(part.num_rows)
                waiting.append(part)
                rows += part.num_rows
                if rows == grid_documents:
                    yield found_in(pa.Table.from_batches(waiting))
                    waiting, rows = [], 0
        if waiting:
            yield found_in(pa.Table.from_batches(waiting))

    return task


def search_documents(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", wanted: int = 10,
                     grid_documents: int = 16_384, terms_at_once: int = 1_000_000) -> DataFrame:
    """The documents that match each item's text best: ``item_col``, ``rank`` (from 1), ``id_col``, ``score``.

    A document scores, over the item's distinct terms, the sum of the term's weight, which grows
    with its rarity, times an impact that grows with its occurrences and shrinks with the
    document's length. All but the logarithm is exact integer arithmetic. Equal scores rank by
    ``id_col``, null ids last. Documents without any of the terms are not ranked.

    Null and empty texts have no terms: such documents are never found, such items find none.
    Repeated rows are documents or items of their own; other columns are not read.

    Items are taken to the documents in portions of about ``terms_at_once`` terms, normally one. The
    documents' counts of these terms are stored; each task then builds a quadtree for every
    ``grid_documents`` documents and sends on its best ``wanted`` for each item.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = {"id": rows.schema["id"].dataType.simpleString(), "item": items.schema[item_col].dataType.simpleString()}
    asked = stored(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"),
                                F.monotonically_increasing_id().alias("row")), "items")
    letters = asked.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 8)).first()[0] or 0
    portions = 1 + letters // (8 * terms_at_once)
    results = []
    for portion in range(portions):
        mine = asked.where(F.pmod(F.xxhash64("row"), F.lit(portions)) == portion).collect()
        texts = [sorted(set(terms_of(r["text"]))) for r in mine]
        # 0 is no term's number.
        number = {t: i for i, t in enumerate(sorted(set().union(*texts)), 1)}
        counted = stored(rows.mapInArrow(_counts(number), f"id {kinds['id']}, size long, terms array<int>, times array<int>"), "terms")
        total = counted.agg(F.count_if(F.col("size") > 0).alias("documents"), F.sum("size").alias("length")).first()
        if not total["documents"]:
            continue
        holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row per term asked for
        weights = np.zeros(len(number) + 1, dtype=np.int64)
        for term, held in holders:
            weights[term] = math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * held + 1)))
        order = np.argsort(weights, kind="stable")  # rows in order of weight, so that cells hold terms that are alike
        row = np.argsort(order)
        found = counted.mapInArrow(_best([row[[number[t] for t in text]] if text else row[:0] for text in texts], row, weights[order],
                                         total["documents"], total["length"], wanted, grid_documents), f"item int, id {kinds['id']}, score long")
        first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= wanted)
        names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(mine)], f"item int, name {kinds['item']}")
        results.append(ranked.join(F.broadcast(names), "item").select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
    if not results:
        return spark.createDataFrame([], f"`{item_col}` {kinds['item']}, rank int, `{id_col}` {kinds['id']}, score long")
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole
