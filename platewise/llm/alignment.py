"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from platewise.llm.packing import byte_encoder
from platewise.llm.piece_bpe import PieceBpe
from platewise.llm.storage import stored

#: Pairs of ids that a unit of documents holds before the next one begins.
UNIT_PAIRS = 2_000_000
#: A pair of ids as one number: the first id is above these bits.
ID_BITS = 24


def overlaps(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Pairs of tokens whose byte ranges overlap, as row numbers (``left``, ``right``).

    Both sides have ``document`` and ``start``, ordered by ``start``, which goes on from one
    document to the next, and their tokens cover each document without gaps. Two tokens overlap
    exactly when one of them covers the other's start, so each start looks up the covering token of
    the other side; where both start together, the pair is counted once.
    """
    left, right = left.assign(left=np.arange(len(left))), right.assign(right=np.arange(len(right)))
    covered = pd.merge_asof(left, right, on="start", by="document")
    covering = pd.merge_asof(right, left.assign(other=left["start"]), on="start", by="document")
    covering = covering[covering["other"] < covering["start"]]
    return pd.concat([covered[["left", "right"]], covering[["left", "right"]]], ignore_index=True).astype(np.int64)


class TokenPair:
    """A byte-level BPE vocabulary and a piece vocabulary over the same text, a space before it."""

    def __init__(self, byte_file: str, piece_file: str):
        self.bytes, self.pieces = byte_encoder(byte_file), PieceBpe(piece_file)
        self.lengths = np.zeros(self.bytes.n_vocab, dtype=np.int64)
        for token in self.bytes.token_byte_values():
            self.lengths[self.bytes.encode_single_token(token)] = len(token)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids on both sides; none where the text is null or empty or a side doesn't spell it."""
        if text:
            left, right = self.bytes.encode_to_numpy(" " + text, disallowed_special=()), self.pieces.encode(text)
            spelled = (" " + text).encode()
            if self.pieces.spell(right) == spelled == self.bytes.decode_bytes(left.tolist()):
                return left.astype(np.int64), right.astype(np.int64)
        return np.empty(0, np.int64), np.empty(0, np.int64)

    def align(self, texts: list[str | None]) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
        """Tokens of both sides (``document``, ``start``, ``end``, ``id``) and the pairs that overlap."""
        sides = []
        encoded = [self.encode(t) for t in texts]
        for side, lengths in enumerate((lambda ids: self.lengths[ids], self.pieces.sizes)):
            ids = np.concatenate([e[side] for e in encoded])
            end = np.cumsum(lengths(ids))
            sides.append(pd.DataFrame({"document": np.repeat(np.arange(len(texts)), [len(e[side]) for e in encoded]),
                                       "start": end - lengths(ids), "end": end, "id": ids}))
        return *sides, overlaps(sides[0][["document", "start"]], sides[1][["document", "start"]])


class GroupTexts:
    """Writes the groups of a document, between the offsets where tokens of both sides end, as
    ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, ids: int):
        # Every id as text, with what may follow it.
        self.inside, self.left_end, self.right_end = (np.array([f"{i}{sign}" for i in range(ids)], dtype=object) for sign in ",|;")

    def write(self, left: pd.DataFrame, right: pd.DataFrame, documents: int) -> tuple[np.ndarray, list[str]]:
        """For each document the number of its groups, and their text."""
        a, b, end_a, end_b = (side[c].to_numpy() for c in ("id", "end") for side in (left, right))
        _, last_a, last_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
        parts_a, parts_b = self.inside[a], self.inside[b]
        parts_a[last_a], parts_b[last_b] = self.left_end[a[last_a]], self.right_end[b[last_b]]
        # Within a group the left tokens come first: each follows the right tokens of earlier groups.
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        text = np.empty(len(a) + len(b), dtype=object)
        text[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = parts_a
        text[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = parts_b
        text = text.tolist()
        number = np.arange(documents + 1)
        bounds = (np.searchsorted(left["document"], number) + np.searchsorted(right["document"], number)).tolist()
        groups = np.bincount(left["document"].to_numpy()[last_a], minlength=documents)
        return groups, ["".join(text[i:j])[:-1] for i, j in zip(bounds, bounds[1:])]


def _aligned(byte_file: str, piece_file: str, with_groups: bool):
    """Documents with their counts and the id pairs they link, in units that list their pairs once."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = TokenPair(byte_file, piece_file)
        writer = GroupTexts(max(model.bytes.n_vocab, len(model.pieces.names)))
        waiting, pairs = [], 0
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                waiting.append(_counted(model, writer, batch, with_groups))
                pairs += len(waiting[-1][1])
                if pairs >= UNIT_PAIRS:
                    yield from _unit(waiting)
                    waiting, pairs = [], 0
        if waiting:
            yield from _unit(waiting)

    return task


def _counted(model: TokenPair, writer: GroupTexts, batch: pa.RecordBatch,
             with_groups: bool) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """One row per document, and for all documents in turn: distinct pairs, their links, and pairs per document."""
    rows = batch.num_rows
    left, right, links = model.align(batch.column("text").to_pylist())
    document = left["document"].to_numpy()[links["left"]]
    pair = (left["id"].to_numpy()[links["left"]] << ID_BITS) | right["id"].to_numpy()[links["right"]]
    order = np.lexsort((pair, document))
    document, pair = document[order], pair[order]
    new = np.flatnonzero(np.r_[True, (document[1:] != document[:-1]) | (pair[1:] != pair[:-1])][:len(pair)])
    times = np.diff(np.append(new, len(pair)))
    groups, texts = writer.write(left, right, rows)
    digest = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in texts]
    table = pa.RecordBatch.from_arrays(
        [batch.column("id"), *(pa.array(np.bincount(side["document"], minlength=rows), pa.int64()) for side in (left, right)),
         pa.array(groups, pa.int64()),
         pa.array(np.bincount(document, minlength=rows), pa.int64()), pa.array(digest, pa.string()),
         pa.array(texts if with_groups else [None] * rows, pa.string())],
        names=["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups"])
    return table, pair[new], times, np.bincount(document[new], minlength=rows)


def _unit(parts: list) -> Iterator[pa.RecordBatch]:
    """Rows of one unit. ``pairs`` are places in the unit's own list, which stands on its first row."""
    names, place = np.unique(np.concatenate([pair for _, pair, _, _ in parts]), return_inverse=True)
    unit, done = int.from_bytes(os.urandom(7)), 0
    for number, (table, pair, times, sizes) in enumerate(parts):
        bounds = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        mine = place[done:done + len(pair)]
        done += len(pair)
        first = [names] + [None] * (table.num_rows - 1) if number == 0 else [None] * table.num_rows
        yield pa.RecordBatch.from_arrays(
            [*table.columns, pa.array([unit] * table.num_rows, pa.int64()), pa.array(first, pa.list_(pa.int64())),
             pa.ListArray.from_arrays(bounds, pa.array(mine, pa.int32())),
             pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32()))],
            names=[*table.schema.names, "unit", "listed", "pairs", "times"])


def _scored(documents: pa.Table, weights: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts of a unit's pairs over each document's links."""
    place = weights.column("place").to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    count[place], best[place] = weights.column("count").to_numpy(), weights.column("best").to_numpy()
    pairs, times = (documents.column(c).combine_chunks() for c in ("pairs", "times"))
    pair, links = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    ends = np.cumsum(pa.compute.list_value_length(pairs).to_numpy())

    def summed(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.append(0, np.cumsum(np.append(0, values * links))[ends])), pa.int64())

    kept = ["id", "n_a", "n_b", "n_groups", "n_links"]
    return pa.table([*(documents.column(c) for c in kept), summed(best[pair]), summed(count[pair]),
                     documents.column("groups_sha256"), documents.column("groups")],
                    names=[*kept, "n_best", "count_sum", "groups_sha256", "groups"])


def align_tokens(documents: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
                 with_groups: bool = False) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and of a piece vocabulary (B) in every text.

    Returns per row: ``id_col``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches between the
    offsets at which tokens of both sides end), ``n_links`` (pairs of tokens that overlap),
    ``n_best`` (links whose pair of ids is linked in as many documents as any pair of that A id),
    ``count_sum`` (over the links, the documents in which their pair is linked) and
    ``groups_sha256``; with ``with_groups`` also ``groups``, the text behind it: ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that a vocabulary can't spell (such as any with the sign that
    stands for a space inside pieces), have no tokens, zeros and an empty digest. Repeated rows are
    documents of their own; other columns, whatever their names, are not read.

    Documents are aligned where they lie and stored in units, each with one list of its distinct
    pairs. Only those lists are counted corpus-wide, so a pair that every document has costs one
    row per unit, and each unit then gets the counts of its own pairs back.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long"
    aligned = stored(rows.mapInArrow(_aligned(byte_file, piece_file, with_groups),
                                     f"id {kind}, {counts}, groups_sha256 string, groups string, unit long, "
                                     "listed array<bigint>, pairs array<int>, times array<int>"), "aligned")
    holders = aligned.select("unit", F.explode("pairs").alias("place")).groupBy("unit", "place").agg(F.count(F.lit(1)).alias("documents"))
    listed = aligned.where("listed IS NOT NULL").select("unit", F.posexplode("listed").alias("place", "pair"))
    listed = stored(listed.join(holders, ["unit", "place"]), "pairs")
    total = listed.groupBy("pair").agg(F.sum("documents").alias("count"))
    # An id of A has at most as many pairs as B has ids.
    top = F.max("count").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    weights = (listed.join(total.withColumn("best", (F.col("count") == top).cast("long")), "pair")
               .select("unit", "place", "count", "best"))
    found = (aligned.drop("listed").groupBy("unit").cogroup(weights.groupBy("unit"))
             .applyInArrow(_scored, f"id {kind}, {counts}, n_best long, count_sum long, groups_sha256 string, groups string"))
    return (found if with_groups else found.drop("groups")).withColumnRenamed("id", id_col)
