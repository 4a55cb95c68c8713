"""Packing tokenized documents into training sequences with little waste."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from platewise.llm.grouping import map_groups
from platewise.llm.storage import stored
from platewise.llm.word_bpe import _byte_symbols

#: The split that byte-level vocabularies without a pattern of their own use.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space so long that the fast encoder's search may run out of stack.
_LONG_GAP = re.compile(r"(?<!\s)\s{100000}")


def byte_encoder(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file as a fast encoder with the same ids."""
    with open(path, encoding="utf-8") as file:
        setup = json.load(file)
    byte = {s: b for b, s in enumerate(_byte_symbols())}
    special = {t["content"]: t["id"] for t in setup["added_tokens"]}
    ranks = {bytes(byte[s] for s in token): n for token, n in setup["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Texts to their ids: by the fast encoder, or by the slower library where white space is very long."""
    fast, whole = byte_encoder(path), None

    def encode(text: str) -> np.ndarray:
        nonlocal whole
        if len(text) < 100_000 or not _LONG_GAP.search(text):
            return fast.encode_to_numpy(text, allowed_special="all")
        whole = whole or Tokenizer.from_file(path)
        return np.array(whole.encode(text, add_special_tokens=False).ids, dtype="<u4")

    return encode


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, none longer than ``capacity``.

    Pieces above a third of the capacity fit at most twice into a sequence, so they are matched in
    pairs: the longest takes the longest partner that still fits. Smaller pieces then go, longest
    first, where they leave the smallest gap.
    """
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]  # large pieces by length
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by free room
    lengths_left = gaps_left = 0  # bit n is set where a list is not empty
    large = [int(i) for i in order if 3 * lengths[i] > capacity]
    for i in reversed(large):
        waiting[lengths[i]].append(i)
        lengths_left |= 1 << int(lengths[i])
    made = 0

    def take(lists: list[list[int]], left: int, size: int) -> tuple[int, int]:
        item = lists[size].pop()
        return item, left if lists[size] else left & ~(1 << size)

    while lengths_left:
        first, lengths_left = take(waiting, lengths_left, lengths_left.bit_length() - 1)
        sequence[first], room = made, capacity - int(lengths[first])
        fitting = lengths_left & ((1 << (room + 1)) - 1)
        if fitting:
            second, lengths_left = take(waiting, lengths_left, fitting.bit_length() - 1)
            sequence[second], offset[second] = made, lengths[first]
            room -= int(lengths[second])
        gaps[room].append(made)
        gaps_left |= 1 << room
        made += 1
    for i in order[len(large):]:
        size = int(lengths[i])
        wide = gaps_left >> size
        if wide:
            room = size + (wide & -wide).bit_length() - 1
            into, gaps_left = take(gaps, gaps_left, room)
        else:
            into, room, made = made, capacity, made + 1
        sequence[i], offset[i] = into, capacity - room
        gaps[room - size].append(into)
        gaps_left |= 1 << (room - size)
    return sequence, offset


def _pieces(path: str, capacity: int, end_id: int, with_tokens: bool):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(path)
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                rows, piece, start, length, crc, tokens = [], [], [], [], [], []
                for row, text in enumerate(batch.column("text").to_pylist()):
                    ids = np.append(encode(text or ""), end_id).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row), piece.append(number), start.append(a), length.append(b - a)
                        crc.append(zlib.crc32(ids[a:b].tobytes()))
                        tokens.append(ids[a:b].tobytes() if with_tokens else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (piece, start, length, crc)),
                     pa.array(tokens, pa.binary())], names=["id", "piece", "start", "length", "ids_crc32", "tokens"])

    return task


def pack_documents(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 0, with_tokens: bool = False, group_rows: int = 16_384) -> DataFrame:
    """Tokenize all documents and place them in sequences of at most ``capacity`` tokens.

    Each document is its ids followed by ``end_id``. Only longer ones are cut, into pieces of
    ``capacity`` tokens of which the first may be shorter. Returns per piece: ``id_col``, ``piece``
    (from 0), ``start`` (tokens of its document before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (its place there, without gaps from 0); with ``with_tokens`` also
    ``tokens``, the ids as little-endian 32-bit numbers.

    Pieces are dealt at random to groups of about ``group_rows``, each packed by one task, so the
    work spreads with the input and a group wastes at most its last few sequences. Null and empty
    texts are documents of one token. Repeated rows are packed as often as they occur.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    pieces = stored(rows.mapInArrow(_pieces(tokenizer_file, capacity, end_id, with_tokens),
                                    f"id {kind}, piece long, start long, length long, ids_crc32 long, tokens binary")
                    .withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, round(pieces.count() / group_rows))

    def work(group: pa.Table) -> dict[str, list]:
        order = np.argsort(group.column("row").to_numpy())
        row, length = (group.column(c).to_numpy()[order] for c in ("row", "length"))
        sequence, offset = pack(length, capacity)
        number = group.column("group")[0].as_py()
        return {"row": row.tolist(), "sequence_id": (sequence + (number << 32)).tolist(), "offset": offset.tolist()}

    dealt = pieces.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
    placed = map_groups(dealt, ["group"], work, "row long, sequence_id long, offset long")
    columns = [F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return pieces.join(placed, "row").select(*columns, *(["tokens"] if with_tokens else []))
