"""Subword encoding over whole text, spaces included, by a table of each prefix's last token."""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

#: The letter that stands for a space inside pieces.
SPACE = "▁"
#: Encoded chunks that a task remembers before it starts afresh; bounds memory, not results.
REMEMBERED = 600_000
#: Longer chunks are encoded each time they occur.
REMEMBERED_LENGTH = 100

_CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Stands for a character that is no piece; it is spelled in bytes.
_UNKNOWN = -1


class PieceBpe:
    """A BPE model of pieces with scores, read from a model file.

    Any two neighbouring parts whose joined text is a piece can be merged: the highest score first,
    the leftmost of equals. For models that leave the text as it is, put a space before it, spell
    unknown characters in bytes, and hold spaces only at the start of a piece; others are refused.

    Two tokens that stand side by side in some encoding do so wherever their texts meet, so the
    encoding of a prefix is that of a shorter prefix and one token more, and this last token is
    unique. The encoder notes it for every prefix: among the pieces that end there, the one that is
    compatible with the last token of the prefix before it. Reading the table from the end gives
    the ids. The work grows with the length of the text.
    """

    def __init__(self, path: str):
        library = SentencePieceProcessor(model_file=path)  # its tables only
        ids = range(library.get_piece_size())
        self.names = [library.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        inner = [self.names[i] for i in plain if SPACE in self.names[i].lstrip(SPACE)]
        in_bytes = {int(self.names[i][3:5], 16): i for i in ids if library.is_byte(i)}
        if inner or len(in_bytes) != 256 or library.encode("ﬁ  x ", out_type=str)[0] != SPACE:
            raise ValueError(f"{path}: not a model of unchanged text with byte pieces and spaces only before words")
        self.bytes = [in_bytes[b] for b in range(256)]
        self.score = {self.names[i]: library.get_score(i) for i in plain}
        self.id = {self.names[i]: i for i in plain}
        self.automaton = ahocorasick.Automaton()
        for name, i in self.id.items():
            self.automaton.add_word(name, (i, len(name)))
        self.automaton.make_automaton()

        # Offset table: the text of token i is letters[offsets[i]:offsets[i + 1]].
        spelled = [n.replace(SPACE, " ").encode() for n in self.names]
        for b, i in in_bytes.items():
            spelled[i] = bytes([b])
        for i in ids:
            if library.is_control(i):
                spelled[i] = b""
        self.letters = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])
        self.edges = cache(self._edges)
        self.compatible = cache(self._compatible)
        self.known: dict[str, bytes] = {}

    def _edges(self, piece: int) -> tuple[list, list] | None:
        """How a piece comes about when its text stands alone: for every merge its score and the
        outermost part on the left, and on the right, afterwards. None if it never becomes one."""
        parts = list(self.names[piece])
        first, last = [(None, parts[0])], [(None, parts[-1])]
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            at = int(np.argmax(scores))  # the leftmost of equals
            if scores[at] == -np.inf:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            first.append((scores[at], parts[0]))
            last.append((scores[at], parts[-1]))
        return first, last

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the border between two neighbouring tokens is kept.

        Replays the merges of both in the order in which they happen side by side, and sees whether
        one across the border has its turn.
        """
        after = self.edges(right)
        if after is None or left == _UNKNOWN:
            return after is not None
        before = self.edges(left)
        lefts, rights, i, j = before[1], after[0], 0, 0
        while True:
            across = self.score.get(lefts[i][1] + rights[j][1], -np.inf)
            next_left = lefts[i + 1][0] if i + 1 < len(lefts) else -np.inf
            next_right = rights[j + 1][0] if j + 1 < len(rights) else -np.inf
            if next_left >= across and next_left >= next_right and next_left > -np.inf:
                i += 1
            elif next_right > across:
                j += 1
            else:
                return across == -np.inf

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a chunk, as little-endian 32-bit numbers."""
        whole = self.id.get(chunk)
        if whole is not None and self.edges(whole):
            return array("I", [whole]).tobytes()
        compatible, done = self.compatible, -1
        last, lengths = [_UNKNOWN] * (len(chunk) + 1), [1] * (len(chunk) + 1)  # of the first n characters
        for end, (piece, length) in self.automaton.iter(chunk):
            if end == done:
                continue
            start = end + 1 - length
            if compatible(last[start], piece) if start else self.edges(piece):
                last[end + 1], lengths[end + 1], done = piece, length, end
        found, at = [], len(chunk)
        while at:
            piece = last[at]
            at -= lengths[at]
            if piece != _UNKNOWN:
                found.append(piece)
            else:
                found.extend(self.bytes[b] for b in reversed(chunk[at].encode()))
        found.reverse()
        return array("I", found).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text. No piece goes on over a space, so the chunks between are independent."""
        if not text:
            return np.empty(0, dtype="<u4")
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = []
        for chunk in _CHUNK.findall((SPACE + text).replace(" ", SPACE)):
            ids = self.known.get(chunk)
            if ids is None:
                ids = self._chunk(chunk)
                if len(chunk) <= REMEMBERED_LENGTH:
                    self.known[chunk] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), dtype="<u4")

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        """Bytes that each token spells."""
        at = ids.astype(np.int64)
        return self.offsets[at + 1] - self.offsets[at]

    def spell(self, ids: np.ndarray) -> bytes:
        """The tokens' joined texts in UTF-8, gathered through the offset table."""
        if not len(ids):
            return b""
        start, size = self.offsets[ids.astype(np.int64)], self.sizes(ids)
        before = np.cumsum(size) - size
        return self.letters[np.arange(before[-1] + size[-1]) + np.repeat(start - before, size)].tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for, without the space put before it."""
        return self.spell(ids).removeprefix(b" ").decode("utf-8", "replace")


def encode_pieces(documents: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: ``id_col``, ``tokens`` (ids) and ``decoded`` (the text those ids give back).

    No begin and end tokens are added. Null and empty texts have no tokens. Every row gives one
    row, also when ids repeat or are null; other columns, whatever their names, are not read.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model, batch, texts in _by_portion(model_file, batches):
            found = [model.encode(t) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int64())),
                                              pa.array([model.decode(i) for i in found], pa.string())],
                                             names=["id", "tokens", "decoded"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(task, f"id {kind}, tokens array<bigint>, decoded string").withColumnRenamed("id", id_col)


def piece_digests(documents: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text like ``encode_pieces``, and return digests in place of the results.

    ``id_col``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model, batch, texts in _by_portion(model_file, batches):
            found = [model.encode(t) for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(i) for i in found], pa.int64()),
                pa.array([hashlib.sha256(",".join(map(str, i.tolist())).encode()).hexdigest() for i in found], pa.string()),
                pa.array([hashlib.sha256(model.decode(i).encode()).hexdigest() for i in found], pa.string())],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(task, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)


def _by_portion(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[PieceBpe, pa.RecordBatch, list[str]]]:
    """The task's encoder with a few hundred rows at a time."""
    model = PieceBpe(path)
    for whole in batches:
        for first in range(0, whole.num_rows, 256):
            batch = whole.slice(first, 256)
            yield model, batch, [t or "" for t in batch.column("text").to_pylist()]
