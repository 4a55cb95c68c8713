"""Byte-pair encoding in linear time by backtracking over longest token matches, and decoding."""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

#: Encoded chunks, and words, that a task remembers before it starts afresh; bounds memory, not results.
REMEMBERED = 600_000

#: White space that str.split() knows and the tokenizer does not.
_EXTRA_SPACE = re.compile("[\x1c-\x1f]")
#: Characters that this Python and the tokenizer's own Unicode tables class alike.
_COMMON = regex.compile(r"[\u0000-՗Ḁ-ỿ‐- ₠-₿　-〩ぁ-ゖァ-ヺ一-龥가-힣]*")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """A BPE vocabulary whose words end in a suffix, read from a tokenizer file.

    Tokens are numbered in the order in which merges make them. A word's encoding is the only
    sequence of tokens that spells it in which every neighbouring pair is compatible, that is, in
    which no merge across the border comes before the merges that made the two tokens. The encoder
    therefore walks the word taking the longest token that is compatible with the one before,
    tries shorter ones when it is not, and steps back when none fits; positions found to be dead
    ends are not entered again, which keeps it linear.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            setup = json.load(file)
        model = setup["model"]
        self.suffix, self.pattern = model["end_of_word_suffix"], regex.compile(
            next(p["pattern"]["Regex"] for p in setup["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.special = {t["content"]: t["id"] for t in setup["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.library = Tokenizer.from_file(path)  # its character tables only
        self.symbols = _byte_symbols()

        # The last symbol of a word is another letter than the same symbol inside it.
        made = {a + b for a, b in model["merges"]}
        order = [t for t in model["vocab"] if t not in made] + [a + b for a, b in model["merges"]]
        number = {t: i for i, t in enumerate(order)}
        self.ids = np.array([model["vocab"][t] for t in order], dtype="<u4")
        self.merged = {(number[a], number[b]): number[a + b] for a, b in model["merges"]}
        self.parts = {n: pair for pair, n in reversed(self.merged.items())}
        self.length = [len(self._spelled(t)) for t in order]
        self.automaton = ahocorasick.Automaton()
        for token, n in number.items():
            self.automaton.add_word(self._spelled(token), n)
        self.automaton.make_automaton()
        spelled = {self._spelled(t): n for t, n in number.items()}
        self.shorter = [next((spelled[s[:k]] for k in range(len(s) - 1, 0, -1) if s[:k] in spelled), None)
                        for s in map(self._spelled, order)]

        # Offset table: the text of token i is letters[offsets[i]:offsets[i + 1]], a blank behind it.
        names = dict(map(reversed, [*model["vocab"].items(), *self.special.items()]))
        text = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.letters = np.frombuffer(b"".join(text), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in text])])
        self.compatible = cache(self._compatible)
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _spelled(self, token: str) -> str:
        if not token.endswith(self.suffix):
            return token
        token = token[:-len(self.suffix)]
        return token[:-1] + chr(ord(token[-1]) + 0x1000)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether BPE keeps the border between two neighbouring tokens.

        Undo the latest merge on either side, again and again, and see whether a merge across the
        border would have come first.
        """
        limit = len(self.ids)
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            if left > right:
                limit = left
                if left not in self.parts:
                    return True
                left = self.parts[left][1]
            else:
                limit = right + 1
                if right not in self.parts:
                    if left not in self.parts:
                        return True
                    limit, left = left, self.parts[left][1]
                else:
                    right = self.parts[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Token numbers of one word given in byte symbols."""
        word = word[:-1] + chr(ord(word[-1]) + 0x1000)
        length = self.length
        longest: list[int | None] = [None] * len(word)
        for end, token in self.automaton.iter(word):
            longest[end + 1 - length[token]] = token  # matches end ever later, so the last is the longest
        if length[longest[0]] == len(word):
            return [longest[0]]
        found: list[int] = []
        open_ = bytearray(b"\1") * (len(word) + 1)
        at, token = 0, longest[0]
        while at < len(word):
            while token is not None:
                end = at + length[token]
                if open_[end] and (not found or self.compatible(found[-1], token)):
                    break
                token = self.shorter[token]
            if token is None:
                open_[at] = 0
                token = found.pop()
                at -= length[token]
            else:
                found.append(token)
                at = end
                token = longest[at] if at < len(word) else None
        return found

    def _chunk(self, chunk: str) -> bytes:
        """Ids of text without white space, as little-endian 32-bit numbers."""
        if _COMMON.fullmatch(chunk):
            text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
            words = [text] if text.isascii() and text.isalpha() else self.pattern.findall(text)
            words = [w.encode().decode("latin-1").translate(self.symbols) for w in words]
        else:
            words = [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(chunk))]
        found = []
        for word in words:
            ids = self.words.get(word)
            if ids is None:
                ids = self.words[word] = self.ids[self.encode_word(word)].tobytes()
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit numbers."""
        if "<" in text and self.at_special.search(text):
            return b"".join(np.array([self.special[p]], dtype="<u4").tobytes() if p in self.special else self.encode(p)
                            for p in self.at_special.split(text) if p)
        chunks = regex.split(r"\s+", text) if _EXTRA_SPACE.search(text) else text.split()
        for remembered in (self.known, self.words):
            if len(remembered) > REMEMBERED:
                remembered.clear()
        known, found = self.known, []
        for chunk in chunks:
            ids = known.get(chunk)
            if ids is None:
                ids = known[chunk] = self._chunk(chunk)
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts with a blank between them, in UTF-8, gathered through the offset table."""
        if not len(ids):
            return b""
        start, size = self.offsets[ids], self.offsets[ids.astype(np.int64) + 1] - self.offsets[ids]
        before = np.cumsum(size) - size
        return self.letters[np.arange(before[-1] + size[-1]) + np.repeat(start - before, size)][:-1].tobytes()


def encode_texts(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: ``id_col``, ``tokens`` (ids) and ``decoded`` (the text those ids give back).

    Null and empty texts have no tokens. Every row gives one row, also when ids repeat or are null.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model, batch, texts in _by_portion(tokenizer_file, batches):
            found = [np.frombuffer(model.encode(t), dtype="<u4") for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int64())),
                                              pa.array([model.decode(i).decode() for i in found], pa.string())], names=["id", "tokens", "decoded"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(task, f"id {kind}, tokens array<bigint>, decoded string").withColumnRenamed("id", id_col)


def encoding_digests(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text like ``encode_texts``, and return digests in place of the results.

    ``id_col``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit numbers) and
    ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model, batch, texts in _by_portion(tokenizer_file, batches):
            found = [model.encode(t) for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(i) // 4 for i in found], pa.int64()),
                pa.array([hashlib.sha256(i).hexdigest() for i in found]),
                pa.array([hashlib.sha256(model.decode(np.frombuffer(i, dtype="<u4"))).hexdigest() for i in found])],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(task, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)


def _by_portion(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[WordBpe, pa.RecordBatch, list[str]]]:
    """The task's encoder with a few hundred rows at a time."""
    model = WordBpe(path)
    for whole in batches:
        for first in range(0, whole.num_rows, 256):
            batch = whole.slice(first, 256)
            yield model, batch, [t or "" for t in batch.column("text").to_pylist()]
