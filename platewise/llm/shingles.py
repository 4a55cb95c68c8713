"""Sets of word shingles as sorted 64-bit hashes, computed over whole Arrow batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: White space is a blank and the control characters 9 to 13; only A-Z are lower-cased.
_IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_codes() -> np.ndarray:
    lowered = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
    return mix(lowered.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019))


_CODES = _letter_codes()


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS = _powers(_MULTIPLIER, _SEGMENT)
_INVERSES = _powers(pow(_MULTIPLIER, -1, 1 << 64), _SEGMENT)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word from running sums, a segment of the text at a time."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _SEGMENT, "right")))
        length = int(ends[j - 1] - base)
        if length > _SEGMENT:  # one word longer than a segment
            powers = _powers(_MULTIPLIER, length)
            out[i] = (_CODES[data[base:base + length]] * powers[:length]).sum(dtype=np.uint64)
        else:
            sums = np.zeros(length + 1, dtype=np.uint64)
            np.cumsum(_CODES[data[base:base + length]] * _POWERS[:length], out=sums[1:])
            a, b = starts[i:j] - base, ends[i:j] - base
            out[i:j] = (sums[b] - sums[a]) * _INVERSES[a]
        i = j
    return mix(out)


def shingle_sets(texts: pa.Array, size: int, chunk_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of consecutive texts, a few megabytes of text at a time.

    Yields (first row, hashes, bounds): the set of row ``first + i`` is
    ``hashes[bounds[i]:bounds[i + 1]]``, sorted. Texts shorter than ``size`` words have one shingle
    of all their words; texts that are null or have no words have none.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    null = np.asarray(texts.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        last = min(last, len(texts))
        part = data[offsets[first]:offsets[last]]
        yield first, *_sets(part, offsets[first:last + 1] - offsets[first], null[first:last], size)
        first = last


def _sets(data: np.ndarray, offsets: np.ndarray, null: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    documents = len(offsets) - 1
    word = np.zeros(len(data) + 1, dtype=bool)
    word[:-1] = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate([[False], word[:-1]])
    starts = np.flatnonzero(word & (~before | edge))
    ends = np.flatnonzero(before & (~word | edge))
    of = np.searchsorted(offsets, starts, "right") - 1
    if null.any():
        starts, ends, of = (x[~null[of]] for x in (starts, ends, of))
    words = _word_hashes(data, starts, ends)
    per_text = np.bincount(of, minlength=documents)
    begin = np.concatenate([[0], np.cumsum(per_text)])
    # Shingles start at every word that has size - 1 more words of its text behind it.
    long = per_text >= size
    at = np.flatnonzero(long[of] & (np.arange(len(words)) + size <= begin[of + 1]))
    value = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        value = mix(value * np.uint64(_MULTIPLIER) + words[at + k])
    owner = of[at]
    short = np.flatnonzero(~long & (per_text > 0))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for k in range(size - 1):
            more = per_text[short] > k
            index = np.minimum(begin[short] + k, len(words) - 1)
            whole = np.where(more, mix(whole * np.uint64(_MULTIPLIER) + words[index]), whole)
        value, owner = np.concatenate([value, mix(whole + np.uint64(1))]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        value, owner = value[order], owner[order]
    for a, b in zip(*(np.searchsorted(owner, np.arange(documents) + k) for k in (0, 1))):
        value[a:b].sort()
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[new], owner[new]
    return value, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=documents))])
