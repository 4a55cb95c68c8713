"""Vectors as bytes: validity, unit length and the packing that the vector operators share."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa


def usable_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Each row as float64, or None if it is null, empty or holds a null or non-finite component."""
    column = column.cast(pa.list_(pa.float64()))
    lengths = np.diff(np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1])
    flat = column.flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
    lengths = np.where(column.is_valid().to_numpy(zero_copy_only=False), lengths, 0)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    sound = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    return [flat[a:b] if b > a and sound[a] == sound[b] else None for a, b in zip(bounds[:-1], bounds[1:])]


def unit_length(vector: np.ndarray) -> np.ndarray | None:
    """The vector scaled to length one, or None for a zero vector; safe for very large and small values."""
    largest = np.abs(vector).max()
    if largest == 0:
        return None
    scaled = vector / largest
    return scaled / np.sqrt(scaled @ scaled)


def digest(vector: np.ndarray) -> bytes:
    """A key that equal vectors share; 0.0 and -0.0 are equal."""
    return hashlib.blake2b((vector + 0.0).tobytes(), digest_size=16).digest()
