"""Hashes of neighbouring values, over whole arrays."""

from __future__ import annotations

import numpy as np


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes; the order within a pair counts."""
    x = left * np.uint64(0x9E3779B97F4A7C15)
    x += right
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x


def byte_grams(octets: bytes, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes, at least 8, from each place on."""
    hashes = np.ndarray(max(len(octets) - 7, 0), "<u8", octets, strides=(1,))
    hashes, n = joined(hashes, np.uint64(1)), 8
    while 2 * n <= size:
        hashes, n = joined(hashes[:-n], hashes[n:]), 2 * n
    return hashes if n == size else joined(hashes[:n - size], hashes[size - n:])
