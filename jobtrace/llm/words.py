"""Hashes of all words of a batch of texts, computed on the UTF-8 bytes at once.

A table of 256 entries says what each byte counts as: 0 separates words, any
other value is the byte to hash (this is where A-Z become a-z). Separators are
ASCII, so words never split a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_POWERS: list[np.ndarray] = []


def byte_table(separators: bytes) -> np.ndarray:
    """Every byte is part of a word but ``separators``; A-Z count as a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    table[0] = 0 if 0 in separators else 255  # 255 occurs in no UTF-8 text
    return table


SPACED = byte_table(b" \t\n\x0b\x0c\r")
ALPHANUMERIC = byte_table(bytes(set(range(128)) - set(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")))


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spreads differences of 64-bit keys over all their bits."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the factor and of its inverse, at least ``n`` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, BLOCK_BYTES)
        _POWERS[:] = [
            np.concatenate([np.ones(1, np.uint64), np.full(size, f, np.uint64)]).cumprod(dtype=np.uint64)
            for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64))
        ]
    return _POWERS


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` of runs of rows of about a megabyte;
    a longer text makes a run of its own. A null text has no bytes."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hashed_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in order, and where each row's words start among
    them (one entry more than rows). No word spans two rows."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    codes = table[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    inside = codes != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edges[1:-1]
    last[:-1] &= ~inside[1:] | edges[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)
