"""Small tables of n-grams: sorted hash arrays that tasks write and workers map.

Words are numbered by how often they occur, so an n-gram travels as a few small
numbers that compress well. Most n-grams share their statistics with many
others; a table keeps seven bytes for each: six of its key and one that tells
which of the common statistics it has. The key's other bits follow from the
bucket, whose size does not depend on the corpus, so that about one in a
hundred million unseen n-grams is taken for a seen one, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from jobtrace.llm.files import mapped, new_file, open_output
from jobtrace.llm.hash_tables import HashTable, bucket_of
from jobtrace.llm.words import mixed

#: Ids of what stands before a text and of a word that is not in the vocabulary.
BEGIN, UNKNOWN = 1, 0
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Common statistics in a table; others are written out.
_COMMON = 255
_SCHEMA = pa.schema([("bucket", pa.int64()), ("data", pa.binary()), ("done", pa.string())])


class Vocabulary:
    """Ids of words by their hashes. ``first`` holds the id of the first word of each
    magnitude of counts and bucket; frequent words have small ids."""

    def __init__(self, table: HashTable, sizes: dict[int, list[int]]):
        self.table = table
        grid = np.zeros((64, table.buckets), np.int64)
        for bucket, of in sizes.items():
            grid[: len(of), bucket] = of
        most_frequent_first = grid[::-1].ravel()
        self.first = (BEGIN + 1 + np.cumsum(most_frequent_first) - most_frequent_first).reshape(grid.shape)[::-1]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        count, place = self.table.lookup(hashes)
        known = count > 0
        ids = self.first[magnitude(np.maximum(count, 1)), bucket_of(hashes, self.table.buckets).astype(np.int64)] + place.astype(np.int64)
        return np.where(known, ids, UNKNOWN).astype(np.uint64)


def magnitude(count: np.ndarray) -> np.ndarray:
    return np.frexp(count.astype(float))[1] - 1


def ngram_keys(ids: np.ndarray) -> np.ndarray:
    """Keys of n-grams, a column of ids each."""
    key = mixed(ids[0])
    for word in ids[1:]:
        key = key * _STEP + mixed(word)
    return key


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where a new value begins in a sorted array that is not empty."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def dealt(kind: int, ids: np.ndarray, values: np.ndarray, buckets: int) -> pa.RecordBatch:
    """N-grams with a value each as compressed rows, one for each bucket. Equal ones
    with equal values are sent once, with their number. So an n-gram takes no
    more rows than it has different values here, however often it occurs."""
    key = ngram_keys(ids)
    both = key + values * _STEP
    order = np.argsort(both)
    starts = _starts(both[order])
    first, times = order[starts], np.diff(starts, append=len(order))
    bucket = bucket_of(key[first], buckets)
    by_bucket = np.argsort(bucket << np.uint64(40) | np.minimum(ids[0, first], (1 << 40) - 1), kind="stable")
    first = first[by_bucket]
    rows = np.stack([*(row[first] for row in ids), values[first], times[by_bucket].astype(np.uint64)])
    cut = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
    full, data = np.flatnonzero(cut[1:] > cut[:-1]), []
    for b in full:
        part = rows[:, cut[b] : cut[b + 1]].copy()
        part[0, 1:] -= rows[0, cut[b] : cut[b + 1] - 1]
        planes = part.view(np.uint8).reshape(len(part), -1, 8).transpose(0, 2, 1)
        data.append(bytes([kind]) + zstandard.compress(np.ascontiguousarray(planes).data, 3))
    return pa.record_batch([pa.array(full, pa.int64()), pa.array(data, pa.binary()), pa.nulls(len(full), pa.string())], schema=_SCHEMA)


def gathered(data: pa.ChunkedArray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All rows that came to a bucket, sorted by key: where each n-gram begins, its
    key and ids, and of every row its kind, value and number."""
    parts, kinds = [], []
    for x in data:
        packed = x.as_buffer()
        planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(length + 2, 8, -1)
        part = np.array(planes.transpose(0, 2, 1), order="C").view(np.uint64).reshape(length + 2, -1)
        part[0] = np.cumsum(part[0])
        parts.append(part)
        kinds.append(np.full(part.shape[1], packed[0], np.uint8))
    whole, kinds = np.concatenate(parts, axis=1), np.concatenate(kinds)
    key = ngram_keys(whole[:length])
    order = np.argsort(key)
    key = key[order]
    starts = _starts(key)
    return starts, key[starts], np.stack([row[order[starts]] for row in whole[:length]]), kinds[order], whole[length][order], whole[length + 1][order]


def _place(key: np.ndarray, bucket: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """A key's place in its bucket in 48 bits: the upper 32 and the lower 16."""
    low = np.uint64(-(-(bucket << 32) // buckets) << 32)
    place = (key - low) >> np.uint64(max(0, 16 - (buckets.bit_length() - 1)))
    return (place >> np.uint64(16)).astype(np.uint32), (place & np.uint64(0xFFFF)).astype(np.uint16)


def write_table(folder: str, name: str, key: np.ndarray, values: np.ndarray, bucket: int, buckets: int) -> str:
    """Writes a sorted bucket. In the file: its sizes, the common statistics, the
    others with their places, and for each n-gram its key and statistics' number."""
    high, low = _place(key, bucket, buckets)
    bits = np.uint64(64 // len(values))
    small = (values < (np.uint64(1) << bits if len(values) > 1 else np.uint64(1 << 63))).all(0)
    short = np.zeros(len(key), np.uint64)
    for row in values:
        short = (short << (bits if len(values) > 1 else np.uint64(0))) + row
    found, first, inverse, n = np.unique(short[small], return_index=True, return_inverse=True, return_counts=True)
    common = np.argsort(-n, kind="stable")[:_COMMON]
    number = np.full(len(found), _COMMON, np.uint8)
    number[common] = np.arange(len(common))
    code = np.full(len(key), _COMMON, np.uint8)
    code[small] = number[inverse]
    others = np.flatnonzero(code == _COMMON)
    uri = new_file(folder, name)
    with open_output(uri) as out:
        for array, kind in (
            ([len(key), len(common), len(others)], np.int64), (values[:, small][:, first[common]], np.float64), (values[:, others], np.float64),
            (others, np.uint32), (high, np.uint32), (low, np.uint16), (code, np.uint8),
        ):
            out.write(np.ascontiguousarray(array, kind).data)
    return uri


class NgramTable:
    """The written buckets of the n-grams of one length, mapped when first needed."""

    def __init__(self, parts: dict[int, str], buckets: int, height: int):
        self.parts, self.buckets, self.height = parts, buckets, height
        self._open: dict[int, list[np.ndarray]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def _part(self, bucket: int) -> list[np.ndarray]:
        if bucket not in self._open:
            data = mapped(self.parts[bucket]).view(np.ndarray)
            n, common, others = data[:24].view(np.int64).tolist()
            at, arrays = 24, []
            for size, kind in ((self.height * common, np.float64), (self.height * others, np.float64), (others, np.uint32), (n, np.uint32), (n, np.uint16), (n, np.uint8)):
                arrays.append(data[at : (at := at + size * np.dtype(kind).itemsize)].view(kind))
            self._open[bucket] = [arrays[0].reshape(self.height, -1), arrays[1].reshape(self.height, -1), *arrays[2:]]
        return self._open[bucket]

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The statistics of each key, a column each; 0 where it is absent."""
        asked, back = np.unique(keys, return_inverse=True)
        out = np.zeros((self.height, len(asked)))
        cut = np.searchsorted(bucket_of(asked, self.buckets), np.arange(self.buckets + 1))
        for b in np.flatnonzero(cut[1:] > cut[:-1]):
            if b not in self.parts:
                continue
            common, others, places, high, low, code = self._part(int(b))
            want_high, want_low = _place(asked[cut[b] : cut[b + 1]], int(b), self.buckets)
            at = np.minimum(np.searchsorted(high, want_high), len(high) - 1)
            # Keys with equal upper bits lie side by side.
            while (behind := (high[at] == want_high) & (low[at] < want_low) & (at + 1 < len(high))).any():
                at = at + behind
            hit = np.flatnonzero((high[at] == want_high) & (low[at] == want_low))
            number = code[at[hit]]
            rare = number == _COMMON
            out[:, cut[b] + hit[~rare]] = common[:, number[~rare]]
            out[:, cut[b] + hit[rare]] = others[:, np.searchsorted(places, at[hit[rare]])]
        return out[:, back]
