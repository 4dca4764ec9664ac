"""Large tables from 64-bit hashes to numbers, built by Spark, read by mapping.

Tasks sum up what they read and send it on as packed matrices: row 0 holds the
keys, the next rows values that belong to the key, the rest numbers to add up.
Keys are dealt to buckets by range, so the sorted buckets in order are one
sorted array. A frequent key is one column per task, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobtrace.llm.files import mapped, new_file, open_output

#: A matrix on its way to its bucket, or (with ``done``) a report for the driver under a negative bucket.
ROWS = "bucket long, data binary, done string"
_SCHEMA = pa.schema([("bucket", pa.int64()), ("data", pa.binary()), ("done", pa.string())])


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def summed(matrix: np.ndarray, belonging: int = 0) -> np.ndarray:
    """One column per key, sorted by key."""
    if not matrix.shape[1]:
        return matrix
    order = np.argsort(matrix[0])
    keys = matrix[0][order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    one, add = matrix[: belonging + 1], matrix[belonging + 1 :]
    return np.vstack([one[:, order[starts]], *(np.add.reduceat(row[order], starts)[None] for row in add)])


def packed(matrix: np.ndarray) -> bytes:
    """A sorted matrix as bytes that compress well: steps between keys, and of
    all numbers first the lowest bytes, then the next."""
    steps = matrix.copy()
    steps[0, 1:] -= matrix[0, :-1]
    return steps.view(np.uint8).reshape(len(steps), -1, 8).transpose(0, 2, 1).tobytes()


def unpacked(data: pa.Buffer, height: int) -> np.ndarray:
    parts = np.frombuffer(data, np.uint8).reshape(height, 8, -1).transpose(0, 2, 1)
    matrix = np.array(parts, order="C").view(np.uint64).reshape(height, -1)
    matrix[0] = np.cumsum(matrix[0])
    return matrix


def dealt(matrix: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A sorted matrix as rows of :data:`ROWS`, one for each bucket it touches."""
    cut = np.searchsorted(bucket_of(matrix[0], buckets), np.arange(buckets + 1))
    full = np.flatnonzero(cut[1:] > cut[:-1])
    data = [packed(matrix[:, cut[b] : cut[b + 1]]) for b in full]
    return pa.record_batch([pa.array(full, pa.int64()), pa.array(data, pa.binary()), pa.nulls(len(full), pa.string())], schema=_SCHEMA)


def report(bucket: int, text: str) -> pa.RecordBatch:
    return pa.record_batch([[-1 - bucket], [b""], [text]], schema=_SCHEMA)


def merged(rows: DataFrame, height: int, belonging: int, finish: Callable[[int, np.ndarray], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Sums up each bucket and passes it to ``finish``, which writes it or deals
    it on; reports of earlier steps go through."""

    def run(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        if bucket < 0:
            return table
        parts = [unpacked(x.as_buffer(), height) for x in table["data"]]
        return pa.Table.from_batches(finish(bucket, summed(np.concatenate(parts, axis=1), belonging)), _SCHEMA)

    return rows.groupBy("bucket").applyInArrow(run, ROWS)


def write_part(folder: str, name: str, keys: np.ndarray, values: np.ndarray, dtype: str) -> str:
    """Writes one sorted bucket: all keys, then each row of values."""
    uri = new_file(folder, name)
    with open_output(uri) as out:
        out.write(np.ascontiguousarray(keys, np.uint64).data)
        out.write(np.ascontiguousarray(values, dtype).data)
    return uri


class HashTable:
    """The written buckets of a table; each is mapped when first needed."""

    def __init__(self, parts: dict[int, str], buckets: int, height: int, dtype: str):
        self.parts, self.buckets, self.height, self.dtype = parts, buckets, height, np.dtype(dtype)
        self._open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def _part(self, bucket: int) -> tuple[np.ndarray, np.ndarray]:
        if bucket not in self._open:
            data = mapped(self.parts[bucket])
            n = len(data) // (8 + self.height * self.dtype.itemsize)
            self._open[bucket] = data[: 8 * n].view(np.uint64), data[8 * n :].view(self.dtype).reshape(self.height, n)
        return self._open[bucket]

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The values of each key, one row per value; 0 where a key is absent."""
        asked, place = np.unique(keys, return_inverse=True)
        found = np.zeros((self.height, len(asked)))
        cut = np.searchsorted(bucket_of(asked, self.buckets), np.arange(self.buckets + 1))
        for bucket in np.flatnonzero(cut[1:] > cut[:-1]):
            if bucket in self.parts:
                have, values = self._part(int(bucket))
                ask = asked[cut[bucket] : cut[bucket + 1]]
                at = np.minimum(np.searchsorted(have, ask), len(have) - 1)
                found[:, cut[bucket] : cut[bucket + 1]] = np.where(have[at] == ask, values[:, at], 0)
        return found[:, place]


def bucket_count(df: DataFrame) -> int:
    """Buckets in proportion to the input's splits, so that one stays small."""
    return 4 * max(df.rdd.getNumPartitions(), 2)
