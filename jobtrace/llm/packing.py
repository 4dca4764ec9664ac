"""Packing tokenised documents into as few fixed-length sequences as possible.

Only how many pieces there are of each length matters for a packing, so one is
planned on these counts, whatever the corpus size: pieces above a third of the
capacity are matched greedily, the longest with the longest that fits, at most
two to a sequence; shorter ones then fill the smallest gaps they fit. Spark
tokenises, counts, and places each piece by its rank among those of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobtrace.session import materialize

#: Id after each document.
SEPARATOR = 0
#: How a byte-level BPE vocabulary of this kind splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` JSON file. The ids are
    the same; this encoder takes a third of the time."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # The vocabulary writes each byte as a printable character: itself, or one from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    as_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(as_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def id_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Turns texts into their ids. The quick encoder gives up on about a million
    white-space characters in a row; such a text goes to the library that the
    vocabulary was made for."""
    quick = encoding(path)

    def encode(text: str) -> np.ndarray:
        try:
            return quick.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Packs ``counts[length]`` pieces of each length. Rows ``(length, rank,
    pieces, sequence, each, offset)``: the pieces of this length from this rank
    on go to sequences from ``sequence`` on, ``each`` to one, the first at ``offset``."""
    rows: list[tuple[int, int, int, int, int, int]] = []
    used = dict.fromkeys(counts, 0)
    left = dict(counts)
    gaps: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []
    sequences = 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                heappush(order, gap)
            gaps[gap].append((first, n))

    def place(length: int, n: int, first: int, each: int, offset: int) -> None:
        rows.append((length, used[length], n, first, each, offset))
        used[length] += n
        left[length] -= n

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((m for m in large if left[m] and m <= min(length, capacity - length)), None)
            if partner is None:
                n, gap = left[length], capacity - length
                place(length, n, sequences, 1, 0)
            elif partner == length and left[length] > 1:
                n, gap = left[length] // 2, capacity - 2 * length
                place(length, 2 * n, sequences, 2, 0)
            elif partner == length:
                others = (m for m in large if m < length and left[m])
                other = next(others, None)
                n, gap = 1, capacity - length - (other or 0)
                place(length, 1, sequences, 1, 0)
                if other:
                    place(other, 1, sequences, 1, length)
            else:
                n, gap = min(left[length], left[partner]), capacity - length - partner
                place(length, n, sequences, 1, 0)
                place(partner, n, sequences, 1, length)
            leave(gap, sequences, n)
            sequences += n

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        aside = []
        while left[length]:
            while order and order[0] < length:  # too small for this; shorter pieces may fit
                aside.append(heappop(order))
            if not order:
                n = -(-left[length] * length // (capacity - capacity % length))
                leave(capacity, sequences, n)
                sequences += n
            gap = order[0]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[heappop(order)]
            each = gap // length
            full = min(n, left[length] // each)
            if full:
                place(length, full * each, first, each, capacity - gap)
                leave(gap - each * length, first, full)
            if full < n and (rest := min(left[length], each)):
                place(length, rest, first + full, rest, capacity - gap)
                leave(gap - rest * length, first + full, 1)
                full += 1
            leave(gap, first + full, n - full)
        for gap in aside:
            heappush(order, gap)
    return rows


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """The documents' ids, each with the separator behind it (a null text is
    empty), cut into pieces of ``capacity``, of which the first may be shorter.
    ``task`` and ``nth`` number the pieces of one length."""
    key = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = id_encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            row, piece, start, length, crc, nth, ids = [], [], [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                data = np.append(encode(value.as_py() or ""), SEPARATOR).astype("<u4")
                total = len(data)
                at = 0
                for k, end in enumerate(range((total - 1) % capacity + 1, total + 1, capacity)):
                    part = data[at:end]
                    row.append(i), piece.append(k), start.append(at), length.append(end - at), crc.append(zlib.crc32(part)), nth.append(seen[end - at])
                    seen[end - at] += 1
                    if with_ids:
                        ids.append(part.view("<i4"))
                    at = end
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc, nth)), pa.array([task] * len(row), pa.int64())]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "nth", "task", *["ids"] * with_ids])

    schema = f"doc_id {key}, piece int, start long, length long, ids_crc32 long, nth long, task long" + ", ids array<int>" * with_ids
    return docs.select(doc_id, text).mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece of each document with its ``sequence_id`` and its
    ``offset`` there; sequences have no gaps. ``with_ids`` adds the ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = materialize(tokenized_pieces(docs, tokenizer, capacity, doc_id, text, with_ids))
    # Ranks by length: each task numbered its own pieces, so only its totals need an order.
    totals = materialize(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    counts = {r["length"]: r["n"] for r in totals.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rows = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 6)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = rows[:, 0] << 44 | rows[:, 1]
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in (0, 1))
            row = rows[np.searchsorted(places, length << 44 | rank, "right") - 1]
            nth = rank - row[:, 1]
            placed = [row[:, 3] + nth // row[:, 4], row[:, 5] + nth % row[:, 4] * length]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], batch.column(0), *map(pa.array, placed)], names=[*batch.schema.names[2:], "length", "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "ids_crc32", *["ids"] * with_ids]
    ranked = pieces.join(totals.select("length", "task", before.alias("_before")), ["length", "task"]).select("length", (F.col("_before") + F.col("nth")).alias("_rank"), *kept)
    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in kept)
    return ranked.mapInArrow(run, schema + ", length long, sequence_id long, offset long")
