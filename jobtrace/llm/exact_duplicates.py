"""Groups documents whose texts are equal but for white space.

Tasks turn their documents into sorted runs of digests, each digest once with
its smallest document id and its number of copies. Runs are then merged along a
tree: in every round tasks of a group exchange pieces of their runs, so that
each ends up with fewer digests from more documents. However often a text
occurs, a task sees it at most once for each run that it merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrace.session import materialize

SPACES = "[ \\t-\\r]+"
#: Runs that are merged at once.
FAN = 32
#: Digests that a run may hold, about 60 bytes each.
RUN_ROWS = 500_000
#: Groups with more than this part of all documents are joined by broadcast; there are fewer than this number.
LARGE = 1000
_DIGEST_BYTES = 32


def _merge(runs: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """One sorted run from several: each digest with the smallest id (a missing
    id comes last) and the sum of its copies. Two texts are one only if all
    bytes of their digests agree."""
    column = runs["digest"].combine_chunks()
    start = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
    digests = np.frombuffer(column.buffers()[2], f"V{_DIGEST_BYTES}", len(column), start)
    words = digests.view(">u8").reshape(-1, _DIGEST_BYTES // 8)
    place = pc.rank(runs["doc_id"], sort_keys="ascending", null_placement="at_end", tiebreaker="first").to_numpy()
    # Stable sorting goes through rising stretches, so it merges sorted runs.
    order = np.lexsort((place, *words.T[::-1]))
    ordered = words[order]
    first = np.flatnonzero(np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(1)]))
    copies = np.add.reduceat(runs["copies"].to_numpy()[order], first)
    merged = runs.take(order[first])
    return merged.set_column(merged.schema.get_field_index("copies"), "copies", pa.array(copies)), ordered[first, 0]


def _sent(run: np.ndarray | int, lead: np.ndarray, turn: int, rounds: int, fan: int) -> np.ndarray:
    """The run that each digest goes to: this run, but for one digit, which the digest decides."""
    lanes = (lead.astype(np.uint64) >> np.uint64(32)) * np.uint64(fan**rounds) >> np.uint64(32)
    step = fan**turn
    return run + (lanes.astype(np.int64) // step % fan - run // step % fan) * step


def equal_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", fan: int = FAN, run_rows: int = RUN_ROWS) -> DataFrame:
    """One row per document: its id, ``keep_id`` (the smallest id with this text),
    ``group_size``, ``kept`` and ``text_sha256``. Other columns are left out.

    Texts are equal if they are identical after every run of ASCII white space
    has become one space; a null text is empty. A row without an id stays only
    if no row with that text has one. Of rows that repeat the smallest id, one
    stays.
    """
    value = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " ")
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.unhex(F.sha2(value.cast("binary"), 256)).alias("digest")))
    total = rows.count()
    rounds = 1
    while fan**rounds * run_rows < total:
        rounds += 1
    schema = f"run long, digest binary, doc_id {rows.schema['doc_id'].dataType.simpleString()}, row long, copies long"

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        waiting: list[pa.RecordBatch] = []

        def run() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting)
            merged, lead = _merge(table.append_column("copies", pa.array(np.ones(len(table), np.int64))))
            yield from merged.add_column(0, "run", pa.array(_sent(task % fan**rounds, lead, 0, rounds, fan))).to_batches()

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= run_rows:
                yield from run()
                waiting = []
        if any(map(len, waiting)):
            yield from run()

    def merging(turn: int):
        def merge(table: pa.Table) -> pa.Table:
            merged, lead = _merge(table)
            run = merged["run"].to_numpy()
            return merged.set_column(0, "run", pa.array(_sent(run, lead, turn, rounds, fan) if turn < rounds else run))

        return merge

    merged = rows.select("digest", "doc_id", "row").mapInArrow(runs, schema)
    for turn in range(1, rounds + 1):
        merged = merged.groupBy("run").applyInArrow(merging(turn), schema)
    groups = materialize(merged.filter("copies > 1").select("digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("copies").alias("group_size")))

    large = F.broadcast(groups.filter(F.col("group_size") * LARGE > total))
    others = rows.join(large.select("digest"), "digest", "left_anti").join(groups.filter(F.col("group_size") * LARGE <= total), "digest", "left")
    alone = F.col("keep_row").isNull()
    return rows.join(large, "digest").unionByName(others).select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
