"""Keeping results current while export lines stream in.

Export lines arrive as new Parquet files in a folder. Each job below reads
them with Structured Streaming from a checkpoint, processes what is
available (``trigger(availableNow=True)``) and stops; run again later, it
resumes from the checkpoint and processes only new files, so a line is
neither lost nor counted twice, and a rerun without new lines changes
nothing.

A micro-batch turns its own lines into a part of the result, such as counts
of the hours it touches, and adds it to a :class:`MergedTable`. Parts merge in
any order, so lines may arrive late, and nothing but the batch is read.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrace.functions import columns as C
from jobtrace.operators.cleaning import clean_rows
from jobtrace.operators.jobs import typed_columns
from jobtrace.operators.load import DAY_S, load_jobs, seconds, timestamp_of
from jobtrace.session import work_dir
from jobtrace.sources import exports as X
from jobtrace.sources import tables
from jobtrace.sources.job_store import SUMS_SCHEMA, SharedFiles, line_sums, merge_sums, stored_job_table

LINES_SCHEMA = "file_name string, line_no bigint, line string"
HOUR_S = 3600
#: Parts that a table may have before they are merged into one.
MOST_PARTS = 24
#: Version of the folders below; another one starts anew instead of misreading them.
LAYOUT = 2


def line_stream(spark: SparkSession, folder: str, pattern: str = "export_lines*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Export lines of the Parquet tables in ``folder`` as a stream; a table may
    be one file or a folder of part files."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


class Commits:
    """What each micro-batch has left behind, under the number of the batch.

    A batch counts once its text is written, after everything that it names.
    Spark may repeat the last batch after a failure: then it is committed
    already, or nobody reads what the failed attempt wrote.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.files, self.folder = SharedFiles(spark, folder), folder

    def latest(self) -> dict:
        newest = self.files.newest_child(self.folder)
        return json.loads(self.files.read_text(newest)) if newest else {}

    def has(self, batch_id: int) -> bool:
        return self.files.exists(f"{self.folder}/{batch_id:012d}")

    def write(self, batch_id: int, state: dict) -> None:
        self.files.write_text(f"{self.folder}/{batch_id:012d}", json.dumps(state))


class MergedTable:
    """A table kept as the parts that micro-batches add to it.

    ``merge`` makes the table from the rows of all parts. It also takes its own
    results, so that many parts can become one.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.schema, self.merge = spark, root, schema, merge
        self.commits = Commits(spark, f"{root}/commits")

    def add(self, part: DataFrame, batch_id: int) -> None:
        if self.commits.has(batch_id):
            return
        parts = self.commits.latest().get("parts", [])
        if len(parts) >= MOST_PARTS:
            part, parts = self.merge(self.spark.read.schema(self.schema).parquet(*parts).unionByName(part)), []
        folder = f"{self.root}/parts/{batch_id:012d}-{uuid.uuid4().hex}"
        part.write.parquet(folder)
        self.commits.write(batch_id, {"parts": [*parts, folder]})

    def read(self) -> DataFrame:
        parts = self.commits.latest().get("parts", [])
        return self.merge(self.spark.read.schema(self.schema).parquet(*parts)) if parts else self.spark.createDataFrame([], self.schema)


def _run(lines: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Processes all lines that are there, each in one batch."""
    query = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def keep_merged(spark: SparkSession, lines_folder: str, root: str, schema: str,
                part_of: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table that ``merge`` makes of what ``part_of`` makes of each batch of lines."""
    table = MergedTable(spark, f"{root}/table", schema, merge)
    _run(line_stream(spark, lines_folder), lambda lines, batch_id: table.add(part_of(lines), batch_id), f"{root}/checkpoint")
    return table.read()


def _state_root(spark: SparkSession, name: str, folder: str) -> str:
    key = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return work_dir(spark, "jobtrace", f"streams-{LAYOUT}", name, key)


def _hour(ts) -> F.Column:
    return timestamp_of(F.floor(seconds(ts) / HOUR_S) * HOUR_S)


def submissions_per_hour(spark: SparkSession, lines_folder: str, files: DataFrame, root: str) -> DataFrame:
    """``(cluster, hour_start, n_submitted, n_users)`` of scan rows whose submit parses."""
    keys = ["cluster", "hour_start", "user_name"]

    def part(lines: DataFrame) -> DataFrame:
        submit = C.parse_timestamp("submit")
        rows = X.scan_accounting(lines, files).filter(submit.isNotNull())
        return rows.groupBy("cluster", _hour(submit).alias("hour_start"), "user_name").agg(F.count("*").alias("n"))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys).agg(F.sum("n").alias("n"))

    per_user = keep_merged(spark, lines_folder, root, "cluster string, hour_start timestamp_ntz, user_name string, n bigint", part, merge)
    return per_user.groupBy("cluster", "hour_start").agg(F.sum("n").alias("n_submitted"), F.count("user_name").alias("n_users"))


def _clean_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    return typed_columns(clean_rows(X.usable_scan_rows(X.scan_accounting(lines, files))))


def finished_jobs(spark: SparkSession, lines_folder: str, files: DataFrame, root: str) -> DataFrame:
    """``(cluster, hour_start, exit_class, n_jobs, node_s)`` of clean jobs by finish hour."""

    def part(lines: DataFrame) -> DataFrame:
        node_s = F.coalesce(F.col("n_nodes"), F.lit(0)).cast("long") * F.col("run_s")
        rows = _clean_rows(lines, files).select("cluster", _hour("finish_ts").alias("hour_start"), C.exit_class("state").alias("exit_class"), node_s.alias("node_s"))
        return merge(rows.withColumn("n_jobs", F.lit(1).cast("long")))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("cluster", "hour_start", "exit_class").agg(F.sum("n_jobs").alias("n_jobs"), F.sum("node_s").alias("node_s"))

    schema = "cluster string, hour_start timestamp_ntz, exit_class string, n_jobs bigint, node_s bigint"
    return keep_merged(spark, lines_folder, root, schema, part, merge)


def hourly_load(spark: SparkSession, lines_folder: str, files: DataFrame, root: str,
                excluded: list[str] | None = None) -> DataFrame:
    """``(cluster, hour_start, busy_node_s)``: node-seconds of load jobs within
    each wall-clock hour; a run spanning hours adds to each of them."""

    def part(lines: DataFrame) -> DataFrame:
        s, e = seconds("start_ts"), seconds("finish_ts")
        pieces = load_jobs(_clean_rows(lines, files), excluded).filter("n_nodes > 0").select(
            "cluster", F.col("n_nodes").cast("long").alias("_n"), s.alias("_s"), e.alias("_e"),
            F.explode(F.sequence(F.floor(s / HOUR_S), F.floor((e - 1) / HOUR_S))).alias("_h"),
        )
        overlap = F.least(F.col("_e"), (F.col("_h") + 1) * HOUR_S) - F.greatest(F.col("_s"), F.col("_h") * HOUR_S)
        return merge(pieces.select("cluster", timestamp_of(F.col("_h") * HOUR_S).alias("hour_start"), (F.col("_n") * overlap).alias("busy_node_s")))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("cluster", "hour_start").agg(F.sum("busy_node_s").alias("busy_node_s"))

    return keep_merged(spark, lines_folder, root, "cluster string, hour_start timestamp_ntz, busy_node_s bigint", part, merge)


def merge_sessions(sessions: DataFrame, keys: list[str], gap_s: int) -> DataFrame:
    """Joins sessions ``(session_start, session_end, n_jobs)`` of one key that
    overlap or are at most ``gap_s`` apart. A key has no more sessions to sort
    than its time span divided by ``gap_s``, for each part they come from."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce((seconds("session_start") - seconds("_reached") > gap_s).cast("int"), F.lit(1))
    numbered = sessions.withColumn("_reached", reached).withColumn("_session", F.sum(new).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n_jobs").alias("n_jobs")
    ).drop("_session")


def sessionize(points: DataFrame, keys: list[str], gap_s: int, block_s: int = DAY_S) -> DataFrame:
    """Sessions of times per key: consecutive times at most ``gap_s`` apart belong
    to one session. ``points`` has the keys, ``_t`` (seconds) and ``n`` (rows at
    that time). Sessions are found within blocks of time first, which spreads a
    heavy key over many tasks, and then joined across blocks."""
    order = Window.partitionBy(*keys, "_block").orderBy("_t")
    new = F.coalesce((F.col("_t") - F.lag("_t").over(order) > gap_s).cast("int"), F.lit(1))
    numbered = points.withColumn("_block", F.floor(F.col("_t") / block_s)).withColumn("_new", new)
    numbered = numbered.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    local = numbered.groupBy(*keys, "_block", "_session").agg(
        timestamp_of(F.min("_t")).alias("session_start"), timestamp_of(F.max("_t")).alias("session_end"), F.sum("n").alias("n_jobs")
    )
    return merge_sessions(local.drop("_block", "_session"), keys, gap_s)


def submission_bursts(spark: SparkSession, lines_folder: str, files: DataFrame, root: str,
                      gap_s: int = 1800) -> DataFrame:
    """``(cluster, user_name, session_start, session_end, n_jobs)``: sessions of
    one user's submissions at most ``gap_s`` apart. A late line that bridges
    two sessions joins them. ``root`` belongs to one ``gap_s``."""
    keys = ["cluster", "user_name"]

    def part(lines: DataFrame) -> DataFrame:
        submit = C.parse_timestamp("submit")
        rows = X.scan_accounting(lines, files).filter(submit.isNotNull() & F.col("user_name").isNotNull())
        return sessionize(rows.groupBy(*keys, seconds(submit).alias("_t")).agg(F.count("*").alias("n")), keys, gap_s)

    schema = "cluster string, user_name string, session_start timestamp_ntz, session_end timestamp_ntz, n_jobs bigint"
    return keep_merged(spark, lines_folder, root, schema, part, lambda parts: merge_sessions(parts, keys, gap_s))


class LineStore:
    """All lines that have arrived, one folder per batch and export file, with
    the running sums of every file's lines. So a change is noticed, and the
    lines of the changed files are read, without reading any others."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.commits = Commits(spark, f"{root}/commits")

    def add(self, lines: DataFrame, batch_id: int) -> list[str]:
        """Stores a batch of lines and returns the names of its files."""
        state = self.commits.latest()
        if not self.commits.has(batch_id):
            name = f"{batch_id:012d}-{uuid.uuid4().hex}"
            lines.write.partitionBy("file_name").parquet(f"{self.root}/lines/batch={name}")
            new = line_sums(self._read([name]))
            # One row per export file, as in the manifest.
            sums = merge_sums(new.unionByName(self.spark.createDataFrame(state.get("sums", []), SUMS_SCHEMA))).collect()
            state = {"batches": [*state.get("batches", []), name], "sums": [list(r) for r in sums], "files": [r.file_name for r in new.select("file_name").collect()]}
            self.commits.write(batch_id, state)
        return state["files"]

    def _read(self, batches: list[str]) -> DataFrame:
        stored = self.spark.read.schema(LINES_SCHEMA + ", batch string").parquet(f"{self.root}/lines")
        return stored.filter(F.col("batch").isin(batches)).select("file_name", "line_no", "line")

    def lines(self) -> DataFrame:
        batches = self.commits.latest().get("batches", [])
        return self._read(batches) if batches else self.spark.createDataFrame([], LINES_SCHEMA)

    def sums(self) -> DataFrame:
        return self.spark.createDataFrame(self.commits.latest().get("sums", []), SUMS_SCHEMA)


def incremental_refresh(spark: SparkSession, lines_folder: str, files: DataFrame, root: str) -> DataFrame:
    """The job table kept current as lines arrive.

    A batch rebuilds the clusters whose newest export it has lines of, from
    these exports' stored lines; nothing is read of other clusters. One new line
    can change codes and scores of all rows of its cluster, but of no other.
    """
    store = LineStore(spark, f"{root}/store")
    newest = {r.file_name: r.cluster for r in X.newest_exports(files).select("file_name", "cluster").collect()}

    def process(lines: DataFrame, batch_id: int) -> None:
        touched = sorted({newest[name] for name in store.add(lines, batch_id) if name in newest})
        if touched:
            stored_job_table(spark, store.lines(), files, f"{root}/jobs", clusters=touched, sums=store.sums())

    _run(line_stream(spark, lines_folder), process, f"{root}/checkpoint")
    return stored_job_table(spark, store.lines(), files, f"{root}/jobs", sums=store.sums())


# Entry points over a data folder: the folder's export_lines files are the stream.


def submissions_per_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs submitted per cluster and hour, kept current as lines stream in."""
    return submissions_per_hour(spark, data_dir, tables.export_files(spark, data_dir),
                                _state_root(spark, "submissions_per_hour", data_dir))


def finished_jobs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean jobs finished per cluster, hour and exit class, kept current."""
    return finished_jobs(spark, data_dir, tables.export_files(spark, data_dir),
                         _state_root(spark, "finished_jobs", data_dir))


def hourly_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy node-seconds per cluster and hour, kept current."""
    return hourly_load(spark, data_dir, tables.export_files(spark, data_dir), _state_root(spark, "hourly_load", data_dir))


def submission_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission sessions per cluster and user, kept current."""
    return submission_bursts(spark, data_dir, tables.export_files(spark, data_dir),
                             _state_root(spark, "submission_bursts", data_dir))


def incremental_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job table kept current as export lines stream in."""
    return incremental_refresh(spark, data_dir, tables.export_files(spark, data_dir),
                               _state_root(spark, "incremental_refresh", data_dir))
