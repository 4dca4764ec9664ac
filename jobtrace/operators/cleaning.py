"""Row-level cleaning of scanned export rows.

Each step is a narrow ``DataFrame -> DataFrame`` transformation on the rows
of :func:`jobtrace.sources.exports.scan_accounting`, applied in the order the
job table needs them. None of them shuffles; Catalyst fuses the whole chain
into the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrace.functions import columns as C


def close_running_jobs(scan: DataFrame, as_of: str | None = None) -> DataFrame:
    """A job still running at export time (end ``Unknown``) ends at ``as_of``.

    ``as_of`` defaults to the export's ``generated_at``, so the result never
    depends on the wall clock.
    """
    close_at = F.lit(as_of).try_cast("timestamp_ntz") if as_of is not None else F.col("generated_at")
    return scan.withColumn(
        "end_time",
        F.when(F.col("end_time") == "Unknown", C.format_timestamp(close_at)).otherwise(F.col("end_time")),
    )


def canonical_state(scan: DataFrame) -> DataFrame:
    """``CANCELLED by <uid>`` becomes ``CANCELLED``; every row stays."""
    return scan.withColumn("state", C.canonical_state("state"))


def drop_zero_nodes(scan: DataFrame) -> DataFrame:
    """Drops rows allocated zero nodes; a missing or non-numeric count stays."""
    return scan.filter(~C.node_count_int("nnodes").eqNullSafe(0))


def drop_zero_limit(scan: DataFrame, on: bool = False) -> DataFrame:
    """Opt-in: drops rows whose time limit is exactly zero seconds."""
    if not on:
        return scan
    limit = C.parse_time_limit("timelimit")
    return scan.filter(~(F.col("timelimit").isNotNull() & limit.eqNullSafe(0)))


def drop_unknown_times(scan: DataFrame) -> DataFrame:
    """Drops rows whose submit, start or end is missing, unknown or unparsable,
    and adds the three parsed times."""
    return (
        scan.withColumn("submit_ts", C.parse_timestamp("submit"))
        .withColumn("start_ts", C.parse_timestamp("start"))
        .withColumn("finish_ts", C.parse_timestamp("end_time"))
        .filter(F.col("submit_ts").isNotNull() & F.col("start_ts").isNotNull() & F.col("finish_ts").isNotNull())
    )


def drop_missing_user(scan: DataFrame) -> DataFrame:
    """Drops rows with no user name."""
    return scan.filter(F.col("user_name").isNotNull())


def drop_nonpositive_runs(scan: DataFrame) -> DataFrame:
    """Keeps rows whose end is strictly after their start."""
    start = C.parse_timestamp("start")
    finish = C.parse_timestamp("end_time")
    return scan.filter(start.isNotNull() & finish.isNotNull() & (finish > start))


def classify_purpose(scan: DataFrame, kept: list[str] | None = None) -> DataFrame:
    """Adds ``purpose``: ``job``, a kept reservation label, or ``DAT``."""
    return scan.withColumn("purpose", C.classify_purpose("reservation", kept))


def dedupe_jobs(scan: DataFrame) -> DataFrame:
    """Keeps the last line (greatest ``line_no``) of each job label per cluster.

    A plain aggregate with ``max_by`` rather than a window: partial aggregation
    runs before the shuffle, so a label repeated on many lines costs one row
    per task, not one row per line.
    """
    return (
        scan.groupBy("cluster", "job_id")
        .agg(F.max_by(F.struct("file_name", "line_no", "job_id_raw"), "line_no").alias("_last"))
        .select("cluster", "_last.file_name", "_last.line_no", "job_id", "_last.job_id_raw")
    )


def requeue_history(scan: DataFrame) -> DataFrame:
    """Job ids that appear on two or more lines of the export, with their states
    in line order and the count of lines identical to an earlier line of that id.

    Rows are pre-counted per (id, line text) before anything is collected, and
    only ids that repeat collect their states; a single id is one job's
    requeues, which stay few.
    """
    rows = scan.select(
        "cluster", F.col("job_id_raw").try_cast("long").alias("job_id"), "line_no", "state", "line"
    ).filter(F.col("job_id").isNotNull())
    counts = rows.groupBy("cluster", "job_id").agg(F.count("*").alias("n_lines"))
    repeated = rows.join(counts.filter("n_lines >= 2"), ["cluster", "job_id"], "left_semi")
    same_text = (
        repeated.groupBy("cluster", "job_id", "line")
        .agg(F.count("*").alias("_n"))
        .groupBy("cluster", "job_id")
        .agg(F.sum(F.col("_n") - 1).cast("int").alias("identical_lines"))
    )
    states = repeated.groupBy("cluster", "job_id").agg(
        F.count("*").cast("int").alias("n_lines"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("line_no", "state"))), lambda s: s["state"]
        ).alias("states"),
    )
    return states.join(same_text, ["cluster", "job_id"]).select(
        "cluster", "job_id", "n_lines", "states", F.element_at("states", -1).alias("last_state"), "identical_lines"
    )


def clean_rows(scan: DataFrame, as_of: str | None = None, drop_zero_limit_on: bool = False,
               dedupe: bool = False, kept_purposes: list[str] | None = None) -> DataFrame:
    """All row filters of the job table, in order, on scan rows."""
    df = scan
    if dedupe:
        last = dedupe_jobs(scan).select("cluster", "line_no")
        df = df.join(last, ["cluster", "line_no"], "left_semi")
    df = close_running_jobs(df, as_of)
    df = canonical_state(df)
    df = drop_zero_nodes(df)
    df = drop_zero_limit(df, drop_zero_limit_on)
    df = drop_unknown_times(df)
    df = drop_missing_user(df)
    df = df.filter(F.col("finish_ts") > F.col("start_ts"))
    return classify_purpose(df, kept_purposes)

