"""Queries over the stored export lines: scanning, checks and snapshots.

Each function takes a session and a data folder and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrace.functions import columns as C
from jobtrace.operators import cleaning
from jobtrace.operators.snapshots import (
    export_intake_status,
    merge_snapshot_history,
    publish_collection,
    reconcile_collection,
)
from jobtrace.plans import inputs
from jobtrace.session import work_dir
from jobtrace.sources import exports as X
from jobtrace.sources.export_folder import import_exports as write_imported
from jobtrace.sources.job_store import read_bad_lines
from jobtrace.sources.job_store import source_fingerprint as fingerprint_of


def scan_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untyped rows of each cluster's newest delimited export, bound by header name."""
    return inputs.scan(spark, data_dir).select(*X.SCAN_COLUMNS)


def normalize_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw (``∆``) export lines rewritten into the delimited form."""
    lines, files = inputs.lines_and_files(spark, data_dir)
    raw = files.filter(F.col("format") == "raw").select("file_name")
    return X.in_files(lines, raw).select(
        "file_name", "line_no", X.normalize_delimiters("line").alias("converted")
    )


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited export lines with every single quote removed (the stored lines stay)."""
    lines, files = inputs.lines_and_files(spark, data_dir)
    delim = files.filter(F.col("format") == "delim").select("file_name")
    return X.in_files(lines, delim).select(
        "file_name", "line_no", X.strip_quotes("line").alias("stripped")
    )


def cluster_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster each export file name names, checked against the manifest."""
    _, files = inputs.lines_and_files(spark, data_dir)
    return X.cluster_from_filename(files)


def scan_fixed_width_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job ids read from the column-aligned text exports."""
    return X.scan_fixed_width_ids(*inputs.lines_and_files(spark, data_dir))


def scan_json_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-zero job ids of the JSON exports, with their last line."""
    return X.scan_json_ids(*inputs.lines_and_files(spark, data_dir))


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the text, delimited and JSON exports of the latest collection end
    on the same job id, per cluster, with a status code."""
    return reconcile_collection(*inputs.lines_and_files(spark, data_dir))


def earliest_record_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date of the earliest usable record of each delimited export."""
    return X.earliest_record_date(*inputs.lines_and_files(spark, data_dir))


def bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the newest exports that cannot become job rows, with the reason.

    They are written to their own quarantine table by the job table's build
    (one parse of the export serves both), and read from there."""
    return read_bad_lines(spark, inputs.builds(spark, data_dir))


def source_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content fingerprint of each cluster's newest export (with as_of and options)."""
    return fingerprint_of(*inputs.lines_and_files(spark, data_dir))


def requeue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job ids on several lines of the newest export, with their states in order."""
    return cleaning.requeue_history(inputs.scan(spark, data_dir))


def dedupe_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last line of each job label per cluster."""
    return cleaning.dedupe_jobs(inputs.scan(spark, data_dir))


def _own_store(spark: SparkSession, name: str, data_dir: str) -> str:
    """The lasting store of one data folder."""
    return work_dir(spark, "jobtrace", name, hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])


def publish_snapshot(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Seals each cluster's latest collection once per date when it is non-empty
    and reconciled. ``store`` outlasts the run; by default each data folder has its own."""
    lines, files = inputs.lines_and_files(spark, data_dir)
    store = store or _own_store(spark, "snapshots", data_dir)
    return publish_collection(spark, lines, files, store)


def export_intake(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The collector's whole job per cluster: normalize, reconcile, publish, count."""
    lines, files = inputs.lines_and_files(spark, data_dir)
    store = store or _own_store(spark, "intake", data_dir)
    return export_intake_status(spark, lines, files, store)


def snapshot_upsert(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """One history row per (cluster, job id) over all snapshots; newest record wins."""
    lines, files = inputs.lines_and_files(spark, data_dir)
    history = history or _own_store(spark, "job_history", data_dir)
    return merge_snapshot_history(spark, lines, files, history)


# Row-level steps, each shown on every scan row.


def close_running_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """End ``Unknown`` replaced by the export's generation time."""
    return cleaning.close_running_jobs(inputs.scan(spark, data_dir)).select("cluster", "line_no", "end_time")


def canonical_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """``CANCELLED by <uid>`` rewritten to ``CANCELLED``."""
    return cleaning.canonical_state(inputs.scan(spark, data_dir)).select("cluster", "line_no", "state")


def drop_zero_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows not allocated zero nodes."""
    return cleaning.drop_zero_nodes(inputs.scan(spark, data_dir)).select("cluster", "line_no", "nnodes")


def drop_zero_limit(spark: SparkSession, data_dir: str, on: bool = False) -> DataFrame:
    """Opt-in zero-limit filter; off by default."""
    return cleaning.drop_zero_limit(inputs.scan(spark, data_dir), on).select("cluster", "line_no", "timelimit")


def drop_unknown_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose submit, start and end all parse (after closing running jobs)."""
    scan = cleaning.close_running_jobs(inputs.scan(spark, data_dir))
    return cleaning.drop_unknown_times(scan).select("cluster", "line_no", "submit_ts", "start_ts", "finish_ts")


def drop_missing_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a user name."""
    return cleaning.drop_missing_user(inputs.scan(spark, data_dir)).select("cluster", "line_no", "user_name")


def drop_nonpositive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose end is strictly after their start (after closing running jobs)."""
    scan = cleaning.close_running_jobs(inputs.scan(spark, data_dir))
    return cleaning.drop_nonpositive_runs(scan).select(
        "cluster", "line_no", C.parse_timestamp("start").alias("start_ts"), C.parse_timestamp("end_time").alias("finish_ts")
    )


def classify_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purpose of every row from its reservation."""
    return cleaning.classify_purpose(inputs.scan(spark, data_dir)).select(
        "cluster", "line_no", "reservation", "purpose"
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit, eligible, start and end parsed as zone-less timestamps."""
    return inputs.scan(spark, data_dir).select(
        "cluster",
        "line_no",
        C.parse_timestamp("submit").alias("submit_ts"),
        C.parse_timestamp("eligible").alias("eligible_ts"),
        C.parse_timestamp("start").alias("start_ts"),
        C.parse_timestamp("end_time").alias("finish_ts"),
    )


def parse_node_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host lists as integer node id ranges in text order."""
    return inputs.scan(spark, data_dir).select(
        "cluster", "line_no", "node_list", C.parse_node_list("node_list").alias("nodes")
    )


def node_set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host lists as canonical merged node sets, with their size."""
    parsed = inputs.scan(spark, data_dir).select(
        "cluster", "line_no", C.merge_node_ranges(C.parse_node_list("node_list")).alias("nodes")
    )
    return parsed.select("cluster", "line_no", "nodes", C.node_id_count("nodes").alias("n_node_ids"))


def parse_time_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time limits in seconds; a missing limit is 0."""
    return inputs.scan(spark, data_dir).select(
        "cluster", "line_no", "timelimit", C.parse_time_limit("timelimit").alias("limit_s")
    )


def launcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """First word of each submit line."""
    return inputs.scan(spark, data_dir).select("cluster", "line_no", C.launcher("submit_line").alias("launcher"))


def dependency_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job each job waits on, from its submit line."""
    return inputs.scan(spark, data_dir).select(
        "cluster", "line_no", C.dependency_parent("submit_line").alias("parent_id")
    )


def split_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduler flags as a list, with the first ``Sched`` flag."""
    return inputs.scan(spark, data_dir).select(
        "cluster", "line_no", C.split_flags("flags").alias("flags")
    ).select("*", C.sched_flag("flags").alias("sched_flag"))


def job_id_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base id, array index and heterogeneous offset of each job label."""
    base, idx, het = C.job_id_parts("job_id")
    return inputs.scan(spark, data_dir).select(
        "cluster", "line_no", base.alias("base_id"), idx.alias("array_index"), het.alias("het_offset")
    )


def import_exports(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """A collector's folder of export files, written as tables that every other
    query reads; returns the imported lines with their file's facts. ``target``
    is the new data folder, by default one under the working folder."""
    target = target or work_dir(spark, "jobtrace", "imports", uuid.uuid4().hex)
    write_imported(spark, folder, target)
    lines, files = inputs.lines_and_files(spark, target)
    return lines.join(F.broadcast(files), "file_name").select(
        "file_name", "line_no", "cluster", "format", "snapshot_date", "generated_at", "sched_version", "line"
    )
