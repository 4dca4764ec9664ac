"""Queries over the cleaned job table: the table itself and its columns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrace.functions import columns as C
from jobtrace.operators.trace import workload_trace as trace_of
from jobtrace.operators.trace import write_traces
from jobtrace.operators.window import longest_job as longest_job_of
from jobtrace.plans import inputs
from jobtrace.session import materialize, work_dir
from jobtrace.sources.job_store import stored_job_table


def job_table(spark: SparkSession, data_dir: str, as_of: str | None = None, **options) -> DataFrame:
    """The typed job table of every cluster's newest export, stored partitioned
    by cluster (and reused while the export is unchanged). The same build
    writes the unparsable lines to a quarantine table beside it. ``as_of`` ends
    running jobs; ``options`` are those of :func:`~jobtrace.operators.cleaning.clean_rows`."""
    return inputs.jobs(spark, data_dir, as_of=as_of, **options)


def cached_jobs(spark: SparkSession, data_dir: str, clear: bool = False, root: str | None = None,
                as_of: str | None = None, **options) -> DataFrame:
    """The job table of the clusters whose settings ask for a cache, kept in a
    store of its own and rebuilt per cluster when its fingerprint changes."""
    lines, files = inputs.lines_and_files(spark, data_dir)
    wanted = [r["cluster"] for r in inputs.config(spark, data_dir).filter("cache").select("cluster").collect()]
    root = root or work_dir(spark, "jobtrace", "job_cache")
    return stored_job_table(spark, lines, files, root, clusters=wanted, as_of=as_of, clear=clear, **options)


def reservation_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs in reservations or maintenance (purpose other than ``job``)."""
    return inputs.jobs(spark, data_dir).filter(F.col("purpose") != "job").select(
        "cluster", "line_no", "job_id", "purpose", "start_ts", "finish_ts", "nodes"
    )


def exclude_reservations(spark: SparkSession, data_dir: str, excluded: list[str] | None = None) -> DataFrame:
    """Jobs that count as load: purpose not in ``excluded`` (default reservation)."""
    excluded = ["reservation"] if excluded is None else excluded
    return inputs.jobs(spark, data_dir).filter(~F.col("purpose").isin(excluded)).select(
        "cluster", "line_no", "job_id", "purpose"
    )


def job_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run, wait, eligible wait, turnaround and requested seconds of each job."""
    return inputs.jobs(spark, data_dir).select(
        "cluster", "line_no", "run_s", "wait_s", "eligible_wait_s", "turnaround_s", "requested_s"
    )


def stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnaround over run time of each job."""
    return inputs.jobs(spark, data_dir).select("cluster", "line_no", "stretch")


def watts_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumed energy over node-seconds of each job."""
    return inputs.jobs(spark, data_dir).select("cluster", "line_no", "energy_j", "watts_per_node")


def wasted_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time limit minus run time of each job, never below zero."""
    return inputs.jobs(spark, data_dir).select("cluster", "line_no", "limit_s", "wasted_s")


def exit_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit class of each job's final state."""
    return inputs.jobs(spark, data_dir).select("cluster", "line_no", "state", C.exit_class("state").alias("exit_class"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account, user, partition, state and launcher codes of each job."""
    return inputs.jobs(spark, data_dir).select(
        "cluster", "line_no", "account_code", "user_code", "partition_code", "state_code", "launcher_code"
    )


def wait_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible wait scored from 100 (none) to 0 (the cluster's longest)."""
    return inputs.jobs(spark, data_dir).select("cluster", "line_no", "eligible_wait_s", "wait_score")


def account_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opacity per job from its account code."""
    return inputs.jobs(spark, data_dir).select("cluster", "line_no", "account_code", "account_alpha")


def power_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watts per node scaled to 0-100 against the cluster maximum."""
    return inputs.jobs(spark, data_dir).select("cluster", "line_no", "watts_per_node", "power_score")


def waste_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wasted time scored from 0 to 100 against the cluster's largest waste."""
    return inputs.jobs(spark, data_dir).select("cluster", "line_no", "wasted_s", "waste_score")


def longest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of each cluster, the report window's padding."""
    return longest_job_of(inputs.jobs(spark, data_dir))


def node_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed node and start time of each job that names one."""
    return (
        inputs.jobs(spark, data_dir)
        .filter(F.col("failed_node").isNotNull())
        .select(
            "cluster", "line_no", "job_id", F.col("start_ts").alias("event_ts"), "failed_node",
            C.node_id_from_name("failed_node").alias("node_id"),
        )
    )


def dependency_chain_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """First job of each job's dependency chain, and the number of links to it
    (resolved by pointer doubling when the job table is built)."""
    return inputs.jobs(spark, data_dir, with_depth=True).select(
        "cluster", "line_no", "job_id", "chain_head", F.col("chain_depth").alias("depth")
    )



def workload_trace(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each cluster's job history as a trace for scheduling simulators, written
    as text under the new ``folder``; returns the trace's rows."""
    trace = materialize(trace_of(inputs.jobs(spark, data_dir)))
    write_traces(trace, folder or work_dir(spark, "jobtrace", "traces", uuid.uuid4().hex))
    return trace
