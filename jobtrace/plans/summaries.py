"""Whole-history summaries of the job table: usage, energy, waits, failures.

Every summary is a grouped aggregate with partial aggregation before the
shuffle, so a user or account holding a large share of all jobs costs one
partial row per task, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrace.functions import columns as C
from jobtrace.operators.dependencies import chain_stats
from jobtrace.operators.free_nodes import in_blocks
from jobtrace.operators.load import DAY_S, seconds
from jobtrace.operators.node_failures import FAILURES
from jobtrace.operators.workloads import command_pattern
from jobtrace.plans import inputs
from jobtrace.plans.jobs import node_failures
from jobtrace.sources.exports import DELIMITED_FORMATS, newest_exports, scan_all_delimited
from jobtrace.sources.tables import read_table


def node_seconds() -> F.Column:
    return F.coalesce(F.col("n_nodes"), F.lit(0)).cast("long") * F.col("run_s")


def user_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs, node time, unused requested node time and waits per user and cluster."""
    jobs = inputs.jobs(spark, data_dir)
    return jobs.groupBy("cluster", "username").agg(
        F.count("*").alias("n_jobs"),
        F.sum(node_seconds()).cast("long").alias("node_s"),
        F.coalesce(F.sum(F.col("n_nodes").cast("long") * F.col("wasted_s")), F.lit(0)).cast("long").alias("wasted_node_s"),
        F.sum("wait_s").cast("long").alias("total_wait_s"),
        F.max("wait_s").cast("long").alias("max_wait_s"),
        F.count_if(C.exit_class("state") == "TIMEOUT").alias("timeouts"),
    )


def account_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, metered node time and average power per node per account and cluster."""
    jobs = inputs.jobs(spark, data_dir)
    metered = F.col("energy_j").isNotNull()
    out = jobs.groupBy("cluster", "account").agg(
        F.count("*").alias("n_jobs"),
        F.coalesce(F.sum("energy_j"), F.lit(0)).cast("long").alias("energy_j"),
        F.count_if(metered).alias("metered_jobs"),
        F.coalesce(F.sum(F.when(metered, node_seconds())), F.lit(0)).cast("long").alias("metered_node_s"),
    )
    return out.withColumn(
        "avg_watts_per_node",
        F.when(F.col("metered_node_s") != 0, F.col("energy_j").cast("double") / F.col("metered_node_s")),
    )


def _with_exit(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn("exit_class", C.exit_class("state"))


def monthly_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs, users, node time, waits and failures per cluster and month of start."""
    jobs = _with_exit(inputs.jobs(spark, data_dir))
    month = F.trunc(F.to_date("start_ts"), "month")
    return jobs.groupBy("cluster", month.alias("month")).agg(
        F.count("*").alias("n_jobs"),
        F.countDistinct("username").alias("n_users"),
        F.sum(node_seconds()).cast("long").alias("node_s"),
        F.avg(F.col("wait_s").cast("double")).alias("mean_wait_s"),
        F.max("wait_s").cast("long").alias("max_wait_s"),
        F.count_if(F.col("exit_class").isin("FAILED", "NODE_FAIL", "OUT_OF_MEMORY")).alias("failed"),
        F.count_if(F.col("exit_class") == "TIMEOUT").alias("timeouts"),
    )


def exit_state_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, node time and share by exit class per cluster and partition."""
    jobs = _with_exit(inputs.jobs(spark, data_dir))
    per_class = jobs.groupBy("cluster", "partition_name", "exit_class").agg(
        F.count("*").alias("n_jobs"), F.sum(node_seconds()).cast("long").alias("node_s")
    )
    w = Window.partitionBy("cluster", "partition_name")
    return per_class.withColumn("share", F.col("n_jobs").cast("double") / F.sum("n_jobs").over(w))


def node_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure events, distinct jobs and first and last time per failed node."""
    events = node_failures(spark, data_dir)
    return events.groupBy("cluster", "failed_node").agg(
        F.first("node_id").alias("node_id"),
        F.count("*").alias("n_failures"),
        F.countDistinct("job_id").alias("n_jobs"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def backfill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of jobs started by the backfill scheduler per cluster and day."""
    jobs = inputs.jobs(spark, data_dir)
    backfilled = F.coalesce(F.array_contains("flags", "SchedBackfill"), F.lit(False))
    return (
        jobs.groupBy("cluster", F.to_date("start_ts").alias("day"))
        .agg(F.count("*").alias("n_jobs"), F.count_if(backfilled).alias("backfilled"))
        .withColumn("share", F.col("backfilled").cast("double") / F.col("n_jobs"))
    )


def limit_overrequest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of their requested time users use, per user and cluster."""
    jobs = _with_exit(inputs.jobs(spark, data_dir)).filter(F.col("limit_s") > 0)
    return (
        jobs.groupBy("cluster", "username")
        .agg(
            F.count("*").alias("n_jobs"),
            F.sum("run_s").cast("long").alias("used_s"),
            F.sum("limit_s").cast("long").alias("limit_total_s"),
            F.count_if(F.col("exit_class") == "TIMEOUT").alias("timeouts"),
        )
        .withColumn("use_ratio", F.col("used_s").cast("double") / F.col("limit_total_s"))
        .select("cluster", "username", "n_jobs", "used_s", "limit_total_s", "use_ratio", "timeouts")
    )


def partition_wait_summary(spark: SparkSession, data_dir: str, long_wait_s: int = 3600) -> DataFrame:
    """Queue waits per cluster and partition over the whole history."""
    jobs = inputs.jobs(spark, data_dir)
    return (
        jobs.groupBy("cluster", "partition_name")
        .agg(
            F.count("*").alias("n_jobs"),
            F.avg(F.col("wait_s").cast("double")).alias("mean_wait_s"),
            F.max("wait_s").cast("long").alias("max_wait_s"),
            F.count_if(F.col("wait_s") > long_wait_s).alias("long_waits"),
        )
        .withColumn("long_share", F.col("long_waits").cast("double") / F.col("n_jobs"))
    )


def dependency_chain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, depth, node time and span of every dependency chain of two or more jobs."""
    jobs = inputs.jobs(spark, data_dir, with_depth=True)
    return chain_stats(jobs.withColumnRenamed("chain_depth", "depth")).select(
        "cluster", "chain_head", "n_jobs", "max_depth", "node_s", "first_submit", "last_finish", "span_s"
    )


def top_users_by_node_time(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most node time per cluster, with their share."""
    jobs = inputs.jobs(spark, data_dir)
    per_user = jobs.groupBy("cluster", "username").agg(F.sum(node_seconds()).cast("long").alias("node_s"))
    totals = per_user.groupBy("cluster").agg(F.sum("node_s").alias("_total"))
    w = Window.partitionBy("cluster").orderBy(F.col("node_s").desc(), F.col("username").asc())
    ranked = per_user.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.join(F.broadcast(totals), "cluster").select(
        "cluster", "username", "node_s", "rank",
        F.when(F.col("_total") != 0, F.col("node_s").cast("double") / F.col("_total")).alias("share"),
    )


def wait_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of queue wait per cluster and
    partition (a mergeable quantile sketch per group; rank error below
    ``1 / accuracy`` of the group size)."""
    jobs = inputs.jobs(spark, data_dir).filter(F.col("wait_s").isNotNull())
    q = F.percentile_approx("wait_s", [0.5, 0.9, 0.99], accuracy)
    return jobs.groupBy("cluster", "partition_name").agg(F.count("*").alias("n_jobs"), q.alias("_q")).select(
        "cluster", "partition_name", "n_jobs",
        F.col("_q")[0].cast("long").alias("p50_wait_s"),
        F.col("_q")[1].cast("long").alias("p90_wait_s"),
        F.col("_q")[2].cast("long").alias("p99_wait_s"),
    )


def distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct submitting users per cluster and day.

    A HyperLogLog sketch misses the 5% bound now and then on days with a
    dozen users (register collisions), so the count is exact instead, in two
    aggregation levels: distinct (cluster, day, user) triples first, combined
    map-side, then a plain count per day. The shuffle carries the distinct
    triples, not the rows.
    """
    scan = inputs.scan(spark, data_dir)
    submit = C.parse_timestamp("submit")
    rows = scan.select("cluster", F.to_date(submit).alias("day"), "user_name").filter(
        F.col("day").isNotNull() & F.col("user_name").isNotNull()
    )
    per_user = rows.groupBy("cluster", "day", "user_name").agg(F.count("*").alias("_n"))
    return per_user.groupBy("cluster", "day").agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count("*").cast("long").alias("n_users")
    )


def heavy_submitters_approx(spark: SparkSession, data_dir: str, phi: float = 0.05) -> DataFrame:
    """Users whose share of a cluster's submissions is at least ``phi``.

    Per-user counts are a grouped count with map-side combining, so even the
    heaviest submitter costs one partial row per task; the shares are exact,
    which meets any tolerance.
    """
    scan = inputs.scan(spark, data_dir).filter(F.col("user_name").isNotNull())
    per_user = scan.groupBy("cluster", "user_name").agg(F.count("*").alias("_n"))
    totals = per_user.groupBy("cluster").agg(F.sum("_n").alias("_total"))
    return (
        per_user.join(F.broadcast(totals), "cluster")
        .select("cluster", "user_name", (F.col("_n") / F.col("_total")).alias("est_share"))
        .filter(F.col("est_share") >= phi)
    )


def array_job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per array job: its tasks, how many failed in the end, first submission,
    last finish and the node time of all its runs."""
    base, index, _ = C.job_id_parts("job_id")
    tasks = inputs.scan(spark, data_dir).select(
        "cluster", "line_no", base.alias("base_id"), index.alias("_task"), C.exit_class("state").alias("_exit"),
        C.parse_timestamp("submit").alias("_submit"),
    ).filter("_task is not null")
    last = tasks.groupBy("cluster", "base_id", "_task").agg(
        F.max_by("_exit", "line_no").alias("_exit"), F.min("_submit").alias("_submit")
    )
    summary = last.groupBy("cluster", "base_id").agg(
        F.count("*").alias("n_tasks"), F.count_if(F.col("_exit").isin(FAILURES)).alias("failed_tasks"),
        F.min("_submit").alias("first_submit"),
    )
    base, index, _ = C.job_id_parts("job_label")
    runs = inputs.jobs(spark, data_dir).filter(index.isNotNull()).groupBy("cluster", base.alias("base_id")).agg(
        F.max("finish_ts").alias("last_finish"), F.sum(node_seconds()).alias("node_s")
    )
    return summary.join(runs, ["cluster", "base_id"], "left").select(
        "cluster", "base_id", "n_tasks", "failed_tasks", "first_submit", "last_finish", F.coalesce("node_s", F.lit(0)).alias("node_s")
    )


def recurring_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands by their text with all numbers left out: how often each runs, for
    how many users, at what node time and with how many failures."""
    text = inputs.scan(spark, data_dir).select("cluster", "line_no", "submit_line")
    rows = inputs.jobs(spark, data_dir).filter("launcher is not null").join(text, ["cluster", "line_no"])
    exit_class = C.exit_class("state")
    counts = rows.groupBy("cluster", command_pattern("submit_line").alias("pattern"), "username").agg(
        F.count("*").alias("n"), F.sum(node_seconds()).alias("s"), F.count_if(exit_class.isin(FAILURES)).alias("f"),
        F.count_if(exit_class == "TIMEOUT").alias("t"), F.min("submit_ts").alias("a"), F.max("submit_ts").alias("b"),
    )
    return counts.groupBy("cluster", "pattern").agg(
        F.sum("n").alias("n_jobs"), F.count("username").alias("n_users"), F.sum("s").alias("node_s"), F.sum("f").alias("failed"),
        F.sum("t").alias("timeouts"), F.min("a").alias("first_submit"), F.max("b").alias("last_submit"),
    )


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the states of the same jobs change from each export of a cluster to its next."""
    lines, files = inputs.lines_and_files(spark, data_dir)
    order = Window.partitionBy("cluster").orderBy("generated_at", "file_name")
    exports = files.filter(F.col("format").isin(DELIMITED_FORMATS)).select("cluster", "file_name", F.lead("file_name").over(order).alias("_next"))
    states = scan_all_delimited(lines, files).select(
        "file_name", F.col("job_id_raw").try_cast("long").alias("_job"), "line_no", C.canonical_state("state").alias("_state")
    ).filter("_job is not null").groupBy("file_name", "_job").agg(F.max(F.struct("line_no", "_state"))["_state"].alias("_state"))
    older = states.join(F.broadcast(exports.filter("_next is not null")), "file_name").select(
        "cluster", F.col("file_name").alias("older_file"), F.col("_next").alias("newer_file"), "_job", F.col("_state").alias("from_state")
    )
    newer = states.select(F.col("file_name").alias("newer_file"), "_job", F.col("_state").alias("to_state"))
    return older.join(newer, ["newer_file", "_job"]).groupBy("cluster", "older_file", "newer_file", "from_state", "to_state").agg(
        F.count("*").alias("n_jobs")
    )


def reservation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reservation: the node time it held up to the export, and how much of
    that time its jobs used. Overlapping periods each hold nodes, but a job's
    time counts once."""
    scan = inputs.scan(spark, data_dir)
    as_of = newest_exports(inputs.lines_and_files(spark, data_dir)[1]).select("cluster", seconds("generated_at").alias("_now"))
    periods = read_table(spark, data_dir, "reservations").join(F.broadcast(as_of), "cluster").select(
        "cluster", F.col("name").alias("reservation"), "node_count", seconds("start_ts").alias("lo"),
        F.least(F.coalesce(seconds("end_ts"), F.col("_now")), F.col("_now")).alias("hi"),
    )
    keys = ["cluster", "reservation"]
    held = periods.groupBy(*keys).agg(F.sum(F.col("node_count").cast("long") * F.greatest(F.col("hi") - F.col("lo"), F.lit(0))).alias("held_node_s"))
    jobs = inputs.jobs(spark, data_dir).join(scan.filter("reservation is not null").select("cluster", "line_no", "reservation"), ["cluster", "line_no"])
    runs = jobs.select(*keys, F.coalesce(F.col("n_nodes"), F.lit(0)).cast("long").alias("n"), seconds("start_ts").alias("s"), seconds("finish_ts").alias("e"))
    # Overlapping periods become one; jobs meet the periods of the days that they run on.
    order = Window.partitionBy(*keys).orderBy("lo", "hi")
    apart = F.coalesce((F.col("lo") > F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))).cast("int"), F.lit(1))
    joined = periods.filter("lo < hi").withColumn("_apart", apart).withColumn("_nth", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = in_blocks(joined.groupBy(*keys, "_nth").agg(F.min("lo").alias("s"), F.max("hi").alias("e")), DAY_S)
    inside = F.greatest(F.least("e", "_e") - F.greatest("s", "_s"), F.lit(0))
    used = in_blocks(runs, DAY_S).join(joined.select(*keys, "block", F.col("s").alias("_s"), F.col("e").alias("_e")), [*keys, "block"]).groupBy(*keys).agg(F.sum(F.col("n") * inside).alias("used_node_s"))
    used = runs.groupBy(*keys).agg(F.count("*").alias("n_jobs")).join(used, keys, "left")
    whole = held.join(used, keys, "full").fillna(0, ["n_jobs", "held_node_s", "used_node_s"])
    return whole.select(*keys, "n_jobs", "held_node_s", "used_node_s", F.try_divide(F.col("used_node_s").cast("double"), F.col("held_node_s")).alias("used_share"))
