"""The schedule report: window, window jobs, views, segments and written outputs."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrace.functions import columns as C
from jobtrace.operators import load, views
from jobtrace.operators import window as W
from jobtrace.plans import inputs
from jobtrace.session import materialize, work_dir
from jobtrace.sources.job_store import SharedFiles


@dataclass
class ReportInputs:
    """Everything the report of all configured clusters is built from."""

    spark: SparkSession
    data_dir: str
    jobs: DataFrame
    config: DataFrame
    window: DataFrame

    @cached_property
    def rows(self) -> DataFrame:
        """The jobs of the padded window with their phase; written when first
        used, so that the several outputs of a report do not recompute them."""
        return materialize(W.window_cut(self.jobs, self.window, W.longest_job(self.jobs)))

    @property
    def domain(self) -> DataFrame:
        return views.node_domain(self.config)

    @property
    def scan(self) -> DataFrame:
        return inputs.scan(self.spark, self.data_dir)


def report_inputs(spark: SparkSession, data_dir: str, hours: int | None = None) -> ReportInputs:
    """The job table and the report window of every cluster (from anchors stored
    with the job table)."""
    jobs, anchors = inputs.jobs_and_anchors(spark, data_dir)
    config = inputs.config(spark, data_dir)
    window = W.window_from_anchors(anchors, config, hours=hours)
    return ReportInputs(spark, data_dir, jobs, config, window)


def report_window(spark: SparkSession, data_dir: str, anchor: str = "last_line") -> DataFrame:
    """Each cluster's report window, ending at the last usable export line
    (``anchor='max'``: at the latest time of any line)."""
    config = inputs.config(spark, data_dir)
    if anchor == "max":
        return W.report_window(inputs.scan(spark, data_dir), config, anchor="max")
    _, anchors = inputs.jobs_and_anchors(spark, data_dir)
    return W.window_from_anchors(anchors, config)


def node_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node id ranges (panels) of each cluster."""
    return views.node_domain(inputs.config(spark, data_dir))


def window_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase of each job in the padded report window."""
    return report_inputs(spark, data_dir).rows.select("cluster", "line_no", "job_id", "phase")


def window_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The jobs of the padded report window with their phase and times."""
    return report_inputs(spark, data_dir).rows.select(
        "cluster", "line_no", "job_id", "phase", "username", "submit_ts", "start_ts", "finish_ts"
    )


def top_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k users with the most jobs in each cluster's padded window."""
    return W.top_users(report_inputs(spark, data_dir).rows, k).select("cluster", "username", "n_jobs", "user_rank")


def _tagged(r: ReportInputs, k: int = 20) -> DataFrame:
    return W.tag_top_users(r.rows, W.top_users(r.rows, k))


def tag_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window job with its user's top-20 rank, 0 outside the top."""
    return _tagged(report_inputs(spark, data_dir)).select("cluster", "line_no", "username", "user_rank")


def window_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category counts of each window and whether each configured view can be drawn."""
    r = report_inputs(spark, data_dir)
    return W.window_cardinalities(_tagged(r), r.config)


def round_robin_index(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Cyclic color index of each window job, for the default view."""
    return W.round_robin_index(report_inputs(spark, data_dir).rows, k).select("cluster", "line_no", "color_index")


def view_rows(r: ReportInputs, k: int = 8) -> DataFrame:
    """Window jobs with every column a view can be keyed on."""
    tagged = W.round_robin_index(_tagged(r), k)
    return tagged.select(
        "*",
        C.exit_class("state").alias("exit_class"),
        C.sched_flag("flags").alias("sched_flag"),
    )


def view_attributes(spark: SparkSession, data_dir: str, extra_views: dict[str, Column] | None = None) -> DataFrame:
    """The key of every window job in every view its cluster shows."""
    r = report_inputs(spark, data_dir)
    return views.view_attributes(view_rows(r), r.config, extra_views)


# A user's own views: each maps a view name to a Column over the window jobs.
# These three color by columns the job table prepares but no built-in view
# shows: wasted time, launcher and dependency chain.
EXAMPLE_CUSTOM_VIEWS = {
    "waste": "waste_score",
    "launcher": "launcher_code",
    "dependency": "chain_head",
}


def custom_view(spark: SparkSession, data_dir: str, extra_views: dict[str, Column] | None = None) -> DataFrame:
    """Only the rows of user-defined views (``extra_views``, by default the
    examples above) over each cluster's window jobs."""
    extra = {k: F.col(v) for k, v in EXAMPLE_CUSTOM_VIEWS.items()} if extra_views is None else extra_views
    return view_attributes(spark, data_dir, extra).filter(F.col("view").isin(list(extra)))


def view_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories present in each view, with counts, split by account where asked."""
    r = report_inputs(spark, data_dir)
    return views.view_legend(views.view_attributes(view_rows(r), r.config, keep=("account",)), r.config)


def gantt_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rectangles of the schedule chart: job x merged node range x panel, clipped."""
    r = report_inputs(spark, data_dir)
    return views.gantt_segments(r.rows, r.window, r.domain)


def utilization_summary(spark: SparkSession, data_dir: str, bucket_s: int | None = None) -> DataFrame:
    """Busy node-seconds and utilization per cluster, over the window or per bucket."""
    r = report_inputs(spark, data_dir)
    return load.utilization_summary(r.jobs, r.window, r.config, bucket_s)


def utilization_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy nodes as a step function over each cluster's window."""
    r = report_inputs(spark, data_dir)
    return load.utilization_timeline(r.jobs, r.window)


def queue_depth_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued jobs and requested nodes as a step function over each window."""
    r = report_inputs(spark, data_dir)
    return load.queue_depth_timeline(r.scan, r.window)


def last_week_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs, node-seconds, peak load and utilization over each cluster's last 168 hours."""
    r = report_inputs(spark, data_dir, hours=168)
    loads = load.load_jobs(r.jobs)
    in_window = load.clip_to_window(loads, r.window).groupBy("cluster").agg(F.count("*").alias("jobs_in_window"))
    clean = r.jobs.groupBy("cluster").agg(F.count("*").alias("clean_jobs"))
    summary = load.utilization_summary(r.jobs, r.window, r.config)
    peak = load.utilization_timeline(r.jobs, r.window).groupBy("cluster").agg(
        F.max("busy_nodes").alias("peak_busy_nodes")
    )
    return (
        r.window.select("cluster", "window_end")
        .join(clean, "cluster", "left")
        .join(in_window, "cluster", "left")
        .join(summary.select("cluster", "busy_node_s", "utilization"), "cluster", "left")
        .join(peak, "cluster", "left")
        .select(
            "cluster",
            "window_end",
            F.coalesce("clean_jobs", F.lit(0)).cast("long").alias("clean_jobs"),
            F.coalesce("jobs_in_window", F.lit(0)).cast("long").alias("jobs_in_window"),
            "busy_node_s",
            F.coalesce("peak_busy_nodes", F.lit(0)).cast("long").alias("peak_busy_nodes"),
            "utilization",
        )
    )


def history_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily utilization of each cluster over its whole history."""
    return load.history_utilization(inputs.jobs(spark, data_dir), inputs.config(spark, data_dir))


def node_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy seconds and job count of every panel node in the window."""
    r = report_inputs(spark, data_dir)
    return load.node_busy_time(r.jobs, r.window, r.domain)


def node_idle_gaps(spark: SparkSession, data_dir: str, min_gap_s: int = 3600) -> DataFrame:
    """Idle stretches of every panel node in the window, at least ``min_gap_s``."""
    r = report_inputs(spark, data_dir)
    return load.node_idle_gaps(r.jobs, r.window, r.domain, min_gap_s)


def node_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of jobs that ran on a shared node at the same time."""
    return load.node_double_booking(inputs.jobs(spark, data_dir))


def nodes_outside_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs naming node ids outside every configured panel."""
    return load.nodes_outside_domain(inputs.jobs(spark, data_dir), views.node_domain(inputs.config(spark, data_dir)))


def write_views(spark: SparkSession, r: ReportInputs, target: str) -> DataFrame:
    """Writes one output per (cluster, view) and returns the list
    ``(cluster, view, window_start, window_end, n_rows)``.

    All views go out in one write, partitioned by cluster and view; the
    utilization timeline is the ``utilization`` view of clusters that ask for
    it. Each run writes a new folder under ``target/runs`` and then points
    ``target/current`` at it, so the current report holds exactly the
    outputs of the latest complete run and nothing is deleted or overwritten.
    """
    run = f"{target}/runs/{time.time_ns():020d}-{uuid.uuid4().hex}"
    bounds = r.window.select("cluster", "window_start", "window_end")
    attrs = views.view_attributes(view_rows(r), r.config).join(F.broadcast(bounds), "cluster")
    attrs = attrs.select(
        "cluster", "view", "line_no", "job_id", "key", "alpha",
        F.lit(None).cast("timestamp_ntz").alias("t"), F.lit(None).cast("timestamp_ntz").alias("next_t"),
        F.lit(None).cast("long").alias("busy_nodes"), "window_start", "window_end",
    )
    util_clusters = r.config.filter("utilization").select("cluster")
    timeline = load.utilization_timeline(r.jobs, r.window).join(F.broadcast(util_clusters), "cluster", "left_semi")
    timeline = timeline.join(F.broadcast(bounds), "cluster").select(
        "cluster", F.lit("utilization").alias("view"),
        F.lit(None).cast("long").alias("line_no"), F.lit(None).cast("long").alias("job_id"),
        F.lit(None).cast("string").alias("key"), F.lit(None).cast("double").alias("alpha"),
        "t", "next_t", "busy_nodes", "window_start", "window_end",
    )
    out = attrs.unionByName(timeline)
    # Gathered by output first, in even parts, so each gets few files.
    out.hint("rebalance", "cluster", "view").write.partitionBy("cluster", "view").parquet(f"{run}/views")
    written = spark.read.parquet(f"{run}/views")
    counts = written.groupBy("cluster", "view").agg(F.count("*").alias("n_rows"))
    expected = r.config.select(
        "cluster", F.explode(F.when(F.col("utilization"), F.array_union("views", F.array(F.lit("utilization")))).otherwise(F.col("views"))).alias("view")
    ).join(F.broadcast(bounds), "cluster")
    listing = expected.join(counts, ["cluster", "view"], "left").select(
        "cluster", "view", "window_start", "window_end", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )
    listing.write.parquet(f"{run}/listing")
    # A view without rows still is an output; there are no more of them than configured views.
    partition = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for r in spark.read.parquet(f"{run}/listing").filter("n_rows = 0").collect():
        folder = "/".join(partition(name, r[name]) for name in ("cluster", "view"))
        out.drop("cluster", "view").limit(0).write.parquet(f"{run}/views/{folder}")
    SharedFiles(spark, target).write_text(f"{target}/current/{time.time_ns():020d}-{uuid.uuid4().hex}", run)
    return spark.read.parquet(f"{run}/listing")


def current_report(spark: SparkSession, target: str) -> DataFrame | None:
    """The views of the latest complete report run under ``target``."""
    files = SharedFiles(spark, target)
    newest = files.newest_child(f"{target}/current")
    return spark.read.parquet(f"{files.read_text(newest)}/views") if newest else None


def write_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Writes the report views of every cluster and lists the outputs."""
    r = report_inputs(spark, data_dir)
    target = target or work_dir(spark, "jobtrace", "report")
    return write_views(spark, r, target)


def cluster_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The whole report of every configured cluster with an export, one summary row each."""
    r = report_inputs(spark, data_dir)
    target = target or work_dir(spark, "jobtrace", "report")
    listing = write_views(spark, r, target)
    tagged = _tagged(r)
    top = W.top_users(r.rows, 20).groupBy("cluster").agg(F.count("*").alias("top_users"))
    segments = views.gantt_segments(r.rows, r.window, r.domain).groupBy("cluster").agg(F.count("*").alias("segments"))
    summary = load.utilization_summary(r.jobs, r.window, r.config).select("cluster", "busy_node_s", "utilization")
    card = W.window_cardinalities(tagged, r.config).select("cluster", "views_ok")
    clean = r.jobs.groupBy("cluster").agg(F.count("*").alias("clean_jobs"))
    in_window = r.rows.groupBy("cluster").agg(F.count("*").alias("window_jobs"))
    written = listing.groupBy("cluster").agg(F.count("*").cast("int").alias("views_written"))
    uses_util = F.col("_util_on")
    return (
        r.config.select("cluster", F.col("utilization").alias("_util_on"))
        .join(r.window.select("cluster", "window_start", "window_end"), "cluster")
        .join(clean, "cluster", "left")
        .join(in_window, "cluster", "left")
        .join(top, "cluster", "left")
        .join(segments, "cluster", "left")
        .join(summary, "cluster", "left")
        .join(card, "cluster", "left")
        .join(written, "cluster", "left")
        .select(
            "cluster",
            "window_start",
            "window_end",
            F.coalesce("clean_jobs", F.lit(0)).cast("long").alias("clean_jobs"),
            F.coalesce("window_jobs", F.lit(0)).cast("long").alias("window_jobs"),
            F.coalesce("top_users", F.lit(0)).cast("long").alias("top_users"),
            F.coalesce("segments", F.lit(0)).cast("long").alias("segments"),
            F.when(uses_util, F.col("busy_node_s")).cast("long").alias("busy_node_s"),
            F.when(uses_util, F.col("utilization")).alias("utilization"),
            F.coalesce("views_ok", F.lit(True)).alias("views_ok"),
            F.coalesce("views_written", F.lit(0)).cast("int").alias("views_written"),
        )
    )
