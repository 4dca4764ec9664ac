"""The report window and the jobs around it.

Per cluster the report covers ``[window_start, window_end)``, which ends at
the last usable export line's time. The jobs shown are those submitted within
the window padded on both sides by the cluster's longest run, plus jobs
queued or running across the padded start.

All per-cluster facts (window bounds, longest run, top users) are small
tables with at most one row per cluster or per (cluster, user); they are
joined back to the job rows by broadcast when bounded by the cluster count,
and by a regular join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrace.functions import columns as C


def report_window(scan: DataFrame, config: DataFrame, anchor: str = "last_line", hours: int | None = None) -> DataFrame:
    """``(cluster, anchor_line_no, window_start, window_end)``.

    With ``anchor='last_line'`` the window ends at the end (else start) time of
    the export line with the greatest ``line_no`` whose end or start parses;
    with ``anchor='max'`` at the greatest parsed end, else start, of any line.
    ``hours`` overrides the configured window length.
    """
    end = C.parse_timestamp("end_time")
    start = C.parse_timestamp("start")
    usable = scan.select("cluster", "line_no", F.coalesce(end, start).alias("_t")).filter(F.col("_t").isNotNull())
    if anchor == "max":
        per_cluster = usable.groupBy("cluster").agg(
            F.max_by(F.struct("_t", "line_no"), F.struct("_t", "line_no")).alias("_a")
        )
    else:
        per_cluster = usable.groupBy("cluster").agg(F.max_by(F.struct("_t", "line_no"), "line_no").alias("_a"))
    length = F.lit(hours) if hours is not None else F.col("hours")
    return per_cluster.join(F.broadcast(config.select("cluster", "hours")), "cluster").select(
        "cluster",
        F.col("_a.line_no").alias("anchor_line_no"),
        F.timestamp_add("HOUR", -length, F.col("_a._t")).alias("window_start"),
        F.col("_a._t").alias("window_end"),
    )


def window_from_anchors(anchors: DataFrame, config: DataFrame, hours: int | None = None) -> DataFrame:
    """The report window from stored anchors (see ``window_anchors`` of the job
    store): same result as :func:`report_window` with ``anchor='last_line'``,
    without reading the export again."""
    length = F.lit(hours) if hours is not None else F.col("hours")
    return anchors.join(F.broadcast(config.select("cluster", "hours")), "cluster").select(
        "cluster",
        "anchor_line_no",
        F.timestamp_add("HOUR", -length, F.col("anchor_t")).alias("window_start"),
        F.col("anchor_t").alias("window_end"),
    )


def longest_job(jobs: DataFrame) -> DataFrame:
    """``(cluster, max_run_s, line_no)``: the longest run, smallest line on ties."""
    return jobs.groupBy("cluster").agg(
        F.max("run_s").alias("max_run_s"),
        F.min_by("line_no", F.struct(-F.col("run_s"), F.col("line_no"))).alias("line_no"),
    )


def window_cut(jobs: DataFrame, window: DataFrame, longest: DataFrame) -> DataFrame:
    """Adds ``phase`` (workload, queue or running) and keeps only rows that have one.

    ``window`` and ``longest`` have one row per cluster and are broadcast.
    """
    bounds = window.join(longest.select("cluster", "max_run_s"), "cluster").select(
        "cluster",
        "window_start",
        "window_end",
        F.timestamp_add("SECOND", -F.col("max_run_s"), F.col("window_start")).alias("_lo"),
        F.timestamp_add("SECOND", F.col("max_run_s"), F.col("window_end")).alias("_hi"),
    )
    lo, hi = F.col("_lo"), F.col("_hi")
    phase = (
        F.when((F.col("submit_ts") >= lo) & (F.col("submit_ts") < hi), F.lit("workload"))
        .when((F.col("submit_ts") < lo) & (F.col("start_ts") >= lo), F.lit("queue"))
        .when((F.col("submit_ts") < lo) & (F.col("start_ts") < lo) & (F.col("finish_ts") > lo), F.lit("running"))
    )
    return (
        jobs.join(F.broadcast(bounds), "cluster")
        .withColumn("phase", phase)
        .filter(F.col("phase").isNotNull())
        .drop("_lo", "_hi")
    )


def top_users(window_rows: DataFrame, k: int = 20) -> DataFrame:
    """``(cluster, username, n_jobs, user_rank)`` for ranks 1..k by job count,
    ties by user name; the rank runs on the per-user counts, with a partial
    per-task limit before the shuffle (WindowGroupLimit)."""
    counts = window_rows.groupBy("cluster", "username").agg(F.count("*").alias("n_jobs"))
    w = Window.partitionBy("cluster").orderBy(F.col("n_jobs").desc(), F.col("username").asc())
    return counts.withColumn("user_rank", F.row_number().over(w).cast("int")).filter(F.col("user_rank") <= k)


def tag_top_users(window_rows: DataFrame, top: DataFrame) -> DataFrame:
    """Adds ``user_rank`` (0 outside the top list). ``top`` has at most k rows per
    cluster, so it is broadcast."""
    return window_rows.join(
        F.broadcast(top.select("cluster", "username", "user_rank")), ["cluster", "username"], "left"
    ).withColumn("user_rank", F.coalesce(F.col("user_rank"), F.lit(0)))


def ordinal_in_cluster(df: DataFrame, order_col: str = "line_no", block_rows: int = 1 << 16,
                       keys: tuple[str, ...] = ("cluster",), ties: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``_ordinal``: 0, 1, 2, ... per ``keys`` in increasing ``order_col``,
    rows equal in it by ``ties``.

    A single window over a whole cluster would run in one task. Instead rows
    are numbered within fixed ``order_col`` blocks, and each block is offset by
    the running total of the earlier blocks' counts, a small table of one row
    per block.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_rows)))
    sizes = blocked.groupBy(*keys, "_block").agg(F.count("*").alias("_n"))
    w_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w_blocks), F.lit(0)))
    w_rows = Window.partitionBy(*keys, "_block").orderBy(order_col, *ties)
    numbered = blocked.withColumn("_in_block", F.row_number().over(w_rows) - 1)
    return numbered.join(offsets.select(*keys, "_block", "_offset"), [*keys, "_block"]).withColumn(
        "_ordinal", F.col("_offset") + F.col("_in_block")
    ).drop("_block", "_offset", "_in_block")


def round_robin_index(window_rows: DataFrame, k: int = 8) -> DataFrame:
    """Adds ``color_index``: the row's ordinal in its cluster (by line) modulo k."""
    if k < 1:
        raise ValueError("palette size k must be at least 1")
    return ordinal_in_cluster(window_rows).withColumn(
        "color_index", F.pmod(F.col("_ordinal"), F.lit(k)).cast("int")
    ).drop("_ordinal")


def window_cardinalities(tagged: DataFrame, config: DataFrame) -> DataFrame:
    """Distinct codes in each cluster's window and whether every configured
    view has something to show."""
    counts = tagged.groupBy("cluster").agg(
        F.countDistinct("account_code").alias("n_accounts"),
        F.countDistinct("partition_code").alias("n_partitions"),
        F.countDistinct("user_code").alias("n_users"),
        F.countDistinct("user_rank").alias("n_user_ranks"),
        F.max("user_code").cast("int").alias("max_user_code"),
    )
    views = F.col("views")
    bad = (
        (F.array_contains(views, "project") & (F.col("n_accounts") == 0))
        | (F.array_contains(views, "user") & (F.col("n_users") == 0))
        | (F.array_contains(views, "user_top_20") & (F.col("n_user_ranks") == 0))
    )
    return counts.join(F.broadcast(config.select("cluster", "views")), "cluster", "left").select(
        "cluster",
        "n_accounts",
        "n_partitions",
        "n_users",
        "n_user_ranks",
        "max_user_code",
        (~F.coalesce(bad, F.lit(False))).alias("views_ok"),
    )
