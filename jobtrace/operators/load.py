"""Load over time and over nodes: utilization, step timelines and node maps.

Times are handled as whole wall-clock seconds since 1970-01-01 (no zone, so
no daylight-saving jumps). Every computation explodes a job into the few
pieces it needs (time buckets it overlaps, merged node ranges, start and end
events) and aggregates; nothing expands a job into single seconds, and a
node range becomes single nodes only where a per-node answer is asked for.

Running sums over time use two levels (see :func:`step_function`), so no
task ever holds a whole cluster's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrace.functions import columns as C

EPOCH_TEXT = "1970-01-01 00:00:00"
DAY_S = 86400


def _epoch() -> Column:
    return F.lit(EPOCH_TEXT).cast("timestamp_ntz")


def seconds(ts: Column | str) -> Column:
    """Wall-clock seconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("SECOND", _epoch(), C.col_(ts))


def timestamp_of(sec: Column) -> Column:
    """Inverse of :func:`seconds`."""
    return F.timestamp_add("SECOND", sec, _epoch())


def load_jobs(jobs: DataFrame, excluded: list[str] | None = None, known: str = "n_nodes") -> DataFrame:
    """Rows that count as load: purpose not excluded, and the node count (or
    with ``known='nodes'`` the node list) not missing."""
    excluded = ["reservation"] if excluded is None else excluded
    return jobs.filter(~F.col("purpose").isin(excluded) & F.col(known).isNotNull())


def capacity(config: DataFrame) -> DataFrame:
    return config.select(
        "cluster", (F.col("node_count") + F.coalesce(F.col("count2"), F.lit(0))).cast("int").alias("capacity")
    )


def clip_to_window(jobs: DataFrame, window: DataFrame) -> DataFrame:
    """Adds ``_s``, ``_e`` (seconds) of each run clipped to the cluster's window,
    ``_ws``, ``_we``, and keeps runs with a positive overlap. ``window`` has one
    row per cluster and is broadcast."""
    bounds = window.select(
        "cluster", F.col("window_start").alias("_from"), F.col("window_end").alias("_to"),
        seconds("window_start").alias("_ws"), seconds("window_end").alias("_we"),
    )
    # Most runs of a long history lie outside, which their times tell before any seconds are counted.
    inside = jobs.join(F.broadcast(bounds), "cluster").filter((F.col("start_ts") < F.col("_to")) & (F.col("finish_ts") > F.col("_from")))
    return (
        inside.drop("_from", "_to")
        .withColumn("_s", F.greatest(seconds("start_ts"), F.col("_ws")))
        .withColumn("_e", F.least(seconds("finish_ts"), F.col("_we")))
        .filter(F.col("_s") < F.col("_e"))
    )


def utilization_summary(jobs: DataFrame, window: DataFrame, config: DataFrame, bucket_s: int | None = None,
                        excluded: list[str] | None = None) -> DataFrame:
    """``(cluster, bucket_start, bucket_end, busy_node_s, capacity, utilization)``.

    Buckets of ``bucket_s`` seconds tile the window (the last may be shorter);
    by default one bucket is the whole window, also one of no length. Each run is exploded only into
    the buckets it overlaps, then summed; empty buckets come from the bucket
    grid, whose size depends on the window, not on the data.
    """
    w = window.select("cluster", seconds("window_start").alias("_ws"), seconds("window_end").alias("_we"))
    b = F.lit(bucket_s).cast("long") if bucket_s else (F.col("_we") - F.col("_ws"))
    grid = w.select(
        "cluster", "_ws", "_we", b.alias("_b"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.try_divide(F.col("_we") - F.col("_ws"), b)) - 1, F.lit(0)).cast("long"))).alias("_i"),
    )
    runs = clip_to_window(load_jobs(jobs, excluded), window).join(
        F.broadcast(w.select("cluster", b.alias("_b"))), "cluster"
    )
    first = F.floor(F.try_divide(F.col("_s") - F.col("_ws"), F.col("_b"))).cast("long")
    last = F.floor(F.try_divide(F.col("_e") - 1 - F.col("_ws"), F.col("_b"))).cast("long")
    pieces = runs.select(
        "cluster", "n_nodes", "_s", "_e", "_ws", "_b", F.explode(F.sequence(first, last)).alias("_i")
    )
    b_lo = F.col("_ws") + F.col("_i") * F.col("_b")
    overlap = F.least(F.col("_e"), b_lo + F.col("_b")) - F.greatest(F.col("_s"), b_lo)
    busy = pieces.groupBy("cluster", "_i").agg(
        F.sum(F.col("n_nodes").cast("long") * overlap).alias("busy_node_s")
    )
    bucket_lo = F.col("_ws") + F.col("_i") * F.col("_b")
    bucket_hi = F.least(bucket_lo + F.col("_b"), F.col("_we"))
    return (
        grid.join(busy, ["cluster", "_i"], "left")
        .join(F.broadcast(capacity(config)), "cluster")
        .select(
            "cluster",
            timestamp_of(bucket_lo).alias("bucket_start"),
            timestamp_of(bucket_hi).alias("bucket_end"),
            F.coalesce(F.col("busy_node_s"), F.lit(0)).cast("long").alias("busy_node_s"),
            "capacity",
            (bucket_hi - bucket_lo).alias("_len"),
        )
        .withColumn(
            "utilization",
            F.coalesce(
                F.try_divide(F.col("busy_node_s").cast("double"), F.col("capacity").cast("double") * F.col("_len")),
                F.lit(0.0),
            ),
        )
        .drop("_len")
    )


def step_function(events: DataFrame, window: DataFrame, measures: list[str], block_s: int = 3600) -> DataFrame:
    """Step rows ``(cluster, t, next_t, <measures>)`` from change events.

    ``events`` has ``cluster``, ``_t`` (seconds, within the window) and one
    delta column per measure. Deltas at one instant are netted; a row is kept
    at the window start and wherever some measure changes; ``next_t`` is the
    next row's time or the window end.

    The running sums are two-level: sums within fixed time blocks (an hour by
    default, so even a cluster's busiest stretch is spread over many tasks),
    plus the running total of earlier blocks from a table of one row per
    block. The same block table carries each block's first time, so
    ``next_t`` crosses block borders without a cluster-wide window.
    """
    w = window.select("cluster", seconds("window_start").alias("_ws"), seconds("window_end").alias("_we"))
    starts = w.select("cluster", F.col("_ws").alias("_t"), *[F.lit(0).cast("long").alias(m) for m in measures])
    net = (
        events.select("cluster", "_t", *measures)
        .unionByName(starts)
        .groupBy("cluster", "_t")
        .agg(*[F.sum(m).cast("long").alias(m) for m in measures])
        .join(F.broadcast(w), "cluster")
        .filter((F.col("_t") >= F.col("_ws")) & (F.col("_t") < F.col("_we")))
    )
    changed = F.col("_t") == F.col("_ws")
    for m in measures:
        changed = changed | (F.col(m) != 0)
    net = net.filter(changed).withColumn("_blk", F.floor(F.col("_t") / F.lit(block_s)))
    blocks = net.groupBy("cluster", "_blk").agg(
        F.min("_t").alias("_first"), *[F.sum(m).alias(f"_tot_{m}") for m in measures]
    )
    wb = Window.partitionBy("cluster").orderBy("_blk")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "cluster",
        "_blk",
        F.lead("_first").over(wb).alias("_next_first"),
        *[F.coalesce(F.sum(f"_tot_{m}").over(before), F.lit(0)).alias(f"_off_{m}") for m in measures],
    )
    wr = Window.partitionBy("cluster", "_blk").orderBy("_t")
    upto = wr.rowsBetween(Window.unboundedPreceding, 0)
    rows = net.join(blocks, ["cluster", "_blk"]).select(
        "cluster",
        timestamp_of(F.col("_t")).alias("t"),
        timestamp_of(F.coalesce(F.lead("_t").over(wr), F.col("_next_first"), F.col("_we"))).alias("next_t"),
        *[(F.col(f"_off_{m}") + F.sum(m).over(upto)).cast("long").alias(m) for m in measures],
    )
    return rows


def utilization_timeline(jobs: DataFrame, window: DataFrame, excluded: list[str] | None = None) -> DataFrame:
    """``(cluster, t, next_t, busy_nodes)``: busy nodes as a step function over
    the window (load jobs only; shared nodes count once per job)."""
    runs = clip_to_window(load_jobs(jobs, excluded), window)
    n = F.col("n_nodes").cast("long")
    events = runs.select(
        "cluster",
        F.inline(F.array(F.struct(F.col("_s").alias("_t"), n.alias("busy_nodes")),
                         F.struct(F.col("_e").alias("_t"), (-n).alias("busy_nodes")))),
    )
    return step_function(events, window, ["busy_nodes"])


def queue_depth_timeline(scan: DataFrame, window: DataFrame) -> DataFrame:
    """``(cluster, t, next_t, queued_jobs, queued_nodes)`` over the window.

    A scan row is queued over ``[submit, start)`` when both parse, or
    ``[submit, as_of)`` when start is ``Unknown`` (as_of: the export's
    generation time)."""
    submit = C.parse_timestamp("submit")
    start = C.parse_timestamp("start")
    until = F.when(submit.isNotNull() & start.isNotNull(), start).when(
        submit.isNotNull() & (F.col("start") == "Unknown"), F.col("generated_at")
    )
    rows = scan.select(
        "cluster",
        submit.alias("start_ts"),
        until.alias("finish_ts"),
        F.coalesce(C.node_count_int("nnodes"), F.lit(0)).cast("long").alias("_n"),
    ).filter(F.col("finish_ts").isNotNull())
    runs = clip_to_window(rows, window)
    events = runs.select(
        "cluster",
        F.inline(
            F.array(
                F.struct(F.col("_s").alias("_t"), F.lit(1).cast("long").alias("queued_jobs"), F.col("_n").alias("queued_nodes")),
                F.struct(F.col("_e").alias("_t"), F.lit(-1).cast("long").alias("queued_jobs"), (-F.col("_n")).alias("queued_nodes")),
            )
        ),
    )
    return step_function(events, window, ["queued_jobs", "queued_nodes"])


def history_utilization(jobs: DataFrame, config: DataFrame, excluded: list[str] | None = None) -> DataFrame:
    """``(cluster, day, busy_node_s, jobs, utilization)`` for every calendar day
    from the first load start to the last load finish of each cluster."""
    runs = load_jobs(jobs, excluded).select(
        "cluster", F.col("n_nodes").cast("long").alias("_n"), seconds("start_ts").alias("_s"), seconds("finish_ts").alias("_e")
    ).filter(F.col("_e") > F.col("_s"))
    d_first = F.floor(F.col("_s") / DAY_S).cast("long")
    d_last = F.floor((F.col("_e") - 1) / DAY_S).cast("long")
    pieces = runs.select("cluster", "_n", "_s", "_e", F.explode(F.sequence(d_first, d_last)).alias("_d"))
    overlap = F.least(F.col("_e"), (F.col("_d") + 1) * DAY_S) - F.greatest(F.col("_s"), F.col("_d") * DAY_S)
    per_day = pieces.groupBy("cluster", "_d").agg(
        F.sum(F.col("_n") * overlap).alias("busy_node_s"), F.count("*").alias("jobs")
    )
    span = load_jobs(jobs, excluded).groupBy("cluster").agg(
        F.floor(F.min(seconds("start_ts")) / DAY_S).cast("long").alias("_d0"),
        F.floor(F.max(seconds("finish_ts")) / DAY_S).cast("long").alias("_d1"),
    )
    grid = span.select("cluster", F.explode(F.sequence("_d0", F.greatest("_d0", "_d1"))).alias("_d"))
    return (
        grid.join(per_day, ["cluster", "_d"], "left")
        .join(F.broadcast(capacity(config)), "cluster")
        .select(
            "cluster",
            F.to_date(timestamp_of(F.col("_d") * DAY_S)).alias("day"),
            F.coalesce("busy_node_s", F.lit(0)).cast("long").alias("busy_node_s"),
            F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs"),
            F.coalesce(
                F.try_divide(F.col("busy_node_s").cast("double"), F.col("capacity").cast("double") * DAY_S), F.lit(0.0)
            ).alias("utilization"),
        )
    )


def domain_node_ids(domain: DataFrame) -> DataFrame:
    """``(cluster, node_id, panel)`` for every id of every panel (the configured
    node count, independent of the job data)."""
    return domain.select("cluster", "panel", F.explode(F.sequence("lo", "hi")).alias("node_id"))


def sums_per_node(ranges: DataFrame, domain: DataFrame, measures: list[str]) -> DataFrame:
    """``(cluster, node_id, panel)`` and the sums of ``measures`` over the node
    ranges ``lo`` to ``hi`` that hold the node, for every panel node.

    Each range adds its measures at ``lo`` and takes them away after ``hi`` (a
    difference array over node ids); the changes are summed per position, then
    accumulated over positions, so no range is expanded into single nodes.
    """
    change = lambda place, sign: F.struct(place.cast("long").alias("_pos"), *((sign * F.col(m)).alias(m) for m in measures))
    deltas = ranges.select("cluster", F.inline(F.array(change(F.col("lo"), 1), change(F.col("hi").cast("long") + 1, -1))))
    deltas = deltas.groupBy("cluster", "_pos").agg(*(F.sum(m).alias(m) for m in measures))
    ids = domain_node_ids(domain).select("cluster", F.col("node_id").cast("long").alias("_pos"), "panel")
    w = Window.partitionBy("cluster").orderBy("_pos").rangeBetween(Window.unboundedPreceding, 0)
    # Where panels overlap, a position has several rows, of which one carries the change.
    once = F.row_number().over(Window.partitionBy("cluster", "_pos").orderBy("panel")) == 1
    points = ids.join(deltas, ["cluster", "_pos"], "full").withColumn("_once", once)
    sums = [F.sum(F.when(F.col("_once"), F.coalesce(m, F.lit(0))).otherwise(0)).over(w).alias(m) for m in measures]
    return points.select("cluster", F.col("_pos").cast("int").alias("node_id"), "panel", *sums).filter("panel is not null")


def node_busy_time(jobs: DataFrame, window: DataFrame, domain: DataFrame, excluded: list[str] | None = None) -> DataFrame:
    """``(cluster, node_id, panel, busy_s, n_jobs)`` for every panel node."""
    runs = clip_to_window(load_jobs(jobs, excluded, known="nodes"), window)
    ranges = runs.select("cluster", (F.col("_e") - F.col("_s")).alias("busy_s"), F.lit(1).cast("long").alias("n_jobs"), F.inline(C.merge_node_ranges("nodes")))
    return sums_per_node(ranges, domain, ["busy_s", "n_jobs"])


def node_idle_gaps(jobs: DataFrame, window: DataFrame, domain: DataFrame, min_gap_s: int = 3600,
                   excluded: list[str] | None = None) -> DataFrame:
    """``(cluster, node_id, gap_start, gap_end, gap_s)``: maximal idle stretches of
    each panel node within the window, at least ``min_gap_s`` long.

    Per (cluster, node) the busy intervals are ordered by start; a gap opens
    wherever a start lies after the latest end seen so far. Partitions are
    single nodes, so their size is the jobs one node ran in the window.
    """
    runs = clip_to_window(load_jobs(jobs, excluded, known="nodes"), window)
    # Cut to the panels first: a job may name far more nodes than there are.
    ranges = runs.select("cluster", "_s", "_e", F.explode(C.merge_node_ranges("nodes")).alias("_r")).join(
        F.broadcast(domain.select("cluster", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))), "cluster"
    ).select("cluster", "_s", "_e", F.greatest("_r.lo", "_lo").alias("_lo"), F.least("_r.hi", "_hi").alias("_hi"))
    busy = ranges.filter("_lo <= _hi").select("cluster", "_s", "_e", F.explode(F.sequence("_lo", "_hi")).alias("node_id"))
    ids = domain_node_ids(domain).select("cluster", "node_id")
    w = window.select("cluster", seconds("window_start").alias("_ws"), seconds("window_end").alias("_we"))
    # Each node also gets a zero-length interval at each window edge, so the
    # leading and trailing idle stretches come out of the same rule.
    edges = ids.join(F.broadcast(w), "cluster").select(
        "cluster", "node_id",
        F.inline(F.array(F.struct(F.col("_ws").alias("_s"), F.col("_ws").alias("_e")),
                         F.struct(F.col("_we").alias("_s"), F.col("_we").alias("_e")))),
    )
    intervals = busy.select("cluster", "node_id", "_s", "_e").unionByName(edges)
    order = Window.partitionBy("cluster", "node_id").orderBy("_s", "_e")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    gaps = intervals.select(
        "cluster", "node_id", "_s", F.max("_e").over(before).alias("_prev_end")
    ).filter(F.col("_s") > F.col("_prev_end"))
    return gaps.select(
        "cluster",
        F.col("node_id").cast("int").alias("node_id"),
        timestamp_of(F.col("_prev_end")).alias("gap_start"),
        timestamp_of(F.col("_s")).alias("gap_end"),
        (F.col("_s") - F.col("_prev_end")).alias("gap_s"),
    ).filter(F.col("gap_s") >= min_gap_s)


def nodes_outside_domain(jobs: DataFrame, domain: DataFrame) -> DataFrame:
    """``(cluster, line_no, job_id, n_outside, first_outside)`` for jobs naming
    node ids in no panel of their cluster.

    The panels of a cluster (at most two, broadcast as one merged array) are
    compared with each merged node range: the uncovered ids are the range's
    length minus its overlaps with the disjoint panels, and the smallest one
    is either the range start or just after a panel's end.
    """
    panels = domain.groupBy("cluster").agg(
        C.merge_node_ranges(F.collect_list(F.struct(F.col("lo").cast("int").alias("lo"), F.col("hi").cast("int").alias("hi"))))
        .alias("_panels")
    )
    empty = F.array().cast(C.NODE_RANGE_TYPE)
    ranges = jobs.filter(F.col("nodes").isNotNull()).join(F.broadcast(panels), "cluster", "left").select(
        "cluster", "line_no", "job_id", F.coalesce(F.col("_panels"), empty).alias("_panels"),
        F.explode(C.merge_node_ranges("nodes")).alias("_r"),
    ).select("cluster", "line_no", "job_id", "_panels",
             F.col("_r.lo").cast("long").alias("_lo"), F.col("_r.hi").cast("long").alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    covered = F.aggregate(
        "_panels",
        F.lit(0).cast("long"),
        lambda acc, p: acc + F.greatest(F.least(hi, p["hi"].cast("long")) - F.greatest(lo, p["lo"].cast("long")) + 1, F.lit(0).cast("long")),
    )
    starts = F.concat(F.array(lo), F.transform("_panels", lambda p: p["hi"].cast("long") + 1))
    uncovered = F.filter(
        starts,
        lambda x: (x >= lo) & (x <= hi) & ~F.exists("_panels", lambda p: (x >= p["lo"]) & (x <= p["hi"])),
    )
    per_range = ranges.select(
        "cluster", "line_no", "job_id", (hi - lo + 1 - covered).alias("_out"), F.array_min(uncovered).alias("_first")
    )
    return (
        per_range.groupBy("cluster", "line_no", "job_id")
        .agg(F.sum("_out").alias("n_outside"), F.min("_first").alias("first_outside"))
        .filter(F.col("n_outside") > 0)
        .select("cluster", "line_no", "job_id", F.col("n_outside").cast("long"), F.col("first_outside").cast("int"))
    )


def node_double_booking(jobs: DataFrame, node_block: int = 32, time_block_s: int = 1800) -> DataFrame:
    """Pairs of rows of one cluster whose node sets share ids while their runs
    overlap by at least one second.

    Two runs overlap when the later one starts within the other. So each merged
    range is placed in the (node block, time block) cells it covers, and joined
    with the ranges whose run starts in the cell; of the node blocks that both
    cover, the one with their first shared id reports the pair. Runs of more
    than a day are placed in blocks of a day. Two jobs of one range each meet
    only once; all other pairs are summed up over their ranges.
    """
    ranges = jobs.filter(F.col("nodes").isNotNull() & (F.col("finish_ts") > F.col("start_ts"))).select(
        "cluster", "line_no", "job_id", "start_ts", "finish_ts", F.inline(C.merge_node_ranges("nodes")),
    ).withColumn("_single", F.count("*").over(Window.partitionBy("cluster", "line_no")) == 1)
    in_blocks = ranges.withColumn("_nb", F.explode(F.sequence(F.floor(F.col("lo") / node_block), F.floor(F.col("hi") / node_block))))
    start, end, unit = seconds("start_ts"), seconds("finish_ts"), F.col("_unit")
    running = in_blocks.withColumn("_unit", F.when(end - start > DAY_S, DAY_S).otherwise(time_block_s)).withColumn(
        "_tb", F.explode(F.sequence(F.floor(start / unit), F.floor((end - 1) / unit)))
    )
    starting = in_blocks.withColumn("_unit", F.explode(F.array(F.lit(time_block_s), F.lit(DAY_S)))).withColumn("_tb", F.floor(start / unit))

    def meetings(a: DataFrame, b: DataFrame) -> DataFrame:
        a, b = a.alias("a"), b.alias("b")
        lo, hi = F.greatest("a.lo", "b.lo"), F.least("a.hi", "b.hi")
        a_first = F.col("a.line_no") < F.col("b.line_no")
        same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("cluster", "_unit", "_nb", "_tb")]
        later = (F.col("a.start_ts") < F.col("b.start_ts")) | ((F.col("a.start_ts") == F.col("b.start_ts")) & a_first)
        shared = (F.col("b.start_ts") < F.col("a.finish_ts")) & (lo <= hi) & (lo >= F.col("a._nb") * node_block)
        return a.join(b, [*same_cell, later, shared, F.col("a.line_no") != F.col("b.line_no")]).select(
            "a.cluster",
            F.least("a.line_no", "b.line_no").alias("line_no_a"),
            F.greatest("a.line_no", "b.line_no").alias("line_no_b"),
            F.when(a_first, F.col("a.job_id")).otherwise(F.col("b.job_id")).alias("job_id_a"),
            F.when(a_first, F.col("b.job_id")).otherwise(F.col("a.job_id")).alias("job_id_b"),
            (hi - lo + 1).cast("long").alias("shared_nodes"),
            F.col("b.start_ts").alias("overlap_from"),
            F.least("a.finish_ts", "b.finish_ts").alias("overlap_to"),
        )

    several = meetings(running.filter("not _single"), starting).unionByName(
        meetings(running.filter("_single"), starting.filter("not _single"))
    )
    once = ("job_id_a", "job_id_b", "overlap_from", "overlap_to")
    summed = several.groupBy("cluster", "line_no_a", "line_no_b").agg(
        F.sum("shared_nodes").alias("shared_nodes"), *(F.first(c).alias(c) for c in once)
    )
    return meetings(running.filter("_single"), starting.filter("_single")).unionByName(summed)
