"""Nodes that stood free: how many, how close together, and whether jobs waited.

History is cut into blocks of time. A job goes to every block that it runs or
waits in, equal jobs as one row with their number, and each block is swept from
its start to its end on its own. So no task holds a cluster's whole history.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrace.functions import columns as C
from jobtrace.operators.load import DAY_S, capacity, history_utilization, load_jobs, seconds, timestamp_of

BLOCK_S = 6 * 3600
RUNS, WAITS = 1, 2


def in_blocks(spans: DataFrame, block_s: int = BLOCK_S) -> DataFrame:
    """``spans`` with ``s`` and ``e`` cut at the borders of blocks, and their ``block``."""
    s, e = F.col("s"), F.col("e")
    cut = spans.filter(s < e).withColumn("block", F.explode(F.sequence(F.floor(s / block_s), F.floor((e - 1) / block_s))))
    return cut.withColumns({"s": F.greatest(s, F.col("block") * block_s), "e": F.least(e, (F.col("block") + 1) * block_s)})


def _net(times: np.ndarray, s: np.ndarray, e: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """What is in effect from each of the sorted ``times`` on, which hold all ends."""
    change = np.zeros(len(times) + 1, np.int64)
    np.add.at(change, np.searchsorted(times, s), weight)
    np.add.at(change, np.searchsorted(times, e), -weight)
    return np.cumsum(change)[:-1]


def idle_node_time(kind: np.ndarray, s: np.ndarray, e: np.ndarray, nodes: np.ndarray, copies: np.ndarray, capacity: int) -> tuple[int, int]:
    """Idle node-seconds of a block, and how many of them waiting jobs could have
    used that each need no more than the idle nodes."""
    times = np.unique(np.concatenate([s, e]))
    lasting = np.diff(times, append=times[-1])
    running = kind == RUNS
    idle = np.maximum(capacity - _net(times, s[running], e[running], (nodes * copies)[running]), 0)
    fitting = np.zeros(len(times), np.int64)
    for size in np.unique(nodes[kind == WAITS]):
        on = (kind == WAITS) & (nodes == size)
        fitting += np.where(size <= idle, _net(times, s[on], e[on], (nodes * copies)[on]), 0)
    return int(idle @ lasting), int(np.minimum(idle, fitting) @ lasting)


def waiting_spans(scan: DataFrame) -> DataFrame:
    """``(cluster, s, e, n)`` of scan rows between their eligible and start times, or
    the export's time if they have not started. Rows that ask for no node never wait."""
    eligible, start = C.parse_timestamp("eligible"), C.parse_timestamp("start")
    until = F.when(start.isNotNull(), start).when(F.col("start") == "Unknown", F.col("generated_at"))
    return scan.select("cluster", seconds(eligible).alias("s"), seconds(until).alias("e"), C.node_count_int("nnodes").cast("long").alias("n")).filter("n > 0 and s < e")


def idle_while_queued(jobs: DataFrame, scan: DataFrame, as_of: DataFrame, config: DataFrame) -> DataFrame:
    """``(cluster, day, idle_node_s, usable_node_s)`` for the days of
    :func:`~jobtrace.operators.load.history_utilization`, up to ``as_of`` (one
    row per cluster). Nodes are idle that no load job runs on, by number."""
    days = history_utilization(jobs, config).select("cluster", "day", seconds(F.col("day").cast("timestamp_ntz")).alias("s"))
    now = as_of.select("cluster", seconds("as_of").alias("_now"))
    whole = days.join(F.broadcast(now), "cluster").select("cluster", "s", F.least(F.col("s") + DAY_S, "_now").alias("e")).join(F.broadcast(capacity(config)), "cluster")
    running = load_jobs(jobs).select("cluster", seconds("start_ts").alias("s"), seconds("finish_ts").alias("e"), F.col("n_nodes").cast("long").alias("n")).filter("n > 0 and s < e")
    spans = running.withColumn("kind", F.lit(RUNS)).unionByName(waiting_spans(scan).withColumn("kind", F.lit(WAITS))).join(F.broadcast(now), "cluster").withColumn("e", F.least("e", "_now"))
    rows = in_blocks(spans).groupBy("cluster", "block", "kind", "s", "e", "n").agg(F.count("*").alias("copies"))
    # The block itself, of which nothing but its listed days counts, has kind 0 and the capacity as its size.
    rows = rows.unionByName(in_blocks(whole).select("cluster", "block", F.lit(0).alias("kind"), "s", "e", F.col("capacity").cast("long").alias("n"), F.lit(1).cast("long").alias("copies")))

    def sweep(key: tuple, block: pa.Table) -> pa.Table:
        kind, s, e, n, copies = (block[c].to_numpy() for c in ("kind", "s", "e", "n", "copies"))
        found = (0, 0)
        if (kind == 0).any():
            size = int(n[kind == 0][0])
            found = idle_node_time(kind, s, e, n, copies, size)
        return pa.table({"cluster": [key[0].as_py()], "block": [key[1].as_py()], "idle": [found[0]], "usable": [found[1]]})

    swept = rows.groupBy("cluster", "block").applyInArrow(sweep, "cluster string, block long, idle long, usable long")
    per_day = swept.groupBy("cluster", F.to_date(timestamp_of(F.col("block") * BLOCK_S)).alias("day")).agg(F.sum("idle").alias("idle_node_s"), F.sum("usable").alias("usable_node_s"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return days.join(per_day, ["cluster", "day"], "left").select("cluster", "day", zero("idle_node_s"), zero("usable_node_s"))


def free_runs(panels: list[tuple[int, int]], s: np.ndarray, e: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> list[tuple[int, int, int]]:
    """``(time, free nodes, longest run of free nodes in a panel)`` from each time
    on at which a number changes. Job ``i`` keeps nodes ``lo[i]`` to ``hi[i]``
    busy from ``s[i]`` to ``e[i]``."""
    ids = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in panels]))
    busy = np.zeros(len(ids), np.int32)
    first, last = np.searchsorted(ids, lo), np.searchsorted(ids, hi, "right")
    bounds = [tuple(np.searchsorted(ids, (a, b + 1))) for a, b in panels]
    times, change = np.concatenate([s, e]), np.repeat([1, -1], len(s))
    order = np.argsort(times, kind="stable")
    found: list[tuple[int, int, int]] = []
    for k, i in enumerate(order):
        job = i % len(s)
        busy[first[job] : last[job]] += change[i]
        if k + 1 < len(order) and times[order[k + 1]] == times[i]:
            continue
        taken = busy > 0
        longest = max(int(np.diff(np.flatnonzero(taken[a:b]), prepend=-1, append=b - a).max()) - 1 for a, b in bounds)
        state = (len(ids) - int(taken.sum()), longest)
        if not found or found[-1][1:] != state:
            found.append((int(times[i]), *state))
    return found


def free_node_blocks(jobs: DataFrame, as_of: DataFrame, domain: DataFrame) -> DataFrame:
    """``(cluster, from_ts, to_ts, free_nodes, longest_free)``: the free nodes of the
    configured panels from the first job's start to ``as_of``, and the longest
    row of them within one panel. A row lasts as long as both numbers do."""
    # One entry per configured panel.
    panels: dict[str, list[tuple[int, int]]] = {}
    for r in domain.collect():
        panels.setdefault(r.cluster, []).append((r.lo, r.hi))
    now = as_of.select("cluster", seconds("as_of").alias("_now"))
    runs = jobs.filter("nodes is not null").select("cluster", seconds("start_ts").alias("s"), seconds("finish_ts").alias("e"), "nodes").join(F.broadcast(now), "cluster").withColumn("e", F.least("e", "_now"))
    span = runs.groupBy("cluster").agg(F.min("s").alias("s"), F.first("_now").alias("e"))
    ranges = in_blocks(runs.select("cluster", "s", "e", F.inline(C.merge_node_ranges("nodes"))))
    # The whole block, without nodes, so that it is swept from its start.
    whole = in_blocks(span).select("cluster", "block", "s", "e", F.lit(0).alias("lo"), F.lit(-1).alias("hi"))
    rows = ranges.select("cluster", "block", "s", "e", "lo", "hi").distinct().unionByName(whole)

    def sweep(key: tuple, block: pa.Table) -> pa.Table:
        cluster, end = key[0].as_py(), int(block["e"].to_numpy().max())
        found = free_runs(panels[cluster], *(block[c].to_numpy() for c in ("s", "e", "lo", "hi"))) if cluster in panels else []
        found = [row for row in found if row[0] < end]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array([cluster] * len(found), pa.string()), pa.array([key[1].as_py()] * len(found), pa.int64()), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32())))],
                        names=["cluster", "block", "t", "free_nodes", "longest_free"])

    changes = rows.groupBy("cluster", "block").applyInArrow(sweep, "cluster string, block long, t long, free_nodes int, longest_free int")
    return _joined(changes, span)


def _joined(changes: DataFrame, span: DataFrame) -> DataFrame:
    """Stretches from each block's changes: a block's first row goes where it only
    continues the block before. Windows over blocks see one row per block."""
    state = F.struct("free_nodes", "longest_free")
    changes = changes.withColumn("_nth", F.row_number().over(Window.partitionBy("cluster", "block").orderBy("t")))
    blocks = changes.groupBy("cluster", "block").agg(F.min("t").alias("_first"), F.max_by(state, "t").alias("_last"), F.min_by(state, "t").alias("_begin"), F.min(F.when(F.col("_nth") == 2, F.col("t"))).alias("_second"))
    order = Window.partitionBy("cluster").orderBy("block")
    continued = F.coalesce(F.lag("_last").over(order) == F.col("_begin"), F.lit(False))
    blocks = blocks.withColumn("_continued", continued).withColumn("_kept", F.when(F.col("_continued"), F.col("_second")).otherwise(F.col("_first")))
    blocks = blocks.withColumn("_next", F.first("_kept", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)))
    rows = changes.join(blocks.select("cluster", "block", "_first", "_continued", "_next"), ["cluster", "block"]).filter(~F.col("_continued") | (F.col("t") != F.col("_first")))
    later = F.lead("t").over(Window.partitionBy("cluster", "block").orderBy("t"))
    return rows.join(F.broadcast(span.select("cluster", F.col("e").alias("_end"))), "cluster").select(
        "cluster", timestamp_of(F.col("t")).alias("from_ts"), timestamp_of(F.coalesce(later, "_next", "_end")).alias("to_ts"), "free_nodes", "longest_free"
    )
