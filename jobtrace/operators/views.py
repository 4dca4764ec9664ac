"""Chart views of the report window and the node layout behind the schedule chart.

A view gives each job in the window a key (a category or a score) that
colors it. All views are produced in one pass: each job row becomes one row
per view its cluster configures, via ``inline`` of an array of structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from jobtrace.functions import columns as C

# Column behind each named view.
VIEW_KEYS = {
    "default": "color_index",
    "partition": "partition_code",
    "exitstate": "exit_class",
    "power": "power_score",
    "wait": "wait_score",
    "sched": "sched_flag",
    "project": "account_code",
    "user": "user_code",
    "user_top_20": "user_rank",
}


def node_domain(config: DataFrame) -> DataFrame:
    """``(cluster, panel, lo, hi, size)``: panel 1 is the main node range, panel 2
    the optional second range when its start and a positive count are set."""
    second = F.when(
        F.col("start2").isNotNull() & F.col("count2").isNotNull() & (F.col("count2") > 0),
        F.struct(F.lit(2).alias("panel"), F.col("start2").alias("lo"), (F.col("start2") + F.col("count2") - 1).alias("hi")),
    )
    first = F.struct(
        F.lit(1).alias("panel"), F.col("first_node").alias("lo"), (F.col("first_node") + F.col("node_count") - 1).alias("hi")
    )
    panels = F.filter(F.array(first, second), lambda p: p.isNotNull())
    return (
        config.select("cluster", F.explode(panels).alias("_p"))
        .select(
            "cluster",
            F.col("_p.panel").cast("int").alias("panel"),
            F.col("_p.lo").cast("int").alias("lo"),
            F.col("_p.hi").cast("int").alias("hi"),
        )
        .withColumn("size", (F.col("hi") - F.col("lo") + 1).cast("int"))
    )


def _key_text(df: DataFrame, expr: Column) -> Column:
    """A view key as text: numbers in plain decimal, text unchanged."""
    dtype = df.select(expr.alias("_k")).schema["_k"].dataType
    return C.plain_number_text(expr) if isinstance(dtype, NumericType) else expr.cast("string")


def view_attributes(rows: DataFrame, config: DataFrame, extra_views: dict[str, Column] | None = None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """``(cluster, line_no, job_id, view, key, alpha)`` for every window row and
    every view configured for its cluster, plus every view of ``extra_views``
    (a mapping from a user's view name to a Column over the same rows).

    ``alpha`` is the account opacity for the partition view, else null. A null
    source gives a null key; the row stays. Columns named in ``keep`` come along.
    """
    keys = {name: F.col(col) for name, col in VIEW_KEYS.items()}
    extra = dict(extra_views or {})
    keys.update(extra)
    entries = [
        F.struct(
            F.lit(name).alias("view"),
            _key_text(rows, expr).alias("key"),
            (F.col("account_alpha") if name == "partition" else F.lit(None).cast("double")).alias("alpha"),
        )
        for name, expr in keys.items()
    ]
    wanted = F.array_contains(F.col("views"), F.col("view"))
    if extra:
        wanted = wanted | F.col("view").isin(list(extra))
    return (
        rows.join(F.broadcast(config.select("cluster", "views")), "cluster")
        .select("cluster", "line_no", "job_id", "views", *keep, F.inline(F.array(*entries)))
        .filter(wanted)
        .select("cluster", "line_no", "job_id", "view", "key", "alpha", *keep)
    )


def view_legend(attributes: DataFrame, config: DataFrame) -> DataFrame:
    """``(cluster, view, key, account, n_jobs)``: the categories of each view with
    counts, split by account text where the cluster lists projects in legends.
    ``attributes`` also have the rows' ``account``."""
    split = F.col("projects_in_legend")
    rows = attributes.join(F.broadcast(config.select("cluster", "projects_in_legend")), "cluster")
    return rows.select(
        "cluster", "view", "key", F.when(split, F.col("account")).alias("account")
    ).groupBy("cluster", "view", "key", "account").agg(F.count("*").alias("n_jobs"))


def gantt_segments(rows: DataFrame, window: DataFrame, domain: DataFrame) -> DataFrame:
    """Rectangles of the schedule chart: per window row, merged node range and
    panel, clipped to the window and the panel.

    Rows are exploded into their merged ranges (ranges, never single nodes);
    the panel table has at most two rows per cluster and is broadcast.
    """
    ranges = rows.filter(F.col("nodes").isNotNull()).select(
        "cluster", "line_no", "job_id", "purpose", "start_ts", "finish_ts",
        F.explode(C.merge_node_ranges("nodes")).alias("_r"),
    )
    bounds = window.select("cluster", "window_start", "window_end")
    panels = domain.select("cluster", "panel", F.col("lo").alias("_p_lo"), F.col("hi").alias("_p_hi"))
    joined = ranges.join(F.broadcast(bounds), "cluster").join(F.broadcast(panels), "cluster")
    out = joined.select(
        "cluster",
        "panel",
        "line_no",
        "job_id",
        F.greatest(F.col("_r.lo"), F.col("_p_lo")).alias("node_lo"),
        F.least(F.col("_r.hi"), F.col("_p_hi")).alias("node_hi"),
        F.greatest(F.col("start_ts"), F.col("window_start")).alias("from_ts"),
        F.least(F.col("finish_ts"), F.col("window_end")).alias("to_ts"),
        "purpose",
    )
    return out.filter((F.col("node_lo") <= F.col("node_hi")) & (F.col("from_ts") < F.col("to_ts")))
