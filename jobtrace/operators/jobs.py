"""The cleaned, typed job table with durations, codes and scores.

Build order:

1. ``typed_jobs``: scan rows -> row filters -> typed columns. One narrow stage.
2. ``category_codes``: per (cluster, value) the first line it appears on, then
   a dense rank per cluster over that small table of distinct values.
3. Scores divide by per-cluster maxima: one-row-per-cluster aggregates that
   are broadcast back (their size is the number of clusters).
4. ``with_chain_heads`` resolves dependency chains by pointer doubling.

Steps 2 to 4 read the typed rows several times, so those are written once
to the shared folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrace.functions import columns as C
from jobtrace.operators.cleaning import clean_rows
from jobtrace.operators.dependencies import with_chain_heads
from jobtrace.operators.window import ordinal_in_cluster
from jobtrace.session import materialize

# (source column, code column) of the attributes numbered by first appearance.
CODED_ATTRIBUTES = [
    ("account", "account_code"),
    ("username", "user_code"),
    ("partition_name", "partition_code"),
    ("state", "state_code"),
    ("launcher", "launcher_code"),
]

# Jobs that one task of the build writes. Above this number of parts, Spark would sort the
# rows of every task that sends to them.
ROWS_PER_PART = 25_000
MAX_PARTS = 200

JOB_TABLE_COLUMNS = [
    "cluster", "line_no", "job_id", "job_label", "workload", "submit_ts", "eligible_ts", "start_ts",
    "finish_ts", "n_nodes", "run_s", "requested_s", "wait_s", "eligible_wait_s", "turnaround_s", "stretch",
    "limit_s", "wasted_s", "state", "state_code", "purpose", "account", "account_code", "account_alpha",
    "username", "user_code", "partition_name", "partition_code", "nodes", "energy_j", "watts_per_node",
    "power_score", "wait_score", "waste_score", "launcher", "launcher_code", "parent_id", "chain_head",
    "failed_node", "flags",
]

JOB_TABLE_SCHEMA = (
    "cluster string, line_no bigint, job_id bigint, job_label string, workload string, "
    "submit_ts timestamp_ntz, eligible_ts timestamp_ntz, start_ts timestamp_ntz, finish_ts timestamp_ntz, "
    "n_nodes int, run_s bigint, requested_s bigint, wait_s bigint, eligible_wait_s bigint, "
    "turnaround_s bigint, stretch double, limit_s bigint, wasted_s bigint, state string, state_code int, "
    "purpose string, account string, account_code int, account_alpha double, username string, "
    "user_code int, partition_name string, partition_code int, nodes array<struct<lo:int,hi:int>>, "
    "energy_j bigint, watts_per_node double, power_score double, wait_score int, waste_score int, "
    "launcher string, launcher_code int, parent_id bigint, chain_head bigint, failed_node string, "
    "flags array<string>"
)

def typed_columns(clean: DataFrame) -> DataFrame:
    """Typed fields and row-local metrics of cleaned scan rows."""
    run_s = C.seconds_between("start_ts", "finish_ts")
    df = clean.select(
        "cluster",
        "line_no",
        F.col("job_id_raw").try_cast("long").alias("job_id"),
        F.col("job_id").alias("job_label"),
        F.lit("w0").alias("workload"),
        "submit_ts",
        C.parse_timestamp("eligible").alias("eligible_ts"),
        "start_ts",
        "finish_ts",
        C.node_count_int("nnodes").alias("n_nodes"),
        run_s.alias("run_s"),
        run_s.alias("requested_s"),
        C.seconds_between("submit_ts", "start_ts").alias("wait_s"),
        C.seconds_between("submit_ts", "finish_ts").alias("turnaround_s"),
        C.parse_time_limit("timelimit").alias("limit_s"),
        "state",
        "purpose",
        "account",
        F.col("user_name").alias("username"),
        F.col("partition").alias("partition_name"),
        C.parse_node_list("node_list").alias("nodes"),
        F.col("consumed_energy_raw").try_cast("long").alias("energy_j"),
        C.launcher("submit_line").alias("launcher"),
        C.dependency_parent("submit_line").alias("parent_id"),
        "failed_node",
        C.split_flags("flags").alias("flags"),
    )
    node_seconds = F.col("n_nodes").cast("long") * F.col("run_s")
    return df.select(
        "*",
        C.seconds_between("eligible_ts", "start_ts").alias("eligible_wait_s"),
        F.when(F.col("run_s") != 0, F.try_divide(F.col("turnaround_s").cast("double"), F.col("run_s"))).alias(
            "stretch"
        ),
        C.wasted_seconds("limit_s", "run_s").alias("wasted_s"),
        F.when(node_seconds != 0, F.try_divide(F.col("energy_j").cast("double"), node_seconds)).alias(
            "watts_per_node"
        ),
    )


def typed_jobs(scan: DataFrame, **options) -> DataFrame:
    """Scan rows through every row filter into typed job rows (no codes yet)."""
    return typed_columns(clean_rows(scan, **options))


def code_tables(jobs: DataFrame) -> DataFrame:
    """``(cluster, attribute, value, code)``: zero-based codes of the distinct
    non-null values of each coded attribute, in order of first appearance.

    Rows are first reduced to the distinct values (partial aggregation before
    the shuffle). Values such as launchers may still be many, so they are
    ranked within blocks of lines, which are then offset.
    """
    stacked = jobs.select(
        "cluster",
        "line_no",
        F.inline(
            F.array(*[F.struct(F.lit(src).alias("attribute"), F.col(src).alias("value")) for src, _ in CODED_ATTRIBUTES])
        ),
    ).filter(F.col("value").isNotNull())
    firsts = stacked.groupBy("cluster", "attribute", "value").agg(F.min("line_no").alias("_first"))
    numbered = ordinal_in_cluster(firsts, "_first", keys=("cluster", "attribute"))
    return numbered.select("cluster", "attribute", "value", F.col("_ordinal").cast("int").alias("code"))


def attach_codes(jobs: DataFrame, codes: DataFrame) -> DataFrame:
    """Adds the five code columns; a null value gets -1. Each attribute's table
    is joined as its own size suggests."""
    out = jobs
    for src, code_col in CODED_ATTRIBUTES:
        table = codes.filter(F.col("attribute") == src).select(
            "cluster", F.col("value").alias(src), F.col("code").alias(code_col)
        )
        out = out.join(table, ["cluster", src], "left")
        out = out.withColumn(code_col, F.coalesce(F.col(code_col), F.lit(-1)))
    return out


def cluster_maxima(jobs: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per cluster: the maxima and distinct-value facts the scores need.

    ``power_d`` is the number of distinct watts values plus one if any is null,
    computed exactly but capped at 3 (only ``> 2`` matters): min and max first,
    then whether any value lies strictly between them.
    """
    first = jobs.groupBy("cluster").agg(
        F.max("eligible_wait_s").alias("_max_wait"),
        F.max("wasted_s").alias("_max_waste"),
        F.min("watts_per_node").alias("_w_min"),
        F.max("watts_per_node").alias("_w_max"),
        F.max(F.col("watts_per_node").isNull().cast("int")).alias("_w_null"),
    )
    between = (
        jobs.join(F.broadcast(first.select("cluster", "_w_min", "_w_max")), "cluster")
        .groupBy("cluster")
        .agg(
            F.max(
                ((F.col("watts_per_node") > F.col("_w_min")) & (F.col("watts_per_node") < F.col("_w_max"))).cast("int")
            ).alias("_w_mid")
        )
    )
    distinct_minmax = (
        F.when(F.col("_w_min").isNull(), 0).when(F.col("_w_min") == F.col("_w_max"), 1).otherwise(2)
    )
    accounts = codes.filter("attribute = 'account'").groupBy("cluster").agg(F.max("code").alias("_max_account"))
    return first.join(between, "cluster", "left").join(accounts, "cluster", "left").select(
        "cluster",
        "_max_wait",
        "_max_waste",
        F.coalesce("_max_account", F.lit(-1)).alias("_max_account"),
        "_w_max",
        (distinct_minmax + F.coalesce(F.col("_w_mid"), F.lit(0)) + F.col("_w_null")).alias("_power_d"),
    )


def attach_scores(jobs: DataFrame, maxima: DataFrame) -> DataFrame:
    """Adds wait, waste and power scores and the account opacity value.
    ``maxima`` has one row per cluster."""
    w = F.col("watts_per_node")
    power = F.when(
        F.col("_power_d") > 2,
        F.coalesce(C.truncated_score(w, F.col("_w_max")).cast("double"), F.lit(0.0)),
    ).otherwise(w)
    return jobs.join(F.broadcast(maxima), "cluster").select(
        "*",
        C.truncated_score(F.col("eligible_wait_s"), F.col("_max_wait"), one_minus=True).alias("wait_score"),
        C.truncated_score(F.col("wasted_s"), F.col("_max_waste")).alias("waste_score"),
        F.when(
            F.col("_max_account").isNotNull() & (F.col("_max_account") != 0),
            F.lit(1.0) - F.col("account_code").cast("double") / F.col("_max_account").cast("double"),
        ).alias("account_alpha"),
        power.alias("power_score"),
    )


def build_job_table(scan: DataFrame, **options) -> DataFrame:
    """The full job table from scan rows, plus ``chain_depth`` (links from each
    row to its chain head), which is stored beside the table. Runs a few
    small actions (stage writes and the pointer-doubling rounds); the
    returned frame is still lazy in its final joins."""
    typed = materialize(typed_jobs(scan, **options))
    codes = materialize(code_tables(typed))
    scored = attach_scores(attach_codes(typed, codes), cluster_maxima(typed, codes))
    # Writing the table by cluster sorts the rows of each task, so more jobs make more tasks, not larger ones.
    parts = min(typed.count() // ROWS_PER_PART + 1, MAX_PARTS)
    scored = scored.repartition(parts, "cluster", "line_no")
    return with_chain_heads(scored, typed).withColumnRenamed("depth", "chain_depth").select(*JOB_TABLE_COLUMNS, "chain_depth")
