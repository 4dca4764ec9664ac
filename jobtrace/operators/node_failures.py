"""How long nodes last, and which of them let jobs fail more often than others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrace.functions import columns as C
from jobtrace.operators.load import domain_node_ids, seconds, sums_per_node

#: Exit classes that count as failures, of the job or of its nodes.
FAILURES = ["FAILED", "NODE_FAIL", "OUT_OF_MEMORY"]


def node_survival(jobs: DataFrame, as_of: DataFrame, domain: DataFrame) -> DataFrame:
    """``(cluster, time_s, at_risk, failed, survival)``: the Kaplan-Meier estimate of
    how long nodes run before they fail.

    Every configured node is watched from its cluster's first job start to
    ``as_of``. It begins anew after each failure, and its last lifetime counts
    as one that has not ended. The final sums see a row per cluster and length.
    """
    first = jobs.groupBy("cluster").agg(F.min(seconds("start_ts")).alias("_from"))
    watched = first.join(as_of.select("cluster", seconds("as_of").alias("_now")), "cluster")
    nodes = domain_node_ids(domain).select("cluster", "node_id").distinct().join(F.broadcast(watched), "cluster")
    events = jobs.select("cluster", C.node_id_from_name("failed_node").alias("node_id"), seconds("start_ts").alias("_t")).filter("node_id is not null").distinct()
    failures = nodes.join(events, ["cluster", "node_id"]).filter("_t <= _now").select("cluster", "node_id", "_from", "_t", F.lit(1).alias("_failed"))
    ends = failures.unionByName(nodes.select("cluster", "node_id", "_from", F.col("_now").alias("_t"), F.lit(0).alias("_failed")))
    before = F.lag("_t").over(Window.partitionBy("cluster", "node_id").orderBy("_t", F.desc("_failed")))
    lengths = ends.select("cluster", (F.col("_t") - F.coalesce(before, "_from")).alias("time_s"), "_failed").filter("time_s > 0")
    lengths = lengths.groupBy("cluster", "time_s").agg(F.count("*").alias("_n"), F.sum("_failed").alias("failed"))
    longest_first = Window.partitionBy("cluster").orderBy(F.desc("time_s"))
    at_risk = lengths.withColumn("at_risk", F.sum("_n").over(longest_first)).filter("failed > 0")
    surviving = F.product(1 - F.col("failed") / F.col("at_risk")).over(Window.partitionBy("cluster").orderBy("time_s"))
    return at_risk.select("cluster", "time_s", "at_risk", "failed", surviving.alias("survival"))


def suspect_nodes(jobs: DataFrame, domain: DataFrame, z: float = 3.0) -> DataFrame:
    """``(cluster, node_id, n_jobs, failed, expected_failed, spread, suspect)`` for
    every configured node.

    A job is expected to fail as often as its user's jobs do. A node is suspect
    if its jobs failed more often than that by ``z`` standard deviations. Jobs
    of one user on the same nodes are counted first, so a heavy user is a row
    per set of nodes.
    """
    has_failed = F.coalesce(C.exit_class("state").isin(*FAILURES), F.lit(False))
    rows = jobs.select("cluster", "username", "nodes", has_failed.cast("long").alias("_f"))
    share = rows.groupBy("cluster", "username").agg(F.avg("_f").alias("_p"))
    ranges = rows.filter("nodes is not null").select("cluster", "username", "_f", F.inline(C.merge_node_ranges("nodes")))
    ranges = ranges.groupBy("cluster", "username", "lo", "hi").agg(F.count("*").alias("n_jobs"), F.sum("_f").alias("failed")).join(share, ["cluster", "username"])
    ranges = ranges.withColumns({"_expected": F.col("n_jobs") * F.col("_p"), "_variance": F.col("n_jobs") * F.col("_p") * (1 - F.col("_p"))})
    sums = sums_per_node(ranges, domain, ["n_jobs", "failed", "_expected", "_variance"]).dropDuplicates(["cluster", "node_id"])
    used = lambda value: F.when(F.col("n_jobs") > 0, value).otherwise(0.0)
    out = sums.select("cluster", "node_id", "n_jobs", "failed", used(F.col("_expected")).alias("expected_failed"), used(F.sqrt(F.greatest("_variance", F.lit(0.0)))).alias("spread"))
    # Sums of shares are not exact; a node is no suspect for their last digits.
    return out.withColumn("suspect", F.col("failed") > F.col("expected_failed") + z * F.col("spread") + 1e-6)
