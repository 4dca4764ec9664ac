"""Dependency chains: the first job of each job's chain of parents.

A job names at most one parent (``--dependency=afterok:<id>``), so the parent
links form a forest, possibly with cycles. The head of every chain is found by
pointer doubling: each round joins the still-unresolved links with the link
table itself, so a pointer jumps 1, 2, 4, ... steps and any chain of depth
``d`` resolves in about ``log2(d)`` joins. No depth cap applies.

Every round only touches the rows that have a parent and are not yet
resolved; the link table is written to the shared folder each round so
lineage stays short and a lost executor costs one round, not the whole walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrace.session import materialize


def resolve_parents(jobs: DataFrame) -> DataFrame:
    """Links ``(cluster, node, anc, anc_job)``: each row with a parent id to the
    row whose job label equals that id in decimal (the greatest line if several)."""
    rows = jobs.select("cluster", "line_no", "job_id", "job_label", "parent_id")
    children = rows.filter(F.col("parent_id").isNotNull()).select(
        "cluster", F.col("line_no").alias("node"), F.col("parent_id").cast("string").alias("_label")
    )
    wanted = children.select("cluster", F.col("_label").alias("job_label")).distinct()
    index = (
        rows.join(wanted, ["cluster", "job_label"], "left_semi")
        .groupBy("cluster", "job_label")
        .agg(F.max("line_no").alias("anc"), F.max_by("job_id", "line_no").alias("anc_job"))
        .withColumnRenamed("job_label", "_label")
    )
    return children.join(index, ["cluster", "_label"]).drop("_label")


def chain_heads(jobs: DataFrame) -> DataFrame:
    """``(cluster, line_no, job_id, chain_head, depth)`` for every job row."""
    return with_chain_heads(jobs.select("cluster", "line_no", "job_id"), jobs)


def with_chain_heads(rows: DataFrame, jobs: DataFrame) -> DataFrame:
    """``rows`` of ``jobs`` with the ``chain_head`` and ``depth`` of each.

    A row without a resolvable parent heads its own chain at depth 0. A row
    whose walk revisits a row (a cycle, or a path into one) gets null head and
    depth. Needs a checkpoint folder on the session.
    """
    links = materialize(resolve_parents(jobs))
    has_link = links.select("cluster", F.col("node").alias("anc"), F.lit(True).alias("_linked"))
    state = (
        links.join(has_link, ["cluster", "anc"], "left")
        .select("cluster", "node", "anc", "anc_job", F.lit(1).alias("dist"),
                F.col("_linked").isNull().alias("done"))
    )
    state = materialize(state)
    previous = None
    while True:
        active = state.filter(~F.col("done"))
        n_active = active.count()
        if n_active == 0 or n_active == previous:
            break
        previous = n_active
        ahead = state.select(
            "cluster",
            F.col("node").alias("anc"),
            F.col("anc").alias("_anc"),
            F.col("anc_job").alias("_anc_job"),
            F.col("dist").alias("_dist"),
            F.col("done").alias("_done"),
        )
        stepped = active.join(ahead, ["cluster", "anc"]).select(
            "cluster",
            "node",
            F.col("_anc").alias("anc"),
            F.col("_anc_job").alias("anc_job"),
            (F.col("dist") + F.col("_dist")).alias("dist"),
            F.col("_done").alias("done"),
        )
        state = materialize(state.filter(F.col("done")).unionByName(stepped))

    resolved = state.select(
        "cluster",
        F.col("node").alias("line_no"),
        F.lit(True).alias("_linked"),
        F.when(F.col("done"), F.col("anc_job")).alias("_head"),
        F.when(F.col("done"), F.col("dist")).alias("_depth"),
    )
    return rows.join(resolved, ["cluster", "line_no"], "left").select(
        *rows.columns,
        F.when(F.col("_linked").isNull(), F.col("job_id")).otherwise(F.col("_head")).alias("chain_head"),
        F.when(F.col("_linked").isNull(), F.lit(0)).otherwise(F.col("_depth")).cast("int").alias("depth"),
    )


def chain_stats(jobs: DataFrame) -> DataFrame:
    """Per chain (cluster, head) with at least two rows: size, depth, node time
    and span from the first submit to the last finish. ``jobs`` know their chain."""
    node_s = F.coalesce(F.col("n_nodes"), F.lit(0)).cast("long") * F.col("run_s")
    return (
        jobs.filter(F.col("chain_head").isNotNull()).groupBy("cluster", "chain_head")
        .agg(
            F.count("*").alias("n_jobs"),
            F.max("depth").cast("int").alias("max_depth"),
            F.sum(node_s).cast("long").alias("node_s"),
            F.min("submit_ts").alias("first_submit"),
            F.max("finish_ts").alias("last_finish"),
        )
        .filter(F.col("n_jobs") >= 2)
        .withColumn("span_s", F.timestamp_diff("SECOND", F.col("first_submit"), F.col("last_finish")))
    )
