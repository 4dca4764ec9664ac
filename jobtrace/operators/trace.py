"""Job histories in the Standard Workload Format, which scheduling simulators replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrace.functions import columns as C
from jobtrace.operators.dependencies import resolve_parents
from jobtrace.operators.load import seconds
from jobtrace.operators.window import ordinal_in_cluster

STATUS = {"COMPLETED": 1, "CANCELLED": 5, "TIMEOUT": 0, "FAILED": 0, "NODE_FAIL": 0, "OUT_OF_MEMORY": 0}
#: The format's 18 fields in order; None is written as -1, as not recorded.
FIELDS = (
    "job_number", "submit_s", "wait_s", "run_s", "procs", None, None, "procs", "requested_s", None, "status",
    "user_id", "group_id", "executable_id", "queue_id", None, "preceding_job", None,
)


def workload_trace(jobs: DataFrame) -> DataFrame:
    """One row per row of the job table, numbered from 1 in each cluster by
    submission (ties by line); what is not known is -1."""
    timed = jobs.withColumn("_submit", seconds("submit_ts"))
    # Numbered hour by hour, so no task sorts a whole cluster.
    numbered = ordinal_in_cluster(timed, "_submit", 3600, ties=("line_no",)).withColumn("job_number", F.col("_ordinal") + 1)
    first = timed.groupBy("cluster").agg(F.min("_submit").alias("_first"))
    numbers = numbered.select("cluster", F.col("line_no").alias("anc"), F.col("job_number").alias("_before"))
    parents = resolve_parents(jobs).join(numbers, ["cluster", "anc"]).select("cluster", F.col("node").alias("line_no"), "_before")
    status = F.coalesce(*(F.when(C.exit_class("state") == name, code) for name, code in STATUS.items()), F.lit(-1))
    known = lambda value, kind: F.coalesce(value, F.lit(-1)).cast(kind)
    code = lambda name: F.when(F.col(name) >= 0, F.col(name) + 1)
    return numbered.join(F.broadcast(first), "cluster").join(parents, ["cluster", "line_no"], "left").select(
        "cluster", "job_number", "line_no",
        (F.col("_submit") - F.col("_first")).alias("submit_s"),
        known(F.col("wait_s"), "long").alias("wait_s"),
        known(F.col("run_s"), "long").alias("run_s"),
        known(F.col("n_nodes"), "int").alias("procs"),
        known(F.when(F.col("limit_s") != 0, F.col("limit_s")), "long").alias("requested_s"),
        status.cast("int").alias("status"),
        known(code("user_code"), "int").alias("user_id"),
        known(code("account_code"), "int").alias("group_id"),
        known(code("launcher_code"), "int").alias("executable_id"),
        known(code("partition_code"), "int").alias("queue_id"),
        known(F.col("_before"), "long").alias("preceding_job"),
    )


def write_traces(trace: DataFrame, folder: str) -> None:
    """A trace per cluster under ``folder``, its part files and their lines in order."""
    line = F.concat_ws(" ", *(F.col(f).cast("string") if f else F.lit("-1") for f in FIELDS))
    ordered = trace.repartitionByRange("cluster", "job_number").sortWithinPartitions("cluster", "job_number")
    ordered.select("cluster", line.alias("line")).write.partitionBy("cluster").text(folder)
