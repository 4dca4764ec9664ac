"""Workflows of jobs that wait on one another, and what decides how soon they finish.

Jobs are linked to the jobs they wait on. Most workflows are small and are
solved many to a task; one of very many jobs is solved layer by layer, each
job once all jobs before it are.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrace.operators.dependencies import resolve_parents
from jobtrace.session import materialize

#: Links of a workflow that one task solves.
SMALL = 100_000
#: Jobs and links of the small workflows that are handed to a task at once, on average.
PACK = 20_000
NODE = ("cluster", "line_no")


def awaited_jobs(submit_line: Column | str) -> Column:
    """All ids in the lists directly after ``afterany:`` and ``afterok:``."""
    lists = F.regexp_extract_all(submit_line, F.lit(r"(?:afterany|afterok):([0-9]+(?::[0-9]+)*)"), 1)
    return F.array_distinct(F.array_compact(F.transform(F.split(F.array_join(lists, ":"), ":"), lambda x: x.try_cast("long"))))


def workflow_ids(links: DataFrame) -> DataFrame:
    """``(cluster, line_no, workflow_id)`` of all linked rows; the id is the smallest
    line of all that are linked with each other, directly or not.

    Every row points to a smaller one of its workflow. Each round takes the
    smallest that its neighbours point to, then follows pointers twice, so that
    they span ever longer chains.
    """
    both = links.select("cluster", F.col("node").alias("a"), F.col("anc").alias("b"))
    both = materialize(both.unionAll(both.select("cluster", F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    points = materialize(both.groupBy("cluster", "a").agg(F.least("a", F.min("b")).alias("to")))
    while True:
        of = points.select("cluster", F.col("a").alias("b"), F.col("to").alias("near"))
        near = both.join(of, ["cluster", "b"]).groupBy("cluster", "a").agg(F.min("near").alias("near"))
        # A row also tells what it points to of the smallest it knows of, so whole trees move at once.
        told = points.join(near, ["cluster", "a"]).select("cluster", F.col("to").alias("a"), F.least("to", "near").alias("near")).groupBy("cluster", "a").agg(F.min("near").alias("told"))
        moved = points.join(near, ["cluster", "a"]).join(told, ["cluster", "a"], "left").select("cluster", "a", F.least("to", "near", "told").alias("to"))
        moved = materialize(moved)
        jump = moved.select("cluster", F.col("a").alias("to"), F.col("to").alias("further"))
        moved = materialize(moved.join(jump, ["cluster", "to"]).select("cluster", "a", F.col("further").alias("to")))
        changed = moved.join(points.withColumnRenamed("to", "before"), ["cluster", "a"]).filter("to != before")
        if changed.isEmpty():
            return moved.select("cluster", F.col("a").alias("line_no"), F.col("to").alias("workflow_id"))
        points = moved


def longest_path(runs: dict[int, int], before: dict[int, list[int]]) -> tuple[int, list[int]] | None:
    """The path of jobs that wait on one another with the largest sum of ``runs``, or
    None if jobs wait in a circle. ``before`` lists what each job waits on."""
    after, open_ = defaultdict(list), {node: len(before.get(node, ())) for node in runs}
    for node, parents in before.items():
        for parent in parents:
            after[parent].append(node)
    ready = [node for node, n in open_.items() if not n]
    best: dict[int, tuple[int, int | None]] = {}
    while ready:
        node = ready.pop()
        most, via = max(((best[p][0], p) for p in before.get(node, ())), default=(0, None))
        best[node] = most + runs[node], via
        for child in after[node]:
            open_[child] -= 1
            if not open_[child]:
                ready.append(child)
    if len(best) < len(runs):
        return None
    node = max(best, key=lambda n: best[n][0])
    total, path = best[node][0], []
    while node is not None:
        path.append(node)
        node = best[node][1]
    return total, path[::-1]


_PATHS = "cluster string, workflow_id long, critical_s long, path array<long>"


def _solved_in_tasks(rows: DataFrame, packs: int) -> DataFrame:
    """Paths of workflows whose rows ``(cluster, workflow_id, line_no, run_s,
    before)`` fit into a task. As most have a few jobs only, they are handed over
    in ``packs`` of many workflows."""

    def solve(table: pa.Table) -> pa.Table:
        runs, before = defaultdict(dict), defaultdict(dict)
        for cluster, workflow, line, run_s, parents in zip(*(table[c].to_pylist() for c in ("cluster", "workflow_id", "line_no", "run_s", "before"))):
            runs[cluster, workflow][line], before[cluster, workflow][line] = run_s, parents
        found = [longest_path(runs[key], before[key]) or (None, None) for key in runs]
        clusters, workflows = zip(*runs)
        totals, paths = zip(*found)
        return pa.table([pa.array(clusters, pa.string()), pa.array(workflows, pa.int64()), pa.array(totals, pa.int64()), pa.array(paths, pa.list_(pa.int64()))], names=["cluster", "workflow_id", "critical_s", "path"])

    return rows.groupBy(F.pmod(F.xxhash64("cluster", "workflow_id"), F.lit(packs)).alias("pack")).applyInArrow(solve, _PATHS)


def _solved_in_layers(rows: DataFrame) -> DataFrame:
    """The same for workflows of any size: each round solves the jobs whose
    predecessors are all solved. What stays unsolved waits in a circle."""
    links = rows.select("cluster", "line_no", F.explode("before").alias("anc"))
    solved = materialize(rows.filter(F.size("before") == 0).select(*NODE, F.col("run_s").alias("best"), F.lit(None).cast("long").alias("via")))
    layers, waiting = [solved], rows.filter(F.size("before") > 0)
    arrived = rows.limit(0).select(*NODE, F.lit(0).cast("long").alias("n"), F.struct(F.lit(0).cast("long").alias("best"), F.lit(0).cast("long").alias("via")).alias("most"))
    while not solved.isEmpty():
        new = links.join(solved.select("cluster", F.col("line_no").alias("anc"), "best"), ["cluster", "anc"])
        new = new.groupBy(*NODE).agg(F.count("*").alias("n"), F.max(F.struct("best", F.col("anc").alias("via"))).alias("most"))
        arrived = materialize(arrived.unionByName(new).groupBy(*NODE).agg(F.sum("n").alias("n"), F.max("most").alias("most")))
        ready = waiting.join(arrived, list(NODE)).filter(F.size("before") == F.col("n"))
        solved = materialize(ready.select(*NODE, (F.col("run_s") + F.col("most.best")).alias("best"), F.col("most.via").alias("via")))
        arrived = materialize(arrived.join(solved, list(NODE), "left_anti"))
        layers.append(solved)
    whole = layers[0]
    for layer in layers[1:]:
        whole = whole.unionByName(layer)
    whole = materialize(whole.join(rows.select(*NODE, "workflow_id"), list(NODE)))
    counts = rows.groupBy("cluster", "workflow_id").count().join(whole.groupBy("cluster", "workflow_id").agg(F.count("*").alias("_solved")), ["cluster", "workflow_id"], "left")
    last = whole.groupBy("cluster", "workflow_id").agg(F.max_by(F.struct("line_no", "best", "via"), "best").alias("_last"))
    complete = counts.filter(F.col("count") == F.col("_solved")).join(last, ["cluster", "workflow_id"])
    # Walks all paths back at once, a job a round.
    at = materialize(complete.select("cluster", "workflow_id", F.col("_last.best").alias("critical_s"), F.lit(0).alias("_step"), F.col("_last.line_no").alias("line_no"), F.col("_last.via").alias("via")))
    steps = [at]
    while not at.filter("via is not null").isEmpty():
        before = whole.select("cluster", F.col("line_no").alias("_at"), F.col("via").alias("_via"))
        at = materialize(at.filter("via is not null").join(before, [at["cluster"] == before["cluster"], F.col("via") == F.col("_at")]).select(
            at["cluster"], "workflow_id", "critical_s", (F.col("_step") - 1).alias("_step"), F.col("_at").alias("line_no"), F.col("_via").alias("via")))
        steps.append(at)
    path = steps[0]
    for step in steps[1:]:
        path = path.unionByName(step)
    paths = path.groupBy("cluster", "workflow_id").agg(F.first("critical_s").alias("critical_s"), F.sort_array(F.collect_list(F.struct("_step", "line_no"))).alias("_path"))
    found = paths.select("cluster", "workflow_id", "critical_s", F.transform("_path", lambda x: x["line_no"]).alias("path"))
    return counts.select("cluster", "workflow_id").join(found, ["cluster", "workflow_id"], "left")


def workflow_critical_path(jobs: DataFrame, small: int = SMALL) -> DataFrame:
    """``(cluster, workflow_id, n_jobs, span_s, critical_s, critical_path)`` of all
    workflows. ``jobs`` are job rows with their ``submit_line``.

    A job waits on all ids that its submit line lists; an id means the last
    row with this label. The path is null where jobs wait in a circle.
    """
    links = resolve_parents(materialize(jobs.select("cluster", "line_no", "job_id", "job_label", F.explode_outer(awaited_jobs("submit_line")).alias("parent_id"))))
    links = materialize(links.select("cluster", "node", "anc").distinct())
    before = links.groupBy("cluster", F.col("node").alias("line_no")).agg(F.collect_list("anc").alias("before"))
    rows = workflow_ids(links).join(jobs.select(*NODE, "job_id", "run_s", "submit_ts", "finish_ts"), list(NODE)).join(before, list(NODE), "left")
    rows = materialize(rows.withColumn("before", F.coalesce("before", F.array().cast("array<long>"))))
    span = F.timestamp_diff("SECOND", F.min("submit_ts"), F.max("finish_ts"))
    sizes = materialize(rows.groupBy("cluster", "workflow_id").agg(F.count("*").alias("n_jobs"), span.alias("span_s"), F.sum(F.size("before") + 1).alias("_size")))
    columns = ["cluster", "workflow_id", "line_no", "run_s", "before"]
    of = lambda condition: rows.join(sizes.filter(condition).select("cluster", "workflow_id"), ["cluster", "workflow_id"], "left_semi").select(columns)
    (in_small,) = sizes.filter(F.col("_size") <= small).agg(F.coalesce(F.sum("_size"), F.lit(0))).first()
    paths = _solved_in_tasks(of(F.col("_size") <= small), in_small // PACK + 1)
    if not sizes.filter(F.col("_size") > small).isEmpty():
        paths = paths.unionByName(_solved_in_layers(materialize(of(F.col("_size") > small))))
    paths = materialize(paths)
    # The jobs' ids in place of their lines.
    steps = paths.select("cluster", "workflow_id", F.posexplode("path").alias("_nth", "line_no")).join(rows.select(*NODE, "job_id"), list(NODE))
    ids = steps.groupBy("cluster", "workflow_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("_nth", "job_id"))), lambda x: x["job_id"]).alias("critical_path"))
    return sizes.drop("_size").join(paths.drop("path"), ["cluster", "workflow_id"], "left").join(ids, ["cluster", "workflow_id"], "left").select(
        "cluster", "workflow_id", "n_jobs", "span_s", "critical_s", "critical_path"
    )
