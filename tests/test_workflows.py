"""Critical paths against a plain search on random links."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobtrace.operators import workflows
from jobtrace.operators.workflows import awaited_jobs, workflow_critical_path

START = dt.datetime(2025, 1, 6)


def test_ids_that_a_job_waits_on(spark):
    cases = {
        "sbatch -d afterok:5:6|afterany:7 x": [5, 6, 7], "afterok:5:x afterany:": [5], "afternotok:1 after:2": [], "x": [],
        "afterok:5 afterok:5:05": [5], "afterok:99999999999999999999:3": [3], None: None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select("v", awaited_jobs("v").alias("ids")).collect()
    assert {r.v: r.ids for r in rows} == cases


def random_jobs(rng, n):
    rows = []
    for i in range(n):
        wanted = [rng.randrange(n + 3) if rng.random() < 0.1 else rng.randrange(i + 1) for _ in range(rng.choice([0, 0, 1, 1, 2, 3]))]
        # Some labels stand on two lines, of which the last counts.
        label = i - 1 if i % 17 == 5 else i
        rows.append(("c", i, 1000 + label, str(label), rng.randint(1, 500), START + dt.timedelta(seconds=i), START + dt.timedelta(seconds=i + rng.randint(5, 900)),
                     f"sbatch --dependency=afterok:{':'.join(map(str, wanted))} x" if wanted else rng.choice(["sbatch x", None])))
    return rows


def plain(rows):
    line = {r[3]: r[1] for r in rows}
    parents = {r[1]: {line[x] for x in (r[7] or "").partition("afterok:")[2].partition(" ")[0].split(":") if x in line} for r in rows}
    near = defaultdict(set)
    for child, of in parents.items():
        for parent in of:
            near[child].add(parent)
            near[parent].add(child)
    run, found, seen = {r[1]: r[4] for r in rows}, {}, set()
    for start in sorted(near):
        if start in seen:
            continue
        group, open_ = set(), [start]
        while open_:
            if (node := open_.pop()) not in group:
                group.add(node)
                open_ += near[node]
        seen |= group
        best = {}
        for _ in group:
            for node in group - best.keys():
                if parents[node] <= best.keys():
                    best[node] = run[node] + max((best[p] for p in parents[node]), default=0)
        found[start] = group, max(best.values()) if len(best) == len(group) else None
    return found, parents


@pytest.mark.parametrize("seed, small", [(1, 100_000), (2, 100_000), (3, 8)])
def test_random_workflows(spark, seed, small):
    rows = random_jobs(random.Random(seed), 60)
    jobs = spark.createDataFrame(rows, "cluster string, line_no long, job_id long, job_label string, run_s long, submit_ts timestamp_ntz, finish_ts timestamp_ntz, submit_line string")
    want, parents = plain(rows)
    found = {r.workflow_id: r for r in workflow_critical_path(jobs, small).collect()}
    assert found.keys() == want.keys()
    for start, (group, critical) in want.items():
        r = found[start]
        span = (max(rows[i][6] for i in group) - min(rows[i][5] for i in group)).total_seconds()
        assert (r.n_jobs, r.span_s, r.critical_s) == (len(group), span, critical)
        if critical is None:
            assert r.critical_path is None
        else:
            lines = {rows[i][2]: i for i in sorted(group)}
            both = [[i for i in group if rows[i][2] == job] for job in r.critical_path]
            assert len(lines) and any_path(both, parents, {i: rows[i][4] for i in group}, critical)


def any_path(choices, parents, run, total):
    """Whether some row of each job in turn waits on the one before, with this sum of runs."""
    sums = {i: {run[i]} for i in choices[0]}
    for rows in choices[1:]:
        sums = {i: {s + run[i] for p in parents[i] for s in sums.get(p, ())} for i in rows}
    return any(total in s for s in sums.values())


def test_small_workflows_are_solved_many_at_a_time(spark):
    rows = [("c", i, i, str(i), 5, START, START + dt.timedelta(seconds=5), f"sbatch -d afterok:{i - 1} x" if i % 2 else "sbatch x") for i in range(400)]
    jobs = spark.createDataFrame(rows, "cluster string, line_no long, job_id long, job_label string, run_s long, submit_ts timestamp_ntz, finish_ts timestamp_ntz, submit_line string")
    linked = jobs.select("cluster", (F.col("line_no") - F.col("line_no") % 2).alias("workflow_id"), "line_no", "run_s", F.when(F.col("line_no") % 2 == 1, F.array(F.col("line_no") - 1)).otherwise(F.array().cast("array<long>")).alias("before"))
    found = workflows._solved_in_tasks(linked, packs=1).collect()
    assert sorted((r.workflow_id, r.critical_s, r.path) for r in found) == [(i, 10, [i, i + 1]) for i in range(0, 400, 2)]
    assert workflow_critical_path(jobs).filter("n_jobs = 2 and critical_s = 10").count() == 200
