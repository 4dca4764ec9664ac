"""Queries for cluster operators against plain counts, second by second or job by job."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobtrace.operators import comparison, free_nodes, node_failures, workloads
from jobtrace.plans import report
from jobtrace.sources import tables

START = dt.datetime(2025, 1, 6)
CONFIG = "cluster string, node_count int, count2 int"
JOBS = "cluster string, line_no long, username string, account string, purpose string, state string, start_ts timestamp_ntz, finish_ts timestamp_ntz, n_nodes int, nodes array<struct<lo:int,hi:int>>, failed_node string"


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def made_jobs(rng, n, span, nodes=12):
    rows = []
    for i in range(n):
        s = rng.randrange(span)
        lo = rng.randrange(nodes)
        rows.append((
            "c", i, rng.choice("xyz"), rng.choice(["a", "b", None]), rng.choice(["job", "job", "reservation"]), rng.choice(["COMPLETED", "COMPLETED", "FAILED"]),
            at(s), at(s + rng.randint(1, 3000)), rng.choice([None, 1, 3, 5]), [(lo, min(lo + rng.randint(0, 4), nodes + 2))], rng.choice([None] * 9 + [f"nid00{lo}"]),
        ))
    return rows + rows[:3]


@pytest.fixture(scope="module")
def day(spark):
    rng = random.Random(8)
    rows = made_jobs(rng, 60, 90_000)
    now = spark.createDataFrame([("c", at(88_000))], "cluster string, as_of timestamp_ntz")
    return rows, spark.createDataFrame(rows, JOBS), now


def test_idle_time_second_by_second(spark, day):
    rows, jobs, now = day
    rng = random.Random(9)
    text = lambda t: at(t).isoformat()
    waits = []
    for _ in range(40):
        s = rng.randrange(80_000)
        waits.append((text(s), rng.choice(["Unknown", None, text(s + rng.randint(0, 9000)), text(s - 5)]), rng.choice(["1", "2", "4", "6", "0", None, "x"])))
    waits.append(("Unknown", "Unknown", "2"))
    scan = spark.createDataFrame([("c", *w, at(88_000)) for w in waits], "cluster string, eligible string, start string, nnodes string, generated_at timestamp_ntz")
    found = free_nodes.idle_while_queued(jobs, scan, now, spark.createDataFrame([("c", 5, 2)], CONFIG)).collect()

    running, waiting = [0] * 180_000, defaultdict(Counter)
    second = lambda t: int((t - START).total_seconds())
    for r in rows:
        if r[4] != "reservation" and r[8]:
            for t in range(second(r[6]), second(r[7])):
                running[t] += r[8]
    for eligible, start, nodes in waits:
        if eligible != "Unknown" and start and nodes in ("1", "2", "4", "6"):
            end = 88_000 if start == "Unknown" else second(dt.datetime.fromisoformat(start))
            for t in range(second(dt.datetime.fromisoformat(eligible)), min(end, 88_000)):
                waiting[t][int(nodes)] += 1
    want = defaultdict(lambda: [0, 0])
    for t in range(88_000):
        idle = max(7 - running[t], 0)
        want[t // 86_400][0] += idle
        want[t // 86_400][1] += min(idle, sum(n * k for n, k in waiting[t].items() if n <= idle))
    assert {(r.day - START.date()).days: [r.idle_node_s, r.usable_node_s] for r in found} == want


def test_free_rows_of_nodes(spark, day):
    rows, jobs, now = day
    panels = [(0, 6), (9, 12), (5, 7)]
    domain = spark.createDataFrame([("c", k, a, b) for k, (a, b) in enumerate(panels)], "cluster string, panel int, lo int, hi int")
    found = sorted(free_nodes.free_node_blocks(jobs, now, domain).collect(), key=lambda r: r.from_ts)

    def state(t):
        busy = {i for r in rows if r[6] <= t < r[7] for lo, hi in r[9] for i in range(lo, hi + 1)}
        runs = ["".join(".#"[i in busy] for i in range(a, b + 1)) for a, b in panels]
        return len({i for a, b in panels for i in range(a, b + 1)} - busy), max(len(run) for text in runs for run in text.split("#"))

    times = sorted({t for r in rows for t in (r[6], r[7]) if t < at(88_000)})
    want = []
    for t in times:
        if not want or want[-1][1:] != state(t):
            want.append((t, *state(t)))
    assert [(r.from_ts, r.free_nodes, r.longest_free) for r in found] == want
    assert [r.to_ts for r in found] == [t for t, *_ in want[1:]] + [at(88_000)]


def test_survival_of_a_worked_example(spark):
    events = [(0, None), (10, "nid1"), (10, "nid1"), (30, "nid1"), (20, "nid2"), (50, "nid9"), (200, "nid0")]
    rows = [("c", k, "x", None, "job", "COMPLETED", at(t), at(t + 1), 1, None, node) for k, (t, node) in enumerate(events)]
    now = spark.createDataFrame([("c", at(100))], "cluster string, as_of timestamp_ntz")
    domain = spark.createDataFrame([("c", 1, 0, 2)], "cluster string, panel int, lo int, hi int")
    found = node_failures.node_survival(spark.createDataFrame(rows, JOBS), now, domain).orderBy("time_s").collect()
    # Lifetimes: node 0 lasts 100; node 1 fails after 10 and 20 and lasts 70; node 2 fails after 20 and lasts 80.
    assert [tuple(r)[1:4] for r in found] == [(10, 6, 1), (20, 5, 2)]
    assert [r.survival for r in found] == pytest.approx([5 / 6, 5 / 6 * 3 / 5])


def test_suspect_nodes_against_a_plain_count(spark, day):
    rows, jobs, _ = day
    domain = spark.createDataFrame([("c", 1, 0, 20)], "cluster string, panel int, lo int, hi int")
    share = {u: sum(r[5] == "FAILED" for r in rows if r[2] == u) / sum(r[2] == u for r in rows) for u in "xyz"}
    for z in (0.5, 3.0):
        found = {r.node_id: r for r in node_failures.suspect_nodes(jobs, domain, z).collect()}
        assert sorted(found) == list(range(21))
        for node, r in found.items():
            on = [x for x in rows if any(lo <= node <= hi for lo, hi in x[9])]
            failed, expected = sum(x[5] == "FAILED" for x in on), sum(share[x[2]] for x in on)
            spread = math.sqrt(sum(share[x[2]] * (1 - share[x[2]]) for x in on))
            assert (r.n_jobs, r.failed) == (len(on), failed)
            assert (r.expected_failed, r.spread) == pytest.approx((expected, spread), abs=1e-9)
            assert r.suspect == (failed > expected + z * spread)


def test_profiles_in_parts_find_the_same_jobs(spark):
    rng = random.Random(6)
    rows = [("c", i, f"run #{i % 2}", rng.choice([100, 110, 120, 130]) if i % 97 else 9000, 0.0 if i % 3 else 5.0) for i in range(3000)]
    jobs = spark.createDataFrame(rows, "cluster string, line_no long, pattern string, run_s long, watts_per_node double")
    values = workloads.measured(jobs)
    parts = [workloads.profiles(values.filter(F.col("line_no") % 3 == k)) for k in range(3)]
    merged = workloads.merge_profiles(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    for known in (workloads.profiles(values), merged):
        found = workloads.unusual_jobs(values, known).collect()
        assert sorted(r.line_no for r in found) == list(range(0, 3000, 97)) and {r.metric for r in found} == {"run_s"}
    assert workloads.unusual_jobs(values, merged, min_jobs=2000).count() == 0


def test_quartiles_stay_within_one_rank_in_a_hundred(spark, data_root):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    path = f"{data_root}/sf0.01"
    text = report.inputs.scan(spark, path).select("cluster", "line_no", workloads.command_pattern("submit_line").alias("pattern"))
    values = workloads.measured(report.inputs.jobs(spark, path).filter("launcher is not null").join(text, ["cluster", "line_no"]))
    limits = {tuple(r)[:3]: r for r in workloads.profiles(values).select(*workloads.KEYS, "n", *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(n) for q, n in ((0.25, "q1"), (0.75, "q3")))).collect()}
    groups = defaultdict(list)
    for r in values.collect():
        groups[r.cluster, r.pattern, r.metric].append(r.value)
    for key, found in groups.items():
        for q, value in ((0.25, limits[key].q1), (0.75, limits[key].q3)):
            assert sum(v < value for v in found) <= (q + 0.01) * len(found) and sum(v <= value for v in found) >= (q - 0.01) * len(found)


def test_text_and_delimited_exports_differ_as_made(spark):
    header = "JobIDRaw  User  State\n-------- ------ -----"
    files = [("t", "c", "text", START, header), ("d", "c", "delim", START, "'JobIDRaw,State,Account,User,'"), ("alone", "e", "text", START, header)]
    lines = [
        ("t", 1, "1        ann    DONE "), ("d", 1, "'1,DONE,a,ann,'"),
        ("t", 2, "2        benja+ DONE "), ("d", 2, "'2,DONE,a,benjamin,'"),
        ("t", 3, "3        benja+ DONE "), ("d", 3, "'3,DONE,a,bernard,'"),
        ("t", 4, "4        o'c,d  None "), ("d", 4, "'4,,a,oc|d,'"),
        ("t", 5, "5        ann    DONE "), ("d", 6, "'6,DONE,a,ann,'"),
        ("t", 7, "7        old    DONE "), ("t", 8, "7        new    WAIT "), ("d", 7, "'7,DONE,a,new,'"),
        ("t", 9, "abc      ann    DONE "), ("t", 10, ""), ("d", 10, "'8,cut"), ("alone", 1, "1        ann    DONE "),
    ]
    made = lambda rows, schema: spark.createDataFrame(rows, schema)
    compared = comparison.compare_exports(
        made(lines, "file_name string, line_no long, line string"), made(files, "file_name string, cluster string, format string, generated_at timestamp_ntz, header string")
    )
    # Whole lines are not sorted before they are sent to where their job's lines are.
    assert "SortAggregate" not in compared._jdf.queryExecution().executedPlan().toString()
    found = compared.collect()
    assert sorted(map(tuple, found)) == [
        ("c", 3, "User", "benja+", "bernard"), ("c", 5, "JobIDRaw", "5", None), ("c", 6, "JobIDRaw", None, "6"), ("c", 7, "State", "WAIT", "DONE"),
    ]
