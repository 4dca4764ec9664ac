"""Operators checked against brute force on small made-up rows and on the test tables."""

import pyspark.sql.functions as F

from jobtrace.operators import load
from jobtrace.operators.dependencies import chain_heads
from jobtrace.operators.jobs import attach_scores, cluster_maxima
from jobtrace.plans import inputs, report, summaries


def test_chain_heads_cycles_missing_parents_and_depth(spark):
    # Made-up rows: 1 <- 2 <- 3 <- 4 chain, 5 names an absent parent,
    # 6 <-> 7 form a cycle, 8 points into the cycle, 9 names itself.
    rows = [
        ("c", 1, 1, "1", None), ("c", 2, 2, "2", 1), ("c", 3, 3, "3", 2), ("c", 4, 4, "4", 3),
        ("c", 5, 5, "5", 999), ("c", 6, 6, "6", 7), ("c", 7, 7, "7", 6), ("c", 8, 8, "8", 6),
        ("c", 9, 9, "9", 9), ("d", 1, 1, "1", 2),
    ]
    jobs = spark.createDataFrame(rows, "cluster string, line_no long, job_id long, job_label string, parent_id long")
    got = {(r["cluster"], r["line_no"]): (r["chain_head"], r["depth"]) for r in chain_heads(jobs).collect()}
    assert got[("c", 1)] == (1, 0)
    assert got[("c", 4)] == (1, 3)
    assert got[("c", 5)] == (5, 0)
    assert got[("c", 6)] == (None, None)
    assert got[("c", 8)] == (None, None)
    assert got[("c", 9)] == (None, None)
    assert got[("d", 1)] == (1, 0)


def test_deep_chain(spark):
    n = 300
    rows = [("c", i, i, str(i), i - 1 if i > 1 else None) for i in range(1, n + 1)]
    jobs = spark.createDataFrame(rows, "cluster string, line_no long, job_id long, job_label string, parent_id long")
    got = {r["line_no"]: (r["chain_head"], r["depth"]) for r in chain_heads(jobs).collect()}
    assert all(got[i] == (1, i - 1) for i in range(1, n + 1))


def test_power_score_rule(spark):
    codes = spark.createDataFrame([("a", "account", "x", 0), ("b", "account", "x", 0)], "cluster string, attribute string, value string, code int")
    scored = lambda jobs: attach_scores(jobs, cluster_maxima(jobs, codes))
    base = "cluster string, line_no long, eligible_wait_s long, wasted_s long, account_code int, watts_per_node double"
    two = spark.createDataFrame([("a", 1, 0, 0, 0, 100.0), ("a", 2, 0, 0, 0, 200.0)], base)
    three = spark.createDataFrame([("b", 1, 0, 0, 0, 100.0), ("b", 2, 0, 0, 0, 200.0), ("b", 3, 0, 0, 0, None)], base)
    got2 = sorted(r["power_score"] for r in scored(two).collect())
    got3 = [r["power_score"] for r in scored(three).orderBy("line_no").collect()]
    assert got2 == [100.0, 200.0]
    assert got3 == [50.0, 100.0, 0.0]


def test_timeline_area_equals_summary(spark, data_root):
    d = f"{data_root}/sf0.01"
    steps = report.utilization_timeline(spark, d)
    area = steps.groupBy("cluster").agg(
        F.sum(F.col("busy_nodes") * F.timestamp_diff("SECOND", F.col("t"), F.col("next_t"))).alias("area")
    )
    summary = report.utilization_summary(spark, d)
    got = {r["cluster"]: r["area"] for r in area.collect()}
    want = {r["cluster"]: r["busy_node_s"] for r in summary.collect()}
    assert got == want
    # Steps tile the window: each row's next_t is the following row's t.
    rows = sorted(steps.collect(), key=lambda r: (r["cluster"], r["t"]))
    for a, b in zip(rows, rows[1:]):
        if a["cluster"] == b["cluster"]:
            assert a["next_t"] == b["t"]


def test_bucketed_utilization_sums_to_whole(spark, data_root):
    d = f"{data_root}/sf0.01"
    whole = {r["cluster"]: r["busy_node_s"] for r in report.utilization_summary(spark, d).collect()}
    parts = report.utilization_summary(spark, d, bucket_s=6 * 3600).groupBy("cluster").agg(F.sum("busy_node_s").alias("s"))
    assert {r["cluster"]: r["s"] for r in parts.collect()} == whole


def test_double_booking_brute_force(spark, data_root):
    d = f"{data_root}/sf0.001"
    jobs = inputs.jobs(spark, d)
    got = {(r["cluster"], r["line_no_a"], r["line_no_b"]): (r["shared_nodes"], r["overlap_from"], r["overlap_to"])
           for r in load.node_double_booking(jobs).collect()}
    rows = jobs.filter(F.col("nodes").isNotNull()).select("cluster", "line_no", "nodes", "start_ts", "finish_ts").collect()
    want = {}
    for a in rows:
        ids_a = {i for r in a["nodes"] for i in range(r["lo"], r["hi"] + 1)}
        for b in rows:
            if a["cluster"] != b["cluster"] or a["line_no"] >= b["line_no"]:
                continue
            s, e = max(a["start_ts"], b["start_ts"]), min(a["finish_ts"], b["finish_ts"])
            if (e - s).total_seconds() < 1:
                continue
            shared = ids_a & {i for r in b["nodes"] for i in range(r["lo"], r["hi"] + 1)}
            if shared:
                want[(a["cluster"], a["line_no"], b["line_no"])] = (len(shared), s, e)
    assert got == want


def test_double_booking_of_long_runs_equal_starts_and_several_ranges(spark):
    jobs = spark.sql("""
        select 'c' cluster, line_no, line_no + 100 job_id, nodes, cast(a as timestamp_ntz) start_ts, cast(b as timestamp_ntz) finish_ts from values
        (1L, array(named_struct('lo', 0, 'hi', 99)), '2025-01-01 00:00:00', '2025-01-09 00:00:00'),
        (2L, array(named_struct('lo', 30, 'hi', 33)), '2025-01-03 10:00:00', '2025-01-03 10:00:01'),
        (3L, array(named_struct('lo', 90, 'hi', 95), named_struct('lo', 10, 'hi', 12)), '2025-01-01 00:00:00', '2025-01-02 06:00:00'),
        (4L, array(named_struct('lo', 12, 'hi', 91)), '2025-01-02 05:59:59', '2025-01-03 10:00:00'),
        (5L, array(named_struct('lo', 30, 'hi', 33)), '2025-01-03 10:00:00', '2025-01-03 12:00:00')
        t(line_no, nodes, a, b)""")
    pairs = load.node_double_booking(jobs)
    got = {tuple(r) for r in pairs.selectExpr("line_no_a", "line_no_b", "job_id_a", "job_id_b", "shared_nodes", "string(overlap_from)", "string(overlap_to)").collect()}
    assert got == {
        (1, 2, 101, 102, 4, "2025-01-03 10:00:00", "2025-01-03 10:00:01"),
        (1, 3, 101, 103, 9, "2025-01-01 00:00:00", "2025-01-02 06:00:00"),
        (1, 4, 101, 104, 80, "2025-01-02 05:59:59", "2025-01-03 10:00:00"),
        (1, 5, 101, 105, 4, "2025-01-03 10:00:00", "2025-01-03 12:00:00"),
        (2, 5, 102, 105, 4, "2025-01-03 10:00:00", "2025-01-03 10:00:01"),
        (3, 4, 103, 104, 3, "2025-01-02 05:59:59", "2025-01-02 06:00:00"),
    }
    # Only pairs with a job of several ranges are summed up; the others are not sent anywhere.
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union") and plan.count("Aggregate") == 1


def test_approximate_percentiles_within_tolerance(spark, data_root):
    d = f"{data_root}/sf0.01"
    approx = summaries.wait_percentiles_approx(spark, d).collect()
    waits = {}
    for r in inputs.jobs(spark, d).filter(F.col("wait_s").isNotNull()).select("cluster", "partition_name", "wait_s").collect():
        waits.setdefault((r["cluster"], r["partition_name"]), []).append(r["wait_s"])
    for row in approx:
        values = sorted(waits[(row["cluster"], row["partition_name"])])
        n = len(values)
        assert row["n_jobs"] == n
        for q, col in [(0.5, "p50_wait_s"), (0.9, "p90_wait_s"), (0.99, "p99_wait_s")]:
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_distinct_users_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = summaries.distinct_users_approx(spark, d)
    scan = inputs.scan(spark, d)
    from jobtrace.functions.columns import parse_timestamp

    exact = scan.select("cluster", F.to_date(parse_timestamp("submit")).alias("day"), "user_name").filter(
        F.col("day").isNotNull() & F.col("user_name").isNotNull()
    ).groupBy("cluster", "day").agg(F.countDistinct("user_name").alias("exact"))
    bad = got.join(exact, ["cluster", "day"]).filter(
        (F.abs(F.col("n_users") - F.col("exact")) > 0.05 * F.col("exact")) | (F.col("n_users") < 1)
    )
    assert bad.count() == 0


def test_window_phases_are_disjoint_and_complete(spark, data_root):
    d = f"{data_root}/sf0.01"
    r = report.report_inputs(spark, d)
    rows = r.rows.groupBy("cluster", "line_no").count()
    assert rows.filter("count > 1").count() == 0
    assert r.rows.filter(F.col("phase").isNull()).count() == 0


def test_report_rerun_points_at_new_outputs(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    target = str(tmp_path / "report")
    first = sorted(tuple(r) for r in report.write_report(spark, d, target).collect())
    second = sorted(tuple(r) for r in report.write_report(spark, d, target).collect())
    assert first == second
    current = report.current_report(spark, target)
    counts = sorted(
        (r["cluster"], r["view"], r["count"]) for r in current.groupBy("cluster", "view").count().collect()
    )
    assert counts == sorted((c, v, n) for c, v, _, _, n in second if n > 0)


def test_window_anchor_max_never_earlier(spark, data_root):
    d = f"{data_root}/sf0.01"
    last = {r["cluster"]: r["window_end"] for r in report.report_window(spark, d).collect()}
    latest = {r["cluster"]: r["window_end"] for r in report.report_window(spark, d, anchor="max").collect()}
    assert set(last) == set(latest)
    assert all(latest[c] >= last[c] for c in last)
