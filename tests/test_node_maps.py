"""Node-level outputs against plain Python over the collected rows of a small table."""

import datetime as dt

import pytest

from jobtrace.plans import report


@pytest.fixture(scope="module")
def small(spark, data_root):
    d = f"{data_root}/sf0.001"
    r = report.report_inputs(spark, d)
    window = {w["cluster"]: (w["window_start"], w["window_end"]) for w in r.window.collect()}
    panels = {}
    for p in r.domain.collect():
        panels.setdefault(p["cluster"], []).append((p["panel"], p["lo"], p["hi"]))
    jobs = r.jobs.select("cluster", "line_no", "job_id", "purpose", "n_nodes", "nodes", "start_ts", "finish_ts").collect()
    return d, r, window, panels, jobs


def _ids(nodes):
    return {i for x in nodes for i in range(x["lo"], x["hi"] + 1)}


def _overlap(a, b, ws, we):
    s, e = max(a, ws), min(b, we)
    return max((e - s).total_seconds(), 0)


def test_node_busy_time(spark, small):
    d, r, window, panels, jobs = small
    got = {(x["cluster"], x["node_id"]): (x["panel"], x["busy_s"], x["n_jobs"]) for x in report.node_busy_time(spark, d).collect()}
    want = {}
    for c, ps in panels.items():
        if c not in window:
            continue
        for panel, lo, hi in ps:
            for i in range(lo, hi + 1):
                want.setdefault((c, i), (panel, 0, 0))
    for j in jobs:
        if j["purpose"] == "reservation" or j["nodes"] is None or j["cluster"] not in window:
            continue
        o = _overlap(j["start_ts"], j["finish_ts"], *window[j["cluster"]])
        if o <= 0:
            continue
        for i in _ids(j["nodes"]):
            key = (j["cluster"], i)
            if key in want:
                p, b, n = want[key]
                want[key] = (p, b + int(o), n + 1)
    assert got == want


def test_node_idle_gaps(spark, small):
    d, r, window, panels, jobs = small
    got = sorted(tuple(x) for x in report.node_idle_gaps(spark, d, min_gap_s=3600).collect())
    busy = {}
    for j in jobs:
        if j["purpose"] == "reservation" or j["nodes"] is None or j["cluster"] not in window:
            continue
        ws, we = window[j["cluster"]]
        s, e = max(j["start_ts"], ws), min(j["finish_ts"], we)
        if s < e:
            for i in _ids(j["nodes"]):
                busy.setdefault((j["cluster"], i), []).append((s, e))
    want = []
    for c, ps in panels.items():
        if c not in window:
            continue
        ws, we = window[c]
        for _, lo, hi in ps:
            for i in range(lo, hi + 1):
                cursor = ws
                for s, e in sorted(busy.get((c, i), [])) + [(we, we)]:
                    if s > cursor and (s - cursor).total_seconds() >= 3600:
                        want.append((c, i, cursor, s, int((s - cursor).total_seconds())))
                    cursor = max(cursor, e)
    assert got == sorted(want)


def test_gantt_segments(spark, small):
    d, r, window, panels, jobs = small
    got = sorted(tuple(x) for x in report.gantt_segments(spark, d).collect())
    in_window = {(x["cluster"], x["line_no"]) for x in r.rows.select("cluster", "line_no").collect()}
    want = []
    for j in jobs:
        if (j["cluster"], j["line_no"]) not in in_window or j["nodes"] is None:
            continue
        ws, we = window[j["cluster"]]
        ids = sorted(_ids(j["nodes"]))
        merged = []
        for i in ids:
            if merged and merged[-1][1] + 1 == i:
                merged[-1][1] = i
            else:
                merged.append([i, i])
        for a, b in merged:
            for panel, p, q in panels[j["cluster"]]:
                lo, hi = max(a, p), min(b, q)
                f, t = max(j["start_ts"], ws), min(j["finish_ts"], we)
                if lo <= hi and f < t:
                    want.append((j["cluster"], panel, j["line_no"], j["job_id"], lo, hi, f, t, j["purpose"]))
    assert got == sorted(want)


def test_nodes_outside_domain(spark, small):
    d, r, window, panels, jobs = small
    got = sorted(tuple(x) for x in report.nodes_outside_domain(spark, d).collect())
    want = []
    for j in jobs:
        if j["nodes"] is None:
            continue
        inside = set()
        for _, lo, hi in panels.get(j["cluster"], []):
            inside.update(range(lo, hi + 1))
        out = sorted(_ids(j["nodes"]) - inside)
        if out:
            want.append((j["cluster"], j["line_no"], j["job_id"], len(out), out[0]))
    assert got == sorted(want)


def test_queue_depth_against_sampled_instants(spark, small):
    d, r, window, panels, jobs = small
    steps = report.queue_depth_timeline(spark, d).collect()
    scan = r.scan.select("cluster", "submit", "start", "nnodes", "generated_at").collect()
    fmt = "%Y-%m-%dT%H:%M:%S"

    def parse(text):
        try:
            return dt.datetime.strptime(text, fmt) if text and len(text) == 19 else None
        except ValueError:
            return None

    for row in steps[:: max(1, len(steps) // 40)]:
        t = row["t"]
        jobs_q, nodes_q = 0, 0
        for s in scan:
            if s["cluster"] != row["cluster"]:
                continue
            sub, st = parse(s["submit"]), parse(s["start"])
            end = st if (sub and st) else (s["generated_at"] if sub and s["start"] == "Unknown" else None)
            if sub and end and sub <= t < end:
                jobs_q += 1
                try:
                    nodes_q += int(s["nnodes"].strip()) if s["nnodes"] else 0
                except ValueError:
                    pass
        assert (row["queued_jobs"], row["queued_nodes"]) == (jobs_q, nodes_q)
    assert all(isinstance(x["t"], dt.datetime) for x in steps)
