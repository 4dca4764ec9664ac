"""Summaries against plain loops over the same rows."""

import re
from collections import Counter, defaultdict

from jobtrace.functions import columns as C
from jobtrace.plans import inputs, jobs, summaries
from jobtrace.sources.exports import scan_all_delimited

FAILED = {"FAILED", "NODE_FAIL", "OUT_OF_MEMORY"}


def test_recurring_workloads(spark, data_root):
    data = f"{data_root}/sf0.001"
    text = {(r.cluster, r.line_no): r.submit_line for r in inputs.scan(spark, data).select("cluster", "line_no", "submit_line").collect()}
    groups = defaultdict(list)
    for r in jobs.job_table(spark, data).withColumn("exit", C.exit_class("state")).collect():
        if r.launcher is not None:
            pattern = re.sub(r"[ \t\n\x0b\f\r]+", " ", re.sub("[0-9]+", "#", text[r.cluster, r.line_no])).strip(" ")
            groups[r.cluster, pattern].append(r)
    want = {
        (*k, len(x), len({r.username for r in x}), sum((r.n_nodes or 0) * r.run_s for r in x), sum(r.exit in FAILED for r in x),
         sum(r.exit == "TIMEOUT" for r in x), min(r.submit_ts for r in x), max(r.submit_ts for r in x)) for k, x in groups.items()
    }
    assert set(map(tuple, summaries.recurring_workloads(spark, data).collect())) == want


def test_state_transitions(spark, data_root):
    data = f"{data_root}/sf0.001"
    lines, files = inputs.lines_and_files(spark, data)
    states = defaultdict(dict)
    for r in sorted(scan_all_delimited(lines, files).select("file_name", "line_no", "job_id_raw", "state").collect()):
        if re.fullmatch("[0-9]+", r.job_id_raw or ""):
            states[r.file_name][int(r.job_id_raw)] = r.state and re.sub("^CANCELLED by [0-9]+", "CANCELLED", r.state)
    want = Counter()
    exports = sorted(((f.cluster, f.generated_at, f.file_name) for f in files.filter("format in ('delim', 'raw')").collect()))
    for (cluster, _, old), (other, _, new) in zip(exports, exports[1:]):
        if cluster == other:
            want.update((cluster, old, new, states[old][j], states[new][j]) for j in states[old].keys() & states[new].keys())
    assert {tuple(r)[:5]: r.n_jobs for r in summaries.state_transitions(spark, data).collect()} == want and want


def test_reservation_usage(spark, data_root):
    data = f"{data_root}/sf0.001"
    scan = inputs.scan(spark, data).collect()
    now = {r.cluster: r.generated_at for r in scan}
    name = {(r.cluster, r.line_no): r.reservation for r in scan}
    periods, held, used, n = defaultdict(list), Counter(), Counter(), Counter()
    for r in spark.read.parquet(f"{data}/reservations.parquet").collect():
        if r.cluster in now:
            end = min(r.end_ts or now[r.cluster], now[r.cluster])
            periods[r.cluster, r.name].append((r.start_ts, end))
            held[r.cluster, r.name] += r.node_count * max(0, int((end - r.start_ts).total_seconds()))
    for r in jobs.job_table(spark, data).collect():
        key = r.cluster, name[r.cluster, r.line_no]
        if key[1] is not None:
            n[key] += 1
            at = r.start_ts
            for a, b in sorted(periods[key]):
                a, b = max(a, at), min(b, r.finish_ts)
                if a < b:
                    used[key] += (r.n_nodes or 0) * int((b - a).total_seconds())
                    at = b
    want = {(*k, n[k], held[k], used[k], used[k] / held[k] if held[k] else None) for k in {*held, *n}}
    assert set(map(tuple, summaries.reservation_usage(spark, data).collect())) == want
