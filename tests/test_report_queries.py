"""Queries over lines and report rows against plain Python over the same rows."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobtrace.operators.snapshots import merge_snapshot_history, publish_collection
from jobtrace.plans import ingest, inputs, jobs, report


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


def same(found, want):
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, map(tuple, want)))


def lines_of(spark, data, kind):
    lines, files = inputs.lines_and_files(spark, data)
    return lines.join(files.filter(F.col("format") == kind).select("file_name"), "file_name").select("file_name", "line_no", "line").collect()


def test_lines_in_delimited_form(spark, data):
    ascii_only = lambda text: "".join(c for c in text if ord(c) < 128)
    want = [(f, n, "'" + ascii_only(line.replace(",", "|").replace("∆", ",")) + "'") for f, n, line in lines_of(spark, data, "raw")]
    same(ingest.normalize_delimiters(spark, data).collect(), want)
    same(ingest.strip_quotes(spark, data).collect(), [(f, n, line.replace("'", "")) for f, n, line in lines_of(spark, data, "delim")])


def test_row_filters_and_flags(spark, data):
    rows = inputs.scan(spark, data).collect()
    zero = lambda text: text is not None and re.fullmatch(r"(0+-)?0+:0+:0+", text)
    same(ingest.drop_zero_limit(spark, data, on=True).collect(), [(r.cluster, r.line_no, r.timelimit) for r in rows if not zero(r.timelimit)])
    assert ingest.drop_zero_limit(spark, data).count() == len(rows)

    def time(text):
        try:
            return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S") if len(text) == 19 else None
        except (TypeError, ValueError):
            return None

    runs = [(r.cluster, r.line_no, time(r.start), r.generated_at if r.end_time == "Unknown" else time(r.end_time)) for r in rows]
    same(ingest.drop_nonpositive_runs(spark, data).collect(), [r for r in runs if r[2] and r[3] and r[3] > r[2]])
    flags = [(r.cluster, r.line_no, None if r.flags is None else r.flags.split("|")) for r in rows]
    same(ingest.split_flags(spark, data).collect(), [(*r, next((x for x in r[2] or () if x.startswith("Sched")), None)) for r in flags])


def test_jobs_in_reservations(spark, data):
    table = jobs.job_table(spark, data).filter("purpose != 'job'").collect()
    same(jobs.reservation_jobs(spark, data).collect(), [(r.cluster, r.line_no, r.job_id, r.purpose, r.start_ts, r.finish_ts, r.nodes) for r in table])


def test_views_and_their_legend(spark, data):
    r = report.report_inputs(spark, data)
    config = {c.cluster: c for c in r.config.collect()}
    rows = report.view_rows(r).collect()
    source = dict(default="color_index", partition="partition_code", exitstate="exit_class", power="power_score", wait="wait_score", sched="sched_flag", project="account_code", user="user_code", user_top_20="user_rank")

    def text(value):
        return value if value is None or isinstance(value, str) else str(int(value)) if value == int(value) else repr(float(value))

    want = [(x.cluster, x.line_no, x.job_id, view, text(x[source[view]]), x.account_alpha if view == "partition" else None) for x in rows for view in config[x.cluster]["views"]]
    same(report.view_attributes(spark, data).collect(), want)
    account = {(x.cluster, x.line_no): x.account for x in rows}
    legend = Counter((c, view, key, account[c, line] if config[c].projects_in_legend else None) for c, line, _, view, key, _ in want)
    same(report.view_legend(spark, data).collect(), [(*k, n) for k, n in legend.items()])
    own = report.custom_view(spark, data, {"long": F.col("run_s") > 3600}).collect()
    same(own, [(x.cluster, x.line_no, x.job_id, "long", str(x.run_s > 3600).lower(), None) for x in rows])


def test_reports_agree_with_their_parts(spark, data, tmp_path):
    found = {r.cluster: r for r in report.cluster_report(spark, data, target=str(tmp_path)).collect()}
    config = {c.cluster: c for c in inputs.config(spark, data).collect()}
    count = lambda df: Counter(r.cluster for r in df.select("cluster").collect())
    clean, window, segments, top = (count(f(spark, data)) for f in (jobs.job_table, report.window_jobs, report.gantt_segments, report.top_users))
    summary = {r.cluster: r for r in report.utilization_summary(spark, data).collect()}
    for cluster, r in found.items():
        busy = (summary[cluster].busy_node_s, summary[cluster].utilization) if config[cluster].utilization else (None, None)
        assert (r.clean_jobs, r.window_jobs, r.segments, r.top_users) == (clean[cluster], window[cluster], segments[cluster], top[cluster])
        assert (r.busy_node_s, r.utilization) == busy and r.views_written == len({*config[cluster]["views"]} | ({"utilization"} if config[cluster].utilization else set()))
    outputs = {(p.parent.name, p.name) for p in tmp_path.glob("runs/*/views/*/*") if p.is_dir()}
    assert len(outputs) == sum(r.views_written for r in found.values())

    week = {r.cluster: r for r in report.last_week_utilization(spark, data).collect()}
    hour = dt.timedelta(hours=168)
    for cluster, r in week.items():
        rows = [j for j in jobs.job_table(spark, data).filter(F.col("cluster") == cluster).collect() if j.purpose != "reservation" and j.n_nodes is not None]
        cut = [(max(j.start_ts, r.window_end - hour), min(j.finish_ts, r.window_end), j.n_nodes) for j in rows]
        cut = [x for x in cut if x[0] < x[1]]
        assert (r.clean_jobs, r.jobs_in_window) == (clean[cluster], len(cut))
        assert r.busy_node_s == sum(int((e - s).total_seconds()) * n for s, e, n in cut)
        assert r.peak_busy_nodes == max((sum(n for a, b, n in cut if a <= s < b) for s, _, _ in cut), default=0)


def test_a_window_of_no_length_spares_other_clusters(spark, data_root, tmp_path):
    lines, files = inputs.lines_and_files(spark, f"{data_root}/sf0.001")
    lines.write.parquet(f"{tmp_path}/export_lines.parquet")
    files.write.parquet(f"{tmp_path}/export_files.parquet")
    config = inputs.config(spark, f"{data_root}/sf0.001")
    config.withColumn("hours", F.when(F.col("cluster") == "aster", 0).otherwise(F.col("hours"))).write.parquet(f"{tmp_path}/cluster_config.parquet")
    found, usual = ({r.cluster: r for r in report.utilization_summary(spark, d).collect()} for d in (str(tmp_path), f"{data_root}/sf0.001"))
    assert found["aster"].busy_node_s == 0 and all(found[c] == usual[c] for c in usual if c != "aster")


def test_intake_counts_every_line_once(spark, data, tmp_path):
    found = {r.cluster: r for r in ingest.export_intake(spark, data, store=str(tmp_path / "a")).collect()}
    bad = Counter(r.file_name for r in ingest.bad_lines(spark, data).collect())
    lines, files = inputs.lines_and_files(spark, data)
    sizes = Counter(r.file_name for r in lines.select("file_name").collect())
    newest = {r.cluster: r.file_name for r in sorted(files.filter("format in ('delim', 'raw')").collect(), key=lambda f: (f.generated_at, f.file_name))}
    published = {r.cluster: (r.published, r.reason) for r in ingest.publish_snapshot(spark, data, store=str(tmp_path / "b")).collect()}
    for cluster, r in found.items():
        name = newest[cluster]
        assert (r.delim_lines, r.bad_rows, r.data_rows) == (sizes[name], bad[name], sizes[name] - bad[name])
        assert (r.published, r.reason) == published[cluster]


def test_what_is_published_already_is_not_called_empty(spark, tmp_path):
    taken = dt.datetime(2025, 7, 5, 6), "23.02"
    files = [("d", "delim", "'JobIDRaw,'"), ("t", "text", "JobIDRaw\n--------"), ("j", "json", '{"jobs": [')]
    files = spark.createDataFrame([(f, "c", kind, dt.date(2025, 7, 5), *taken, header) for f, kind, header in files],
                                  "file_name string, cluster string, format string, snapshot_date date, generated_at timestamp_ntz, sched_version string, header string")
    lines = spark.createDataFrame([("d", 1, "'5,'"), ("t", 1, "5"), ("j", 1, '{"job_id": 5},')], "file_name string, line_no long, line string")
    reason = lambda rows, store: publish_collection(spark, rows, files, str(tmp_path / store)).first().reason
    without_json = lines.filter("file_name != 'j'")
    assert [reason(lines, "a"), reason(without_json, "a"), reason(without_json, "b")] == ["ok", "exists", "empty"]


def test_history_grows_by_new_exports_alone(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    lines, files = inputs.lines_and_files(spark, data)
    at_once = merge_snapshot_history(spark, lines, files, str(tmp_path / "once")).collect()
    old = files.filter("cluster = 'bramble' and format = 'delim'").orderBy("generated_at").first().file_name
    history = str(tmp_path / "grown")
    merge_snapshot_history(spark, lines.filter(F.col("file_name") == old), files.filter(F.col("file_name") == old), history)
    # The old export has left the tables by now.
    later = lines.filter(F.col("file_name") != old), files.filter(F.col("file_name") != old)
    same(merge_snapshot_history(spark, *later, history).collect(), at_once)
    versions = sorted((tmp_path / "grown" / "versions").iterdir())
    same(merge_snapshot_history(spark, *later, history).collect(), at_once)
    assert sorted((tmp_path / "grown" / "versions").iterdir()) == versions
