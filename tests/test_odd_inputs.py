"""Odd values and layouts: none may drop rows or stop a cluster's report.

Lines changed here are made up for the tests."""

import datetime

from pyspark.sql import functions as F

from jobtrace.functions import columns as C
from jobtrace.operators import load
from jobtrace.plans import ingest, jobs
from jobtrace.sources import tables
from jobtrace.sources.job_store import read_bad_lines, read_job_table, resolve_builds
from jobtrace.streaming import streams


def test_streams_read_a_table_of_part_files(spark, data_root, tmp_path):
    source, data = f"{data_root}/sf0.001", str(tmp_path / "data")
    tables.export_lines(spark, source).repartition(3).write.parquet(f"{data}/export_lines.parquet")
    for name in ("export_files", "cluster_config"):
        tables.read_table(spark, source, name).write.parquet(f"{data}/{name}.parquet")
    for stream in (streams.submissions_per_hour_stream, streams.finished_jobs_stream, streams.hourly_load_stream, streams.submission_bursts_stream):
        found, want = stream(spark, data), stream(spark, source)
        assert want.count() > 0 and found.exceptAll(want).count() == 0 == want.exceptAll(found).count()
    assert streams.incremental_refresh_stream(spark, data).count() == jobs.job_table(spark, source).count()


def test_one_odd_line_changes_no_other_cluster(spark, data_root, tmp_path):
    source, root = f"{data_root}/sf0.001", str(tmp_path / "store")
    lines, files = tables.export_lines(spark, source), tables.export_files(spark, source)
    before = resolve_builds(spark, lines, files, root)
    name = files.filter("cluster = 'aster' and format = 'delim'").first().file_name
    limit = r",([0-9]+-)?[0-9]{2}:[0-9]{2}:[0-9]{2},"
    at = lines.filter((F.col("file_name") == name) & F.col("line").rlike(limit)).agg(F.min("line_no")).first()[0]
    here = (F.col("file_name") == name) & (F.col("line_no") == at)
    odd = lines.withColumn("line", F.when(here, F.regexp_replace("line", limit, ",99999999999999999-00:00:00,")).otherwise(F.col("line")))
    after = resolve_builds(spark, odd, files, root)
    assert [c for c in before if before[c] != after[c]] == ["aster"]
    assert read_job_table(spark, after).count() == read_job_table(spark, before).count()
    bad = read_bad_lines(spark, after)
    assert bad.count() == bad.select("file_name", "line_no").distinct().count() == read_bad_lines(spark, before).count() > 0


def test_values_out_of_range_are_null(spark):
    row = spark.createDataFrame([("99999999999999999-00:00:00", datetime.datetime(2025, 3, 9, 2, 30), 0.0005)], "t string, ts timestamp_ntz, x double")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = row.select(C.parse_time_limit("t"), C.format_timestamp("ts"), C.plain_number_text(F.col("x")), C.truncated_score(F.lit(1e30), F.lit(1e-30))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(found) == (None, "2025-03-09T02:30:00", "0.0005", None)


def test_as_of_and_filters_reach_the_job_table(spark, data_root):
    data = f"{data_root}/sf0.001"
    once = jobs.job_table(spark, data, as_of="2030-01-01T00:00:00", dedupe=True)
    assert once.count() == once.select("cluster", "job_label").distinct().count() < jobs.job_table(spark, data).count()
    assert jobs.cached_jobs(spark, data, dedupe=True).count() < jobs.cached_jobs(spark, data).count()


def test_each_data_folder_has_its_own_snapshots(spark, data_root):
    first, other = (ingest.publish_snapshot(spark, f"{data_root}/{sf}").collect() for sf in ("sf0.001", "odd"))
    assert not any(r.reason == "exists" for r in [*first, *other])
    assert all(r.reason == "exists" for r, was in zip(ingest.publish_snapshot(spark, f"{data_root}/sf0.001").collect(), first) if was.published)


def test_load_without_node_counts_and_past_the_panels(spark):
    at = lambda h: datetime.datetime(2025, 1, 1) + datetime.timedelta(hours=h)
    rows = [("c", "job", None, [(0, 2147483640)], at(0), at(24))]
    runs = spark.createDataFrame(rows, "cluster string, purpose string, n_nodes int, nodes array<struct<lo:int,hi:int>>, start_ts timestamp_ntz, finish_ts timestamp_ntz")
    window = spark.createDataFrame([("c", at(0), at(30))], "cluster string, window_start timestamp_ntz, window_end timestamp_ntz")
    panels = spark.createDataFrame([("c", 1, 5, 6)], "cluster string, panel int, lo int, hi int")
    assert [(r.node_id, r.gap_s) for r in load.node_idle_gaps(runs, window, panels).orderBy("node_id").collect()] == [(5, 21600), (6, 21600)]
    assert {r.busy_s for r in load.node_busy_time(runs, window, panels).collect()} == {86400}
    config = spark.createDataFrame([("c", 2, None)], "cluster string, node_count int, count2 int")
    assert load.history_utilization(runs.withColumn("n_nodes", F.lit(1)), config).count() == 2
