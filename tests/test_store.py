"""The stored job table: reuse on an unchanged fingerprint, per-cluster rebuild
on a change, typed read-back, and publishing a collection once per date."""

import pyspark.sql.functions as F

from jobtrace.operators import jobs
from jobtrace.operators.jobs import JOB_TABLE_COLUMNS
from jobtrace.operators.snapshots import publish_collection
from jobtrace.sources import tables
from jobtrace.sources.exports import SCAN_COLUMNS
from jobtrace.sources.job_store import resolve_builds, read_job_table, source_fingerprint


def _tables(spark, data_root):
    d = f"{data_root}/sf0.001"
    return tables.export_lines(spark, d), tables.export_files(spark, d)


def test_fingerprint_laws(spark, data_root):
    lines, files = _tables(spark, data_root)
    base = {r["cluster"]: r["fingerprint"] for r in source_fingerprint(lines, files).collect()}
    again = {r["cluster"]: r["fingerprint"] for r in source_fingerprint(lines.repartition(5), files).collect()}
    assert base == again
    target = lines.join(files.filter("cluster = 'aster' and format = 'delim'").select("file_name"), "file_name")
    first = target.agg(F.min("line_no")).first()[0]
    edited = lines.withColumn(
        "line", F.when(F.col("line_no") == first, F.concat(F.col("line"), F.lit(" "))).otherwise(F.col("line"))
    )
    moved = lines.withColumn("line_no", F.when(F.col("line_no") == first, F.lit(10**9)).otherwise(F.col("line_no")))
    for variant in (edited, moved):
        changed = {r["cluster"]: r["fingerprint"] for r in source_fingerprint(variant, files).collect()}
        assert changed["aster"] != base["aster"]
    other = {r["cluster"]: r["fingerprint"] for r in source_fingerprint(lines, files, as_of="2025-07-01T00:00:00").collect()}
    assert all(other[c] != base[c] for c in base)


def test_reuse_and_rebuild_one_cluster(spark, data_root, tmp_path):
    lines, files = _tables(spark, data_root)
    root = str(tmp_path / "store")
    first = resolve_builds(spark, lines, files, root)
    second = resolve_builds(spark, lines, files, root)
    assert first == second
    table = read_job_table(spark, second)
    assert table.columns == JOB_TABLE_COLUMNS
    assert dict(table.dtypes)["flags"] == "array<string>"
    assert dict(table.dtypes)["nodes"] == "array<struct<lo:int,hi:int>>"
    assert dict(table.dtypes)["start_ts"] == "timestamp_ntz"

    # Drop one line of cinder's newest export: only cinder is rebuilt.
    cinder = files.filter("cluster = 'cinder' and format = 'delim'").select("file_name").first()[0]
    last = lines.filter(F.col("file_name") == cinder).agg(F.max("line_no")).first()[0]
    fewer = lines.filter(~((F.col("file_name") == cinder) & (F.col("line_no") == last)))
    third = resolve_builds(spark, fewer, files, root)
    assert third["cinder"] != second["cinder"]
    assert all(third[c] == second[c] for c in second if c != "cinder")
    cleared = resolve_builds(spark, fewer, files, root, clusters=["aster"], clear=True)
    assert cleared["aster"] != third["aster"]
    rebuilt = read_job_table(spark, cleared).drop("nodes", "flags")
    before = read_job_table(spark, {"aster": second["aster"]}).drop("nodes", "flags")
    assert sorted(map(tuple, rebuilt.collect())) == sorted(map(tuple, before.collect()))


def test_publish_once_per_date(spark, data_root, tmp_path):
    lines, files = _tables(spark, data_root)
    store = str(tmp_path / "snapshots")
    first = {r["cluster"]: (r["published"], r["reason"]) for r in publish_collection(spark, lines, files, store).collect()}
    second = {r["cluster"]: (r["published"], r["reason"]) for r in publish_collection(spark, lines, files, store).collect()}
    for cluster, (published, reason) in first.items():
        if published:
            assert second[cluster] == (False, "exists")
        else:
            assert second[cluster] == (published, reason)
    sealed = spark.read.parquet(f"{store}/manifest")
    assert sealed.count() == sum(1 for p, _ in first.values() if p)


def test_more_jobs_make_more_parts_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_PER_PART", 100)
    given = {
        "cluster": "'c'", "line_no": "id", "job_id_raw": "cast(id as string)", "job_id": "cast(id as string)", "submit": "'2025-01-06T00:00:00'",
        "start": "'2025-01-06T00:01:00'", "end_time": "'2025-01-06T00:02:00'", "nnodes": "'1'", "user_name": "'u'", "state": "'COMPLETED'",
        "generated_at": "timestamp_ntz'2025-01-07 00:00:00'",
    }
    scan = spark.range(0, 2000, 1, 1).selectExpr(*(f"{given.get(c, 'cast(null as string)')} {c}" for c in [*SCAN_COLUMNS, "generated_at"]))
    sizes = [r["count"] for r in jobs.build_job_table(scan).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 250
