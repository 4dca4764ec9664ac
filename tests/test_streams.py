"""Streamed results equal the batch computation over the same lines, also when
lines arrive in several files, out of order, and the job is restarted."""

import random

import pyspark.sql.functions as F
import pytest

from jobtrace.operators.jobs import JOB_TABLE_COLUMNS
from jobtrace.sources import tables
from jobtrace.sources.exports import scan_accounting
from jobtrace.sources.job_store import stored_job_table
from jobtrace.streaming import streams
from jobtrace.functions import columns as C


def _split_lines(spark, data_dir, folder, parts):
    """Writes the lines as ``parts`` files, each a random slice of all lines."""
    lines = tables.export_lines(spark, data_dir).withColumn("_part", F.pmod(F.xxhash64("file_name", "line_no"), F.lit(parts)))
    for i in range(parts):
        lines.filter(F.col("_part") == i).drop("_part").write.parquet(f"{folder}/export_lines_{i}.parquet")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def streamed(spark, data_root, tmp_path_factory):
    data_dir = f"{data_root}/sf0.001"
    stage = str(tmp_path_factory.mktemp("stage"))
    _split_lines(spark, data_dir, stage, 4)
    return data_dir, stage


def _feed(spark, stage, incoming, names):
    """Drops each slice into the watched folder as one Parquet file."""
    from pathlib import Path

    import pyarrow as pa
    import pyarrow.parquet as pq

    Path(incoming).mkdir(parents=True, exist_ok=True)
    for name in names:
        pdf = spark.read.parquet(f"{stage}/{name}").toPandas()
        pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), f"{incoming}/{name}")


def test_submissions_per_hour_survives_restart(spark, streamed, tmp_path):
    data_dir, stage = streamed
    files = tables.export_files(spark, data_dir)
    incoming, root = str(tmp_path / "in"), str(tmp_path / "state")
    _feed(spark, stage, incoming, ["export_lines_2.parquet", "export_lines_0.parquet"])
    streams.submissions_per_hour(spark, incoming, files, root)
    _feed(spark, stage, incoming, ["export_lines_3.parquet", "export_lines_1.parquet"])
    result = streams.submissions_per_hour(spark, incoming, files, root)
    again = streams.submissions_per_hour(spark, incoming, files, root)

    scan = scan_accounting(tables.export_lines(spark, data_dir), files)
    submit = C.parse_timestamp("submit")
    hour = F.timestamp_add("HOUR", F.hour(submit), F.to_date(submit).cast("timestamp_ntz"))
    expected = scan.filter(submit.isNotNull()).groupBy("cluster", hour.alias("hour_start")).agg(
        F.count("*").alias("n_submitted"), F.countDistinct("user_name").alias("n_users")
    )
    assert _sorted(result) == _sorted(expected.select(*result.columns))
    assert _sorted(again) == _sorted(result)


def test_incremental_refresh_equals_batch_job_table(spark, streamed, tmp_path):
    data_dir, stage = streamed
    files = tables.export_files(spark, data_dir)
    incoming, root = str(tmp_path / "in"), str(tmp_path / "state")
    _feed(spark, stage, incoming, ["export_lines_1.parquet"])
    streams.incremental_refresh(spark, incoming, files, root)
    _feed(spark, stage, incoming, ["export_lines_0.parquet", "export_lines_2.parquet", "export_lines_3.parquet"])
    result = streams.incremental_refresh(spark, incoming, files, root)
    lines = tables.export_lines(spark, data_dir)
    batch = stored_job_table(spark, lines, files, str(tmp_path / "batch"))
    cols = [c for c in JOB_TABLE_COLUMNS if c not in ("nodes", "flags")]
    assert _sorted(result.select(*cols)) == _sorted(batch.select(*cols))


def test_a_batch_reads_no_other_clusters_lines(spark, streamed, tmp_path):
    data_dir, _ = streamed
    files = tables.export_files(spark, data_dir)
    name = files.filter("cluster = 'aster' and format = 'delim'").first().file_name
    lines = tables.export_lines(spark, data_dir)
    late = (F.col("file_name") == name) & (F.col("line_no") % 10 == 3)
    incoming, root = tmp_path / "in", tmp_path / "state"
    lines.filter(~late).write.parquet(f"{incoming}/export_lines_0.parquet")
    streams.incremental_refresh(spark, str(incoming), files, str(root))
    others = [p for p in root.glob("store/lines/*/*/*.parquet") if "aster" not in p.parent.name]
    assert others
    for path in others:
        path.write_bytes(b"unreadable")
    lines.filter(late).write.parquet(f"{incoming}/export_lines_1.parquet")
    result = streams.incremental_refresh(spark, str(incoming), files, str(root))
    batch = stored_job_table(spark, lines, files, str(tmp_path / "batch"))
    cols = [c for c in JOB_TABLE_COLUMNS if c not in ("nodes", "flags")]
    assert sorted(map(repr, result.select(*cols).collect())) == sorted(map(repr, batch.select(*cols).collect()))


def test_sessions_in_parts_merge_to_the_sessions_of_all_times(spark):
    rng = random.Random(2)
    points = [("a", rng.choice("xy"), rng.randrange(0, 400_000), 1) for _ in range(300)]
    frame = lambda rows: spark.createDataFrame(rows, "cluster string, user_name string, _t long, n long")
    keys = ["cluster", "user_name"]
    parts = [streams.sessionize(frame(points[k::3]), keys, 1800) for k in range(3)]
    merged = streams.merge_sessions(parts[0].unionByName(parts[1]).unionByName(parts[2]), keys, 1800)
    assert _sorted(merged) == _sorted(streams.sessionize(frame(points), keys, 1800))


def test_many_batches_write_only_what_they_change(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "MOST_PARTS", 3)
    table = streams.MergedTable(spark, str(tmp_path), "k string, n bigint", lambda parts: parts.groupBy("k").agg(F.sum("n").alias("n")))
    part = lambda k: spark.createDataFrame([(k, 1)], "k string, n bigint")
    for batch in range(8):
        table.add(part("ab"[batch % 2]), batch)
        table.add(part("repeated"), batch)
    assert _sorted(table.read()) == [("a", 4), ("b", 4)]
    rows = [spark.read.parquet(str(p)).count() for p in sorted((tmp_path / "parts").iterdir())]
    assert rows == [1, 1, 1, 2, 1, 1, 2, 1]


def test_submission_bursts_brute_force(spark, streamed, tmp_path):
    data_dir, stage = streamed
    files = tables.export_files(spark, data_dir)
    incoming, root = str(tmp_path / "in"), str(tmp_path / "state")
    _feed(spark, stage, incoming, ["export_lines_3.parquet", "export_lines_1.parquet", "export_lines_0.parquet",
                                   "export_lines_2.parquet"])
    result = streams.submission_bursts(spark, incoming, files, root, gap_s=1800)
    scan = scan_accounting(tables.export_lines(spark, data_dir), files)
    submit = C.parse_timestamp("submit")
    pts = scan.filter(submit.isNotNull() & F.col("user_name").isNotNull()).select("cluster", "user_name", submit.alias("t")).collect()
    by_key = {}
    for r in pts:
        by_key.setdefault((r["cluster"], r["user_name"]), []).append(r["t"])
    expected = []
    for (c, u), ts in by_key.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() > 1800:
                expected.append((c, u, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        expected.append((c, u, start, last, n))
    assert _sorted(result) == sorted(expected)
