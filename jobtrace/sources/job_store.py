"""A stored, reusable job table keyed by a content fingerprint.

Cleaning an export is the expensive part of every report, so the job table
is written once per cluster and reused while the cluster's newest export,
``as_of`` and the cleaning options stay the same.

Layout under a root folder on shared storage::

    root/build-<id>/cluster=<name>/part-*.parquet   one folder per build run
    root/build-<id>/_anchors, _bad_lines            report-window anchors, quarantined lines
    root/current/<hex of cluster name>/<version>    "<fingerprint> <build folder>"

A build writes its folder completely (Spark's commit writes ``_SUCCESS``
last) before the per-cluster pointers are replaced, so a run stopped midway
leaves every cluster with either its previous complete table or the new one,
and a rerun simply builds again without doubling rows. Pointers are never
rewritten: each build adds a newer version and readers take the newest.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrace.operators.jobs import JOB_TABLE_COLUMNS, JOB_TABLE_SCHEMA, build_job_table
from jobtrace.functions.columns import parse_timestamp
from jobtrace.session import materialize, stage_scope
from jobtrace.sources.exports import (
    bind_fields,
    in_files,
    lines_of,
    newest_exports,
    parsed_lines,
)


# Layout version of a build folder; part of every fingerprint, so folders
# written by an older layout are rebuilt rather than misread.
STORE_LAYOUT = 5


def options_text(as_of: str | None, options: dict) -> str:
    items = sorted((k, repr(v)) for k, v in options.items())
    return f"layout={STORE_LAYOUT};as_of={as_of!r};" + ";".join(f"{k}={v}" for k, v in items)


SUMS_SCHEMA = "file_name string, n_lines bigint, h1 bigint, h2 bigint"


def line_sums(lines: DataFrame) -> DataFrame:
    """Number and two independent 64-bit sums of each file's lines (:data:`SUMS_SCHEMA`).

    The sums join the hashes of every ``(line_no, line)`` by ``bit_xor``, so
    partitioning and order don't matter, yet any changed, moved, added or
    removed line changes them. Sums of separate sets of lines can be merged
    (:func:`merge_sums`) without reading the lines again.
    """
    return lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("jobtrace"), "line", "line_no")).alias("h2"),
    )


def merge_sums(sums: DataFrame) -> DataFrame:
    """One row per file from the sums of separate sets of its lines."""
    return sums.groupBy("file_name").agg(F.sum("n_lines").alias("n_lines"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))


def source_fingerprint(lines: DataFrame, files: DataFrame, as_of: str | None = None,
                       options: dict | None = None) -> DataFrame:
    """``(cluster, file_name, n_lines, fingerprint)`` of each cluster's newest
    export, from its lines, its header, ``as_of`` and the options."""
    return fingerprint_of_sums(line_sums(in_files(lines, newest_exports(files))), files, as_of, options)


def fingerprint_of_sums(sums: DataFrame, files: DataFrame, as_of: str | None = None,
                        options: dict | None = None) -> DataFrame:
    """:func:`source_fingerprint` from the sums of the files' lines."""
    exports = newest_exports(files)
    opts = options_text(as_of, options or {})
    joined = exports.select("cluster", "file_name", "header", "generated_at").join(sums, "file_name", "left")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("long")
    key = F.concat_ws(
        "\u0001",
        F.col("cluster"),
        F.col("file_name"),
        n_lines.cast("string"),
        F.coalesce(F.col("h1"), F.lit(0)).cast("string"),
        F.coalesce(F.col("h2"), F.lit(0)).cast("string"),
        F.col("header"),
        F.col("generated_at").cast("string"),
        F.lit(opts),
    )
    return joined.select("cluster", "file_name", n_lines.alias("n_lines"), F.sha2(key, 256).alias("fingerprint"))


class SharedFiles:
    """Small helper over the Hadoop file system of a path (works on any shared
    store Spark can write to)."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._root = root

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def read_text(self, path: str) -> str | None:
        p, fs = self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Writes a new file; never replaces an existing one."""
        p, fs = self._path(path)
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def newest_child(self, folder: str) -> str | None:
        """Path of the child with the greatest name, or None."""
        p, fs = self._path(folder)
        if not fs.exists(p):
            return None
        names = sorted(str(st.getPath().getName()) for st in fs.listStatus(p))
        names = [n for n in names if not n.startswith(".")]
        return f"{folder}/{names[-1]}" if names else None


def _pointer_name(cluster: str) -> str:
    return cluster.encode("utf-8").hex() or "empty"


ANCHOR_SCHEMA = "cluster string, anchor_line_no bigint, anchor_t timestamp_ntz, max_t timestamp_ntz"

BAD_LINES_SCHEMA = "cluster string, file_name string, line_no bigint, reason string, line string"


def window_anchors(scan: DataFrame) -> DataFrame:
    """Per cluster the report window's possible ends, from raw scan rows: the
    end (else start) time of the last line that has one, and the greatest
    such time of any line."""
    t = F.coalesce(parse_timestamp("end_time"), parse_timestamp("start"))
    usable = scan.select("cluster", "line_no", t.alias("_t")).filter(F.col("_t").isNotNull())
    return usable.groupBy("cluster").agg(
        F.max("line_no").alias("anchor_line_no"), F.max_by("_t", "line_no").alias("anchor_t"), F.max("_t").alias("max_t")
    )


def resolve_builds(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str,
                   clusters: list[str] | None = None, as_of: str | None = None, clear: bool = False,
                   sums: DataFrame | None = None, **options) -> dict[str, str]:
    """Build folder holding the current job table of each wanted cluster,
    building the stale clusters (all of them in one run) first. With the
    ``sums`` of all files' lines, only the stale clusters' lines are read."""
    fs = SharedFiles(spark, root)
    sums = line_sums(in_files(lines, newest_exports(files))) if sums is None else sums
    prints = fingerprint_of_sums(sums, files, as_of, options).select("cluster", "fingerprint").collect()
    wanted = {r["cluster"]: r["fingerprint"] for r in prints if clusters is None or r["cluster"] in clusters}

    current: dict[str, str] = {}
    stale: list[str] = []
    for cluster, fp in sorted(wanted.items()):
        newest = None if clear else fs.newest_child(f"{root}/current/{_pointer_name(cluster)}")
        text = fs.read_text(newest) if newest else None
        if text:
            stored_fp, _, build = text.partition(" ")
            if stored_fp == fp and fs.exists(f"{build}/_SUCCESS"):
                current[cluster] = build
                continue
        stale.append(cluster)

    if stale:
        build = f"{root}/build-{uuid.uuid4().hex}"
        exports = newest_exports(files).filter(F.col("cluster").isin(stale))
        with stage_scope(spark):
            # The parsed fields feed three outputs (anchors, quarantine, job
            # rows); written once, each reads only the columns it needs.
            parsed = materialize(parsed_lines(bind_fields(lines_of(lines, exports))))
            window_anchors(parsed.filter("fits")).write.parquet(f"{build}/_anchors")
            bad = parsed.filter("reason is not null")
            bad.select("cluster", "file_name", "line_no", "reason", "line").write.parquet(f"{build}/_bad_lines")
            table = build_job_table(parsed.filter("reason is null"), as_of=as_of, **options)
            table.write.mode("append").partitionBy("cluster").parquet(build)
        for cluster in stale:
            version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
            fs.write_text(f"{root}/current/{_pointer_name(cluster)}/{version}", f"{wanted[cluster]} {build}")
            current[cluster] = build
    return current


def _by_build(current: dict[str, str]) -> list[tuple[str, list[str]]]:
    grouped: dict[str, list[str]] = {}
    for cluster, build in current.items():
        grouped.setdefault(build, []).append(cluster)
    return sorted(grouped.items())


STORED_SCHEMA = JOB_TABLE_SCHEMA + ", chain_depth int"


def read_job_table(spark: SparkSession, current: dict[str, str], with_depth: bool = False) -> DataFrame:
    """The stored job table of the clusters in ``current`` (cluster -> build);
    ``with_depth`` adds each row's ``chain_depth``."""
    columns = [*JOB_TABLE_COLUMNS, "chain_depth"] if with_depth else JOB_TABLE_COLUMNS
    parts = [
        spark.read.schema(STORED_SCHEMA).parquet(build).filter(F.col("cluster").isin(names)).select(*columns)
        for build, names in _by_build(current)
    ]
    if not parts:
        return spark.createDataFrame([], STORED_SCHEMA).select(*columns)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_bad_lines(spark: SparkSession, current: dict[str, str]) -> DataFrame:
    """The quarantined lines of the clusters in ``current``, each from its own build."""
    out = spark.createDataFrame([], BAD_LINES_SCHEMA)
    for build, names in _by_build(current):
        out = out.unionByName(spark.read.schema(BAD_LINES_SCHEMA).parquet(f"{build}/_bad_lines").filter(F.col("cluster").isin(names)))
    return out.drop("cluster")


def read_anchors(spark: SparkSession, current: dict[str, str]) -> DataFrame:
    """The stored window anchors of the clusters in ``current``."""
    parts = [
        spark.read.schema(ANCHOR_SCHEMA).parquet(f"{build}/_anchors").filter(F.col("cluster").isin(names))
        for build, names in _by_build(current)
    ]
    if not parts:
        return spark.createDataFrame([], ANCHOR_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stored_job_table(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str,
                     clusters: list[str] | None = None, as_of: str | None = None, clear: bool = False,
                     sums: DataFrame | None = None, **options) -> DataFrame:
    """The job table of the given clusters (all with an export when None),
    reused from ``root`` where the fingerprint is unchanged and rebuilt, for
    the stale clusters only, otherwise."""
    current = resolve_builds(spark, lines, files, root, clusters, as_of, clear, sums, **options)
    return read_job_table(spark, current)
