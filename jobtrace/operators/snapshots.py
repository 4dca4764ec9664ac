"""Collection checks and dated snapshots of the exports.

A collection is every export a cluster produced at one ``generated_at``: a
delimited or raw export, a column-aligned text export and sometimes a JSON
export. The checks compare the last job id of each format; publishing seals
a checked collection once per cluster and date; the history merges all
published snapshots into one row per job.

All per-file facts are aggregates (``max_by`` over ``line_no``), so each
format costs one scan with partial aggregation and no sort of the lines.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrace.functions import columns as C
from jobtrace.session import materialize
from jobtrace.sources import exports as X
from jobtrace.sources.job_store import SharedFiles, line_sums


def _latest(files: DataFrame) -> DataFrame:
    return X.latest_collection(files)


def reconcile_collection(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``(cluster, last_text, last_delim, last_json, status, missing_in_text)``.

    status is 2 when the text and delimited exports end on different ids (a
    missing id counts as different), else 3 when a JSON export ends elsewhere
    than the delimited one, else 1 when it ends elsewhere than the text one,
    else 0.
    """
    latest = _latest(files)
    clusters = latest.select("cluster").distinct()

    text_files = latest.filter(F.col("format") == "text")
    text_ids = X.scan_fixed_width_ids(lines, text_files).join(
        F.broadcast(text_files.select("file_name", "cluster")), "file_name"
    )
    last_text = text_ids.filter(F.col("job_id").isNotNull()).groupBy("cluster").agg(
        F.max_by("job_id", "line_no").alias("last_text")
    )

    delim_files = latest.filter(F.col("format").isin(X.DELIMITED_FORMATS))
    delim_rows = X.scan_accounting(lines, files, exports=delim_files).select(
        "cluster", "line_no", F.col("job_id_raw").try_cast("long").alias("job_id")
    ).filter(F.col("job_id").isNotNull())
    last_delim = delim_rows.groupBy("cluster").agg(F.max_by("job_id", "line_no").alias("last_delim"))

    json_files = latest.filter(F.col("format") == "json")
    json_ids = X.scan_json_ids(lines, json_files).join(
        F.broadcast(json_files.select("file_name", "cluster")), "file_name"
    )
    last_json = json_ids.groupBy("cluster").agg(
        F.max_by("job_id", F.struct("last_line_no", "job_id")).alias("last_json")
    )

    delim_ids = delim_rows.select("cluster", "job_id").distinct()
    text_present = text_ids.filter(F.col("job_id").isNotNull()).select("cluster", "job_id").distinct()
    missing = (
        delim_ids.join(text_present, ["cluster", "job_id"], "left_anti")
        .groupBy("cluster")
        .agg(F.count("*").alias("missing_in_text"))
    )

    status = (
        F.when(~F.col("last_text").eqNullSafe(F.col("last_delim")) | F.col("last_text").isNull(), F.lit(2))
        .when(F.col("last_json").isNotNull() & ~F.col("last_json").eqNullSafe(F.col("last_delim")), F.lit(3))
        .when(F.col("last_json").isNotNull() & ~F.col("last_json").eqNullSafe(F.col("last_text")), F.lit(1))
        .otherwise(F.lit(0))
    )
    return (
        clusters.join(last_text, "cluster", "left")
        .join(last_delim, "cluster", "left")
        .join(last_json, "cluster", "left")
        .join(missing, "cluster", "left")
        .select(
            "cluster",
            "last_text",
            "last_delim",
            "last_json",
            status.cast("int").alias("status"),
            F.coalesce(F.col("missing_in_text"), F.lit(0)).cast("long").alias("missing_in_text"),
        )
    )


def collection_facts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per cluster of the latest collection: line counts per format and the
    delimited file's date, generation time and scheduler version."""
    latest = _latest(files)
    counts = (
        X.in_files(lines, latest).join(F.broadcast(latest.select("file_name", "cluster", "format")), "file_name")
        .groupBy("cluster", "format")
        .agg(F.count("*").alias("n"))
    )
    per_format = counts.groupBy("cluster").agg(
        F.sum(F.when(F.col("format").isin(X.DELIMITED_FORMATS), F.col("n"))).alias("delim_lines"),
        F.sum(F.when(F.col("format") == "text", F.col("n"))).alias("text_lines"),
        F.sum(F.when(F.col("format") == "json", F.col("n"))).alias("json_lines"),
    )
    delim_file = latest.filter(F.col("format").isin(X.DELIMITED_FORMATS)).groupBy("cluster").agg(
        F.max_by(F.struct("file_name", "snapshot_date", "generated_at", "sched_version"), "file_name").alias("_d")
    )
    has_json = latest.groupBy("cluster").agg(F.max((F.col("format") == "json").cast("int")).alias("_has_json"))
    return (
        latest.select("cluster").distinct()
        .join(per_format, "cluster", "left")
        .join(delim_file, "cluster", "left")
        .join(has_json, "cluster", "left")
        .select(
            "cluster",
            F.col("_d.file_name").alias("delim_file"),
            F.col("_d.snapshot_date").alias("snapshot_date"),
            F.col("_d.generated_at").alias("generated_at"),
            F.col("_d.sched_version").alias("sched_version"),
            F.coalesce(F.col("delim_lines"), F.lit(0)).cast("long").alias("delim_lines"),
            F.coalesce(F.col("text_lines"), F.lit(0)).cast("long").alias("text_lines"),
            F.coalesce(F.col("json_lines"), F.lit(0)).cast("long").alias("json_lines"),
            (F.col("_has_json") == 1).alias("has_json"),
        )
    )


def _published_before(spark: SparkSession, store: str) -> DataFrame:
    manifest = f"{store}/manifest"
    if SharedFiles(spark, store).exists(manifest):
        return spark.read.parquet(manifest).select("cluster", "snapshot_date").distinct()
    return spark.createDataFrame([], "cluster string, snapshot_date date")


def publish_collection(spark: SparkSession, lines: DataFrame, files: DataFrame, store: str,
                       reconciled: DataFrame | None = None) -> DataFrame:
    """Decides and performs publishing of each cluster's latest collection.

    The reason is the first that applies of ``mismatch`` (reconcile status not 0),
    ``exists`` (already published for that cluster and date), ``empty`` (a
    delimited, text or JSON export without lines) and ``ok``. Published lines
    go to ``store/lines/cluster=<c>/snapshot_date=<d>`` in a fresh folder per
    run; a manifest row records generation time and scheduler version. Nothing
    already published is overwritten. ``reconciled`` is the result of
    :func:`reconcile_collection` where it is known.
    """
    facts = collection_facts(lines, files)
    reconciled = reconcile_collection(lines, files) if reconciled is None else reconciled
    status = reconciled.select("cluster", "status")
    before = _published_before(spark, store).withColumn("_exists", F.lit(True))
    decided = (
        facts.join(status, "cluster", "left")
        .join(before, ["cluster", "snapshot_date"], "left")
        .select(
            "*",
            F.when(F.coalesce(F.col("status"), F.lit(2)) != 0, F.lit("mismatch"))
            .when(F.col("_exists").isNotNull(), F.lit("exists"))
            .when(
                (F.col("delim_lines") == 0)
                | (F.col("text_lines") == 0)
                | (F.col("has_json") & (F.col("json_lines") == 0)),
                F.lit("empty"),
            )
            .otherwise(F.lit("ok"))
            .alias("reason"),
        )
        .withColumn("published", F.col("reason") == "ok")
    )
    run = uuid.uuid4().hex
    decisions_path = f"{store}/decisions/{run}"
    decided.write.parquet(decisions_path)
    decided = spark.read.parquet(decisions_path)

    to_publish = decided.filter("published").select("cluster", "snapshot_date", "generated_at", "sched_version")
    latest = _latest(files)
    sealed_files = latest.join(F.broadcast(to_publish.select("cluster", "snapshot_date")), ["cluster", "snapshot_date"]).select("file_name", "cluster", "format", "snapshot_date")
    sealed = X.in_files(lines, sealed_files).join(F.broadcast(sealed_files), "file_name")
    sealed.write.partitionBy("cluster", "snapshot_date").parquet(f"{store}/lines/{run}")
    to_publish.withColumn("lines_path", F.lit(f"{store}/lines/{run}")).write.mode("append").parquet(
        f"{store}/manifest"
    )
    return decided.select("cluster", "snapshot_date", "generated_at", "sched_version", "published", "reason")


def export_intake_status(spark: SparkSession, lines: DataFrame, files: DataFrame, store: str) -> DataFrame:
    """The collector's run per cluster: reconcile status, publishing outcome and
    how the newest delimited export's lines split into data rows and bad lines."""
    reconciled = materialize(reconcile_collection(lines, files))
    published = publish_collection(spark, lines, files, store, reconciled).select("cluster", "published", "reason")
    exports = X.newest_exports(files)
    counts = X.parsed_lines(X.bind_fields(X.lines_of(lines, exports))).groupBy("cluster").agg(
        F.count("*").alias("delim_lines"), F.count("reason").alias("bad_rows")
    )
    return (
        exports.select("cluster")
        .join(reconciled.select("cluster", "status"), "cluster", "left")
        .join(published, "cluster", "left")
        .join(counts, "cluster", "left")
        .select(
            "cluster",
            "status",
            "published",
            "reason",
            F.coalesce("delim_lines", F.lit(0)).cast("long").alias("delim_lines"),
            F.coalesce(F.col("delim_lines") - F.col("bad_rows"), F.lit(0)).cast("long").alias("data_rows"),
            F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"),
        )
    )


HISTORY_COLUMNS = [
    "cluster", "job_id", "state", "start_ts", "finish_ts", "file_name", "line_no", "first_seen_at", "n_snapshots",
]
HISTORY_SCHEMA = (
    "cluster string, job_id bigint, state string, start_ts timestamp_ntz, finish_ts timestamp_ntz, file_name string, "
    "line_no bigint, first_seen_at timestamp_ntz, n_snapshots int, seen_at timestamp_ntz"
)


def snapshot_history(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Every job of the given delimited exports, as history rows (:data:`HISTORY_SCHEMA`):
    one per job and export, with the job's last line in it."""
    rows = X.scan_accounting(lines, exports, exports=exports).select(
        "cluster",
        F.col("job_id_raw").try_cast("long").alias("job_id"),
        "file_name",
        F.struct(
            "line_no", C.canonical_state("state").alias("state"),
            C.parse_timestamp("start").alias("start_ts"), C.parse_timestamp("end_time").alias("finish_ts"),
        ).alias("_row"),
        F.col("generated_at").alias("seen_at"),
    ).filter(F.col("job_id").isNotNull())
    last = rows.groupBy("cluster", "job_id", "file_name", "seen_at").agg(F.max_by("_row", "_row.line_no").alias("_row"))
    return last.select("*", "_row.*", F.col("seen_at").alias("first_seen_at"), F.lit(1).alias("n_snapshots")).drop("_row")


def merge_histories(histories: DataFrame) -> DataFrame:
    """One row per (cluster, job id) from the rows of separate sets of exports: the
    record of the newest export, first time seen, and number of exports."""
    record = ["state", "start_ts", "finish_ts", "file_name", "line_no", "seen_at"]
    return histories.groupBy("cluster", "job_id").agg(
        F.max_by(F.struct(*record), F.struct("seen_at", "line_no", "file_name")).alias("_newest"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.sum("n_snapshots").cast("int").alias("n_snapshots"),
    ).select("*", "_newest.*").drop("_newest")


def merge_snapshot_history(spark: SparkSession, lines: DataFrame, files: DataFrame, history: str) -> DataFrame:
    """Upserts the exports not yet merged into the history table at ``history``
    and returns it.

    Only new exports are parsed, and only their clusters' histories are written
    anew; without new exports nothing is written. Jobs stay when their exports
    have left ``lines``. Exports are known by their names and the sums of their
    lines. One whose lines have changed since cannot be taken out again, so its
    cluster's history starts anew from the exports that are there.
    """
    store = SharedFiles(spark, history)
    newest = store.newest_child(f"{history}/current")
    current = json.loads(store.read_text(newest)) if newest else {"merged": {}, "folders": {}}
    exports = files.filter(F.col("format").isin(X.DELIMITED_FORMATS))
    sums = line_sums(X.in_files(lines, exports)).join(F.broadcast(exports.select("file_name", "cluster")), "file_name").collect()
    found = {r.file_name: [r.cluster, r.n_lines, r.h1, r.h2] for r in sums}
    merged, folders = current["merged"], current["folders"]
    restarted = {found[name][0] for name in found if name in merged and merged[name] != found[name]}
    new = [name for name in found if name not in merged or found[name][0] in restarted]
    clusters = sorted({found[name][0] for name in new})

    def stored(wanted: Iterable[str]) -> DataFrame:
        out = spark.createDataFrame([], HISTORY_SCHEMA)
        for folder in sorted({folders[c] for c in wanted}):
            rows = spark.read.schema(HISTORY_SCHEMA).parquet(folder)
            out = out.unionByName(rows.filter(F.col("cluster").isin([c for c in wanted if folders[c] == folder])))
        return out

    if new:
        added = snapshot_history(lines, exports.filter(F.col("file_name").isin(new)))
        before = stored([c for c in clusters if c in folders and c not in restarted])
        version = f"{history}/versions/{uuid.uuid4().hex}"
        merge_histories(before.unionByName(added)).write.partitionBy("cluster").parquet(version)
        merged = {name: x for name, x in merged.items() if x[0] not in restarted} | {name: found[name] for name in new}
        folders = folders | dict.fromkeys(clusters, version)
        store.write_text(f"{history}/current/{time.time_ns():020d}-{uuid.uuid4().hex}", json.dumps({"merged": merged, "folders": folders}))
    return stored(folders).select(*HISTORY_COLUMNS)
