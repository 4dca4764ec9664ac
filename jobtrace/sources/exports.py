"""Reading accounting exports stored as text lines.

The collector leaves, per cluster and collection, a delimited (``delim``) or
raw (``∆``-separated) export, a column-aligned ``text`` export and sometimes a
``json`` export. Lines are stored one row per line with their position
(``line_no``); a small manifest (``export_files``) names each file's cluster,
format, header and generation time.

The manifest is a dimension table with one row per file, so it is broadcast
into every join with the lines; the lines themselves are only scanned,
filtered and projected here, never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrace.functions.columns import col_, null_if_blank_token, parse_timestamp

# Header names of the 22 exported fields and the column each binds to.
EXPORT_FIELDS = [
    ("JobIDRaw", "job_id_raw"),
    ("JobID", "job_id"),
    ("Priority", "priority"),
    ("QOS", "qos"),
    ("Partition", "partition"),
    ("NNodes", "nnodes"),
    ("NTasks", "ntasks"),
    ("Submit", "submit"),
    ("Eligible", "eligible"),
    ("Start", "start"),
    ("End", "end_time"),
    ("Timelimit", "timelimit"),
    ("State", "state"),
    ("Reservation", "reservation"),
    ("NodeList", "node_list"),
    ("Flags", "flags"),
    ("SubmitLine", "submit_line"),
    ("Account", "account"),
    ("User", "user_name"),
    ("ConsumedEnergy", "consumed_energy"),
    ("ConsumedEnergyRaw", "consumed_energy_raw"),
    ("FailedNode", "failed_node"),
]
FIELD_COLUMNS = [name for _, name in EXPORT_FIELDS]
SCAN_COLUMNS = ["cluster", "file_name", "line_no", *FIELD_COLUMNS]

DELIMITED_FORMATS = ["delim", "raw"]


def normalize_delimiters(line: Column | str) -> Column:
    """Raw export line to the delimited form: commas inside fields become pipes,
    ``∆`` becomes the comma, characters above code point 127 are dropped, and
    the line is wrapped in single quotes."""
    text = col_(line)
    swapped = F.translate(F.translate(text, ",", "|"), "∆", ",")
    ascii_only = F.regexp_replace(swapped, r"[^\x00-\x7F]", "")
    return F.concat(F.lit("'"), ascii_only, F.lit("'"))


def strip_quotes(line: Column | str) -> Column:
    """Every single quote removed, wherever it stands."""
    return F.replace(col_(line), F.lit("'"), F.lit(""))


def delimited_text(line: Column | str, fmt: Column | str) -> Column:
    """The line as the delimited reader sees it: raw lines normalized first, then
    every quote stripped."""
    text = col_(line)
    return strip_quotes(F.when(col_(fmt) == "raw", normalize_delimiters(text)).otherwise(text))


def split_fields(text: Column) -> Column:
    """Comma-separated pieces, dropping the last piece when it is empty (the
    trailing comma of every line)."""
    without_last = F.when(text.endswith(","), F.left(text, F.length(text) - 1)).otherwise(text)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(without_last, ",", -1))


def newest_exports(files: DataFrame, formats: list[str] | None = None) -> DataFrame:
    """Per cluster, the manifest row of the newest export of the given formats
    (greatest ``generated_at``, ties to the greatest file name)."""
    formats = DELIMITED_FORMATS if formats is None else formats
    w = Window.partitionBy("cluster").orderBy(F.col("generated_at").desc(), F.col("file_name").desc())
    return (
        files.filter(F.col("format").isin(formats))
        .withColumn("_rank", F.row_number().over(w))
        .filter("_rank = 1")
        .drop("_rank")
    )


def latest_collection(files: DataFrame) -> DataFrame:
    """All manifest rows of each cluster's latest collection (greatest generated_at)."""
    w = Window.partitionBy("cluster")
    return files.withColumn("_latest", F.max("generated_at").over(w)).filter(
        F.col("generated_at") == F.col("_latest")
    ).drop("_latest")


def computed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Adds ``columns`` so that each is evaluated once per row.

    Catalyst pushes filters below projections by copying the projected
    expressions into them, which would repeat the line splitting in every
    later filter. A one-element ``inline`` is a generator, which filters do not
    cross, so the expressions stay evaluated once, inside the same stage.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def in_files(lines: DataFrame, chosen_files: DataFrame) -> DataFrame:
    """Lines of the chosen files. Their names, one per row of the manifest, become
    a filter that the Parquet scan uses to skip other files' row groups."""
    return lines.filter(F.col("file_name").isin(sorted({r[0] for r in chosen_files.select("file_name").collect()})))


def lines_of(lines: DataFrame, chosen_files: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Lines of the chosen files, each with its manifest columns.

    The manifest side has one row per file and is broadcast, so the lines
    stream through without a shuffle. Header work (normalizing, splitting,
    finding each field's position) happens once per file on that side.
    """
    keep = ["file_name", "cluster", "format", "generated_at", "header", *(extra or [])]
    manifest = computed_once(
        chosen_files.select(*dict.fromkeys(keep)), delimited_text("header", "format").alias("_header_text")
    )
    manifest = computed_once(manifest, split_fields(F.col("_header_text")).alias("_header_pieces"))
    manifest = manifest.select(
        *dict.fromkeys(keep),
        "_header_text",
        F.size("_header_pieces").alias("_header_size"),
        F.array(
            *[F.array_position("_header_pieces", F.lit(h)).cast("int") - 1 for h, _ in EXPORT_FIELDS]
        ).alias("_positions"),
    )
    return in_files(lines, chosen_files).join(F.broadcast(manifest), "file_name")


def bind_fields(with_manifest: DataFrame) -> DataFrame:
    """Split each delimited line and bind its pieces to the header's names.

    Adds ``_text`` (the stripped line), ``_is_header``, ``_fits`` (the piece
    count matches the header) and one column per export field, null where
    the piece is empty or ``None``.
    """
    df = computed_once(with_manifest, delimited_text("line", "format").alias("_text"))
    df = computed_once(df, split_fields(F.col("_text")).alias("_pieces"))
    bound = [
        null_if_blank_token(F.get(F.col("_pieces"), F.col("_positions")[i])).alias(name)
        for i, (_, name) in enumerate(EXPORT_FIELDS)
    ]
    return df.select(
        "*",
        (F.col("_text") == F.col("_header_text")).alias("_is_header"),
        (F.size("_pieces") == F.col("_header_size")).alias("_fits"),
        *bound,
    )


def scan_accounting(lines: DataFrame, files: DataFrame, exports: DataFrame | None = None) -> DataFrame:
    """One untyped row per data line of each cluster's newest delimited export.

    Raw exports are normalized, quotes are stripped, fields are bound by header
    name; empty, cut-off and repeated-header lines yield no row. The result
    also carries ``generated_at`` and ``line`` for later steps.
    """
    exports = newest_exports(files) if exports is None else exports
    return scan_rows(bind_fields(lines_of(lines, exports)))


def scan_rows(bound: DataFrame) -> DataFrame:
    """The rows of bound lines (:func:`bind_fields`) that fit their header."""
    return bound.filter(F.col("_fits") & ~F.col("_is_header")).select(*SCAN_COLUMNS, "generated_at", "line")


def scan_all_delimited(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Like :func:`scan_accounting`, over every delimited export of every snapshot."""
    return scan_accounting(lines, files, exports=files.filter(F.col("format").isin(DELIMITED_FORMATS)))


def bad_time(text: Column) -> Column:
    return text.isNotNull() & (text != "Unknown") & parse_timestamp(text).isNull()


def bad_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the newest delimited exports that cannot become a job row, with
    the first reason that applies: ``empty``, ``header``, ``field_count``,
    ``bad_id`` or ``bad_time``."""
    return quarantined(bind_fields(lines_of(lines, newest_exports(files))))


def quarantine_reason() -> Column:
    """Why a bound line (:func:`bind_fields`) cannot become a job row; null if it can."""
    return (
        F.when(~F.col("_text").rlike(r"\S"), F.lit("empty"))
        .when(F.col("_is_header"), F.lit("header"))
        .when(~F.col("_fits"), F.lit("field_count"))
        .when(F.col("job_id_raw").try_cast("long").isNull(), F.lit("bad_id"))
        .when(bad_time(F.col("submit")) | bad_time(F.col("start")) | bad_time(F.col("end_time")), F.lit("bad_time"))
    )


def quarantined(bound: DataFrame) -> DataFrame:
    """Bound lines that cannot become a job row, with the reason."""
    return bound.select("file_name", "line_no", quarantine_reason().alias("reason"), "line").filter("reason is not null")


def parsed_lines(bound: DataFrame) -> DataFrame:
    """Bound lines as scan rows with the ``reason`` that quarantines them, whether
    the line ``fits`` its header, and the text of quarantined lines only."""
    rows = computed_once(bound, quarantine_reason().alias("reason"))
    text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return rows.select(*SCAN_COLUMNS, "generated_at", "reason", (F.col("_fits") & ~F.col("_is_header")).alias("fits"), text)


def usable_scan_rows(scan: DataFrame) -> DataFrame:
    """Scan rows that are not quarantined by :func:`bad_lines`: the id parses and
    every time field is ``Unknown``, missing or a valid time."""
    usable = (
        F.col("job_id_raw").try_cast("long").isNotNull()
        & ~bad_time(F.col("submit"))
        & ~bad_time(F.col("start"))
        & ~bad_time(F.col("end_time"))
    )
    return computed_once(scan, usable.alias("_usable")).filter("_usable").drop("_usable")


def base_name(file_name: Column | str) -> Column:
    return F.regexp_extract(col_(file_name), r"([^/]*)$", 1)


def cluster_from_filename(files: DataFrame) -> DataFrame:
    """The cluster named by each file name (third dot-separated token of the base
    name) and whether it matches the manifest."""
    base = base_name("file_name")
    tokens = F.split(base, r"\.", -1)
    derived = F.when(F.size(tokens) >= 3, F.get(tokens, 2))
    return files.select(
        "file_name",
        derived.alias("derived_cluster"),
        F.coalesce(derived == F.col("cluster"), F.lit(False)).alias("matches"),
    )


def scan_fixed_width_ids(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Job ids of the column-aligned text exports: the first token of each line,
    null when blank or not all digits (a cut value ends in ``+``)."""
    text_files = files.filter(F.col("format") == "text").select("file_name")
    token = F.regexp_extract("line", r"^\s*(\S+)", 1)
    job_id = F.when(token.rlike(r"^\d+$"), token.try_cast("long"))
    return in_files(lines, text_files).select("file_name", "line_no", job_id.alias("job_id"))


def scan_json_ids(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct non-zero ``"job_id":`` values of the JSON exports, with the last
    line each occurs on."""
    json_files = files.filter(F.col("format") == "json").select("file_name")
    ids = F.regexp_extract_all("line", F.lit(r'"job_id":\s*(\d+)'), 1)
    return (
        in_files(lines, json_files)
        .select("file_name", "line_no", F.explode(ids).alias("_id"))
        .select("file_name", "line_no", F.col("_id").try_cast("long").alias("job_id"))
        .filter(F.col("job_id").isNotNull() & (F.col("job_id") != 0))
        .groupBy("file_name", "job_id")
        .agg(F.max("line_no").alias("last_line_no"))
    )


def earliest_record_date(lines: DataFrame, files: DataFrame, default: str = "2023-03-15") -> DataFrame:
    """Per delimited export, the date of its earliest usable record: the first
    value containing a colon among start and end of the first three rows that
    have both; ``default`` when there is none."""
    exports = files.filter(F.col("format").isin(DELIMITED_FORMATS))
    scan = scan_accounting(lines, files, exports=exports)
    usable = scan.filter(F.col("start").isNotNull() & F.col("end_time").isNotNull())
    # row_number() <= 3 plans as a partial WindowGroupLimit before the shuffle,
    # so each task sends at most three rows per file.
    w = Window.partitionBy("file_name").orderBy("line_no")
    ranked = (
        usable.select("file_name", "line_no", "start", "end_time")
        .withColumn("_r", F.row_number().over(w))
        .filter("_r <= 3")
    )
    values = ranked.select(
        "file_name",
        F.inline(
            F.array(
                F.struct((F.col("_r") * 2 - 1).alias("pos"), F.col("start").alias("v")),
                F.struct((F.col("_r") * 2).alias("pos"), F.col("end_time").alias("v")),
            )
        ),
    ).filter(F.col("v").contains(":"))
    first = values.groupBy("file_name").agg(F.min_by("v", "pos").alias("_v"))
    start_in_name = F.regexp_extract("file_name", r"start=([^T]*)T", 1)
    out = exports.select("file_name").join(first, "file_name", "left")
    date = F.split_part(F.col("_v"), F.lit("T"), F.lit(1))
    return out.select(
        "file_name",
        F.coalesce(date, F.lit(default)).alias("earliest_date"),
        F.col("_v").isNull().alias("defaulted"),
        (F.coalesce(date, F.lit(default)) == start_in_name).alias("start_matches"),
    )
