"""Comparing the text export of a collection with its delimited export, job by job."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrace.sources import exports as X


def text_columns(header: str) -> dict[str, tuple[int, int]]:
    """Start (from 1) and width of each column of a text export. The dashes in the
    second line of its header mark the columns, the first line names them."""
    names, _, dashes = header.partition("\n")
    found, start = {}, 0
    for piece in dashes.split(" "):
        if piece:
            found[names[start : start + len(piece)].strip()] = (start + 1, len(piece))
        start += len(piece) + 1
    return found


def _plain(value: Column) -> Column:
    return F.trim(F.regexp_replace(F.translate(value, ",'", "|"), r"[^\x00-\x7F]", ""))


def _known(value: Column) -> Column:
    return F.when((value != "") & (value != "None"), value)


def comparable(value: Column) -> Column:
    """A value without what the exports write differently; nothing and ``None`` are null."""
    return _known(_plain(value))


def by_field(values: Iterable[tuple[str, Column]]) -> Column:
    """Comparable values by the names of their fields."""
    given = F.create_map(*(x for name, value in values for x in (F.lit(name), value)))
    # In two steps, so that each value is cleaned once.
    return F.transform_values(F.transform_values(given, lambda _, value: _plain(value)), lambda _, value: _known(value))


def _last_per_job(rows: DataFrame) -> DataFrame:
    """The last line of each job. Lines are sorted where each job's are together, which
    is also how the two exports are joined, and not before they are sent there."""
    later = F.lead("line_no").over(Window.partitionBy("cluster", "job_id").orderBy("line_no"))
    return rows.filter("job_id is not null").withColumn("_later", later).filter("_later is null").drop("_later", "line_no")


def _by_header(headers: list[str], value: Callable[[dict[str, tuple[Column, int]]], Column]) -> Column:
    """``value`` of the columns (text and width by name) of each row's text ``line``,
    which its ``header`` marks. Exports with the same header are read alike."""
    out = F.lit(None)
    for header in headers:
        pieces = {name: (F.substring("line", start, width), width) for name, (start, width) in text_columns(header).items()}
        out = F.when(F.col("header") == header, value(pieces)).otherwise(out)
    return out


def _text_values(pieces: dict[str, tuple[Column, int]]) -> Column:
    return by_field((name, piece) for name, (piece, _) in pieces.items())


def _cut_fields(pieces: dict[str, tuple[Column, int]]) -> Column:
    """The fields whose value was cut off."""
    return F.array(*(F.when((F.length(F.trim(piece)) == width) & piece.endswith("+"), F.lit(name)) for name, (piece, width) in pieces.items()))


def compare_exports(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``(cluster, job_id, field, text_value, delim_value)`` where the text and the
    delimited export of a cluster's latest collection differ.

    A job's last line counts. A text value that fills its column and ends in
    ``+`` was cut off there and equals whatever begins like it. A job in one
    export only is a difference of its ``JobIDRaw``.
    """
    is_text = (F.col("format") == "text").alias("_text")
    newest = F.row_number().over(Window.partitionBy("cluster", is_text).orderBy(F.desc("file_name"))) == 1
    latest = X.latest_collection(files).filter(F.col("format").isin("text", *X.DELIMITED_FORMATS)).withColumn("_newest", newest).filter("_newest").drop("_newest")
    exports = latest.join(latest.groupBy("cluster").count().filter("count = 2").select("cluster"), "cluster")
    text_exports = exports.filter("format = 'text'")
    if text_exports.isEmpty():
        return lines.sparkSession.createDataFrame([], "cluster string, job_id bigint, field string, text_value string, delim_value string")

    headers = [header for (header,) in text_exports.select("header").distinct().collect()]
    job = _by_header(headers, lambda pieces: comparable(pieces["JobIDRaw"][0]) if "JobIDRaw" in pieces else F.lit(None))
    texts = X.in_files(lines, text_exports).join(F.broadcast(text_exports.select("file_name", "cluster", "header")), "file_name")
    texts = _last_per_job(texts.select("cluster", job.try_cast("long").alias("job_id"), "line_no", "line", F.lit(True).alias("_in_text")))
    bound = X.bind_fields(X.lines_of(lines, exports.filter("format != 'text'"))).filter("_fits and not _is_header")
    job = comparable(F.col("job_id_raw")).try_cast("long")
    # Only what the text exports have too is compared; submit lines, the longest fields, are not.
    shared = {"JobIDRaw"}.union(*map(text_columns, headers))
    compared = [(i, name, column) for i, (name, column) in enumerate(X.EXPORT_FIELDS) if name in shared]
    fields = F.struct(*(F.col(column) for _, _, column in compared))
    delimited = _last_per_job(bound.select("cluster", job.alias("job_id"), "line_no", "_positions", fields.alias("_fields")))

    both = texts.join(delimited, ["cluster", "job_id"], "full").join(F.broadcast(text_exports.select("cluster", "header")), "cluster")
    named = F.array_compact(F.array(*(F.when(F.get("_positions", F.lit(i)) >= 0, F.lit(name)) for i, name, _ in compared)))
    both = X.computed_once(
        both.withColumn("_in_delim", F.col("_positions").isNotNull()),
        F.when(F.col("_in_text"), _by_header(headers, _text_values)).alias("text"),
        F.when(F.col("_in_text"), F.array_compact(_by_header(headers, _cut_fields))).alias("cut"),
        F.when(F.col("_in_delim"), by_field((name, F.col("_fields")[column]) for _, name, column in compared)).alias("delim"),
        F.when(F.col("_in_delim"), named).alias("named"),
    )

    text_value, delim_value = (lambda name, side=side: F.try_element_at(F.col(side), name) for side in ("text", "delim"))
    begins = lambda name: F.coalesce(F.array_contains("cut", name) & delim_value(name).startswith(F.regexp_replace(text_value(name), r"\+$", "")), F.lit(False))
    differing = F.filter(F.array_intersect(F.map_keys("text"), "named"), lambda name: ~text_value(name).eqNullSafe(delim_value(name)) & ~begins(name))
    fields = F.when(F.col("text").isNull() | F.col("delim").isNull(), F.array(F.lit("JobIDRaw"))).otherwise(differing)
    rows = X.computed_once(both, fields.alias("_differing")).select("cluster", "job_id", "text", "delim", F.explode("_differing").alias("field"))
    return rows.select("cluster", "job_id", "field", text_value(F.col("field")).alias("text_value"), delim_value(F.col("field")).alias("delim_value"))
