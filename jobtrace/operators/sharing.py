"""Exports without user identities, for others to run the same reports on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrace.functions import columns as C
from jobtrace.sources import exports as X
from jobtrace.sources.tables import table_path

#: Launchers that say nothing about a user.
KNOWN_LAUNCHERS = ("sbatch", "salloc", "srun")
REPLACED = ("user_name", "account", "state", "reservation", "submit_line")


def pseudonym(name: Column, secret: str) -> Column:
    """Letters and digits that stand for a name; who does not know the secret
    cannot tell which name it is by trying all of them."""
    inner = F.sha2(F.concat(F.lit(f"{secret}\u0001"), name), 256)
    return F.concat(F.lit("p"), F.substring(F.sha2(F.concat(F.lit(f"{secret}\u0002"), inner), 256), 1, 40))


def anonymous_rows(lines: DataFrame, files: DataFrame, secret: str) -> DataFrame:
    """Every parsed row of every delimited export: its new values (:data:`REPLACED`)
    and the whole row as a delimited ``line``.

    Users and accounts get pseudonyms, reservations their purpose, and a submit
    line keeps its launcher and the job it waits on. All other fields stay.
    """
    exports = files.filter(F.col("format").isin(X.DELIMITED_FORMATS))
    rows = X.bind_fields(X.lines_of(lines, exports)).filter("_fits and not _is_header")
    launcher, parent = C.launcher("submit_line"), C.dependency_parent("submit_line")
    command = F.concat(
        F.when(launcher.isin(*KNOWN_LAUNCHERS), launcher).when(launcher.isNotNull(), "other"),
        F.coalesce(F.concat(F.lit(" --dependency=afterok:"), parent.cast("string")), F.lit("")),
    )
    new = {
        "user_name": pseudonym(F.col("user_name"), secret), "account": pseudonym(F.col("account"), secret), "state": C.canonical_state("state"),
        "reservation": F.when(F.col("reservation").isNotNull(), C.classify_purpose("reservation")), "submit_line": command,
    }
    rows = rows.select("file_name", "line_no", "_pieces", "_positions", *(value.alias(name) for name, value in new.items()))
    place = {name: F.get("_positions", F.lit(X.FIELD_COLUMNS.index(name))) for name in REPLACED}

    def written(piece: Column, i: Column) -> Column:
        for name in REPLACED:
            piece = F.when(i == place[name], F.coalesce(name, F.lit(""))).otherwise(piece)
        return piece

    line = F.concat(F.lit("'"), F.array_join(F.transform("_pieces", written), ","), F.lit(",'"))
    return rows.select("file_name", "line_no", *REPLACED, line.alias("line"))


def write_anonymous_exports(rows: DataFrame, files: DataFrame, folder: str) -> None:
    """The rows as tables that every query reads, in the new ``folder``, and as one
    delimited text export per export under ``folder/text``, header first and in
    order of its part files. Text and JSON exports name users too and are left out."""
    exports = files.filter(F.col("format").isin(X.DELIMITED_FORMATS))
    header = F.concat(F.lit("'"), X.delimited_text("header", "format"), F.lit("'"))
    exports = exports.withColumn("header", header).withColumn("format", F.lit("delim"))
    exports.write.parquet(table_path(folder, "export_files"))
    rows.select("file_name", "line_no", "line").write.parquet(table_path(folder, "export_lines"))
    text = rows.select("file_name", "line_no", "line").unionByName(exports.select("file_name", F.lit(-1).cast("long").alias("line_no"), F.col("header").alias("line")))
    text.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no").select("file_name", "line").write.partitionBy("file_name").text(f"{folder}/text")
