"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)``. All but the last
return documents in the columns of the ``documents`` table; a stage's result is
written before the next one reads it, so a lost stage starts from its input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrace.llm import decontamination, near_duplicates, packing, personal_data, quality
from jobtrace.session import materialize, stage_scope, work_dir
from jobtrace.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the quality rules reject."""
    return quality.judge(docs.select(*COLUMNS)).filter("kept").select(*COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves one document, that with the smallest id, of each group of near
    duplicates. Rows are told apart by a key of their own, as ids may be missing
    or repeat."""
    keyed = materialize(docs.select(*COLUMNS).withColumn("row", F.monotonically_increasing_id()))
    classes = near_duplicates.group_near_duplicates(keyed, work_dir(spark, "jobtrace", "llm", f"frequencies-{uuid.uuid4().hex}"), doc_id="row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = classes.join(keyed.select("row", "doc_id"), "row").groupBy("class_id").agg(F.min_by("row", order).alias("row"))
    return keyed.join(first.select("row"), "row", "left_semi").select(*COLUMNS)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that benchmark text makes up a twentieth of."""
    return decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark")).filter(~F.col("contaminated")).select(*COLUMNS)


def anonymous_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts the kind of personal data in its place."""
    return personal_data.masked(personal_data.find_personal_data(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return packing.pack(docs, with_ids=True)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark passages", uncontaminated_documents),
    ("personal data", anonymous_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes ``documents`` through all stages."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_dir(spark, "jobtrace", "llm", f"pipeline-{uuid.uuid4().hex}")
    for k, (_, stage) in enumerate(STAGES):
        with stage_scope(spark):  # what a stage has written on its way is not needed after it
            stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
