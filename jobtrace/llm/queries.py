"""The corpus queries: each reads whole tables of a data folder, runs one
operator with production settings and returns its result as plain columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrace.llm import decontamination, exact_duplicates, filter_audit, language_id, language_model, near_duplicates, packing, personal_data, quality, secrets, urls, warc
from jobtrace.session import work_dir
from jobtrace.sources.tables import read_table


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed part of all documents, by id: 0 to ``folds - 1``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def _scratch(spark: SparkSession, name: str) -> str:
    """A new shared folder for one run's files."""
    return work_dir(spark, "jobtrace", "llm", f"{name}-{uuid.uuid4().hex}")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", (_fold("doc_id", 7) == 2).alias("held_out"), "text")
    model = language_model.train(docs, _scratch(spark, "ngrams"), where=~F.coalesce("held_out", F.lit(False)))
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives, and what reading them back finds."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), _scratch(spark, "warc"))
    page = lambda uri: F.substring_index(uri, ":", -1).try_cast("long")
    return warc.read_archives(archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "intact", "problem"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


#: Hosts and paths that are decided by hand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which page URLs to crawl: by rule, else by how they are spelled."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by profiles learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _fold("doc_id", 4) == 2)
    profiles = language_id.learn_profiles(docs.filter(~F.coalesce("held_out", F.lit(False))))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), profiles)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.find_contamination(docs.select("doc_id", "text"), benchmark)
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document is made of, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.judge(docs, keep_text=False).select("doc_id", *quality.MEASURES, "base_failed", "kept", "quality")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, a document standing for a repository and
    its source for the owner."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    found = secrets.find_secrets(docs, repository="doc_id", owner="source")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    strict = F.filter("secrets", lambda s: s["kind"].isin(*secrets.STRICT))
    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("long")
    return found.select("doc_id", *map(count, secrets.STRICT), F.sha2(_listed(strict).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"), live.alias("n_live"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents"), _scratch(spark, "frequencies"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)
    strict = F.filter("personal_data", lambda s: s["votes"] < 0)
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(_listed(strict).cast("binary"), 256).alias("base_sha256"), _listed(F.col("personal_data")).alias("spans"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with the same text as every document, and which of them stays."""
    return exact_duplicates.equal_texts(read_table(spark, data_dir, "documents"))


def filter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common filters remove from every source, in every order: short
    texts (A), few different words (B), many capitals (C), symbols (D), copies (E)."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", text.alias("text")).withColumn("words", F.array_remove(F.split("text", exact_duplicates.SPACES), ""))
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    few_kinds = 100 * F.size(F.array_distinct("words")) < 65 * F.size("words")
    conditions = [F.size("words") < 50, few_kinds, 100 * capitals > 5 * F.length("text"), F.col("text").rlike("[#$%&*|]")]
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_filters(filter_audit.failures(docs, conditions).join(labels, "doc_id", "left"), "ABCDE")
