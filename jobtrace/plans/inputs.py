"""Inputs shared by the query plans: the three tables and the stored job table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtrace.session import work_dir
from jobtrace.sources import tables
from jobtrace.sources.exports import scan_accounting
from jobtrace.sources.job_store import read_anchors, read_job_table, resolve_builds


def lines_and_files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.export_lines(spark, data_dir), tables.export_files(spark, data_dir)


def config(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.cluster_config(spark, data_dir)


def scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each cluster's newest delimited export."""
    lines, files = lines_and_files(spark, data_dir)
    return scan_accounting(lines, files)


def job_store_root(spark: SparkSession) -> str:
    return work_dir(spark, "jobtrace", "job_store")


def builds(spark: SparkSession, data_dir: str, **options) -> dict[str, str]:
    lines, files = lines_and_files(spark, data_dir)
    return resolve_builds(spark, lines, files, job_store_root(spark), **options)


def jobs(spark: SparkSession, data_dir: str, with_depth: bool = False, **options) -> DataFrame:
    """The job table of every cluster, built once and reused while the exports
    and options stay the same (``with_depth`` adds the stored chain depth)."""
    return read_job_table(spark, builds(spark, data_dir, **options), with_depth)


def jobs_and_anchors(spark: SparkSession, data_dir: str, **options) -> tuple[DataFrame, DataFrame]:
    """The job table and the stored report-window anchors of every cluster."""
    current = builds(spark, data_dir, **options)
    return read_job_table(spark, current), read_anchors(spark, current)
