"""Loading the accounting tables from a data folder.

A data folder holds one Parquet dataset per table: ``export_files`` (the
manifest, one row per export file), ``export_lines`` (one row per line of
every export; the table that grows with the data) and ``cluster_config``
(one row per cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("export_files", "export_lines", "cluster_config")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def cluster_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cluster_config")
