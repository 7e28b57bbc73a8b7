"""Parquet tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, doc, line_no, line``: one row per line of a text document."""
    return read_table(spark, folder, "text_lines")


def set_records(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, tag, elements``: one tagged list of elements per row."""
    return read_table(spark, folder, "set_records")
