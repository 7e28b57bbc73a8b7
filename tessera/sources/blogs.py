"""Blog corpora: one row per XML file, ``file_name`` and whole ``content``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def blog_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_id, file_name, content, size_bytes, modified`` from the ``blog_files`` table."""
    return read_table(spark, folder, "blog_files")


def read_blog_folder(spark: SparkSession, folder: str, glob: str = "*.xml") -> DataFrame:
    """Read a folder of blog files as whole files: ``file_id, file_name, content, modified``.

    Each file becomes one row (``wholetext``); ``file_id`` is a stable hash of
    the path so reruns give the same keys.
    """
    raw = spark.read.text(folder, wholetext=True, pathGlobFilter=glob)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
