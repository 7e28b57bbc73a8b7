"""Structured Streaming forms of the word-count and blog-mention jobs.

New files dropped into a folder are read as they arrive and turned into tokens
or posts by the same Column expressions as the batch operators.

* Word count keeps running totals in Spark's state store (one stateful
  aggregate); each micro-batch writes the words it changed.
* Blog mentions need two aggregates (per post, then per month), which a
  streaming query cannot chain, so each micro-batch is aggregated as a batch
  job and its partial totals are written; files arrive once, so the totals add.

Every micro-batch writes into its own ``batch_id=<n>`` folder with overwrite,
so a micro-batch that is run again after a failure replaces its own output
instead of adding it twice.  State and progress live under the query's
checkpoint folder inside ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import word_tokens
from tessera.operators import mentions as m


def arriving_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """``line``: lines of the text files arriving in ``folder``."""
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(folder).select(
        F.col("value").alias("line")
    )


def running_word_count(lines: DataFrame) -> DataFrame:
    """``word, n``: running occurrences of every cleaned, lower-cased word of a line stream."""
    words = lines.select(F.explode(word_tokens(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def arriving_blog_files(
    spark: SparkSession, folder: str, glob: str = "*.xml", max_files_per_trigger: int = 100
) -> DataFrame:
    """``file_id, file_name, content``: blog files arriving in ``folder``, one row per whole file."""
    raw = (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        .option("pathGlobFilter", glob)
        .text(folder, wholetext=True)
    )
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"),
    )


def batch_industry_mentions(files: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``industry, ym, n``: mentions per term and month within one batch of blog files."""
    posts, _ = m.split_posts(m.blog_posts(files))
    return m.mentions_by_month(m.post_industry_mentions(posts, dictionary))


def checkpoint_folder(spark: SparkSession, name: str) -> str:
    """``<spark.checkpoint.dir>/streams/<name>``: where a named query keeps its state."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set")
    return os.path.join(base, "streams", name)


def _batch_folder(table_folder: str, batch_id: int) -> str:
    return os.path.join(table_folder, f"batch_id={batch_id}")


def start_word_count(
    spark: SparkSession, source_folder: str, table_folder: str, name: str = "word_count", once: bool = False
) -> StreamingQuery:
    """Count words of text files arriving in ``source_folder``; changed counts go to ``table_folder``.

    The latest count of a word is its row with the largest ``batch_id``
    (see :func:`latest_word_counts`).  ``once`` processes what has arrived and stops.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(table_folder, batch_id))

    writer = (
        running_word_count(arriving_lines(spark, source_folder))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_folder(spark, name))
        .foreachBatch(write_batch)
        .queryName(name)
    )
    return (writer.trigger(availableNow=True) if once else writer).start()


def latest_word_counts(spark: SparkSession, table_folder: str) -> DataFrame:
    """``word, n``: the most recent running count of each word written by the stream."""
    updates = spark.read.parquet(table_folder)
    return updates.groupBy("word").agg(F.max_by("n", "batch_id").alias("n"))


def start_industry_mentions(
    spark: SparkSession,
    source_folder: str,
    dictionary: DataFrame,
    table_folder: str,
    name: str = "industry_mentions",
    once: bool = False,
) -> StreamingQuery:
    """Count industry mentions in blog files arriving in ``source_folder``.

    ``dictionary`` (``industry``) is a static table joined to every batch;
    mark it with ``broadcast`` when its size is known to be small.  Each batch
    writes its partial ``industry, ym, n`` to ``table_folder``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch_industry_mentions(batch, dictionary)
        partial.write.mode("overwrite").parquet(_batch_folder(table_folder, batch_id))

    writer = (
        arriving_blog_files(spark, source_folder)
        .writeStream.option("checkpointLocation", checkpoint_folder(spark, name))
        .foreachBatch(write_batch)
        .queryName(name)
    )
    return (writer.trigger(availableNow=True) if once else writer).start()


def industry_mention_totals(spark: SparkSession, table_folder: str) -> DataFrame:
    """``industry, ym, n``: totals over every batch the mention stream has written."""
    partials = spark.read.parquet(table_folder)
    return partials.groupBy("industry", "ym").agg(F.sum("n").cast("bigint").alias("n"))
