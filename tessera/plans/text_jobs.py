"""Word-count jobs over a folder holding the ``text_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import words
from tessera.sources.tables import text_lines


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count every word over all lines, ignoring case and ASCII punctuation."""
    return words.word_count(text_lines(spark, folder).select("line"))


def word_count_uncleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Count white-space separated, lower-cased pieces with punctuation kept."""
    return words.word_count_uncleaned(text_lines(spark, folder).select("line"))


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count each word inside each line."""
    return words.term_frequency(text_lines(spark, folder).select("line_id", "line"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence with its position in the line."""
    return words.line_tokens(text_lines(spark, folder).select("line_id", "line"))


def distinctive_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that set each document apart from the others."""
    return words.distinctive_words(text_lines(spark, folder).select("doc", "line"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with ASCII punctuation replaced by spaces."""
    return words.clean_text(text_lines(spark, folder).select("line_id", "line"))


def collapse_ws(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with white-space runs collapsed to one space."""
    return words.collapse_ws(text_lines(spark, folder).select("line_id", "line"))


def additive_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Reducer buckets of every distinct word by the additive code-point hash."""
    distinct_words = words.word_count(text_lines(spark, folder).select("line")).select("word")
    return words.additive_buckets(distinct_words)
