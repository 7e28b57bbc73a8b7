"""The two classic jobs of the generic map-reduce interface, run over the stored tables.

* word count: records ``(line_id, line)``; the mapper emits ``(word, 1)`` for
  every white-space separated, lower-cased piece of the line; the reducer sums.
* set difference: records ``(tag, elements)`` of relations R and S; the mapper
  emits ``(element, tag)`` once per distinct element of a record; the reducer
  keeps an element only when a single record, of R, listed it.

Both go through :mod:`tessera.operators.mapreduce`, which is what a caller uses
with mappers and reducers of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import raw_tokens
from tessera.operators import mapreduce as mr
from tessera.operators.sets import EXCLUSIVE_MEMBERS_SQL
from tessera.operators.words import WORD_COUNT_UNCLEANED_SQL
from tessera.sources.tables import set_records, text_lines


def word_count_job(lines: DataFrame) -> DataFrame:
    """``key, value``: word and count, through the generic mapper and reducer."""
    records = lines.select(F.col("line_id").alias("key"), F.col("line").alias("value"))

    def mapper(_line_id, line):
        return mr.emit_each(raw_tokens(line), lambda _word: F.lit(1).cast("bigint"))

    return mr.map_reduce(records, mapper, mr.sum_reducer)


def set_difference_job(records: DataFrame, left: str = "R", right: str = "S") -> DataFrame:
    """``key, value``: elements owned by exactly one record, of ``left``, with value ``left``."""
    tagged = records.where(F.col("tag").isin(left, right)).select(
        F.col("tag").alias("key"), F.col("elements").alias("value")
    )

    def mapper(tag, elements):
        kept = F.array_distinct(F.filter(elements, lambda e: e.isNotNull()))
        return mr.emit_each(F.coalesce(kept, F.array().cast("array<string>")), lambda _e: tag)

    return mr.map_reduce(tagged, mapper, mr.single_owner_reducer(left))


def user_map_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """``job, key, value``: the word-count and set-difference jobs of the generic interface.

    Word counts come from ``text_lines`` (value: the count as text), the set
    difference from ``set_records`` (value: ``R``).  Keys or results that are
    NULL are dropped by the interface.
    """
    words = word_count_job(text_lines(spark, folder).select("line_id", "line"))
    diff = set_difference_job(set_records(spark, folder).select("tag", "elements"))
    return words.select(F.lit("word_count").alias("job"), "key", F.col("value").cast("string").alias("value")).unionByName(
        diff.select(F.lit("set_difference").alias("job"), "key", F.col("value").cast("string").alias("value"))
    )


# DuckDB statement over views ``text_lines`` and ``set_records`` stating what
# ``user_map_reduce`` returns: the generic word count is the uncleaned count,
# the generic set difference the single-owner rule.
USER_MAP_REDUCE_SQL = f"""
SELECT 'word_count' AS job, word AS key, CAST(n AS VARCHAR) AS value FROM ({WORD_COUNT_UNCLEANED_SQL})
UNION ALL
SELECT 'set_difference' AS job, element AS key, 'R' AS value FROM ({EXCLUSIVE_MEMBERS_SQL})
"""
