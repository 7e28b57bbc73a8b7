"""Word counting over text lines.

Every operator takes a DataFrame of lines (``line_id``, ``line``) and returns a
DataFrame; nothing is collected.  Tokens come from native split and regex
expressions, counts from hash aggregates whose partial (map-side) step already
combines repeats inside a line before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import (
    additive_bucket as bucket_of,
    clean_punct,
    code_point_sum,
    collapse_ws as collapse,
    raw_tokens,
    word_tokens,
)


def clean_text(lines: DataFrame) -> DataFrame:
    """``line_id, clean``: each ASCII punctuation character replaced by one space."""
    return lines.select("line_id", clean_punct(F.col("line")).alias("clean"))


def collapse_ws(lines: DataFrame) -> DataFrame:
    """``line_id, collapsed``: every run of white space replaced by one space."""
    return lines.select("line_id", collapse(F.col("line")).alias("collapsed"))


def line_tokens(lines: DataFrame) -> DataFrame:
    """``line_id, pos, word``: one row per token occurrence, ``pos`` 1-based in its line."""
    return lines.select("line_id", F.posexplode(word_tokens(F.col("line"))).alias("p", "word")).select(
        "line_id", (F.col("p") + 1).cast("int").alias("pos"), "word"
    )


def word_count(lines: DataFrame) -> DataFrame:
    """``word, n``: occurrences of every lower-cased, punctuation-free token over all lines."""
    words = lines.select(F.explode(word_tokens(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_uncleaned(lines: DataFrame) -> DataFrame:
    """``word, n``: the generic job's count, punctuation left attached to the words."""
    words = lines.select(F.explode(raw_tokens(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def term_frequency(lines: DataFrame) -> DataFrame:
    """``line_id, word, n``: occurrences of each token inside each line (the mapper's combine)."""
    tokens = lines.select("line_id", F.explode(word_tokens(F.col("line"))).alias("word"))
    return tokens.groupBy("line_id", "word").agg(F.count(F.lit(1)).alias("n"))


def distinctive_words(lines: DataFrame, top: int = 10) -> DataFrame:
    """``doc, rank, word, n, n_docs, score``: the ``top`` words that set each document apart.

    The score is a word's count in the document times the logarithm of the
    number of documents over those that hold the word; ties go by word.
    """
    counts = lines.select("doc", F.explode(word_tokens(F.col("line"))).alias("word")).groupBy("doc", "word").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))
    n_all = counts.select("doc").distinct().agg(F.count(F.lit(1)).alias("n")).scalar()
    scored = counts.join(spread, "word").select("*", F.round(F.col("n") * F.ln(n_all / F.col("n_docs")), 6).alias("score"))
    place = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("score"), "word"))
    return scored.select("*", place.alias("rank")).where(F.col("rank") <= top).select("doc", "rank", "word", "n", "n_docs", "score")


def additive_buckets(words: DataFrame, column: str = "word") -> DataFrame:
    """``word, code_sum, bucket_3, bucket_128`` for each row of distinct words."""
    code_sum = code_point_sum(F.col(column))
    return words.select(
        F.col(column).alias("word"),
        code_sum.alias("code_sum"),
        bucket_of(F.col(column), 3).alias("bucket_3"),
        bucket_of(F.col(column), 128).alias("bucket_128"),
    )


# DuckDB statements over a view ``text_lines`` stating what the operators return.
# White space for RE2, which has no Unicode \s: Python's str.isspace() set.
SQL_WS = r"[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
SQL_PUNCT = r"[!-/:-@\[-`{-~]"

CLEAN_TEXT_SQL = f"""
SELECT line_id, regexp_replace(line, '{SQL_PUNCT}', ' ', 'g') AS clean FROM text_lines
"""

COLLAPSE_WS_SQL = f"""
SELECT line_id, regexp_replace(line, '{SQL_WS}+', ' ', 'g') AS collapsed FROM text_lines
"""

LINE_TOKENS_SQL = f"""
WITH pieces AS (
  SELECT line_id,
         list_filter(regexp_split_to_array(lower(regexp_replace(line, '{SQL_PUNCT}', ' ', 'g')), '{SQL_WS}+'),
                     lambda w: w <> '') AS words
  FROM text_lines WHERE line IS NOT NULL
)
SELECT line_id, CAST(generate_subscripts(words, 1) AS INTEGER) AS pos, unnest(words) AS word FROM pieces
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n FROM (
  SELECT unnest(regexp_split_to_array(lower(regexp_replace(line, '{SQL_PUNCT}', ' ', 'g')), '{SQL_WS}+')) AS word
  FROM text_lines
) WHERE word <> '' GROUP BY word
"""

WORD_COUNT_UNCLEANED_SQL = f"""
SELECT word, count(*)::BIGINT AS n FROM (
  SELECT unnest(regexp_split_to_array(lower(line), '{SQL_WS}+')) AS word FROM text_lines
) WHERE word <> '' GROUP BY word
"""

DISTINCTIVE_WORDS_SQL = f"""
WITH counts AS (
  SELECT doc, word, count(*)::BIGINT AS n FROM (
    SELECT doc, unnest(regexp_split_to_array(lower(regexp_replace(line, '{SQL_PUNCT}', ' ', 'g')), '{SQL_WS}+')) AS word
    FROM text_lines
  ) WHERE word <> '' GROUP BY doc, word
), scored AS (
  SELECT doc, word, n, count(*) OVER (PARTITION BY word) AS n_docs,
         round(n * ln((SELECT count(DISTINCT doc) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
)
SELECT doc, CAST(row_number() OVER (PARTITION BY doc ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, n_docs, score
FROM scored QUALIFY rank <= 10
"""

TERM_FREQUENCY_SQL = f"""
SELECT line_id, word, count(*)::BIGINT AS n FROM (
  SELECT line_id, unnest(regexp_split_to_array(lower(regexp_replace(line, '{SQL_PUNCT}', ' ', 'g')), '{SQL_WS}+')) AS word
  FROM text_lines
) WHERE word <> '' GROUP BY line_id, word
"""

ADDITIVE_BUCKET_SQL = f"""
WITH words AS ({WORD_COUNT_SQL}),
sums AS (
  SELECT word, CAST(list_sum(list_transform(string_split(word, ''), lambda c: unicode(c))) AS BIGINT) AS code_sum
  FROM words
)
SELECT word, code_sum, CAST(code_sum % 3 AS INTEGER) AS bucket_3, CAST(code_sum % 128 AS INTEGER) AS bucket_128
FROM sums
"""
