"""The blog job: industry mentions per month from a blog corpus.

Input is the corpus as a whole-file read (``blog_files``: one row per file with
its name and whole content), either the stored table or a folder read with
:func:`tessera.sources.blogs.read_blog_folder`.

The dictionary of industry terms comes from the file names and is shared with
every task by a broadcast join when it is small; its size is checked first and
a larger dictionary falls back to a shuffled join with skew splitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import industry_guesses, trends
from tessera.operators import mentions as m
from tessera.operators.common import stored
from tessera.sources.blogs import blog_files

# Dictionaries up to this many entries are broadcast to every task.
BROADCAST_TERMS = 200_000


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return blog_files(spark, folder).select("file_id", "file_name", "content")


def shared_dictionary(dictionary: DataFrame, limit: int = BROADCAST_TERMS) -> DataFrame:
    """The dictionary marked for broadcast when it has at most ``limit`` entries."""
    if dictionary.limit(limit + 1).count() <= limit:
        return F.broadcast(dictionary)
    return dictionary


def industry_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct fourth dot-separated field of every blog file name."""
    return m.industry_dictionary(blog_files(spark, folder).select("file_name"))


def blog_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated post of every file with its month key (NULL when the date is short)."""
    return m.blog_posts(_files(spark, folder))


def blog_post_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Posts set aside because their date has fewer than three comma-separated fields."""
    _, rejects = m.split_posts(m.blog_posts(_files(spark, folder)))
    return rejects.select("file_id", "seq", "date_text")


def mentions_of(files: DataFrame, fold_case: bool = False) -> DataFrame:
    """Per-post mentions of the dictionary built from the same files."""
    dictionary = shared_dictionary(m.industry_dictionary(files.select("file_name"), fold_case=fold_case))
    return m.post_industry_mentions(m.blog_posts(files), dictionary)


def post_industry_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-word mentions of every lower-cased term in every post."""
    return mentions_of(_files(spark, folder))


def industry_mentions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Total mentions per term and month; posts without a month key left out."""
    return m.mentions_by_month(mentions_of(_files(spark, folder)))


def industry_mentions_case_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per term and month with the dictionary de-duplicated ignoring case."""
    return m.mentions_by_month(mentions_of(_files(spark, folder), fold_case=True))


def industry_cross_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Which industries the bloggers of each industry write about, with each term's share of their mentions."""
    return m.mentions_by_owner(_files(spark, folder), mentions_of)


def industry_series_of(files: DataFrame) -> DataFrame:
    """The whole job over a whole-file read: one monthly series per mentioned term."""
    dictionary = shared_dictionary(m.industry_dictionary(files.select("file_name")))
    dated, _ = m.split_posts(m.blog_posts(files))
    return m.month_series(m.mentions_by_month(m.post_industry_mentions(dated, dictionary)))


def industry_month_series(spark: SparkSession, folder: str) -> DataFrame:
    """From the blog corpus to one (month, mentions) series per industry term."""
    return industry_series_of(_files(spark, folder))


# Entries with regular-expression syntax that are matched in one pass over the posts.
PATTERNS_PER_PASS = 10_000


def _pattern_entries(dictionary: DataFrame, patterns: bool = True) -> DataFrame:
    """Entries with regular-expression syntax, or those without."""
    found = F.col("industry").rlike(m.REGEX_SYNTAX)
    return dictionary.where(found if patterns else ~found)


def industry_mentions_raw_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per term and month with each entry used unescaped as a regular expression.

    Entries without regular-expression syntax mean the same either way and go
    through the join-based matcher; the others are matched as patterns, keyed by
    the text they matched.  Entries that are no valid pattern are left out;
    :func:`industry_pattern_rejects` lists them.  Posts are extracted once and stored
    for both, however many patterns there are.
    """
    files = _files(spark, folder)
    dictionary = m.industry_dictionary(files.select("file_name"))
    posts = stored(m.split_posts(m.blog_posts(files))[0])
    found = m.post_industry_mentions(posts, shared_dictionary(_pattern_entries(dictionary, patterns=False)))
    patterns = (r["industry"] for r in _pattern_entries(dictionary).toLocalIterator())
    while some := list(islice(patterns, PATTERNS_PER_PASS)):
        found = found.unionByName(m.post_industry_mentions_regex(posts, some))
    return m.mentions_by_month(found)


def industry_pattern_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary entries with regular-expression syntax that are no valid pattern."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([m.mention_pattern(term) is None for term in batch.column(0).to_pylist()], pa.bool_()))

    entries = _pattern_entries(m.industry_dictionary(_files(spark, folder).select("file_name")))
    return entries.select("industry").mapInArrow(run, "industry string")


def _dated_posts(files: DataFrame) -> DataFrame:
    """Posts with the ``month`` of their date (NULL if it isn't usable), told apart even if file ids repeat."""
    told_apart = files.select(F.monotonically_increasing_id().alias("file_id"), F.col("file_id").alias("id"), "content")
    posts = m.blog_posts(told_apart.select(F.struct("file_id", "id").alias("file_id"), "content"))
    return posts.select("file_id", "seq", "date_text", trends.post_month(F.col("date_text")).alias("month"), "post")


def trend_reports_of(files: DataFrame) -> dict[str, DataFrame]:
    """``industry_trends`` of a whole-file read, and the ``undated_posts`` that are set aside.

    Posts are extracted once and stored for both.
    """
    posts = stored(_dated_posts(files))
    dated = posts.where("month is not null")
    dictionary = shared_dictionary(m.industry_dictionary(files.select("file_name"), fold_case=True))
    mentions = m.post_industry_mentions(dated.withColumnRenamed("month", "ym"), dictionary)
    return {
        "industry_trends": trends.industry_trends(dated, mentions.select("industry", F.col("ym").alias("month"))),
        "undated_posts": posts.where("month is null").select("file_id.id", "seq", "date_text").withColumnRenamed("id", "file_id"),
    }


def trend_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Both results of :func:`trend_reports_of` over the stored files."""
    return trend_reports_of(_files(spark, folder))


def industry_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each industry's share of the posts of a month, against the twelve months before."""
    return trend_reports(spark, folder)["industry_trends"]


def undated_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that the trends set aside because their date names no usable month."""
    posts = _dated_posts(_files(spark, folder)).where("month is null")
    return posts.select(F.col("file_id.id").alias("file_id"), "seq", "date_text")


def unlisted_industries(spark: SparkSession, folder: str) -> DataFrame:
    """A guess at the industry of each blogger who lists none, from the words of the posts."""
    return industry_guesses.unlisted_industries(_files(spark, folder))


def industry_guess_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often such guesses are right for bloggers who do list their industry."""
    return industry_guesses.guess_accuracy(_files(spark, folder))


def blog_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every output of the blog job.

    ``industry_dictionary``, ``post_rejects``, ``industry_month_series`` and
    ``industry_cross_mentions``, the mentions by the industry of who wrote them.
    """
    files = _files(spark, folder)
    return {
        "industry_dictionary": m.industry_dictionary(files.select("file_name")),
        "post_rejects": m.split_posts(m.blog_posts(files))[1].select("file_id", "seq", "date_text"),
        "industry_month_series": industry_series_of(files),
        "industry_cross_mentions": m.mentions_by_owner(files, mentions_of),
    }
