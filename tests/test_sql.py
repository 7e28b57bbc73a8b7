"""Queries against the DuckDB statements kept beside their code, over the sf0.01 tables."""

import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Row

from tessera.operators import mentions as mention_ops
from tessera.operators import sets as set_ops
from tessera.operators import tiles as tile_ops
from tessera.operators import words as word_ops
from tessera.plans import blog_jobs, image_jobs, mapreduce_jobs, set_jobs, text_jobs

TABLES = ["text_lines", "blog_files", "set_records", "scenes", "query_tiles"]

CASES = {
    "word_count": (text_jobs.word_count, word_ops.WORD_COUNT_SQL),
    "word_count_uncleaned": (text_jobs.word_count_uncleaned, word_ops.WORD_COUNT_UNCLEANED_SQL),
    "term_frequency": (text_jobs.term_frequency, word_ops.TERM_FREQUENCY_SQL),
    "line_tokens": (text_jobs.line_tokens, word_ops.LINE_TOKENS_SQL),
    "distinctive_words": (text_jobs.distinctive_words, word_ops.DISTINCTIVE_WORDS_SQL),
    "clean_text": (text_jobs.clean_text, word_ops.CLEAN_TEXT_SQL),
    "collapse_ws": (text_jobs.collapse_ws, word_ops.COLLAPSE_WS_SQL),
    "additive_bucket": (text_jobs.additive_bucket, word_ops.ADDITIVE_BUCKET_SQL),
    "set_difference": (set_jobs.set_difference, set_ops.SET_DIFFERENCE_SQL),
    "set_difference_grouped": (set_jobs.set_difference_grouped, set_ops.SET_DIFFERENCE_GROUPED_SQL),
    "exclusive_members": (set_jobs.exclusive_members, set_ops.EXCLUSIVE_MEMBERS_SQL),
    "exclusive_members_listed": (set_jobs.exclusive_members_listed, set_ops.EXCLUSIVE_MEMBERS_LISTED_SQL),
    "membership_rows": (set_jobs.membership_rows, set_ops.MEMBERSHIP_ROWS_SQL),
    "membership_rows_distinct": (set_jobs.membership_rows_distinct, set_ops.MEMBERSHIP_ROWS_DISTINCT_SQL),
    "owners_per_element": (set_jobs.owners_per_element, set_ops.OWNERS_PER_ELEMENT_SQL),
    "user_map_reduce": (mapreduce_jobs.user_map_reduce, mapreduce_jobs.USER_MAP_REDUCE_SQL),
    "industry_dictionary": (blog_jobs.industry_dictionary, mention_ops.INDUSTRY_DICTIONARY_SQL),
    "blog_posts": (blog_jobs.blog_posts, mention_ops.BLOG_POSTS_SQL),
    "blog_post_rejects": (blog_jobs.blog_post_rejects, mention_ops.BLOG_POST_REJECTS_SQL),
    "scene_ingest": (image_jobs.scene_ingest, tile_ops.SCENE_INGEST_SQL),
    "scene_rejects": (image_jobs.scene_rejects, tile_ops.SCENE_REJECTS_SQL),
    "tile_split": (image_jobs.tile_split, tile_ops.TILE_SPLIT_SQL),
    "tile_corner_pixel": (image_jobs.tile_corner_pixel, tile_ops.TILE_CORNER_PIXEL_SQL),
}


def normal(value):
    """Comparable, hashable form of a Spark or DuckDB value."""
    if isinstance(value, Row):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return connection


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_its_statement(spark, folder, con, name):
    query, statement = CASES[name]
    expected = Counter(normal(tuple(r)) for r in con.execute(statement).fetchall())
    got = Counter(normal(tuple(r)) for r in query(spark, folder).collect())
    assert got == expected, f"{name}: missing {list((expected - got))[:3]} extra {list((got - expected))[:3]}"
