"""Run a whole job and write every table it produces.

``python -m tessera <job> <tables folder> <output folder>`` runs one job on
the session's cluster and writes each of its results as Parquet under
``<output folder>/<result name>``.  Jobs and their results:

* ``words``: ``word_counts``
* ``sets``: ``set_difference``, ``exclusive_members``
* ``blogs``: ``industry_dictionary``, ``post_rejects``, ``industry_month_series``,
  ``industry_cross_mentions``
* ``trends``: ``industry_trends``, ``undated_posts``
* ``guesses``: ``unlisted_industries``, ``industry_guess_accuracy``
* ``images``: ``scene_rejects``, ``query_corner_pixels``, ``query_features``,
  ``similar_tiles``, ``similar_tile_distances``
* ``images_hires``: the same at downscale factor 5
* ``archives``: the same from stored archive files, and ``accepted_scenes`` with
  their rasters
* ``changes``: ``scene_changes``, ``delivery_rejects``

Jobs over a folder of files instead of a table have functions that take its rows
(``image_jobs.archive_reports_of``, ``image_jobs.change_reports_of``,
``blog_jobs.trend_reports_of``); :func:`write_tables` writes what they return.

An output that already exists is an error: results are never written over.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import blog_jobs, image_jobs, set_jobs, text_jobs

Reports = Callable[[SparkSession, str], dict[str, DataFrame]]

JOBS: dict[str, Reports] = {
    "words": lambda spark, folder: {"word_counts": text_jobs.word_count(spark, folder)},
    "sets": lambda spark, folder: {
        "set_difference": set_jobs.set_difference(spark, folder),
        "exclusive_members": set_jobs.exclusive_members(spark, folder),
    },
    "blogs": blog_jobs.blog_reports,
    "trends": blog_jobs.trend_reports,
    "guesses": lambda spark, folder: {
        "unlisted_industries": blog_jobs.unlisted_industries(spark, folder),
        "industry_guess_accuracy": blog_jobs.industry_guess_accuracy(spark, folder),
    },
    "images": image_jobs.similarity_reports,
    "changes": image_jobs.change_reports,
    "archives": image_jobs.archive_reports,
    "images_hires": lambda spark, folder: image_jobs.similarity_reports(spark, folder, image_jobs.HIGH),
}


def write_tables(tables: dict[str, DataFrame], out: str) -> dict[str, str]:
    """Write each of ``tables`` as Parquet under ``out``; return the paths."""
    written = {name: os.path.join(out, name) for name in tables}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(written[name])
    return written


def write_reports(spark: SparkSession, job: str, tables: str, out: str) -> dict[str, str]:
    """Run ``job`` over the tables in ``tables`` and write each result under ``out``; return the paths."""
    return write_tables(JOBS[job](spark, tables), out)
