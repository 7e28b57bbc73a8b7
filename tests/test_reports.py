"""Whole jobs write every result, equal to the same results computed one by one."""

import os
from collections import Counter

import pytest

from plain_rows import rows
from tessera.plans import blog_jobs, image_jobs, set_jobs, text_jobs
from tessera.plans.reports import write_reports

SINGLE = {
    "word_counts": text_jobs.word_count,
    "set_difference": set_jobs.set_difference,
    "exclusive_members": set_jobs.exclusive_members,
    "industry_dictionary": blog_jobs.industry_dictionary,
    "post_rejects": blog_jobs.blog_post_rejects,
    "industry_month_series": blog_jobs.industry_month_series,
    "industry_cross_mentions": blog_jobs.industry_cross_mentions,
    "industry_trends": blog_jobs.industry_trends,
    "undated_posts": blog_jobs.undated_posts,
    "unlisted_industries": blog_jobs.unlisted_industries,
    "industry_guess_accuracy": blog_jobs.industry_guess_accuracy,
    "scene_rejects": image_jobs.scene_rejects,
    "query_corner_pixels": image_jobs.tile_corner_pixel,
    "query_features": image_jobs.feature_lookup,
    "similar_tiles": image_jobs.similar_tiles,
    "similar_tile_distances": image_jobs.similar_tile_distances,
}


@pytest.mark.parametrize("job", ["words", "sets", "blogs", "trends", "guesses", "images"])
def test_written_results_equal_single_queries(spark, data_dir, tmp_path, job):
    folder = os.path.join(data_dir, "sf0.001")
    written = write_reports(spark, job, folder, str(tmp_path))
    assert written
    for name, path in written.items():
        got = Counter(rows(spark.read.parquet(path)))
        expected = Counter(rows(SINGLE[name](spark, folder)))
        assert got == expected, name
    with pytest.raises(Exception):
        write_reports(spark, job, folder, str(tmp_path))  # results are never written over


def test_high_resolution_job_writes_distances(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    written = write_reports(spark, "images_hires", folder, str(tmp_path))
    got = Counter(rows(spark.read.parquet(written["similar_tile_distances"])))
    assert got == Counter(rows(image_jobs.similar_tiles_hires(spark, folder)))


def test_checkpoint_folder_comes_from_the_session(spark):
    from tessera.session import shared_checkpoint_dir

    named = spark.conf.get("spark.checkpoint.dir")
    assert named and shared_checkpoint_dir(spark) in (named, spark.sparkContext.getCheckpointDir())
