"""Set-difference jobs over a folder holding the ``set_records`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import sets
from tessera.sources.tables import set_records


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return set_records(spark, folder).select("record_id", "tag", "elements")


def membership_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element occurrence with its record, tag and position."""
    return sets.membership_rows(_records(spark, folder))


def membership_rows_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct element of each record."""
    return sets.membership_rows_distinct(_records(spark, folder))


def set_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Elements of R in no record of S (true set semantics, NULL elements dropped)."""
    return sets.set_difference(_records(spark, folder))


def set_difference_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """R minus S as one row holding the sorted difference."""
    return sets.set_difference_grouped(_records(spark, folder))


def exclusive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Elements listed by exactly one R-or-S record, that record in R."""
    return sets.exclusive_members(_records(spark, folder))


def exclusive_members_listed(spark: SparkSession, folder: str) -> DataFrame:
    """Elements with exactly one occurrence over R and S, in R."""
    return sets.exclusive_members_listed(_records(spark, folder))


def owners_per_element(spark: SparkSession, folder: str) -> DataFrame:
    """Owning tags of each R-or-S element, one entry per listing record."""
    return sets.owners_per_element(_records(spark, folder))


def random_set_difference(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """One random draw of R and S from 0..49 per record of ``set_records``, and R minus S.

    Each record id is one trial; R keeps an integer with probability 0.5 and S
    with 0.25, as in the classic exercise.  Result: ``trial, element``.
    """
    trials = set_records(spark, folder).select(F.col("record_id"))
    drawn = sets.random_tagged_sets(trials, "record_id", seed=seed)
    return sets.set_difference(drawn, keys=["trial"])
