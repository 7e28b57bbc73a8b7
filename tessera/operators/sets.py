"""Set algebra over tagged lists of elements (``record_id, tag, elements``).

Relations are chosen by exact tag (``R``, ``S``).  Every result is computed by
one hash aggregate keyed on the element: the partial aggregate collapses a hot
element to one row per task before the shuffle, so an element that appears in
most records costs no more than a rare one.  No operator collects a group's
members; lists that a result must show are rebuilt from counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def membership_rows(records: DataFrame) -> DataFrame:
    """``record_id, tag, pos, element``: one row per non-NULL array entry, repeats kept."""
    exploded = records.where(F.col("tag").isNotNull()).select(
        "record_id", "tag", F.posexplode("elements").alias("p", "element")
    )
    return exploded.where(F.col("element").isNotNull()).select(
        "record_id", "tag", (F.col("p") + 1).cast("int").alias("pos"), "element"
    )


def membership_rows_distinct(records: DataFrame) -> DataFrame:
    """``record_id, tag, element``: one row per distinct non-NULL element of each record."""
    exploded = records.where(F.col("tag").isNotNull()).select(
        "record_id", "tag", F.explode(F.array_distinct("elements")).alias("element")
    )
    return exploded.where(F.col("element").isNotNull())


def _tagged_elements(records: DataFrame, tags: Sequence[str], distinct_in_record: bool, keys: Sequence[str]) -> DataFrame:
    """Rows ``keys..., tag, element`` for records of the given tags, NULL elements dropped."""
    elements = F.array_distinct("elements") if distinct_in_record else F.col("elements")
    rows = records.where(F.col("tag").isin(list(tags))).select(*keys, "tag", F.explode(elements).alias("element"))
    return rows.where(F.col("element").isNotNull())


def set_difference(
    records: DataFrame, left: str = "R", right: str = "S", keys: Sequence[str] = ()
) -> DataFrame:
    """``keys..., element``: distinct elements in some ``left`` record and in no ``right`` record.

    True set semantics: splitting, merging or repeating records, or repeating an
    element inside a record, does not change the result.  ``keys`` computes one
    difference per key value instead of one over the whole table.
    """
    rows = _tagged_elements(records, [left, right], distinct_in_record=False, keys=keys)
    flags = rows.groupBy(*keys, "element").agg(
        F.bool_or(F.col("tag") == left).alias("in_left"),
        F.bool_or(F.col("tag") == right).alias("in_right"),
    )
    return flags.where(F.col("in_left") & ~F.col("in_right")).select(*keys, "element")


def set_difference_grouped(records: DataFrame, left: str = "R", right: str = "S") -> DataFrame:
    """``tag, elements``: one row for ``left`` with its sorted difference; no row when empty.

    The single output row holds the whole difference, as the printed report does.
    """
    diff = set_difference(records, left, right)
    return diff.groupBy(F.lit(left).alias("tag")).agg(F.sort_array(F.collect_list("element")).alias("elements"))


def _single_owner(rows: DataFrame, left: str) -> DataFrame:
    counts = rows.groupBy("element").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("tag") == left).alias("n_left"),
    )
    return counts.where((F.col("n") == 1) & (F.col("n_left") == 1)).select("element")


def exclusive_members(records: DataFrame, left: str = "R", right: str = "S") -> DataFrame:
    """``element``: held by exactly one ``left``-or-``right`` record, that record in ``left``.

    Each record counts an element once, however often it lists it.
    """
    return _single_owner(_tagged_elements(records, [left, right], True, ()), left)


def exclusive_members_listed(records: DataFrame, left: str = "R", right: str = "S") -> DataFrame:
    """``element``: exactly one occurrence over all ``left`` and ``right`` records, in ``left``.

    Every occurrence counts, so a repeat inside one record removes the element.
    """
    return _single_owner(_tagged_elements(records, [left, right], False, ()), left)


def owners_per_element(records: DataFrame, tags: Sequence[str] = ("R", "S")) -> DataFrame:
    """``element, owners, n_records``: sorted owning tags, one entry per record listing it.

    The list is rebuilt from per-tag counts rather than collected, so an element
    listed by most records does not gather its owners into one task.
    """
    ordered = sorted(tags)
    rows = _tagged_elements(records, ordered, True, ())
    counts = rows.groupBy("element").agg(
        *[F.count_if(F.col("tag") == t).alias(f"n_{i}") for i, t in enumerate(ordered)]
    )
    owners: Column = F.concat(*[F.array_repeat(F.lit(t), F.col(f"n_{i}").cast("int")) for i, t in enumerate(ordered)])
    total = sum((F.col(f"n_{i}") for i in range(len(ordered))), F.lit(0).cast("bigint"))
    return counts.select("element", owners.alias("owners"), total.cast("bigint").alias("n_records"))


def _uniform(seed: int, *cols: Column) -> Column:
    """Deterministic uniform number in [0, 1) from a hash of ``seed`` and the columns."""
    bits = F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def random_tagged_sets(
    trials: DataFrame,
    trial_col: str,
    universe: int = 50,
    keep_left: float = 0.5,
    keep_right: float = 0.25,
    seed: int = 7,
) -> DataFrame:
    """``trial, tag, elements``: per trial, random sets R and S drawn from ``0..universe-1``.

    R keeps each integer with probability ``keep_left`` and S with ``keep_right``,
    independently per trial; the draw is a hash of (seed, tag, trial, value), so
    it does not depend on partitioning or task retries.
    """
    values = F.sequence(F.lit(0), F.lit(universe - 1))

    def draw(tag: str, keep: float) -> Column:
        kept = F.filter(values, lambda x: _uniform(seed, F.lit(tag), F.col("trial"), x) >= F.lit(1.0 - keep))
        return F.struct(F.lit(tag).alias("tag"), kept.alias("elements"))

    keyed = trials.select(F.col(trial_col).alias("trial"))
    drawn = keyed.select("trial", F.explode(F.array(draw("R", keep_left), draw("S", keep_right))).alias("d"))
    return drawn.select("trial", "d.tag", "d.elements")


# DuckDB statements over a view ``set_records`` stating what the operators return.
_RS_ROWS = """
  SELECT record_id, tag, unnest(elements) AS element FROM set_records WHERE tag IN ('R', 'S')
"""
MEMBERSHIP_ROWS_SQL = """
SELECT record_id, tag, pos, element FROM (
  SELECT record_id, tag, CAST(generate_subscripts(elements, 1) AS INTEGER) AS pos, unnest(elements) AS element
  FROM set_records WHERE tag IS NOT NULL
) WHERE element IS NOT NULL
"""

MEMBERSHIP_ROWS_DISTINCT_SQL = """
SELECT DISTINCT record_id, tag, element FROM (
  SELECT record_id, tag, unnest(elements) AS element FROM set_records WHERE tag IS NOT NULL
) WHERE element IS NOT NULL
"""

SET_DIFFERENCE_SQL = f"""
SELECT element FROM ({_RS_ROWS}) WHERE tag = 'R' AND element IS NOT NULL
EXCEPT
SELECT element FROM ({_RS_ROWS}) WHERE tag = 'S'
"""

SET_DIFFERENCE_GROUPED_SQL = f"""
SELECT 'R' AS tag, list_sort(list(element)) AS elements FROM ({SET_DIFFERENCE_SQL}) HAVING count(*) > 0
"""

EXCLUSIVE_MEMBERS_SQL = f"""
SELECT element FROM (
  SELECT DISTINCT record_id, tag, element FROM ({_RS_ROWS}) WHERE element IS NOT NULL
) GROUP BY element HAVING count(*) = 1 AND min(tag) = 'R'
"""

EXCLUSIVE_MEMBERS_LISTED_SQL = f"""
SELECT element FROM ({_RS_ROWS}) WHERE element IS NOT NULL
GROUP BY element HAVING count(*) = 1 AND min(tag) = 'R'
"""

OWNERS_PER_ELEMENT_SQL = f"""
SELECT element, list_sort(list(tag)) AS owners, count(*)::BIGINT AS n_records FROM (
  SELECT DISTINCT record_id, tag, element FROM ({_RS_ROWS}) WHERE element IS NOT NULL
) GROUP BY element
"""
