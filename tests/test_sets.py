"""Set difference and its literal variants against plain Python sets and counts."""

import os
from collections import Counter

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plain_rows import rows
from tessera.operators import mapreduce as mr
from tessera.operators import sets
from tessera.plans import mapreduce_jobs

SCHEMA = "record_id long, tag string, elements array<string>"

# Made-up records, one awkward case after the other.
ODD_RECORDS = [
    (40, "S", ["k1"]),
    (41, "R", ["k1", "only-here", "k2", "k3", "twice-in-r", "k4", "k5"]),
    (42, "R", ["twice-in-r"]),
    (43, "R", ["repeated", "repeated", "repeated"]),
    (44, "R", ["K1", " k1", None, "é"]),  # neither case nor spaces are ignored
    (45, "S", [None, "k2", "k2"]),
    (46, "S", []),
    (47, "R", None),
    (48, "T", ["only-here", "in-t"]),  # tags other than R and S don't count
    (49, "s", ["k3"]),
    (50, " S", ["k4"]),
    (51, None, ["k5", "untagged"]),
]


def records(spark, data=ODD_RECORDS):
    return spark.createDataFrame(data, SCHEMA)


def owners(data, distinct):
    """element -> list of tags of R/S records holding it (per record, or per occurrence)."""
    found = {}
    for _, tag, elements in data:
        if tag not in ("R", "S") or elements is None:
            continue
        items = [e for e in elements if e is not None]
        for e in (set(items) if distinct else items):
            found.setdefault(e, []).append(tag)
    return found


def python_difference(data):
    held = owners(data, True)
    return {e for e, tags in held.items() if "R" in tags and "S" not in tags}


def test_difference_of_two_records(spark):
    got = {e for (e,) in rows(sets.set_difference(records(spark, ODD_RECORDS[:2])))}
    assert got == {"only-here", "k2", "k3", "twice-in-r", "k4", "k5"}


def test_set_difference_and_grouped(spark):
    expected = python_difference(ODD_RECORDS)
    got = [e for (e,) in rows(sets.set_difference(records(spark)))]
    assert sorted(got) == sorted(expected) and len(got) == len(set(got))
    grouped = rows(sets.set_difference_grouped(records(spark)))
    assert grouped == [("R", tuple(sorted(expected)))]
    empty = records(spark, [(1, "R", ["a"]), (2, "S", ["a"])])
    assert rows(sets.set_difference_grouped(empty)) == []


def test_exclusive_members_variants(spark):
    per_record = owners(ODD_RECORDS, True)
    per_occurrence = owners(ODD_RECORDS, False)
    got = {e for (e,) in rows(sets.exclusive_members(records(spark)))}
    assert got == {e for e, tags in per_record.items() if tags == ["R"]}
    assert "twice-in-r" not in got  # held by two R records
    listed = {e for (e,) in rows(sets.exclusive_members_listed(records(spark)))}
    assert listed == {e for e, tags in per_occurrence.items() if tags == ["R"]}
    assert "repeated" in got and "repeated" not in listed  # repeated inside one record
    assert listed <= got <= python_difference(ODD_RECORDS)


def test_owners_and_membership(spark):
    got = {e: (o, n) for e, o, n in rows(sets.owners_per_element(records(spark)))}
    expected = {e: (tuple(sorted(t)), len(t)) for e, t in owners(ODD_RECORDS, True).items()}
    assert got == expected
    member = rows(sets.membership_rows(records(spark)))
    expected_rows = [
        (rid, tag, pos + 1, e)
        for rid, tag, elements in ODD_RECORDS
        if tag is not None and elements
        for pos, e in enumerate(elements)
        if e is not None
    ]
    assert sorted(member) == sorted(expected_rows)
    distinct = rows(sets.membership_rows_distinct(records(spark)))
    assert sorted(distinct) == sorted({(r, t, e) for r, t, _, e in expected_rows})


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["R", "S", "T"]), st.lists(st.sampled_from(list("abcdefg")), max_size=6)),
        max_size=8,
    )
)
def test_set_difference_property(spark, draws):
    data = [(i, tag, elements) for i, (tag, elements) in enumerate(draws)]
    if not data:
        return
    got = {e for (e,) in rows(sets.set_difference(records(spark, data)))}
    assert got == python_difference(data)


def test_random_sets_are_reproducible_and_bounded(spark):
    trials = spark.range(200).withColumnRenamed("id", "trial")
    drawn = sets.random_tagged_sets(trials, "trial", seed=3)
    first = rows(drawn)
    assert first == rows(sets.random_tagged_sets(trials.repartition(5), "trial", seed=3)) or sorted(first) == sorted(
        rows(sets.random_tagged_sets(trials.repartition(5), "trial", seed=3))
    )
    sizes = {"R": 0, "S": 0}
    for _, tag, elements in first:
        assert all(0 <= x < 50 for x in elements)
        sizes[tag] += len(elements)
    assert abs(sizes["R"] / (200 * 50) - 0.5) < 0.03
    assert abs(sizes["S"] / (200 * 50) - 0.25) < 0.03
    diff = sets.set_difference(drawn.withColumn("elements", drawn["elements"].cast("array<string>")), keys=["trial"])
    by_trial = {}
    for trial, tag, elements in first:
        by_trial.setdefault(trial, {})[tag] = {str(x) for x in elements}
    expected = sorted((t, e) for t, d in by_trial.items() for e in d["R"] - d["S"])
    assert sorted(rows(diff)) == expected


def test_generic_map_reduce_jobs(spark):
    lines = spark.createDataFrame([(1, "a b a"), (2, None), (3, "B c.")], "line_id long, line string")
    got = dict(rows(mapreduce_jobs.word_count_job(lines)))
    assert got == {"a": 2, "b": 2, "c.": 1}
    diff = {k: v for k, v in rows(mapreduce_jobs.set_difference_job(records(spark)))}
    expected = {e for e, tags in owners(ODD_RECORDS, True).items() if tags == ["R"]}
    assert diff == {e: "R" for e in expected}


def test_pandas_mapper_and_null_drop(spark):
    data = spark.createDataFrame([("x", 1), ("y", 2), ("x", 3), (None, 4)], "key string, value long")

    def mapper(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"key": pdf["key"], "value": pdf["value"] * 10})

    got = dict(rows(mr.map_reduce_pandas(data, mapper, "key string, value long", mr.sum_reducer)))
    assert got == {"x": 40, "y": 20}


def test_set_difference_on_odd_table(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    from tessera.plans import set_jobs

    table = pd.read_parquet(os.path.join(folder, "set_records.parquet"))
    data = [
        (r.record_id, r.tag, None if r.elements is None else list(r.elements)) for r in table.itertuples()
    ]
    got = Counter(e for (e,) in rows(set_jobs.set_difference(spark, folder)))
    assert set(got) == python_difference(data) and max(got.values(), default=1) == 1
    listed = {e for (e,) in rows(set_jobs.exclusive_members_listed(spark, folder))}
    assert listed == {e for e, t in owners(data, False).items() if t == ["R"]}
