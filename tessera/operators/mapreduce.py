"""A generic keyed map-reduce over key-value records, expressed as Spark operators.

A job is a *mapper* that turns each input record into zero or more (key, value)
pairs and a *reducer* that folds all values of one key into one result.  Both
are given as Spark building blocks rather than as Python callables so that the
work stays in the JVM and scales like any aggregate:

* the mapper is a Column function returning ``array<struct<key, value>>``
  (exploded with ``inline``), or a pandas function run with ``mapInPandas``
  over Arrow batches when the emission logic cannot be written as columns;
* the reducer is an aggregate Column over the grouped ``value`` column, so
  Spark computes it in two phases (partial aggregate before the shuffle,
  final after), and a key emitted by most records costs one row per task in
  the exchange instead of a list gathered in one place.

Results whose key or value is NULL are dropped, the rule by which a reducer
signals "no output for this key".
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnMapper = Callable[[Column, Column], Column]
PandasMapper = Callable[[pd.DataFrame], pd.DataFrame]
Reducer = Callable[[Column], Column]


def emit(*pairs: tuple[Column, Column]) -> Column:
    """An ``array<struct<key, value>>`` of the given (key, value) column pairs."""
    return F.array(*[F.struct(k.alias("key"), v.alias("value")) for k, v in pairs])


def emit_each(keys: Column, value: Callable[[Column], Column]) -> Column:
    """One (key, value(key)) pair per element of the array column ``keys``."""
    return F.transform(keys, lambda k: F.struct(k.alias("key"), value(k).alias("value")))


def map_pairs(records: DataFrame, mapper: ColumnMapper) -> DataFrame:
    """``key, value``: every pair the Column mapper emits for the ``key, value`` records."""
    # Generated straight from the mapper's expression, so the optimizer adds no
    # "emits something" filter that would run the mapper twice.
    return records.select(F.inline(mapper(F.col("key"), F.col("value"))))


def map_pairs_pandas(records: DataFrame, mapper: PandasMapper, pair_schema: str) -> DataFrame:
    """``key, value``: pairs emitted by a pandas mapper, one Arrow batch of records at a time.

    ``mapper`` receives a pandas DataFrame with ``key`` and ``value`` columns
    and returns one with the emitted ``key`` and ``value`` columns, typed as
    ``pair_schema`` (for example ``"key string, value bigint"``).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield mapper(batch)

    return records.select("key", "value").mapInPandas(run, pair_schema)


def reduce_pairs(pairs: DataFrame, reducer: Reducer) -> DataFrame:
    """``key, value``: the reducer's aggregate of each key's values, NULL keys or results dropped."""
    reduced = pairs.groupBy("key").agg(reducer(F.col("value")).alias("value"))
    return reduced.dropna(how="any", subset=["key", "value"])


def map_reduce(records: DataFrame, mapper: ColumnMapper, reducer: Reducer) -> DataFrame:
    """Run a Column mapper and an aggregate reducer over ``key, value`` records."""
    return reduce_pairs(map_pairs(records, mapper), reducer)


def map_reduce_pandas(records: DataFrame, mapper: PandasMapper, pair_schema: str, reducer: Reducer) -> DataFrame:
    """Run a pandas mapper and an aggregate reducer over ``key, value`` records."""
    return reduce_pairs(map_pairs_pandas(records, mapper, pair_schema), reducer)


# Ready-made reducers.


def sum_reducer(values: Column) -> Column:
    """Sum of the values."""
    return F.sum(values)


def single_owner_reducer(owner: str) -> Reducer:
    """Reducer giving ``owner`` when exactly one pair was emitted for the key and it names
    ``owner``, else NULL (so the key is dropped): the set-difference reducer."""

    def reduce(values: Column) -> Column:
        return F.when((F.count(F.lit(1)) == 1) & (F.min(values) == F.lit(owner)), F.lit(owner))

    return reduce
