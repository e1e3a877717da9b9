"""Joins and unions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

from tallyhouse.functions.literals import identifier
from tallyhouse.operators.skew import HotKeys, find_hot_keys

_CELL_COLUMNS = ["_line", "_column"]
_CELLS_PER_CORE = 4


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to a per-key aggregate so that Spark can split a hot key across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. A regular join on the grouping keys of ``lookup`` reuses the aggregation's
    partitioning, which sends all of a hot key's rows to one task. Null-safe equality forces both
    sides to be reshuffled. Spark still broadcasts ``lookup`` if it is small enough at runtime.

    Null keys do not match unless ``match_nulls`` is set.
    """
    if not match_nulls:
        lookup = lookup.filter(
            " AND ".join(f"{identifier(key)} IS NOT NULL" for key in keys)
        )
    aliases = {key: f"_lookup_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{identifier(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = df.join(lookup.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, HotKeys]:
    """Inner join on keys that may repeat on both sides; return the result and its hot keys.

    A key with many rows on both sides produces a huge output from a small input, which AQE cannot
    predict. Such keys are salted over a square grid of tasks: each left row is replicated across
    one grid row and each right row across one grid column, so every pair is joined exactly once.
    """
    keys_df = labelled_union(
        "_left", {True: left.select(*keys), False: right.select(*keys)}
    ).dropna()
    n_left = "count_if(_left)"
    n_right = "count_if(NOT _left)"
    hot_keys = find_hot_keys(keys_df, keys, size=f"{n_left} * {n_right}")
    if not hot_keys.rows:
        return left.join(right, list(keys)), hot_keys

    n_salts = math.isqrt(
        _CELLS_PER_CORE * left.sparkSession.sparkContext.defaultParallelism
    )
    pair_count_expr = (
        f"if(least({n_left}, {n_right}) >= {n_salts}, {n_left} * {n_right}, 0)"
    )
    needs_salt = find_hot_keys(keys_df, keys, size=pair_count_expr).contain

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = (
            df.filter(needs_salt)
            .repartition(n_salts)
            .withColumn(salt_col, spark_partition_id())
        )
        replicated = salted.selectExpr(
            "*", f"explode(sequence(0, {n_salts - 1})) AS {replica_col}"
        )
        return replicated.repartition(n_salts * n_salts, *keys, *_CELL_COLUMNS)

    salted_join = add_salt(left, *_CELL_COLUMNS).join(
        add_salt(right, *reversed(_CELL_COLUMNS)), [*keys, *_CELL_COLUMNS]
    )
    unsalted_join = left.filter(~needs_salt).join(right.filter(~needs_salt), list(keys))
    return unsalted_join.unionByName(salted_join.drop(*_CELL_COLUMNS)), hot_keys


def labelled_union(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union ``dfs`` by name, prepending a ``label_col`` column with each DataFrame's key."""
    labelled_dfs = (
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
