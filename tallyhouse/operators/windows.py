"""Skew-aware ordered window functions that stay parallel on hot keys.

A Spark window sorts all rows for a key in a single task. These operators first count the rows per
key. Non-hot keys use a standard window. Hot keys are range-partitioned into consecutive slices
that are processed in parallel, then corrected with the small amount of state needed from the
preceding slices. Both paths produce the same result.

Counting takes an extra scan of the key columns, so checkpoint inputs that are expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import HotKeys, find_hot_keys, get_hot_key_threshold
from tallyhouse.session import checkpoint

_SLICES_PER_TASK = 4

Order = Sequence[str | Column]


def with_trailing_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    lookback: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add new window ``columns`` that read the current row and up to ``lookback`` preceding rows.

    Only the first ``lookback`` rows of a slice are missing preceding rows. They are recomputed
    from just the boundary rows of each slice. Pass ``hot_keys``, if known, to skip skew detection.
    """
    regular_df, hot_df = _slice(
        rows, keys, order, hot_keys or find_hot_keys(rows, keys)
    )
    result = regular_df.withColumns(columns(Window.partitionBy(*keys).orderBy(*order)))
    if hot_df is None:
        return result

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order, "_row")
    boundary_flags = {
        "_first": lag("_row", lookback).over(slice_window).isNull(),
        "_last": lead("_row", lookback).over(slice_window).isNull(),
    }
    sliced = checkpoint(hot_df.withColumns(columns(slice_window) | boundary_flags))
    key_window = Window.partitionBy(*keys).orderBy(*order, "_row")
    recomputed = (
        sliced.filter("_first OR _last")
        .withColumns(columns(key_window))
        .filter("_first")
    )
    hot_result = sliced.filter("NOT _first").unionByName(recomputed)
    return result.unionByName(hot_result.drop("_slice", "_row", *boundary_flags))


def with_running_sum(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str, value: Column
) -> DataFrame:
    """Add column ``name`` with the running sum of ``value`` per key, including the current row."""
    return _with_running(rows, keys, order, name, value, F.sum, _add_ignoring_nulls)


def with_running_max(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str, value: Column
) -> DataFrame:
    """Add column ``name`` with the running max of ``value`` per key, including the current row."""
    return _with_running(rows, keys, order, name, value, F.max, greatest)


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    start = Window.unboundedPreceding
    regular_df, hot_df = _slice(rows, keys, order, find_hot_keys(rows, keys))
    key_window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(start, 0)
    result = regular_df.withColumn(name, aggregate(value).over(key_window))
    if hot_df is None:
        return result

    hot_df = checkpoint(hot_df)
    preceding_slices = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(start, -1)
    )
    prefix_aggs = (
        hot_df.groupBy(*keys, "_slice")
        .agg(aggregate(value).alias("_carried"))
        .withColumn("_carried", aggregate(col("_carried")).over(preceding_slices))
        .filter("_carried IS NOT NULL")
    )
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order, "_row")
        .rowsBetween(start, 0)
    )
    sliced = hot_df.withColumn(name, aggregate(value).over(slice_window))
    # Broadcasts at most one row per slice: only a slice's first key can start in an earlier slice.
    hot_result = lookup_join(
        sliced, broadcast(prefix_aggs), [*keys, "_slice"], "left", match_nulls=True
    )
    hot_result = hot_result.withColumn(name, combine(col(name), col("_carried")))
    return result.unionByName(hot_result.drop("_slice", "_row", "_carried"))


def _slice(
    rows: DataFrame, keys: Sequence[str], order: Order, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame | None]:
    """Split the input into non-hot rows and range-partitioned hot rows (``None`` if no hot keys).

    Hot rows gain a ``_slice`` partition ID and a unique ``_row`` tie-breaker, which allows even
    identical rows to be split across slices. Slice boundaries are sampled, so checkpoint the hot
    rows before using them more than once.
    """
    if not hot_keys.rows:
        return rows, None
    required_tasks = math.ceil(hot_keys.rows / get_hot_key_threshold(rows.sparkSession))
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = _SLICES_PER_TASK * min(required_tasks, shuffle_partitions)
    with_row_id = rows.filter(hot_keys.contain).withColumn(
        "_row", monotonically_increasing_id()
    )
    partitioned = checkpoint(with_row_id).repartitionByRange(
        num_slices, *keys, *order, "_row"
    )
    sliced = partitioned.withColumn("_slice", spark_partition_id())
    return rows.filter(~hot_keys.contain), sliced.repartitionById(num_slices, "_slice")
