"""Global ordering operations that avoid sorting the whole corpus in a single task.

The sort range is split into buckets. Each bucket is sorted independently, together with one
auxiliary row that carries the state it needs from the other buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    floor,
    get,
    lead,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# Buckets are hash-partitioned, so each task needs several for the load to be balanced.
_BUCKETS_PER_TASK = 16


def with_offsets(
    df: DataFrame,
    partition_keys: Sequence[str],
    sort_key: Column,
    tiebreakers: Sequence[str],
    size: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the exclusive running sum of ``size`` per ``partition_keys``.

    Rows are ordered by ``sort_key``, which should be uniformly distributed from 0 to 1, and then by
    ``tiebreakers``. Each group is bucketed by ``sort_key``, so skewed keys need no special handling
    and the result does not depend on partitioning. ``df`` is read twice, so checkpoint it first.
    """
    num_buckets = _BUCKETS_PER_TASK * _get_shuffle_partitions(df)
    bucketed_df = df.withColumns(
        {
            "_place": sort_key,
            "_band": floor(least(sort_key, lit(1.0)) * num_buckets),
            "_own": lit(True),
        }
    )
    cross_bucket_window = Window.partitionBy(*partition_keys).orderBy("_band")
    bucket_offsets_df = (
        bucketed_df.groupBy(*partition_keys, "_band")
        .agg(F.sum(size).alias(size))
        .withColumns(
            {
                size: F.sum(size).over(cross_bucket_window) - col(size),
                "_own": lit(False),
            }
        )
    )
    bucket_window = Window.partitionBy(*partition_keys, "_band").orderBy(
        "_own", "_place", *tiebreakers
    )
    return (
        bucketed_df.unionByName(bucket_offsets_df, allowMissingColumns=True)
        .withColumn(
            name,
            F.sum(size).over(bucket_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter("_own")
        .drop("_place", "_band", "_own")
    )


def deterministic_random(seed: int, *keys: str) -> Column:
    """Return a hash-based pseudorandom number from 0 to 1, stable across runs and task retries."""
    return xxhash64(lit(seed), *keys) / 2.0**64 + 0.5


def with_next_value(
    df: DataFrame, key_col: str, value_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with the next row's ``value_col``, ordered by the integer ``key_col``.

    The last row wraps around to the first. Null keys sort first, and ``value_col`` breaks ties. The
    rows are shuffled once, with the first row of each bucket replicated into the previous bucket.
    """
    partitioned_keys_df = df.select(key_col).repartitionByRange(
        _get_shuffle_partitions(df), key_col
    )
    min_keys_df = partitioned_keys_df.groupBy(spark_partition_id()).agg(
        F.min(struct(key_col)).alias("first")
    )
    # Collects only one row per shuffle partition.
    lower_bounds = [
        row["first"][key_col] for row in min_keys_df.orderBy("first").collect()
    ] or [None]
    bounds_sql = ", ".join(
        "NULL" if bound is None else f"{bound:d}" for bound in lower_bounds
    )
    bounds = expr(f"array({bounds_sql})").cast("array<bigint>")

    def bisect_step(bucket: Column, step: Column) -> Column:
        return when(
            get(bounds, bucket + step) <= col(key_col), bucket + step
        ).otherwise(bucket)

    steps = lit([1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))])
    is_bucket_start = col(key_col).eqNullSafe(get(bounds, "_band"))
    bucket_window = Window.partitionBy("_band").orderBy("_visit", key_col, value_col)
    return (
        df.withColumn("_band", aggregate(steps, lit(0), bisect_step))
        .withColumn("_visit", explode(sequence(lit(0), is_bucket_start.cast("int"))))
        .withColumn("_band", pmod(col("_band") - col("_visit"), len(lower_bounds)))
        .repartitionById(len(lower_bounds), "_band")
        .withColumn(name, lead(value_col).over(bucket_window))
        .filter("_visit = 0")
        .drop("_band", "_visit")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
