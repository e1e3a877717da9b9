"""Deduplication and top-N per key. Both discard rows on the map side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse.functions.literals import identifier


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` values. Nulls rank lowest.

    Null keys are grouped together. This is an aggregation, so each task shuffles only one row
    per key regardless of how many it reads.
    """
    payload_sql = ", ".join(identifier(name) for name in df.columns if name not in keys)
    order_sql = ", ".join(map(identifier, order))
    latest_row = expr(f"max_by(struct({payload_sql}), struct({order_sql})) AS _winner")
    return (
        df.groupBy(*keys)
        .agg(latest_row)
        .selectExpr(*map(identifier, keys), "_winner.*")
    )


def latest_per_key_in_tasks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], num_tasks: int
) -> DataFrame:
    """Run :func:`latest_per_key` in two stages across ``num_tasks`` balanced tasks.

    Use this when input partitions are too large to sort in memory. The first stage salts each
    key with its input partition ID, so even a hot key is spread across tasks.
    """
    salted = df.withColumn("_share", spark_partition_id()).repartition(
        num_tasks, *keys, "_share"
    )
    partial_latest = latest_per_key(salted, [*keys, "_share"], order).drop("_share")
    return latest_per_key(partial_latest.repartition(num_tasks, *keys), keys, order)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: str, limit: int, place: str = "place"
) -> DataFrame:
    """Return the top ``limit`` rows per key, with the row number in the column named ``place``.

    ``order`` is a SQL ORDER BY list. Filtering directly on the row number lets Spark push the
    limit down to each task before the shuffle.
    """
    window = f"PARTITION BY {', '.join(map(identifier, keys))} ORDER BY {order}"
    return (
        df.selectExpr("*", f"row_number() OVER ({window}) AS _place")
        .filter(f"_place <= {limit:d}")
        .selectExpr("* EXCEPT (_place)", f"bigint(_place) AS {identifier(place)}")
    )
