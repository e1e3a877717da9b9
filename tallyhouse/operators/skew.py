"""Data skew detection: find hot keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod

from tallyhouse.functions.literals import identifier

HOT_KEY_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000

# Number of hash buckets for keys. Bounds the predicate size for any number of hot keys.
KEY_CLASSES = 16_384


class HotKeys(NamedTuple):
    """The keys whose size exceeds a threshold."""

    # Predicate matching hot-key rows, usable on any DataFrame that has the key columns.
    contain: Column
    # Total row count across all hot keys; 0 if there are none.
    rows: int


def no_hot_keys() -> HotKeys:
    """Return an empty ``HotKeys`` for data that is known not to be skewed."""
    return HotKeys(lit(False), 0)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int | None = None,
    size: str = "count(*)",
) -> HotKeys:
    """Find the keys whose ``size`` aggregate exceeds ``limit``, using map-side aggregation.

    Every hot key is detected, however many there are. A non-hot key that shares a hash bucket
    with a hot key is also treated as hot, which adds work but does not affect results.
    """
    limit = get_hot_key_threshold(rows.sparkSession) if limit is None else limit
    key_hash = f"xxhash64({', '.join(map(identifier, keys))})"
    sizes = rows.groupBy(expr(f"{key_hash} AS key")).agg(expr(f"{size} AS size"))
    buckets = (
        sizes.filter(f"size > {limit:d}").groupBy(pmod("key", KEY_CLASSES)).sum("size")
    )
    if not (hot_buckets := dict(buckets.collect())):
        return no_hot_keys()
    predicate = (
        f"pmod({key_hash}, {KEY_CLASSES}) IN ({', '.join(map(str, hot_buckets))})"
    )
    return HotKeys(expr(predicate), sum(hot_buckets.values()))
