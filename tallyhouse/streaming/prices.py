"""Streaming price and volume reports that handle late data and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.plans.prices.feed import get_daily_closes, get_daily_volumes
from tallyhouse.session import checkpoint
from tallyhouse.streaming.sink import DEFAULT_BUCKETS, write_stream_to_warehouse
from tallyhouse.warehouse.merge import (
    by_month,
    by_period_and_bucket,
    merge_into,
    get_affected_partitions,
    upsert,
)
from tallyhouse.warehouse.tables import Warehouse

_DAILY_KEY = ["ticker", "date"]
_WEEKLY_KEY = ["ticker", "week_start"]
_PERFORMANCE_SCHEMA = (
    "ticker string, date date, post_market_close double, daily_return double,"
    " five_day_moving_avg_price double, received_at timestamp_ntz, earlier array<double>"
)
_WEEKLY_SCHEMA = (
    "ticker string, week_start date, volume_days bigint, total_volume double, peak_volume double,"
    " days array<struct<date: date, volume: double, received_at: timestamp_ntz>>"
)


def track_performance(
    feed: DataFrame,
    companies: DataFrame,
    warehouse: Warehouse,
    table: str,
    days: int = 5,
    buckets: int = DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Maintain closing prices, daily returns and moving averages for each company ticker.

    A late or corrected close also updates subsequent rows. Each row stores a lookback window of
    previous closes, and each ticker ends with a null-date sentinel row holding its latest closes.
    A batch therefore reads only its tickers' buckets from its earliest date onward, and rewrites
    only those that change.
    """
    partition_by = by_period_and_bucket(by_month("date"), ["ticker"], buckets)
    warehouse.create_if_missing(table, _PERFORMANCE_SCHEMA, partition_by)
    tickers = companies.selectExpr("primary_ticker AS ticker").distinct()

    def merge_batch(batch_df: DataFrame) -> None:
        new_closes = checkpoint(
            get_daily_closes(batch_df).join(tickers, "ticker", "semi")
        )
        if batch_partitions := get_affected_partitions(warehouse, table, new_closes):
            existing_df = warehouse.read(
                table,
                _get_affected_partitions(batch_partitions, warehouse.partitions(table)),
            )
            upsert(
                warehouse,
                table,
                checkpoint(_recompute_affected_rows(existing_df, new_closes, days)),
                _DAILY_KEY,
            )

    return write_stream_to_warehouse(feed, warehouse, table, merge_batch)


def read_current_performance(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the current output of :func:`track_performance`."""
    return (
        warehouse.read(table).filter("date IS NOT NULL").drop("received_at", "earlier")
    )


def track_weekly_volume(
    feed: DataFrame, warehouse: Warehouse, table: str, buckets: int = DEFAULT_BUCKETS
) -> DataStreamWriter:
    """Maintain total and peak volume per ticker and week (Monday to Sunday).

    Each row stores up to seven daily volumes in ``days`` so that a correction can replace one.
    """
    partition_by = by_period_and_bucket(by_month("week_start"), ["ticker"], buckets)
    warehouse.create_if_missing(table, _WEEKLY_SCHEMA, partition_by)

    def merge_batch(batch_df: DataFrame) -> None:
        new_volumes = get_daily_volumes(batch_df).selectExpr(
            "*", "trunc(date, 'week') AS week_start"
        )
        merge_into(
            warehouse, table, checkpoint(new_volumes), _WEEKLY_KEY, _merge_weekly_totals
        )

    return write_stream_to_warehouse(feed, warehouse, table, merge_batch)


def read_weekly_volume(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the current output of :func:`track_weekly_volume`."""
    return warehouse.read(table).drop("days")


def _get_affected_partitions(
    batch_partitions: set[str], partitions: set[str]
) -> set[str]:
    """Return each affected bucket's partitions from its earliest month in the batch onward.

    The bucket's null-date partition is included.
    """

    def get_bucket(name: str) -> str:
        return name.rpartition("_")[2]

    earliest = {
        get_bucket(name): name for name in sorted(batch_partitions, reverse=True)
    }
    return {
        name
        for name in partitions
        if get_bucket(name) in earliest and name >= earliest[get_bucket(name)]
    }


def _merge_weekly_totals(weeks: DataFrame, arrived: DataFrame) -> DataFrame:
    existing_df = weeks.selectExpr(*_WEEKLY_KEY, "inline(days)")
    daily_df = latest_per_key(
        existing_df.unionByName(arrived), _DAILY_KEY, ["received_at", "volume"]
    )
    return daily_df.groupBy(*_WEEKLY_KEY).agg(
        expr("count(*) AS volume_days"),
        expr("sum(volume) AS total_volume"),
        expr("max(volume) AS peak_volume"),
        expr("sort_array(collect_list(struct(date, volume, received_at))) AS days"),
    )


def _recompute_affected_rows(
    existing_df: DataFrame, arrived: DataFrame, days: int
) -> DataFrame:
    """Return the performance rows to insert or update for the incoming closing prices."""
    tickers = arrived.select("ticker").distinct()
    existing_df = existing_df.join(tickers, "ticker", "semi").withColumnRenamed(
        "post_market_close", "close"
    )
    state_expr = "struct(received_at, close, earlier)"
    daily_df = (
        existing_df.selectExpr(
            *_DAILY_KEY, "received_at", "close", f"{state_expr} AS before"
        )
        .unionByName(arrived, allowMissingColumns=True)
        .unionByName(tickers, allowMissingColumns=True)
        .groupBy(*_DAILY_KEY)
        .agg(
            expr("max(struct(received_at, close)) AS winner"),
            expr("max(before) AS before"),
        )
        .select(*_DAILY_KEY, "before", "winner.*")
    )
    # Previous closes are ordered newest first. A ticker's first existing row supplies the closes
    # from partitions that were not read.
    lookback = max(days - 1, 1)
    window = "PARTITION BY ticker ORDER BY date NULLS LAST ROWS BETWEEN"
    preceding_expr = (
        f"collect_list(close) OVER ({window} {lookback:d} PRECEDING AND 1 PRECEDING)"
    )
    history_expr = f"""first(before.earlier) IGNORE NULLS
        OVER ({window} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    lookback_expr = f"slice(reverse({preceding_expr}) || coalesce({history_expr}, array()), 1, {lookback:d}) AS earlier"
    avg_inputs_expr = f"slice(earlier, 1, {days - 1:d})"
    sum_expr = f"aggregate({avg_inputs_expr}, close, (total, price) -> total + price)"
    return (
        daily_df.selectExpr("*", lookback_expr)
        .filter(f"NOT before <=> {state_expr}")
        .selectExpr(
            *_DAILY_KEY,
            "close AS post_market_close",
            "close / get(earlier, 0) AS daily_return",
            f"{sum_expr} / (size({avg_inputs_expr}) + 1) AS five_day_moving_avg_price",
            "received_at",
            "earlier",
        )
    )
