"""Lookup queries on the price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit

from tallyhouse.operators.joins import many_to_many_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.windows import with_running_sum
from tallyhouse.plans.prices import feed
from tallyhouse.plans.prices.feed import (
    TICKER_DATE_WINDOW,
    get_daily_closes,
    read_feed,
    shared_feed,
)
from tallyhouse.sources.tables import read_table

_VALUE_KEY = ["ticker", "date", "variable_name"]


def closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw closing price rows from the feed."""
    return read_feed(spark, data_dir).filter(col("variable_name") == feed.CLOSE)


def company_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feed to company names on ticker (many-to-many)."""
    companies_df = read_table(spark, data_dir, "company_metadata")
    names_df = companies_df.selectExpr("primary_ticker AS ticker", "company_name")
    joined_df, _ = many_to_many_join(shared_feed(spark, data_dir), names_df, ["ticker"])
    return joined_df.select("company_name", *_VALUE_KEY, "value")


def current_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each ticker, date and metric."""
    return latest_per_key(read_feed(spark, data_dir), _VALUE_KEY, feed.CORRECTION_ORDER)


def numbered_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers within each ticker, date and metric, latest record first."""
    sort_order = [desc_nulls_last(column) for column in feed.CORRECTION_ORDER]
    return with_running_sum(
        read_feed(spark, data_dir), _VALUE_KEY, sort_order, "age", lit(1)
    )


def previous_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close with the ticker's previous close."""
    return _read_closes_with_column(
        spark, data_dir, f"lag(close) OVER ({TICKER_DATE_WINDOW}) AS previous_close"
    )


def close_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close with its change from the previous close."""
    return _read_closes_with_column(
        spark, data_dir, f"close - lag(close) OVER ({TICKER_DATE_WINDOW}) AS difference"
    )


def moving_average_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average over each close and up to four preceding closes."""
    moving_avg_expr = (
        f"avg(close) OVER ({TICKER_DATE_WINDOW} ROWS 4 PRECEDING) AS moving_average"
    )
    return _read_closes_with_column(spark, data_dir, moving_avg_expr)


def closes_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closes more than 10% above their ticker's all-time mean."""
    return spark.sql(
        """
        WITH means AS (SELECT ticker, avg(close) AS mean_close FROM {daily} GROUP BY ticker)
        SELECT ticker, date, close, mean_close FROM {daily} JOIN means USING (ticker)
        WHERE close > 1.1 * mean_close
        """,
        daily=get_daily_closes(read_feed(spark, data_dir)),
    )


def monthly_volume_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's fraction of its ticker's monthly volume, or null if the total is zero."""
    monthly_volume = "sum(volume) OVER (PARTITION BY ticker, trunc(date, 'month'))"
    return feed.get_daily_volumes(read_feed(spark, data_dir)).selectExpr(
        "ticker", "date", "volume", f"try_divide(volume, {monthly_volume}) AS share"
    )


def _read_closes_with_column(
    spark: SparkSession, data_dir: str, column_expr: str
) -> DataFrame:
    return get_daily_closes(read_feed(spark, data_dir)).selectExpr(
        "ticker", "date", "close", column_expr
    )
