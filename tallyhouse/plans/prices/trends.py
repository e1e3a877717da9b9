"""Day-on-day price and volume trends for company tickers, computed from the raw feed.

The feed is joined to the companies many-to-many without deduplication, so a ticker can have any
number of rows. Both the join and the windows therefore split hot keys to handle skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import asc_nulls_last, avg, lag, try_divide

from tallyhouse.functions.literals import literal
from tallyhouse.operators.joins import many_to_many_join
from tallyhouse.operators.windows import with_trailing_columns
from tallyhouse.plans.prices.feed import CLOSE, VOLUME, shared_feed
from tallyhouse.sources.tables import read_table


def compute_price_trend(
    feed: DataFrame, companies: DataFrame, metric: str = CLOSE, days: int = 5
) -> DataFrame:
    """Compute each price's ratio to the previous price and its moving average over ``days`` rows.

    An unchanged price has a ratio of 1.0. The window is row-based, so calendar gaps are ignored.
    """
    if days < 1:
        raise ValueError("the moving average needs at least one day")

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "daily_return": _ratio_to_previous(window),
            "five_day_moving_avg_price": avg("value").over(
                window.rowsBetween(1 - days, 0)
            ),
        }

    trends_df = _compute_trends(
        feed, companies, metric, max(days - 1, 1), build_trend_columns
    )
    return trends_df.withColumnRenamed("value", "post_market_close")


def volume_trend(
    feed: DataFrame, companies: DataFrame, metric: str = VOLUME
) -> DataFrame:
    """Compute each volume's ratio to the previous volume, or null if the previous one is zero."""

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        return {"volume_change": _ratio_to_previous(window)}

    return _compute_trends(
        feed, companies, metric, 1, build_trend_columns
    ).withColumnRenamed("value", "nasdaq_volume")


def price_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closing-price ratio and five-day moving average for each company's ticker."""
    companies = read_table(spark, data_dir, "company_metadata")
    return compute_price_trend(shared_feed(spark, data_dir), companies)


def volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-on-day trading volume ratio for each company's ticker."""
    companies = read_table(spark, data_dir, "company_metadata")
    return volume_trend(shared_feed(spark, data_dir), companies)


def _compute_trends(
    feed: DataFrame,
    companies: DataFrame,
    metric: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    key_cols = ["primary_ticker"]
    metric_df = feed.filter(f"variable_name = {literal(metric)}")
    metric_df = metric_df.selectExpr("ticker AS primary_ticker", "date", "value")
    joined_df, hot_keys = many_to_many_join(
        companies.select(*key_cols, "company_name"), metric_df, key_cols
    )
    # Break ties on date so that results are deterministic when there are duplicate rows.
    order_by = [asc_nulls_last(name) for name in ("date", "value", "company_name")]
    return with_trailing_columns(
        joined_df, key_cols, order_by, lookback, build_columns, hot_keys
    )


def _ratio_to_previous(window: WindowSpec) -> Column:
    return try_divide("value", lag("value").over(window))
