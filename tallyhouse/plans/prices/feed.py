"""Read the price feed and deduplicate each metric to one valid value per ticker and day.

The feed contains duplicates and corrections. Deduplication uses an aggregation, so it tolerates
skewed tickers and leaves at most one row per ticker and calendar day. Downstream reports can
therefore use windows partitioned by ticker without further skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.literals import literal
from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.sources.tables import register_external_table, read_table

FEED = "stock_price_timeseries"

# Metric names as they appear in the variable_name column.
OPEN = "Session Open"
HIGH = "Session High"
LOW = "Session Low"
CLOSE = "Post-Market Close"
VOLUME = "Nasdaq Volume"

# Later records supersede earlier ones; ties on received_at are broken by the highest value.
CORRECTION_ORDER = ["received_at", "value"]
TICKER_DATE_WINDOW = "PARTITION BY ticker ORDER BY date"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw price feed."""
    return read_table(spark, data_dir, FEED)


def shared_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw feed as an external ``market_data`` table and read it by qualified name."""
    return spark.table(register_external_table(spark, data_dir, FEED, "market_data"))


def get_daily_closes(feed_df: DataFrame) -> DataFrame:
    """Return each day's latest positive close as ``(ticker, date, close, received_at)``."""
    return _get_latest_daily_values(feed_df, CLOSE, "value > 0").withColumnRenamed(
        "value", "close"
    )


def get_daily_volumes(feed_df: DataFrame) -> DataFrame:
    """Return each day's latest non-negative volume as ``(ticker, date, volume, received_at)``."""
    return _get_latest_daily_values(feed_df, VOLUME, "value >= 0").withColumnRenamed(
        "value", "volume"
    )


def compute_daily_ratios(feed_df: DataFrame) -> DataFrame:
    """Return close / previous close as ``(ticker, date, ratio)``, omitting a ticker's first day."""
    ratio_expr = f"close / lag(close) OVER ({TICKER_DATE_WINDOW}) AS ratio"
    return (
        get_daily_closes(feed_df)
        .selectExpr("ticker", "date", ratio_expr)
        .filter("ratio IS NOT NULL")
    )


def filter_valid_rows(feed_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ticker and date and a finite value."""
    return feed_df.filter(
        f"ticker IS NOT NULL AND date IS NOT NULL AND {is_finite('value')}"
    )


def _get_latest_daily_values(
    feed_df: DataFrame, metric: str, value_filter: str
) -> DataFrame:
    metric_df = filter_valid_rows(feed_df).filter(
        f"variable_name = {literal(metric)} AND {value_filter}"
    )
    metric_df = metric_df.select("ticker", "date", "value", "received_at")
    return latest_per_key(metric_df, ["ticker", "date"], CORRECTION_ORDER)
