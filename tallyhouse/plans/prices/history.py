"""Per-ticker time series reports. Tickers do not need a matching company record."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, coalesce, desc, expr, lit, product

from tallyhouse.functions.literals import literal
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.plans.prices import feed as prices
from tallyhouse.plans.prices.feed import TICKER_DATE_WINDOW, read_feed

# Post-split shares per pre-split share. Integer factors are also tested as reverse splits.
SPLIT_FACTORS = (
    5 / 4,
    4 / 3,
    3 / 2,
    2,
    5 / 2,
    3,
    4,
    5,
    6,
    7,
    8,
    10,
    15,
    20,
    25,
    50,
    100,
)
# Minimum split magnitude and maximum fit error, as multiples of the ticker's volatility.
_LEAST_SPLIT, _LARGEST_MISS = 8, 4
# The log-scale error tolerance has a floor of 0.02 and is capped at 10% of the split magnitude.
_EXCUSED_MISS, _MISS_SHARE = 0.02, 0.1
# Volume above this multiple of the median, after allowing for new shares, indicates a news event.
_NEWS_VOLUME_FACTOR = 3


def build_monthly_bars(feed_df: DataFrame) -> DataFrame:
    """Aggregate the feed into monthly OHLCV bars per ticker, with null for missing metrics."""
    is_open, is_high, is_low, is_close, is_volume = (
        f"variable_name = {literal(metric)}"
        for metric in (
            prices.OPEN,
            prices.HIGH,
            prices.LOW,
            prices.CLOSE,
            prices.VOLUME,
        )
    )
    is_price = f"{is_open} OR {is_high} OR {is_low} OR {is_close}"
    valid_df = prices.filter_valid_rows(feed_df).filter(
        f"({is_price}) AND value > 0 OR {is_volume} AND value >= 0"
    )
    daily_df = latest_per_key(
        valid_df, ["ticker", "date", "variable_name"], prices.CORRECTION_ORDER
    )
    return daily_df.groupBy("ticker", expr("trunc(date, 'month') AS month_start")).agg(
        expr(f"min_by(value, date) FILTER (WHERE {is_open}) AS open_price"),
        expr(f"max(value) FILTER (WHERE {is_high}) AS high_price"),
        expr(f"min(value) FILTER (WHERE {is_low}) AS low_price"),
        expr(f"max_by(value, date) FILTER (WHERE {is_close}) AS close_price"),
        expr(f"sum(value) FILTER (WHERE {is_volume}) AS volume"),
        expr(f"count_if({is_close}) AS close_days"),
    )


def summarise_risk(feed_df: DataFrame) -> DataFrame:
    """Compute total return, daily return volatility and maximum drawdown per ticker."""
    daily_df = prices.get_daily_closes(feed_df).selectExpr(
        "*",
        f"close / lag(close) OVER ({TICKER_DATE_WINDOW}) AS ratio",
        f"close / max(close) OVER ({TICKER_DATE_WINDOW} ROWS UNBOUNDED PRECEDING) AS of_peak",
    )
    summary_df = daily_df.groupBy("ticker").agg(
        expr("count(*) AS close_days"),
        expr("max_by(close, date) / min_by(close, date) AS total_ratio"),
        expr("stddev_samp(ratio) AS volatility"),
        expr("min(struct(of_peak AS trough_ratio, date AS trough_date)) AS trough"),
    )
    return summary_df.selectExpr("* EXCEPT (trough)", "trough.*")


def find_volume_spikes(
    feed_df: DataFrame, lookback_days: int = 20, factor: float = 3.0
) -> DataFrame:
    """Return days with volume above ``factor`` times the mean of the prior ``lookback_days``."""
    trailing_window = (
        f"{TICKER_DATE_WINDOW} ROWS BETWEEN {lookback_days:d} PRECEDING AND 1 PRECEDING"
    )
    return (
        prices.get_daily_volumes(feed_df)
        .selectExpr(
            "*",
            f"avg(volume) OVER ({trailing_window}) AS baseline",
            f"row_number() OVER ({TICKER_DATE_WINDOW}) AS day",
        )
        .filter(
            f"day > {lookback_days:d} AND baseline > 0 AND volume > {float(factor)}D * baseline"
        )
        .selectExpr(
            "ticker", "date", "volume", "baseline", "volume / baseline AS spike_ratio"
        )
    )


def find_price_gaps(feed_df: DataFrame) -> DataFrame:
    """Find gaps of missing trading days between a ticker's consecutive closes.

    A trading day is a date on which any ticker has a close, so no holiday calendar is needed.
    """
    is_close = f"variable_name = {literal(prices.CLOSE)} AND value > 0"
    close_dates_df = (
        prices.filter_valid_rows(feed_df).filter(is_close).select("ticker", "date")
    )
    # At most one row per date regardless of feed size, so the global window and broadcast are safe.
    calendar_df = close_dates_df.select("date").distinct()
    calendar_df = calendar_df.selectExpr(
        "date", "bigint(row_number() OVER (ORDER BY date)) AS day"
    )
    return (
        close_dates_df.distinct()
        .join(broadcast(calendar_df), "date")
        .selectExpr(
            "ticker",
            f"lag(date) OVER ({TICKER_DATE_WINDOW}) AS last_priced",
            "date AS next_priced",
            f"day - lag(day) OVER ({TICKER_DATE_WINDOW}) - 1 AS missing_days",
        )
        .filter("missing_days > 0")
    )


def adjust_for_splits(
    feed_df: DataFrame, factors: Sequence[float] = SPLIT_FACTORS
) -> DataFrame:
    """Back-adjust closes for stock splits and add daily returns and a five-day moving average.

    An overnight price change is classified as a split if all of the following hold:

    - It matches one of ``factors`` within a volatility-based tolerance, and that factor far
      exceeds the ticker's normal volatility over the same interval.
    - The day's volume, if available, shows no spike. This distinguishes splits from crashes.
    - Up to two more closes on each side confirm the level shift, which rules out bad prices.

    ``split_factor`` is set on the first day after a split and is below 1 for a reverse split.
    ``adjustment`` is the product of all later split factors. A change adjacent to a ticker's first
    or last close cannot be confirmed, so it is reported in ``unconfirmed_factor`` but not applied.
    """
    reverse_factors = [1 / factor for factor in factors if factor == int(factor)]
    candidate_factors = ", ".join(
        f"{float(factor)}D" for factor in [*factors, *reverse_factors]
    )
    min_log_change = math.log(min(factors)) * (1 - _MISS_SHARE)

    def collect_over_window(column: str, start: str, end: str) -> str:
        return f"collect_list({column}) OVER ({TICKER_DATE_WINDOW} ROWS BETWEEN {start} AND {end})"

    volumes_df = prices.get_daily_volumes(feed_df).drop("received_at")
    price_changes_df = (
        prices.get_daily_closes(feed_df)
        .join(volumes_df, ["ticker", "date"], "left")
        .selectExpr(
            "*",
            f"ln(lag(close) OVER ({TICKER_DATE_WINDOW})) - ln(close) AS fall",
            f"greatest(datediff(date, lag(date) OVER ({TICKER_DATE_WINDOW})) - 2, 1) AS gap",
            f"{collect_over_window('ln(close)', '3 PRECEDING', '2 PRECEDING')} AS earlier",
            f"{collect_over_window('ln(close)', '1 FOLLOWING', '2 FOLLOWING')} AS later",
            f"sort_array({collect_over_window('nullif(volume, 0)', '20 PRECEDING', '1 PRECEDING')}) AS volumes",
        )
    )
    # The median absolute log return, scaled to a normal standard deviation, is robust to splits.
    abs_inlier_return = f"if(abs(fall) < {min_log_change}D, abs(fall), NULL)"
    median = f"percentile_approx({abs_inlier_return}, 0.5) OVER (PARTITION BY ticker)"
    volatility = f"1.4826 * sqrt(gap) * {median}"
    best_fit = f"""array_min(transform(array({candidate_factors}),
        factor -> struct(abs(fall - ln(factor)) AS miss, factor AS factor)))"""
    tolerance = f"greatest({_LARGEST_MISS} * volatility, {_EXCUSED_MISS}D)"
    is_volume_spike = f"volume > {_NEWS_VOLUME_FACTOR} * greatest(fit.factor, 1) * get(volumes, size(volumes) >> 1)"
    # Normalise a neighbouring log close so that 0 is the new price level and 1 is the old one.
    relative_level = "try_divide(level - ln(close), fall)"
    is_split = f"""fit.miss <= least({tolerance}, {_MISS_SHARE}D * abs(ln(fit.factor)))
        AND (abs(ln(fit.factor)) < {_LEAST_SPLIT} * volatility OR {is_volume_spike}) IS NOT TRUE
        AND forall(earlier, level -> {relative_level} > 0.5) AND forall(later, level -> {relative_level} < 0.5)"""
    is_confirmed = "size(earlier) > 0 AND size(later) > 0"
    date_desc_window = Window.partitionBy("ticker").orderBy(desc("date"))
    cumulative_factor = product("split_factor").over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        price_changes_df.selectExpr("*", f"{volatility} AS volatility")
        .selectExpr("*", f"if(abs(fall) >= {min_log_change}D, {best_fit}, NULL) AS fit")
        .selectExpr(
            "*", f"if(fit IS NOT NULL AND {is_split}, fit.factor, NULL) AS found"
        )
        .selectExpr(
            "ticker",
            "date",
            "close",
            f"if({is_confirmed}, found, NULL) AS split_factor",
            f"if({is_confirmed}, NULL, found) AS unconfirmed_factor",
        )
        .withColumn("adjustment", coalesce(cumulative_factor, lit(1.0)))
        .selectExpr("*", "close / adjustment AS adjusted_close")
        .selectExpr(
            "*",
            f"try_divide(adjusted_close, lag(adjusted_close) OVER ({TICKER_DATE_WINDOW})) AS daily_return",
            f"avg(adjusted_close) OVER ({TICKER_DATE_WINDOW} ROWS 4 PRECEDING) AS five_day_moving_avg_price",
        )
    )


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily feed into monthly OHLCV bars."""
    return build_monthly_bars(read_feed(spark, data_dir))


def ticker_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total return, volatility and maximum drawdown for each ticker."""
    return summarise_risk(read_feed(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when a ticker's volume exceeded three times its trailing 20-day average."""
    return find_volume_spikes(read_feed(spark, data_dir))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in a ticker's closes, where a daily return spans multiple trading days."""
    return find_price_gaps(read_feed(spark, data_dir))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report split-adjusted closes, daily returns and moving averages."""
    return adjust_for_splits(read_feed(spark, data_dir))
