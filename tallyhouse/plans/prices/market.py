"""Reports that compare tickers with each other and with the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, expr, lit, product

from tallyhouse.operators.clustering import with_clusters
from tallyhouse.operators.correlation import find_most_correlated
from tallyhouse.operators.ranking import top_per_key
from tallyhouse.plans.prices.feed import (
    compute_daily_ratios,
    read_feed,
    get_daily_volumes,
)
from tallyhouse.session import checkpoint
from tallyhouse.sources.tables import read_table

PERCENTILES = (1, 5, 50, 95, 99)


def rank_daily_movers(
    feed_df: DataFrame, companies_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers among the companies' primary tickers."""
    names_df = companies_df.groupBy(expr("primary_ticker AS ticker")).agg(
        expr("min(company_name) AS company_name")
    )
    returns_df = (
        compute_daily_ratios(feed_df).filter("ratio != 1").join(names_df, "ticker")
    )
    returns_df = returns_df.selectExpr("*", "if(ratio > 1, 'gainer', 'loser') AS side")
    ranked_df = top_per_key(
        returns_df, ["date", "side"], "if(ratio > 1, -ratio, ratio), ticker", top_n
    )
    return ranked_df.selectExpr(
        "date", "side", "place", "ticker", "company_name", "ratio AS daily_return"
    )


def compute_exchange_indexes(
    feed_df: DataFrame, companies_df: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute an equal-weighted index per primary exchange by compounding mean daily returns."""
    constituents_df = companies_df.selectExpr(
        "primary_ticker AS ticker", "primary_exchange_code"
    )
    daily_df = (
        compute_daily_ratios(feed_df)
        .join(constituents_df.dropna().distinct(), "ticker")
        .groupBy("primary_exchange_code", "date")
        .agg(expr("count(*) AS member_count"), expr("avg(ratio) AS mean_ratio"))
    )
    cumulative_window = Window.partitionBy("primary_exchange_code").orderBy("date")
    return daily_df.withColumn(
        "index_level", product("mean_ratio").over(cumulative_window) * base_level
    )


def compute_betas(feed_df: DataFrame, min_days: int = 20) -> DataFrame:
    """Fit an OLS regression of each ticker's daily price ratio on the mean across all tickers."""
    returns_df = compute_daily_ratios(feed_df)
    # At most one row per date regardless of feed size, so this is safe to broadcast.
    market_df = broadcast(returns_df.groupBy("date").agg(expr("avg(ratio) AS market")))
    moments_df = (
        returns_df.join(market_df, "date")
        .groupBy("ticker")
        .agg(
            expr("count(*) AS ratio_days"),
            expr("avg(ratio) AS own_mean"),
            expr("avg(market) AS market_mean"),
            expr("covar_pop(ratio, market) AS covariance"),
            expr("if(min(ratio) < max(ratio), var_pop(ratio), NULL) AS own_variance"),
            expr(
                "if(min(market) < max(market), var_pop(market), NULL) AS market_variance"
            ),
        )
    )
    return moments_df.filter(f"ratio_days >= {min_days:d}").selectExpr(
        "ticker",
        "ratio_days",
        "try_divide(covariance, market_variance) AS beta",
        "own_mean - beta * market_mean AS intercept",
        "try_divide(beta * covariance, own_variance) AS r_squared",
    )


def estimate_return_quantiles(feed_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate daily return percentiles by month using sketches with rank error 1/``accuracy``."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    monthly_df = (
        compute_daily_ratios(feed_df)
        .groupBy(expr("trunc(date, 'month') AS month_start"))
        .agg(
            expr("count(*) AS ratio_count"),
            expr(
                f"percentile_approx(ratio, array({probabilities}), {accuracy:d}) AS quantiles"
            ),
        )
    )
    columns = (
        f"quantiles[{i}] AS p{percentile:02d}"
        for i, percentile in enumerate(PERCENTILES)
    )
    return monthly_df.selectExpr("month_start", "ratio_count", *columns)


def find_correlation_peers(feed_df: DataFrame, min_overlap_days: int = 60) -> DataFrame:
    """Find each ticker's most correlated peer by daily returns, using an approximate search."""
    series_df = compute_daily_ratios(feed_df).selectExpr(
        "ticker AS id", "unix_date(date) AS day", "ratio AS value"
    )
    return find_most_correlated(series_df, min_overlap_days).withColumnRenamed(
        "id", "ticker"
    )


def cluster_tickers(
    feed_df: DataFrame, num_clusters: int = 3, min_days: int = 20
) -> DataFrame:
    """Cluster tickers by mean absolute daily return and mean log volume, both standardised."""
    return_stats_df = (
        compute_daily_ratios(feed_df)
        .groupBy("ticker")
        .agg(expr("avg(abs(ratio - 1)) AS mean_move"), expr("count(*) AS days"))
        .filter(f"days >= {min_days:d}")
    )
    volume_stats_df = (
        get_daily_volumes(feed_df)
        .groupBy("ticker")
        .agg(expr("avg(log1p(volume)) AS mean_log_volume"))
    )
    feature_cols = ["mean_move", "mean_log_volume"]
    features_df = checkpoint(
        return_stats_df.join(volume_stats_df, "ticker").select("ticker", *feature_cols)
    )

    feature_stats = features_df.selectExpr(
        *(f"array(avg({f}), stddev_pop({f}))" for f in feature_cols)
    ).first()
    z_scores = {
        f"{feature}_score": (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(feature_cols, feature_stats)
    }
    return with_clusters(
        features_df.withColumns(z_scores), list(z_scores), num_clusters
    ).drop(*z_scores)


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five gainers and losers for each trading day."""
    return rank_daily_movers(
        read_feed(spark, data_dir), read_table(spark, data_dir, "company_metadata")
    )


def exchange_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a price index for each primary exchange, with a base level of 100."""
    companies_df = read_table(spark, data_dir, "company_metadata")
    return compute_exchange_indexes(read_feed(spark, data_dir), companies_df)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's beta against the equal-weighted market."""
    return compute_betas(read_feed(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and tail percentiles of daily returns by month."""
    return estimate_return_quantiles(read_feed(spark, data_dir))


def return_correlation_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's closest peer by daily return correlation."""
    return find_correlation_peers(read_feed(spark, data_dir))


def ticker_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into three clusters by mean absolute return and trading volume."""
    return cluster_tickers(read_feed(spark, data_dir))
