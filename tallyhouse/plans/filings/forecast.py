"""Quarterly sales forecast per product, backtested on the latest reported quarter."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.plans.filings.sales import END_MONTH, read_sales
from tallyhouse.session import checkpoint

logger = logging.getLogger(__name__)

_SERIES_KEY = ["cik", "product"]
# Shrinkage weight of the pooled growth rate, equivalent to two observations a year apart.
_POOLED_WEIGHT = 0.5


def backtest_forecast(sales: DataFrame, min_observations: int = 6) -> DataFrame:
    """Hold out each series' latest quarter, and predict it from the earlier quarters.

    The model regresses log sales on time with an intercept for each season. Its least-squares
    solution needs only sums, so two aggregations fit all series at once. Each series' growth
    rate is shrunk towards the median across all series, which matters for short series.
    A season with no training data uses the mean intercept of the others.
    """
    series = f"PARTITION BY {', '.join(_SERIES_KEY)}"
    training = (
        sales.filter("covered_qtrs = 1")
        .selectExpr("*", f"{END_MONTH} AS month")
        .selectExpr(
            "*",
            f"max(struct(period_end_date, value, month)) OVER ({series}) AS held_out",
        )
        .filter("period_end_date < held_out.period_end_date")
        .selectExpr(
            "*",
            "ln(value) AS y",
            "(month - held_out.month) / 12 AS years",
            "pmod(round((month - held_out.month) / 3), 4) AS season",
        )
    )
    seasonal_stats = training.groupBy(*_SERIES_KEY, "held_out", "season").agg(
        expr("count(*) AS sales"),
        expr("max(struct(period_end_date, value)) AS last_sale"),
        expr("avg(y) AS y"),
        expr("avg(years) AS years"),
        expr("regr_sxy(y, years) AS sxy"),
        expr("regr_sxx(y, years) AS sxx"),
    )
    fits = seasonal_stats.groupBy(*_SERIES_KEY, "held_out").agg(
        expr("sum(sales) + 1 AS sales"),
        expr("max(last_sale).value AS naive_value"),
        expr("coalesce(max(y) FILTER (WHERE season = 0), avg(y)) AS y"),
        expr("coalesce(max(years) FILTER (WHERE season = 0), avg(years)) AS years"),
        expr("sum(sxy) AS sxy"),
        expr("sum(sxx) AS sxx"),
    )
    fits = checkpoint(fits.filter(f"sales >= {min_observations:d}"))

    pooled_growth = (
        fits.selectExpr("percentile_approx(try_divide(sxy, sxx), 0.5)").first()[0]
        or 0.0
    )
    growth = f"(sxy + {_POOLED_WEIGHT * pooled_growth}D) / (sxx + {_POOLED_WEIGHT}D)"
    # Clamp the exponent to avoid double underflow or overflow.
    log_forecast = f"greatest(-700, least(700, y - years * {growth}))"
    return fits.selectExpr(
        *_SERIES_KEY,
        "held_out.period_end_date",
        "held_out.value AS actual_value",
        "naive_value",
        f"exp({log_forecast}) AS forecast_value",
    )


def compute_forecast_errors(backtest: DataFrame) -> Row:
    """Return the median relative errors of the forecast and the naive previous-quarter baseline."""
    return backtest.selectExpr(
        "percentile_approx(abs(forecast_value / actual_value - 1), 0.5) AS forecast_error",
        "percentile_approx(abs(naive_value / actual_value - 1), 0.5) AS naive_error",
    ).first()


def segment_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual sales for each product's latest quarter, and log the errors."""
    backtest = backtest_forecast(read_sales(spark, data_dir))
    logger.info(
        "median relative error: forecast %s, naive %s",
        *compute_forecast_errors(backtest),
    )
    return backtest
