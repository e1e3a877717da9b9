"""Net sales time series per filer and product, stable across renames and spelling variants.

A series has at most one quarterly and one annual value per calendar day, which bounds the size of
its window partitions. A null product identifies the company-wide series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.windows import with_running_sum
from tallyhouse.plans.filings.figures import (
    NEWEST_FILING,
    read_filing_dates,
    with_filed_date,
)
from tallyhouse.plans.filings.revenue import SEGMENT_FACT_FIELDS, filter_segment_facts
from tallyhouse.plans.filings.views import IS_PERIODIC, read_facts
from tallyhouse.session import checkpoint

# Month index of the period end date. Consecutive calendar months differ by 1.
END_MONTH = "year(period_end_date) * 12 + month(period_end_date)"

_PERIOD_KEY = ["cik", "covered_qtrs", "period_end_date"]


def build_sales_series(facts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most recently filed ``(cik, product, covered_qtrs, period_end_date, value)``."""
    dedup_key = ["cik", "product", "covered_qtrs", "period_end_date"]
    segment_facts = filter_segment_facts(facts).filter("period_end_date IS NOT NULL")
    filed_facts = with_filed_date(segment_facts, entries.filter(IS_PERIODIC)).select(
        *dedup_key, *NEWEST_FILING
    )
    return latest_per_key(filed_facts, dedup_key, NEWEST_FILING).select(
        *dedup_key, "value"
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales series from the filings in ``data_dir``."""
    facts = read_facts(spark, data_dir, *SEGMENT_FACT_FIELDS)
    return build_sales_series(facts, read_filing_dates(spark, data_dir))


def derive_fourth_quarters(sales: DataFrame) -> DataFrame:
    """Derive Q4 as annual sales minus the quarters ending 3, 6 and 9 months earlier.

    The value is null unless all three quarters exist. Offsets are relative to the annual period
    end, so they follow each filer's fiscal year.
    """
    quarter_sql = "if(covered_qtrs = 1, struct(period_end_date, value), NULL)"
    prior_quarters_sql = ", ".join(
        _lag_months_sql(quarter_sql, "cik, product", months) for months in (3, 6, 9)
    )
    period_end_window = "PARTITION BY cik, product, period_end_date"
    return (
        sales.selectExpr("*", f"array({prior_quarters_sql}) AS quarters")
        .selectExpr("*", f"max({quarter_sql}) OVER ({period_end_window}) AS reported")
        .filter("covered_qtrs = 4")
        .selectExpr(
            "cik",
            "product",
            "period_end_date",
            "value AS annual_value",
            "bigint(size(array_compact(quarters))) AS quarters_found",
            "value - (quarters[0] + quarters[1] + quarters[2]) AS fourth_quarter_value",
            "reported.value AS reported_value",
        )
    )


def compute_yoy_growth(sales: DataFrame) -> DataFrame:
    """Add the prior-year value for the same period length and end month, and the growth ratio."""
    prior_year_sql = _lag_months_sql(
        "struct(period_end_date, value)", "cik, product, covered_qtrs", 12
    )
    with_prior_year = sales.selectExpr("*", f"{prior_year_sql} AS prior_value")
    return with_prior_year.selectExpr("*", "value / prior_value AS growth_ratio")


def compute_product_mix(sales: DataFrame) -> DataFrame:
    """Compute each product's share and rank per period, and the coverage of the reported total.

    A filer can have any number of products, so the ranking splits skewed period partitions.
    """
    sales = checkpoint(sales)
    totals = sales.groupBy(*_PERIOD_KEY).agg(
        expr("sum(value) FILTER (WHERE product IS NOT NULL) AS product_total"),
        expr("max(value) FILTER (WHERE product IS NULL) AS reported_total"),
    )
    product_sales = sales.filter("product IS NOT NULL")
    order_by = [desc("value"), "product"]
    ranked = with_running_sum(
        product_sales, _PERIOD_KEY, order_by, "sales_rank", lit(1)
    )
    return lookup_join(ranked, totals, _PERIOD_KEY).selectExpr(
        *_PERIOD_KEY,
        "product",
        "value",
        "value / product_total AS share",
        "sales_rank",
        "reported_total",
        "product_total / reported_total AS coverage_ratio",
    )


def fiscal_fourth_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filer's fiscal Q4 sales, showing which years have missing quarters."""
    return derive_fourth_quarters(read_sales(spark, data_dir))


def segment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth in each product's quarterly and annual net sales."""
    return compute_yoy_growth(read_sales(spark, data_dir))


def segment_mix_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each filer's products by share and reconcile their sum with the reported total."""
    return compute_product_mix(read_sales(spark, data_dir))


def _lag_months_sql(struct_sql: str, partition_by: str, months: int) -> str:
    """Build SQL for the struct's ``value`` in the latest period ending ``months`` months earlier."""
    frame = f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
    return f"(max({struct_sql}) OVER (PARTITION BY {partition_by} ORDER BY {END_MONTH} {frame})).value"
