"""Lookup queries on filing index entries and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions import numbers, variant
from tallyhouse.plans.filings.figures import read_filing_dates, with_filed_date
from tallyhouse.plans.filings.revenue import PRODUCT_KEY
from tallyhouse.plans.filings.sales import read_sales
from tallyhouse.plans.filings.views import IS_PERIODIC, read_entries, read_facts

_INGESTION_COLUMNS = ("sender", "received_at")


def filer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct names per filer and fiscal year. Numeric years are read as strings."""
    columns = "cik", "fiscal_year", "company_name"
    return read_entries(spark, data_dir, *columns).select(*columns).distinct()


def tax_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filer's distinct parseable EINs, whether sent as numbers or digit strings."""
    return (
        read_entries(spark, data_dir, "cik", "ein")
        .select("cik", "ein")
        .dropna()
        .distinct()
    )


def acceptance_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index entry's acceptance timestamp in wall-clock time."""
    return read_entries(spark, data_dir, "adsh", "timestamp_accepted").drop(
        *_INGESTION_COLUMNS
    )


def periodic_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index entries for annual and quarterly reports."""
    entries_df = read_entries(spark, data_dir, "cik", "adsh", "form_type", "filed_date")
    return entries_df.filter(IS_PERIODIC).drop(*_INGESTION_COLUMNS)


def entries_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count index entries by calendar year of filing and form type."""
    filed_year = expr("bigint(year(filed_date)) AS filed_year")
    entries_df = read_entries(spark, data_dir, "filed_date", "form_type")
    return entries_df.groupBy(filed_year, "form_type").agg(expr("count(*) AS entries"))


def fact_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's reporting period and its inclusive length in days."""
    days_expr = "datediff(period_end_date, period_start_date) + 1L AS days"
    period_cols = "period_start_date", "period_end_date"
    return read_facts(spark, data_dir, *period_cols).selectExpr(
        "doc_id", *period_cols, days_expr
    )


def period_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fact's period as balance, quarter or year, or null for other durations."""
    kind = "CASE covered_qtrs WHEN 0 THEN 'balance' WHEN 1 THEN 'quarter' WHEN 4 THEN 'year' END"
    facts_df = read_facts(spark, data_dir, "covered_qtrs")
    return facts_df.selectExpr("doc_id", "covered_qtrs", f"{kind} AS kind")


def numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fact's value as a double, returning null for non-numeric values."""
    amount_expr = f"{numbers.to_double('value')} AS amount"
    facts_df = read_facts(spark, data_dir, "measure_description", "value")
    return facts_df.selectExpr("doc_id", "measure_description", amount_expr)


def positive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts with a positive numeric value."""
    return numeric_values(spark, data_dir).filter("amount > 0")


def company_wide_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts with no dimension metadata. Matches SQL NULL but not JSON null."""
    facts_df = read_facts(
        spark, data_dir, "cik", "measure_description", "value", "metadata"
    )
    return facts_df.filter("metadata IS NULL").drop("metadata", *_INGESTION_COLUMNS)


def doubtful_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration facts whose start date is null or is on or after their end date."""
    return (
        read_facts(
            spark, data_dir, "covered_qtrs", "period_start_date", "period_end_date"
        )
        .filter(
            "covered_qtrs > 0"
            " AND (period_start_date IS NULL OR period_start_date >= period_end_date)"
        )
        .drop(*_INGESTION_COLUMNS)
    )


def fact_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's parsed metadata as compact JSON, or null if it is invalid."""
    facts_df = read_facts(spark, data_dir, "metadata")
    return facts_df.selectExpr("doc_id", "to_json(metadata) AS metadata")


def fact_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product and geography dimensions from each fact's metadata."""
    return read_facts(spark, data_dir, "metadata").selectExpr(
        "doc_id",
        f"{variant.as_text('metadata', PRODUCT_KEY)} AS product",
        f"{variant.as_text('metadata', 'Geography')} AS geography",
    )


def metadata_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts by metadata key."""
    keys_expr = f"explode({variant.object_keys('metadata')}) AS dimension"
    dimensions_df = read_facts(spark, data_dir, "metadata").selectExpr(keys_expr)
    return dimensions_df.groupBy("dimension").agg(expr("count(*) AS facts"))


def filer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported period end date for each filer and product."""
    product_expr = f"trim({variant.as_text('metadata', PRODUCT_KEY)}) AS product"
    return (
        read_facts(spark, data_dir, "cik", "period_end_date", "metadata")
        .selectExpr("cik", "period_end_date", product_expr)
        .filter("product != ''")
        .groupBy("cik", "product")
        .agg(expr("max(period_end_date) AS last_reported"))
    )


def fact_filing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts to their filing dates, dropping facts with no index entry."""
    facts_df = read_facts(spark, data_dir, "cik", "adsh", "period_end_date")
    joined_df = with_filed_date(facts_df, read_filing_dates(spark, data_dir))
    return joined_df.select("doc_id", "cik", "adsh", "period_end_date", "filed_date")


def preceding_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly sales with the sum of up to four prior rows (null for a series' first)."""
    trailing_window = """PARTITION BY cik, product ORDER BY period_end_date
        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING"""
    quarterly_df = (
        read_sales(spark, data_dir).filter("covered_qtrs = 1").drop("covered_qtrs")
    )
    return quarterly_df.selectExpr(
        "*", f"sum(value) OVER ({trailing_window}) AS preceding_sales"
    )
