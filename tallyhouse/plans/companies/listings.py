"""Company listings, and ticker join coverage against the price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions import variant
from tallyhouse.plans.prices.feed import read_feed
from tallyhouse.sources.documents import parse_json_columns
from tallyhouse.sources.tables import COMPANY_JSON_COLUMNS, read_table


def with_variants(companies: DataFrame) -> DataFrame:
    """Parse the company table's JSON columns as variants. Invalid JSON becomes null."""
    string_cols = [
        name for name in COMPANY_JSON_COLUMNS if (name, "string") in companies.dtypes
    ]
    return parse_json_columns(companies, string_cols)


def flatten_listings(companies: DataFrame) -> DataFrame:
    """Explode each company row's three parallel arrays into one row per position.

    Shorter arrays are padded with nulls, and a non-array value is treated as a one-element array.
    """

    def to_array(value: str) -> str:
        is_null = f"{value} IS NULL OR is_variant_null({value})"
        return f"coalesce({variant.elements(value)}, if({is_null}, array(), array({value})))"

    id_cols = ["company_id", "permid_security_id"]
    columns = dict(zip(("ticker", "exchange", "quote_id"), COMPANY_JSON_COLUMNS))
    array_exprs = (f"{to_array(source)} AS {name}" for name, source in columns.items())
    text_exprs = (f"{variant.as_text(f'listing.{name}')} AS {name}" for name in columns)
    explode_expr = f"posexplode(arrays_zip({', '.join(columns)})) AS (place, listing)"
    return (
        with_variants(companies)
        .selectExpr(*id_cols, "primary_ticker", *array_exprs)
        .selectExpr(*id_cols, "primary_ticker", explode_expr)
        .selectExpr(
            *id_cols,
            "place + 1L AS position",
            *text_exprs,
            "coalesce(ticker = primary_ticker, false) AS is_primary",
        )
    )


def ticker_coverage(companies: DataFrame, feed: DataFrame) -> DataFrame:
    """Count each ticker's company and price rows, and flag prices a join would drop or duplicate."""
    combined = feed.selectExpr("ticker", "date", "false AS is_company").unionByName(
        companies.selectExpr("primary_ticker AS ticker", "true AS is_company"),
        allowMissingColumns=True,
    )
    counts = (
        combined.filter("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(
            expr("count_if(is_company) AS company_rows"),
            expr("count_if(NOT is_company) AS price_rows"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
        )
    )
    status = """CASE
        WHEN company_rows = 0 THEN 'no_company'
        WHEN price_rows = 0 THEN 'no_prices'
        WHEN company_rows > 1 THEN 'duplicated'
        ELSE 'matched' END AS status"""
    return counts.selectExpr("*", status)


def company_listings_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company listing."""
    return flatten_listings(read_table(spark, data_dir, "company_metadata"))


def ticker_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tickers the price reports drop or duplicate."""
    companies = read_table(spark, data_dir, "company_metadata")
    return ticker_coverage(companies, read_feed(spark, data_dir))
