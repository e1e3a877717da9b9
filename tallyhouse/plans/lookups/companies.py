"""Lookup queries on the company metadata table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr

from tallyhouse.plans.companies.listings import with_variants
from tallyhouse.sources.tables import read_table


def all_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full company metadata table as stored."""
    return read_table(spark, data_dir, "company_metadata")


def company_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 10
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows from the company table."""
    return all_companies(spark, data_dir).limit(num_rows)


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company ID, company name and 'exchange:ticker' symbol for each security."""
    return (
        all_companies(spark, data_dir)
        .alias("company")
        .selectExpr(
            "company.company_id AS id",
            "company.company_name AS name",
            "company.primary_exchange_code || ':' || company.primary_ticker AS symbol",
        )
    )


def companies_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all securities sorted by exchange, name and ticker, with nulls last."""
    columns = ["primary_exchange_code", "company_name", "primary_ticker"]
    return (
        all_companies(spark, data_dir)
        .select(*columns)
        .orderBy(*map(asc_nulls_last, columns))
    )


def trimmed_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from company names and flag the names that changed."""
    return all_companies(spark, data_dir).selectExpr(
        "company_id", "trim(company_name) AS name", "name != company_name AS was_padded"
    )


def security_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count securities by status, ignoring case."""
    status = expr("lower(security_status) AS status")
    return (
        all_companies(spark, data_dir)
        .groupBy(status)
        .agg(expr("count(*) AS securities"))
    )


def company_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's company ID, security ID and ticker as a JSON array."""
    ids_expr = (
        "to_json(array(company_id, permid_security_id, primary_ticker)) AS identifiers"
    )
    return all_companies(spark, data_dir).selectExpr("company_name", ids_expr)


def singly_listed_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return securities whose only global ticker is their primary ticker."""
    return (
        with_variants(all_companies(spark, data_dir).dropna(subset="primary_ticker"))
        .filter(
            "try_variant_get(global_tickers, '$', 'array<string>') = array(primary_ticker)"
        )
        .select("company_id", "permid_security_id", "primary_ticker")
    )
