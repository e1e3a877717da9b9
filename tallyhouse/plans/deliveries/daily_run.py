"""Idempotent end-to-end job that ingests delivered files and writes the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import labelled_union
from tallyhouse.plans.deliveries.companies import COMPANY_TABLE, load_companies
from tallyhouse.plans.deliveries.filings import define_view, load_filings
from tallyhouse.plans.filings.revenue import (
    convert_annual_to_quarterly,
    get_latest_segment_figures,
)
from tallyhouse.plans.filings.views import ATTRIBUTES, INDEX
from tallyhouse.plans.prices.trends import compute_price_trend, volume_trend
from tallyhouse.warehouse.tables import Warehouse

# Maps each report table to its subject, date and result columns.
REPORTS = {
    "price_performance": ("primary_ticker", "date", "daily_return"),
    "volume_change": ("primary_ticker", "date", "volume_change"),
    "quarterly_segment_revenue": ("cik", "period_end_date", "quarterly_value"),
}


def load_and_report(
    warehouse: Warehouse, company_stage: str, filing_stage: str, feed: DataFrame
) -> DataFrame:
    """Load both stages into the warehouse's namespace, write the reports, and summarise them.

    Every step commits atomically and loads skip files that are already loaded, so rerunning the
    job after a failure at any point completes the work. Bad records and corrupt files are
    logged; ``get_rejected_records`` and ``get_load_history`` list them.
    """
    load_companies(warehouse, company_stage)
    load_filings(warehouse, filing_stage)
    write_reports(warehouse, feed)
    return summarise_reports(warehouse)


def write_reports(warehouse: Warehouse, feed: DataFrame) -> None:
    """Replace the three reports atomically, so that readers never see a mix of old and new."""
    with warehouse.statement(f"CREATE OR REPLACE TABLES {', '.join(REPORTS)}"):
        companies = warehouse.read(COMPANY_TABLE)
        facts = warehouse.read(define_view(warehouse, ATTRIBUTES))
        entries = warehouse.read(define_view(warehouse, INDEX))
        reports = (
            compute_price_trend(feed, companies),
            volume_trend(feed, companies),
            convert_annual_to_quarterly(get_latest_segment_figures(facts, entries)),
        )
        for table, df in zip(REPORTS, reports, strict=True):
            warehouse.create(table, df, or_replace=True)


def summarise_reports(warehouse: Warehouse) -> DataFrame:
    """Return the row count, date range and result statistics for each report and subject."""
    reports = {
        table: warehouse.read(table).select(*columns).toDF("subject", "day", "result")
        for table, columns in REPORTS.items()
    }
    return (
        labelled_union("report", reports)
        .groupBy("report", "subject")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(day) AS first_date"),
            expr("max(day) AS last_date"),
            expr("count(result) AS result_count"),
            expr("max(result) AS max_result"),
        )
    )
