"""Quarterly revenue by business segment, from each figure's most recent filing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tallyhouse.functions import numbers, variant
from tallyhouse.functions.literals import literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.plans.filings.views import (
    ATTRIBUTES,
    FILING_KEY,
    INDEX,
    IS_PERIODIC,
    read_typed,
)

NET_SALES = "net sales"
PRODUCT_KEY = "ProductOrService"
DEFAULT_CIK = "0050000000"

# Deduplication key for reported figures, and the ordering that selects the latest version.
FIGURE_KEY = [
    "cik",
    "company_name",
    "measure_description",
    "period_start_date",
    "period_end_date",
    "covered_qtrs",
    "product",
]
FILING_ORDER = ["filed_date", "adsh", "value", "form_type"]

# Fields that these reports read from each document table.
SEGMENT_FACT_FIELDS = (
    *FILING_KEY,
    "measure_description",
    "value",
    "period_start_date",
    "period_end_date",
    "covered_qtrs",
    "metadata",
)
FILING_FIELDS = (*FILING_KEY, "company_name", "filed_date", "form_type")


def filter_segment_facts(
    facts: DataFrame, measure: str = NET_SALES, segment_key: str = PRODUCT_KEY
) -> DataFrame:
    """Return a measure's positive quarterly and annual values at company or segment level.

    ``product`` holds the segment and is null for company totals. Values with any other
    dimension are excluded because they are components of these totals.
    """
    keys_sql = variant.object_keys("metadata")
    parsed_sql = f"struct({numbers.to_double('value')} AS value, metadata)"
    product_sql = f"trim({variant.as_text('metadata', segment_key)})"
    return (
        facts.filter(f"lower(measure_description) = lower({literal(measure)})")
        .filter("covered_qtrs IN (1, 4)")
        # The generator blocks predicate pushdown, so the filters do not each reparse these columns.
        .selectExpr("* EXCEPT (value, metadata)", f"inline(array({parsed_sql}))")
        .filter("value > 0")
        .filter(
            f"coalesce({keys_sql} = array({literal(segment_key)}), metadata IS NULL)"
        )
        .selectExpr("* EXCEPT (metadata)", f"{product_sql} AS product")
    )


def join_periodic_filings(
    segments: DataFrame, entries: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Inner-join :func:`filter_segment_facts` rows to their periodic filings.

    Adds the company name, filing date and form type, and retains ``extra`` columns from either
    side. Ties between duplicate index entries are broken by the highest ``extra`` values.
    """
    # Deduplicate by filing and company name so that repeated entries do not fan out the join.
    dedup_key = [*FILING_KEY, "company_name"]
    order_by = [
        "filed_date",
        "form_type",
        *(name for name in extra if name in entries.columns),
    ]
    filings = latest_per_key(
        entries.filter(IS_PERIODIC).select(*dedup_key, *order_by), dedup_key, order_by
    )
    return lookup_join(segments, filings, FILING_KEY).select(
        *FIGURE_KEY, *FILING_ORDER, *extra
    )


def get_latest_segment_figures(
    facts: DataFrame,
    entries: DataFrame,
    measure: str = NET_SALES,
    segment_key: str = PRODUCT_KEY,
) -> DataFrame:
    """Return the most recently filed value per filer, period and segment."""
    filed_facts = join_periodic_filings(
        filter_segment_facts(facts, measure, segment_key), entries
    )
    return latest_per_key(filed_facts, FIGURE_KEY, FILING_ORDER)


def convert_annual_to_quarterly(figures: DataFrame) -> DataFrame:
    """Convert annual totals to fourth quarters by subtracting the calendar year's preceding rows.

    This is the conventional approximation: a missing quarter inflates the result, and a total with
    no preceding rows yields null. See ``fiscal_fourth_quarter`` for the stricter method. Each window
    partition holds only the distinct periods of one segment in one year, regardless of filer size.
    """
    window_spec = """
        PARTITION BY cik, measure_description, product, year(period_end_date)
        ORDER BY period_end_date, covered_qtrs DESC,
            period_start_date NULLS LAST, company_name NULLS LAST
        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING"""
    return figures.selectExpr(
        "cik",
        "company_name",
        "measure_description",
        "product",
        "period_start_date",
        "period_end_date",
        "covered_qtrs",
        f"value - if(covered_qtrs = 4, sum(value) OVER ({window_spec}), 0) AS quarterly_value",
    )


def latest_segment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently filed net sales figure for each filer, period and product."""
    figures = get_latest_segment_figures(*_read_inputs(spark, data_dir))
    return figures.select(
        "cik",
        "company_name",
        "adsh",
        "form_type",
        "measure_description",
        "value",
        "period_start_date",
        "period_end_date",
        "covered_qtrs",
        "product",
    )


def quarterly_segment_revenue(
    spark: SparkSession,
    data_dir: str,
    measure: str = NET_SALES,
    segment_key: str = PRODUCT_KEY,
) -> DataFrame:
    """Return quarterly net sales by product for every filer."""
    facts, entries = _read_inputs(spark, data_dir)
    return convert_annual_to_quarterly(
        get_latest_segment_figures(facts, entries, measure, segment_key)
    )


def company_segment_revenue(
    spark: SparkSession, data_dir: str, cik: str = DEFAULT_CIK
) -> DataFrame:
    """Return one company's quarterly net sales, sorted by product and date."""
    quarterly_sales = convert_annual_to_quarterly(
        get_latest_segment_figures(*_read_inputs(spark, data_dir, cik))
    )
    return quarterly_sales.drop("cik", "period_start_date", "covered_qtrs").orderBy(
        asc_nulls_last("product"), asc_nulls_last("period_end_date")
    )


def _read_inputs(
    spark: SparkSession, data_dir: str, cik: str | None = None
) -> tuple[DataFrame, DataFrame]:
    facts = read_typed(spark, data_dir, ATTRIBUTES, SEGMENT_FACT_FIELDS, cik)
    return facts, read_typed(spark, data_dir, INDEX, FILING_FIELDS, cik)
