"""Point-in-time price-earnings ratios from share prices and published earnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tallyhouse.functions import numbers
from tallyhouse.functions.literals import literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.filings.filers import NAME_JOIN_KEY, get_priced_tickers
from tallyhouse.plans.filings.revenue import FILING_FIELDS
from tallyhouse.plans.filings.views import (
    FILING_KEY,
    IS_PERIODIC,
    read_entries,
    read_facts,
)
from tallyhouse.plans.prices.feed import get_daily_closes, read_feed
from tallyhouse.sources.tables import read_table

EARNINGS_PER_SHARE = "earnings per share"

_EARNINGS_ORDER = ("fact.period_end_date", "filed_date", "adsh", "cik", "fact.value")
_FACT_FIELDS = (
    "measure_description",
    "value",
    "period_end_date",
    "covered_qtrs",
    "metadata",
)


def price_earnings(
    feed: DataFrame,
    companies: DataFrame,
    facts: DataFrame,
    entries: DataFrame,
    measure: str = EARNINGS_PER_SHARE,
) -> DataFrame:
    """Divide each closing price by the latest company-wide annual earnings filed before that day.

    Earnings are selected by latest period, then latest filing. The ratio is null unless earnings
    are positive. Each step keeps only the latest earnings per key and filing date, so duplicates
    do not fan out the joins and a ticker's window holds at most two rows per calendar day.
    """
    annual_earnings = (
        facts.filter(f"lower(measure_description) = lower({literal(measure)})")
        .filter("covered_qtrs = 4 AND metadata IS NULL")
        .selectExpr(
            *FILING_KEY, "period_end_date", f"{numbers.to_double('value')} AS value"
        )
        .dropna()
        .groupBy(*FILING_KEY)
        .agg(expr("max(struct(period_end_date, value)) AS fact"))
    )
    filings = entries.filter(IS_PERIODIC).selectExpr(
        *FILING_KEY, NAME_JOIN_KEY, "filed_date"
    )
    earnings_by_name = (
        lookup_join(filings.dropna().distinct(), annual_earnings, FILING_KEY)
        .groupBy("name", expr("filed_date AS date"))
        .agg(F.max(struct(*_EARNINGS_ORDER)).alias("filed"))
    )
    earnings_by_ticker = lookup_join(
        get_priced_tickers(companies, feed), earnings_by_name, ["name"]
    )
    earnings_by_ticker = earnings_by_ticker.groupBy("ticker", "date").agg(
        expr("max(filed) AS filed")
    )

    # Sort each close before same-day filings to exclude them and avoid look-ahead bias.
    as_of_window = (
        "PARTITION BY ticker ORDER BY date, close NULLS LAST ROWS UNBOUNDED PRECEDING"
    )
    return (
        get_daily_closes(feed)
        .unionByName(earnings_by_ticker, allowMissingColumns=True)
        .selectExpr("*", f"max(filed) OVER ({as_of_window}) AS known")
        .filter("close IS NOT NULL AND known IS NOT NULL")
        .selectExpr(
            "ticker",
            "date",
            "close",
            "known.cik",
            "known.period_end_date",
            "known.filed_date",
            "known.value AS earnings_per_share",
            "if(known.value > 0, close / known.value, NULL) AS price_earnings",
        )
    )


def daily_price_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's point-in-time price-earnings ratio for every trading day."""
    return price_earnings(
        read_feed(spark, data_dir),
        read_table(spark, data_dir, "company_metadata"),
        read_facts(spark, data_dir, *FILING_KEY, *_FACT_FIELDS),
        read_entries(spark, data_dir, *FILING_FIELDS),
    )
