"""Filing-level reports: entry and fact reconciliation, filer name history and price reactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lag

from tallyhouse.functions.text import normalise_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.windows import with_running_sum, with_trailing_columns
from tallyhouse.plans.filings.revenue import FILING_FIELDS
from tallyhouse.plans.filings.views import (
    FILING_KEY,
    IS_PERIODIC,
    read_entries,
    read_facts,
)
from tallyhouse.plans.prices.feed import get_daily_closes, read_feed
from tallyhouse.session import checkpoint
from tallyhouse.sources.tables import read_table

# The name is the only join key from a filer to a company, and therefore to a ticker.
NAME_JOIN_KEY = f"{normalise_name('company_name')} AS name"


def reconcile_filings(facts: DataFrame, entries: DataFrame) -> DataFrame:
    """Count entries and facts per filing, and flag those an inner join would drop or duplicate."""
    combined = entries.selectExpr(
        *FILING_KEY, "filed_date", "true AS is_entry"
    ).unionByName(
        facts.selectExpr(*FILING_KEY, "false AS is_entry"), allowMissingColumns=True
    )
    counts = combined.groupBy(*FILING_KEY).agg(
        expr("count_if(is_entry) AS entry_count"),
        expr("count_if(NOT is_entry) AS fact_count"),
        expr("count(DISTINCT filed_date) AS filed_dates"),
    )
    status = """CASE
        WHEN cik IS NULL OR adsh IS NULL THEN 'null_key'
        WHEN entry_count = 0 THEN 'no_entry'
        WHEN fact_count = 0 THEN 'no_facts'
        WHEN entry_count > 1 THEN 'repeated_entry'
        ELSE 'matched' END AS status"""
    return counts.selectExpr("*", status)


def build_name_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of filer names, incrementing ``version`` on each name change."""
    order = ["filed_date", "adsh"]
    filings = checkpoint(
        _get_latest_entry_per_filing(entries, "company_name", "filed_date")
    )
    lagged = with_trailing_columns(
        filings,
        ["cik"],
        order,
        1,
        lambda window: {"before": lag("company_name").over(window)},
    )
    name_changed = expr("bigint(NOT company_name <=> before)")
    versions = (
        with_running_sum(lagged, ["cik"], order, "version", name_changed)
        .groupBy("cik", "version", "company_name")
        .agg(expr("min(filed_date) AS valid_from"), expr("count(*) AS filing_count"))
    )
    end_dates = versions.selectExpr(
        "cik", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(end_dates, ["cik", "version"], "left").select(
        "cik", "version", "company_name", "valid_from", "valid_to", "filing_count"
    )


def get_priced_tickers(companies: DataFrame, feed: DataFrame) -> DataFrame:
    """Return distinct pairs of normalised company ``name`` and ``ticker`` for tickers in the feed."""
    tickers = companies.selectExpr(NAME_JOIN_KEY, "primary_ticker AS ticker").filter(
        "name != ''"
    )
    return lookup_join(
        tickers, feed.select("ticker").distinct(), ["ticker"], "semi"
    ).distinct()


def compute_price_reactions(
    entries: DataFrame, companies: DataFrame, feed: DataFrame, days: int = 7
) -> DataFrame:
    """Find the nearest closes within ``days`` before and after each annual or quarterly filing.

    Each filing is exploded into its surrounding dates, so that prices are matched by an equi-join
    instead of a range join that compares them with every filing of a ticker.
    """
    tickers = get_priced_tickers(companies, feed)
    filings = _get_latest_entry_per_filing(entries.filter(IS_PERIODIC), "filed_date")
    candidate_dates = (
        lookup_join(filings.selectExpr("*", NAME_JOIN_KEY), tickers, ["name"])
        .selectExpr(
            "*", f"explode(array_remove(sequence(-{days:d}, {days:d}), 0)) AS offset"
        )
        .selectExpr("*", "date_add(filed_date, offset) AS date")
    )
    return (
        lookup_join(candidate_dates, get_daily_closes(feed), ["ticker", "date"])
        .groupBy(
            *FILING_KEY, expr("ticker AS primary_ticker"), "form_type", "filed_date"
        )
        .agg(
            expr("max(date) FILTER (WHERE date < filed_date) AS date_before"),
            expr(
                "max_by(close, date) FILTER (WHERE date < filed_date) AS close_before"
            ),
            expr("min(date) FILTER (WHERE date > filed_date) AS date_after"),
            expr("min_by(close, date) FILTER (WHERE date > filed_date) AS close_after"),
        )
        .filter("date_before IS NOT NULL AND date_after IS NOT NULL")
        .selectExpr("*", "close_after / close_before AS price_ratio")
    )


def filing_join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all filings, flagging those that joining facts to entries would drop or duplicate."""
    entries = read_entries(spark, data_dir, *FILING_KEY, "filed_date")
    return reconcile_filings(read_facts(spark, data_dir, *FILING_KEY), entries)


def filer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filer's company name history."""
    return build_name_history(read_entries(spark, data_dir, *FILING_FIELDS))


def filing_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share price change around the date of each annual or quarterly filing."""
    companies = read_table(spark, data_dir, "company_metadata")
    entries = read_entries(spark, data_dir, *FILING_FIELDS)
    return compute_price_reactions(entries, companies, read_feed(spark, data_dir))


def _get_latest_entry_per_filing(entries: DataFrame, *required_cols: str) -> DataFrame:
    df = entries.select(
        *FILING_KEY, "doc_id", "company_name", "form_type", "filed_date"
    )
    return latest_per_key(
        df.dropna(subset=[*FILING_KEY, *required_cols]), FILING_KEY, ["doc_id"]
    )
