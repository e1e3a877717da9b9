"""Reported figures over time: point-in-time values, restatements and income statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, to_json

from tallyhouse.functions import numbers
from tallyhouse.functions.literals import literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import latest_per_key_in_tasks
from tallyhouse.operators.skew import (
    HotKeys,
    find_hot_keys,
    get_hot_key_threshold,
    no_hot_keys,
)
from tallyhouse.operators.windows import with_trailing_columns
from tallyhouse.plans.filings.views import (
    ATTRIBUTES,
    FILING_KEY,
    IS_PERIODIC,
    read_entries,
    read_facts,
)
from tallyhouse.session import checkpoint, get_rows_per_task, compute_num_partitions
from tallyhouse.sources.tables import read_table

# The key that identifies a figure, and the ordering that selects its latest version.
FIGURE = [
    "cik",
    "measure_description",
    "unit_of_measure",
    "period_end_date",
    "covered_qtrs",
    "metadata",
]
NEWEST_FILING = ["filed_date", "adsh", "value"]

# A filer's period is skewed if its fact count exceeds this fraction of the rows per task.
_FILER_PERIOD = ["cik", "period_end_date"]
_LARGEST_SHARE = 0.05

# Maps each income statement column to its lower-cased measure description.
STATEMENT_LINES = {
    "net_sales": "net sales",
    "cost_of_sales": "cost of sales",
    "net_income": "net income",
}


def with_filed_date(facts: DataFrame, entries: DataFrame) -> DataFrame:
    """Inner-join facts to their filing's latest ``filed_date``, without duplicating any fact."""
    filings = entries.groupBy(*FILING_KEY).agg(expr("max(filed_date) AS filed_date"))
    # A shuffle hash join holds only each task's filings in memory and avoids sorting the many facts.
    return lookup_join(facts, filings.hint("shuffle_hash"), FILING_KEY)


def get_figures_as_of(
    facts: DataFrame, entries: DataFrame, day: date, tasks: int | None = None
) -> DataFrame:
    """Return each figure as last filed on or before ``day``, to avoid look-ahead bias in backtests.

    If ``tasks`` is not given, the facts are counted to choose the number of partitions.
    """
    filed = entries.filter(f"filed_date <= {literal(day)}")
    reports = with_filed_date(_filter_numeric_facts(facts), filed)
    latest = latest_per_key_in_tasks(
        reports, FIGURE, NEWEST_FILING, tasks or compute_num_partitions(facts)
    )
    return latest.select(*FIGURE, "value", "adsh", "filed_date")


def find_restatements(facts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return figures that changed between filings, with the change count and first and last values.

    A figure with only one distinct value was never restated, so it is dropped before the join.
    Skewed periods skip this pre-filter, which would sort all their facts in one task.
    """
    reports = checkpoint(_filter_numeric_facts(facts))
    dated = entries.filter("filed_date IS NOT NULL")
    spark = reports.sparkSession
    tasks = compute_num_partitions(reports)
    threshold = min(
        int(get_rows_per_task(spark) * _LARGEST_SHARE), get_hot_key_threshold(spark)
    )
    is_skewed = find_hot_keys(reports, _FILER_PERIOD, threshold).contain
    # Hot figure keys can only occur in skewed periods, so only those rows are counted.
    hot = find_hot_keys(reports.filter(is_skewed), FIGURE)
    non_hot = reports.filter(~hot.contain)
    candidates = _of_varying_figures(non_hot.filter(~is_skewed), tasks).union(
        non_hot.filter(is_skewed)
    )
    dated_candidates = with_filed_date(candidates, dated).repartition(tasks, *FIGURE)
    histories = _summarise_version_history(
        _aggregate_versions(dated_candidates), no_hot_keys()
    )
    if hot.rows:
        versions = checkpoint(
            _aggregate_versions(with_filed_date(reports.filter(hot.contain), dated))
        )
        histories = histories.union(_summarise_version_history(versions, hot))
    return histories.filter("change_count > 0").selectExpr(
        "* EXCEPT (oldest, newest)",
        "oldest.value AS first_value",
        "oldest.filed_date AS first_filed",
        "newest.value AS last_value",
        "newest.filed_date AS last_filed",
        "try_divide(newest.value, oldest.value) AS value_ratio",
    )


def build_income_statements(facts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return company-wide sales, cost, income and margins, one row per filer, period and unit."""
    group_cols = ["cik", "period_end_date", "covered_qtrs", "unit_of_measure"]
    measures = ", ".join(map(literal, STATEMENT_LINES.values()))
    lines = (
        facts.selectExpr("*", "lower(measure_description) AS measure")
        .filter(
            f"measure IN ({measures}) AND covered_qtrs IN (1, 4) AND metadata IS NULL"
        )
        .selectExpr(
            *group_cols, "adsh", "measure", f"{numbers.to_double('value')} AS value"
        )
        .filter("period_end_date IS NOT NULL AND value IS NOT NULL")
    )
    latest_value = f"max_by(value, struct({', '.join(NEWEST_FILING)}))"
    columns = (
        expr(f"{latest_value} FILTER (WHERE measure = {literal(measure)}) AS {column}")
        for column, measure in STATEMENT_LINES.items()
    )
    wide = (
        with_filed_date(lines, entries.filter(IS_PERIODIC))
        .groupBy(*group_cols)
        .agg(*columns)
    )
    return wide.selectExpr(
        "*",
        "try_divide(net_sales - cost_of_sales, net_sales) AS gross_margin",
        "try_divide(net_income, net_sales) AS net_margin",
    )


def read_filing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the filing key, filing date and form type of each index entry."""
    return read_entries(spark, data_dir, *FILING_KEY, "filed_date", "form_type")


def facts_as_known_on(
    spark: SparkSession, data_dir: str, day: date = date(2024, 6, 30)
) -> DataFrame:
    """Return a point-in-time snapshot of all reported figures as of ``day``."""
    tasks = compute_num_partitions(read_table(spark, data_dir, ATTRIBUTES))
    return get_figures_as_of(*_read_inputs(spark, data_dir), day, tasks)


def fact_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the figures that later filings reported with a different value."""
    return find_restatements(*_read_inputs(spark, data_dir))


def income_statement_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long-format facts into one income statement per filer and period."""
    return build_income_statements(*_read_inputs(spark, data_dir))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_facts(spark, data_dir, *FIGURE, "adsh", "value"), read_filing_dates(
        spark, data_dir
    )


def _filter_numeric_facts(facts: DataFrame) -> DataFrame:
    conversions = {
        "value": expr(numbers.to_double("value")),
        "metadata": to_json("metadata"),
    }
    reports = facts.withColumns(conversions).filter(
        "value IS NOT NULL AND measure_description IS NOT NULL AND period_end_date IS NOT NULL"
    )
    return reports.select(*FIGURE, "adsh", "value")


def _of_varying_figures(reports: DataFrame, tasks: int) -> DataFrame:
    """Keep the rows of figures that have more than one distinct value."""
    # Facts for the same filer and period are similar, so they compress well when shuffled together.
    partitioned = reports.repartition(tasks, *_FILER_PERIOD)
    window = Window.partitionBy(*FIGURE)
    varies = F.min("value").over(window) < F.max("value").over(window)
    return partitioned.withColumn("_varies", varies).filter("_varies").drop("_varies")


def _aggregate_versions(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*FIGURE, "filed_date", "adsh").agg(
        expr("max(value) AS value")
    )


def _summarise_version_history(versions: DataFrame, hot: HotKeys) -> DataFrame:
    lagged = with_trailing_columns(
        versions,
        FIGURE,
        ["filed_date", "adsh"],
        lookback=1,
        columns=lambda window: {"previous": lag("value").over(window)},
        hot_keys=hot,
    )
    version = f"struct({', '.join(NEWEST_FILING)})"
    return lagged.groupBy(*FIGURE).agg(
        expr("count(*) AS version_count"),
        expr("count_if(value != previous) AS change_count"),
        expr(f"min({version}) AS oldest"),
        expr(f"max({version}) AS newest"),
    )
