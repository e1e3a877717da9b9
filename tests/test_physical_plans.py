"""Tests for physical plan properties that affect performance on a large cluster."""

import json
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import count, lag, spark_partition_id

from tallyhouse.cli import discover_reports
from tallyhouse.operators.joins import lookup_join, many_to_many_join
from tallyhouse.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys
from tallyhouse.operators.windows import with_trailing_columns
from tallyhouse.plans.filings import figures
from tallyhouse.plans.filings.views import ATTRIBUTES, FIELDS, INDEX
from tallyhouse.plans.prices.feed import FEED
from tallyhouse.session import ROWS_PER_TASK_SETTING
from tests.helpers import (
    assert_rows,
    configured,
    data_dir,
    get_executed_plan,
    create_df,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_report_plan(spark, name):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        return get_executed_plan(discover_reports()[name](spark, data_dir("sf0.001")))


def test_price_performance_pushes_down_filter_and_shuffles_each_table_once(spark):
    with configured(spark, NO_BROADCAST):
        plan = get_report_plan(spark, "price_performance")
    assert "EqualTo(variable_name,Post-Market Close)" in plan
    assert "struct<company_name:string,primary_ticker:string>" in plan
    assert (plan.count("Window ["), plan.count("Exchange hashpartitioning")) == (1, 2)


def test_revenue_parses_each_document_once_without_python_udfs(spark):
    plan = get_report_plan(spark, "quarterly_segment_revenue")
    assert plan.count("from_json(") == 2
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_report_prunes_unused_json_fields(spark):
    plan = get_report_plan(spark, "frequent_measures")
    extracted = [
        name for name in FIELDS[ATTRIBUTES] if f"StructField({name.upper()}," in plan
    ]
    assert extracted == ["measure_description"]


@pytest.mark.parametrize("name", ["history_lookup", "top_daily_movers"])
def test_top_n_applies_partial_limit_before_shuffle(spark, name):
    assert "5, Partial" in get_report_plan(spark, name)


@pytest.mark.parametrize("name", ["frequent_measures", "market_beta"])
def test_reused_input_is_scanned_once(spark, name):
    assert get_report_plan(spark, name).count("FileScan") == 1


def test_lookup_join_on_aggregate_uses_aqe_skew_join(spark):
    key_expr = "if(id % 3 = 0, 0, id % 100) AS key"
    df = spark.range(0, 60_000, 1, 8).selectExpr(key_expr, "sha1(string(id))")
    aqe_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.shuffle.partitions": 20,
    }
    with configured(spark, NO_BROADCAST | aqe_settings):
        counts_df = df.groupBy("key").count()
        assert "skew=true" in get_executed_plan(lookup_join(df, counts_df, ["key"]))
        assert "skew=true" not in get_executed_plan(df.join(counts_df, "key"))


def test_many_to_many_join_splits_hot_key_across_partitions(spark):
    duplicates_df = spark.range(0, 300, 1, 1).selectExpr("'hot' AS key")
    with configured(spark, {HOT_KEY_ROWS_SETTING: 1000}):
        joined_df, hot_keys = many_to_many_join(duplicates_df, duplicates_df, ["key"])
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == hot_keys.rows == 90_000 and max(sizes) <= 45_000


def test_company_prices_splits_hot_ticker_across_partitions(spark, tmp_path):
    for table, ticker_col in {
        "company_metadata": "primary_ticker",
        FEED: "ticker",
    }.items():
        duplicates_df = spark.range(0, 300, 1, 1).selectExpr(f"'hot' AS {ticker_col}")
        duplicates_df.write.parquet(f"{tmp_path}/{table}.parquet")
    with configured(spark, NO_BROADCAST | {HOT_KEY_ROWS_SETTING: 1000}):
        joined_df = discover_reports()["company_prices"](spark, str(tmp_path))
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 90_000 and max(sizes) <= 45_000


def test_detects_thousands_of_hot_keys_without_false_negatives(spark):
    df = spark.range(40_000).selectExpr("if(id < 9000, id % 3000, id) AS key")
    hot_keys = find_hot_keys(df, ["key"], limit=2)
    assert (
        hot_keys.rows
        == df.filter(hot_keys.contain).filter("key < 3000").count()
        == 9000
    )
    assert df.filter(hot_keys.contain).count() < 16_000


def test_window_splits_identical_rows_across_partitions(spark):
    df = spark.range(20_000).selectExpr("'hot' AS key", "1 AS value")
    settings = {
        HOT_KEY_ROWS_SETTING: 1000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, settings):
        lagged_df = with_trailing_columns(
            df,
            ["key"],
            ["value"],
            1,
            lambda window: {"before": lag("value").over(window)},
        )
        sizes = lagged_df.groupBy(spark_partition_id()).agg(count("before")).collect()
    assert (
        sum(size for _, size in sizes) == 19_999
        and max(size for _, size in sizes) < 6000
    )


@pytest.fixture
def twice_filed(spark, tmp_path):
    """Return a data directory with 4000 synthetic figures, each filed as 1 and restated as 2."""
    filings = [
        {"CIK": "1", "ADSH": str(n), "FILED_DATE": f"2024-0{n}-01"} for n in (1, 2)
    ]
    figures = [
        {"MEASURE_DESCRIPTION": n, "PERIOD_END_DATE": "2023-12-31"} for n in range(4000)
    ]
    facts = [
        entry | figure | {"VALUE": entry["ADSH"]}
        for entry in filings
        for figure in figures
    ]
    for table, documents in {INDEX: filings, ATTRIBUTES: facts}.items():
        df = create_df(
            spark, "doc_id bigint, v string", enumerate(map(json.dumps, documents))
        )
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def max_partition_rows(df):
    return max(df.rdd.glom().map(len).collect())


def test_restatements_limit_rows_per_partition_regardless_of_compression(
    spark, twice_filed
):
    with configured(spark, NO_BROADCAST | {ROWS_PER_TASK_SETTING: 250}):
        result = discover_reports()["fact_restatements"](spark, twice_filed)
        assert max_partition_rows(result) < 250
        assert_rows(
            result.select("version_count", "first_value", "last_value"),
            [(2, 1, 2)] * 4000,
        )


def compute_restatements(spark, rows):
    """Find restatements in synthetic (cik, measure, adsh, value) rows; filing n is from month n."""
    schema = """cik string, measure_description string, adsh string, value string,
        period_end_date date, unit_of_measure string, covered_qtrs bigint"""
    facts_df = create_df(
        spark, schema, [(*row, date(2023, 12, 31), None, None) for row in rows]
    )
    dates = {str(n): date(2024, n, 1) for n in (1, 2, 3)} | {
        "undated": None,
        None: date(2024, 4, 1),
    }
    filings = [(cik, *filing) for cik in ("1", "2", None) for filing in dates.items()]
    index_df = create_df(spark, "cik string, adsh string, filed_date date", filings * 2)
    result = figures.find_restatements(
        facts_df.selectExpr("*", "parse_json(NULL) AS metadata"), index_df
    )
    return result.select(
        "measure_description", "version_count", "change_count", "last_value"
    )


def test_unchanged_figures_are_filtered_before_join_and_hot_key_detection(
    spark, monkeypatch
):
    join_spy = Mock(wraps=figures.with_filed_date)
    hot_keys_spy = Mock(wraps=find_hot_keys)
    monkeypatch.setattr(figures, "with_filed_date", join_spy)
    monkeypatch.setattr(figures, "find_hot_keys", hot_keys_spy)
    unchanged = [("1", f"steady {n}", adsh, "5") for n in range(100) for adsh in "12"]
    result = compute_restatements(
        spark, [*unchanged, ("1", "sales", "1", "5"), ("1", "sales", "2", "6")]
    )
    assert_rows(result, [("sales", 2, 1, 6)])
    assert sum(call.args[0].count() for call in join_spy.mock_calls) == 2
    key_dfs = (
        call.args[0].select(call.args[1]).distinct() for call in hot_keys_spy.mock_calls
    )
    assert sum(df.count() for df in key_dfs) == 1


def test_skewed_period_is_not_sorted_in_one_task(spark, monkeypatch):
    sort_spy = Mock(wraps=figures._of_varying_figures)
    monkeypatch.setattr(figures, "_of_varying_figures", sort_spy)
    hot_rows = [("1", "sales", "1", "5")] * 100 + [("1", "sales", "2", "6")]
    with configured(spark, {ROWS_PER_TASK_SETTING: 250}):
        assert_rows(
            compute_restatements(spark, [*hot_rows, ("2", "cost", "1", "5")]),
            [("sales", 2, 1, 6)],
        )
    assert_rows(sort_spy.call_args.args[0].select("cik"), [("2",)])


@pytest.mark.parametrize(
    "settings", [{}, {ROWS_PER_TASK_SETTING: 100}, {HOT_KEY_ROWS_SETTING: 4}]
)
def test_restatements_ignore_invalid_unmatched_and_duplicate_facts(spark, settings):
    values = {
        "and back": [("1", "5"), ("2", "6"), ("3", "5")],
        "late": [("1", "5"), ("2", "5.0"), ("3", "7"), ("unfiled", "9")],
        "lesser": [("1", "5"), ("2", "4"), ("2", "5")],
        "unfiled": [("1", "5"), ("unfiled", "6"), ("undated", "7"), (None, "8")],
        "unreadable": [("1", "5"), ("2", "n/a"), ("3", None)],
        "zero": [("1", "0"), ("2", "-0.0")],
        "": [("1", "1"), ("2", "2")],
        None: [("1", "1"), ("2", "2")],
    }
    rows = [
        (cik, name, *row)
        for cik in ("1", None)
        for name in values
        for row in values[name]
    ]
    with configured(spark, settings):
        result = compute_restatements(spark, rows * 2)
        assert_rows(result, [("and back", 3, 2, 5), ("late", 3, 1, 7), ("", 2, 1, 2)])
        assert_rows(compute_restatements(spark, []), [])


def test_point_in_time_facts_limit_rows_per_partition_and_avoid_sort_merge_join(
    spark, twice_filed
):
    with configured(spark, NO_BROADCAST | {ROWS_PER_TASK_SETTING: 250}):
        result = discover_reports()["facts_as_known_on"](spark, twice_filed)
        assert max_partition_rows(result) < 250
        assert "SortMergeJoin" not in get_executed_plan(result)
        assert_rows(result.select("adsh", "value"), [("2", 2)] * 4000)
