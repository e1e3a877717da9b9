"""Tests for approximate aggregates against exact results, and for models against holdout data."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tallyhouse.plans.filings import classifier, forecast, vocabulary
from tallyhouse.plans.filings import sql as filing_sql
from tallyhouse.plans.filings.sales import read_sales
from tallyhouse.plans.filings.views import read_facts
from tallyhouse.plans.prices import market
from tallyhouse.plans.prices import sql as price_sql
from tallyhouse.plans.prices.feed import CLOSE, FEED, VOLUME
from tallyhouse.plans.prices.history import adjust_for_splits, split_adjusted_prices
from tallyhouse.session import checkpoint
from tests.helpers import assert_matches_sql, assert_rows, data_dir, create_df, run_sql


@pytest.fixture(params=["sf0.01", "odd rows"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd rows" else data_dir(request.param)


def test_approx_return_quantiles_are_within_rank_tolerance(spark, folder):
    ratios_by_month = dict(run_sql(price_sql.SORTED_RATIOS_BY_MONTH, folder).fetchall())
    for month, count, *quantiles in market.approx_return_quantiles(
        spark, folder
    ).collect():
        ratios = ratios_by_month.pop(month)
        assert count == len(ratios) and quantiles == sorted(quantiles)
        for percentile, quantile in zip(market.PERCENTILES, quantiles):
            ranks = np.flatnonzero(np.array(ratios) == quantile) + 1
            assert abs(ranks - percentile / 100 * count).min() <= 0.001 * count + 1
    assert not ratios_by_month


def test_approx_tag_usage_is_within_five_percent(spark, folder):
    exact = {
        row[:2]: row[2:]
        for row in run_sql(filing_sql.EXACT_TAG_USAGE, folder).fetchall()
    }
    for row in vocabulary.approx_tag_usage(spark, folder).collect():
        fact_count, *distinct_counts = exact.pop(row[:2])
        assert row.fact_count == fact_count and list(row[3:]) == pytest.approx(
            distinct_counts, rel=0.05
        )
    assert not exact


def test_peers_are_most_correlated_tickers(spark, folder):
    ratios = run_sql(price_sql.DAILY_RATIOS, folder).df()
    corr_matrix = ratios.pivot(index="date", columns="ticker", values="ratio").corr(
        min_periods=60
    )
    max_corr = corr_matrix.mask(np.eye(len(corr_matrix), dtype=bool)).max().dropna()
    peers_df = market.return_correlation_peers(spark, folder)
    assert_rows(peers_df.select("ticker", "correlation"), max_corr.items())


def test_clusters_converge_and_match_or_beat_tercile_baseline(spark, folder):
    clusters_df = market.ticker_behaviour_clusters(spark, folder)
    assert_matches_sql(clusters_df.drop("cluster"), price_sql.TICKER_BEHAVIOUR, folder)

    data = np.array(
        [row[1:] for row in clusters_df.orderBy("mean_move", "ticker").collect()]
    )
    points = (data[:, :2] - data[:, :2].mean(0)) / data[:, :2].std(0)
    labels = data[:, 2]
    clusters = [points[labels == label] for label in range(3)]
    distances = np.array(
        [((points - cluster.mean(0)) ** 2).sum(1) for cluster in clusters]
    )
    assert (distances.argmin(0) == labels).all()
    baseline_sse = sum(
        ((group - group.mean(0)) ** 2).sum() for group in np.array_split(points, 3)
    )
    assert distances.min(0).sum() <= baseline_sse + 1e-9


def test_split_detection_distinguishes_splits_from_crashes_and_bad_prices(spark):
    rng = np.random.default_rng(1)
    rows = []
    expected = set()
    days = np.busday_offset("2024-01-01", np.arange(120)).tolist()
    arrival_time = datetime(2025, 1, 1)
    for ticker in map(str, range(150)):
        closes = 80 * np.exp(
            rng.uniform(0.005, 0.025) * rng.standard_t(6, len(days)).cumsum()
        )
        volumes = rng.lognormal(12, 0.3, len(days))
        split_idx, crash_idx, bad_price_idx = rng.choice(
            np.arange(5, 115, 10), 3, replace=False
        )
        factor = rng.choice([1.5, 2, 2, 3, 10, 1 / 5])
        closes[split_idx:] /= factor
        volumes[split_idx:] *= factor
        closes[crash_idx:] *= rng.uniform(0.3, 0.8)
        volumes[crash_idx] *= rng.uniform(5, 40)
        closes[[bad_price_idx, rng.choice([0, -1])]] *= rng.choice([0.1, 0.5, 10])
        expected.add((ticker, days[split_idx], factor))
        for metric, values in ((CLOSE, closes), (VOLUME, volumes)):
            rows += [
                (ticker, day, metric, value, arrival_time)
                for day, value in zip(days, values)
            ]

    adjusted_df = adjust_for_splits(create_df(spark, FEED, rows))
    detected = set(
        map(
            tuple,
            adjusted_df.select("ticker", "date", "split_factor").dropna().collect(),
        )
    )
    assert len(detected & expected) >= 0.95 * max(len(detected), len(expected))


def test_split_adjustment_removes_all_price_halvings_in_sample_data(spark):
    adjusted_df = split_adjusted_prices(spark, data_dir("sf0.1"))
    assert adjusted_df.filter("daily_return < 0.6").isEmpty()


def test_forecast_is_positive_for_all_series_with_enough_history(spark, folder):
    backtest_df = forecast.segment_sales_forecast(spark, folder)
    valid_df = backtest_df.filter(
        "forecast_value > 0 AND forecast_value < double('inf')"
    )
    assert_matches_sql(
        valid_df.drop("forecast_value"), filing_sql.HELD_OUT_SALES, folder
    )


def test_forecast_beats_naive_baseline_without_target_leakage(spark):
    sales_df = checkpoint(read_sales(spark, data_dir("sf0.01")))
    backtest_df = forecast.backtest_forecast(sales_df)
    errors = forecast.compute_forecast_errors(backtest_df)
    assert errors.forecast_error < 0.4 * errors.naive_error

    last_period_sql = (
        "max(period_end_date) OVER (PARTITION BY cik, product, covered_qtrs)"
    )
    masked_value = expr(
        f"if(covered_qtrs = 4 OR period_end_date = {last_period_sql}, 1, value)"
    )
    masked_backtest_df = forecast.backtest_forecast(
        sales_df.withColumn("value", masked_value)
    )
    assert_rows(
        masked_backtest_df.drop("actual_value"),
        backtest_df.drop("actual_value").collect(),
    )


def test_classifier_predicts_all_holdout_and_unlabelled_facts(spark, folder):
    predictions_df = classifier.fact_statement_classifier(spark, folder)
    non_null_df = predictions_df.dropna(subset="predicted_statement")
    assert_matches_sql(
        non_null_df.drop("predicted_statement"), filing_sql.FACTS_TO_CLASSIFY, folder
    )


def test_classifier_beats_majority_class_baseline_without_label_leakage(spark):
    facts_df = checkpoint(read_facts(spark, data_dir("sf0.01")))
    predictions_df = classifier.classify_statements(facts_df)
    errors = classifier.error_rates(predictions_df)
    assert errors.model_error < 0.4 * errors.commonest_label_error

    masked_label = expr(f"if({classifier.HOLDOUT_CONDITION}, 'hidden', statement)")
    masked_df = classifier.classify_statements(
        facts_df.withColumn("statement", masked_label)
    )
    output_cols = ["doc_id", "predicted_statement"]
    assert_rows(
        masked_df.select(*output_cols), predictions_df.select(*output_cols).collect()
    )


@pytest.mark.parametrize("label", [None, "Equity"])
def test_classifier_handles_single_class_or_no_labels(spark, odd_dir, label):
    constant_label = when(col("statement").isNotNull(), lit(label).cast("string"))
    facts_df = read_facts(spark, odd_dir).withColumn("statement", constant_label)
    predictions_df = classifier.classify_statements(facts_df)
    assert_rows(predictions_df.select("predicted_statement").distinct(), [(label,)])


def test_classifier_handles_high_cardinality_labels(spark):
    rows = [
        (
            200 * copy + n,
            "7" if copy == 3 else "1",
            f"s{n}",
            f"topic{n} part{copy}",
            None,
            "USD",
            1,
        )
        for n in range(200)
        for copy in range(4)
    ]
    schema = (
        "doc_id bigint, cik string, statement string, measure_description string, tag string,"
        " unit_of_measure string, covered_qtrs bigint"
    )
    predictions_df = classifier.classify_statements(create_df(spark, schema, rows))
    assert predictions_df.filter("statement = predicted_statement").count() == 200
