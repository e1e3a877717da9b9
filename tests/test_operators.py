"""Test the generic operators against brute-force reference implementations."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, lag

from tallyhouse.operators import windows
from tallyhouse.operators.clustering import with_clusters
from tallyhouse.operators.correlation import find_most_correlated
from tallyhouse.operators.graph import connected_components, find_roots
from tallyhouse.operators.joins import lookup_join, many_to_many_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.similarity import jaccard_join
from tallyhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tallyhouse.operators.timeline import SHORT_TIMELINE_SETTING, Timeline
from tests.helpers import assert_rows, configured, create_df


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with two hot keys (one null) in which a third of the rows are identical."""
    choice = random.Random(1).choice
    keys = ["hot"] * 6 + [None] * 3 + ["cold"]
    nums = [None, *range(12)]
    rows = [(choice(keys), choice(nums), choice(nums)) for _ in range(100)] + [
        ("hot", 5, 5)
    ] * 50
    with configured(spark, {HOT_KEY_ROWS_SETTING: 20}):
        yield create_df(spark, "key string, time int, value int", rows)


@pytest.mark.parametrize("lookback", [1, 2, 9])
def test_trailing_columns_match_native_window(skewed, lookback):
    def build_columns(window):
        frame = window.rowsBetween(-lookback, 0)
        return {
            "back": lag("value", lookback).over(window),
            "sum": F.sum("value").over(frame),
        }

    order = [desc_nulls_first("time"), "value"]
    expected = skewed.withColumns(
        build_columns(Window.partitionBy("key").orderBy(*order))
    )
    result = windows.with_trailing_columns(
        skewed, ["key"], order, lookback, build_columns
    )
    assert_rows(result, expected.collect())


@pytest.mark.parametrize(
    ("operator", "aggregate"),
    [(windows.with_running_sum, F.sum), (windows.with_running_max, F.max)],
)
def test_running_aggregates_match_native_window(skewed, operator, aggregate):
    order = ["value", "time"]
    window = (
        Window.partitionBy("key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    expected = skewed.withColumn("running", aggregate("time").over(window))
    assert_rows(
        operator(skewed, ["key"], order, "running", col("time")), expected.collect()
    )


@pytest.mark.parametrize("repeats", [1, 40])
def test_many_to_many_join_matches_native_join(spark, skewed, repeats):
    names = [
        (key, number // 2)
        for key in ("hot", None, "other")
        for number in range(repeats)
    ]
    names = create_df(spark, "key string, name int", [*names, ("cold", 0)])
    joined_df, _ = many_to_many_join(skewed, names, ["key"])
    assert_rows(joined_df, skewed.join(names, "key").collect())


def test_latest_per_key_ranks_nulls_last_and_groups_null_keys(spark):
    rows = [("a", None, 9), ("a", 1, None), ("a", 1, 2), (None, 1, 1), (None, 2, 0)]
    result = latest_per_key(
        create_df(spark, "key string, x int, y int", rows), ["key"], ["x", "y"]
    )
    assert_rows(result, [("a", 1, 2), (None, 2, 0)])


def test_lookup_join_is_null_safe_only_when_requested(spark):
    df = create_df(spark, "key string", [("",), ("a",), (None,)])
    lookup_df = create_df(spark, "key string, n int", [("", 1), (None, 2)])
    assert_rows(
        lookup_join(df, lookup_df, ["key"], "left"),
        [("", 1), ("a", None), (None, None)],
    )
    assert_rows(
        lookup_join(df, lookup_df, ["key"], match_nulls=True), [("", 1), (None, 2)]
    )


@pytest.mark.parametrize(
    ("short", "classes"), [(1, 1), (1, 1000), (10, 1000), (1000, 1000)]
)
def test_timeline_returns_max_value_as_of_lookup_time(
    spark, monkeypatch, short, classes
):
    monkeypatch.setattr("tallyhouse.operators.skew.KEY_CLASSES", classes)
    choice = random.Random(2).choice
    keys = ["a", "a", "b", None]
    nums = [None, *range(20)]
    events = [(choice(keys), choice(nums), choice(nums)) for _ in range(30)]
    lookups = [(choice([*keys, "c"]), choice(nums)) for _ in range(80)]

    def get_expected_value(key, time):
        non_null = (event for event in events if None not in (*event, time))
        return max(
            (value for k, t, value in non_null if k == key and t <= time), default=None
        )

    with configured(spark, {SHORT_TIMELINE_SETTING: short, HOT_KEY_ROWS_SETTING: 25}):
        timeline = Timeline(
            create_df(spark, "key string, t int, v int", events), ["key"], "t", "v"
        )
        result = timeline.look_up(
            create_df(spark, "key string, at int", lookups), "at", "answer"
        )
    assert_rows(result, [(*row, get_expected_value(*row)) for row in lookups])


def test_find_roots_handles_long_chain_and_wide_tree(spark):
    chain = [(0, None)] + [(node, node - 1) for node in range(1, 70)]
    leaves = [(node, 1000) for node in range(100, 130)]
    result = find_roots(create_df(spark, "node bigint, parent bigint", chain + leaves))
    expected = [(n, p, 0, n) for n, p in chain] + [(n, p, 1000, 1) for n, p in leaves]
    assert_rows(result, expected)


@pytest.mark.parametrize("batch_size", [1, 2, 10_000])
def test_connected_components_handles_shuffled_chains_and_stars(spark, batch_size):
    nodes = [f"n{number}" for number in range(190)] + ["", "é", "😀", "ｚ"]
    random.Random(3).shuffle(nodes)
    chain = nodes[:120]
    star = nodes[120:192]
    pair = nodes[192:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        pair,
        pair[::-1],
    ]
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    ):
        result = connected_components(create_df(spark, "a string, b string", edges))
    components = (chain, star, pair)
    assert_rows(
        result, [(node, min(c)) for c in components for node in c if node != min(c)]
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_jaccard_join_matches_brute_force(spark, threshold):
    rng = random.Random(4)
    sizes = [1, 1, 2, 3, 4, 7, 10, 20, 30, 60, 64, 65, 70, 90, 200] * 3
    left = [set(rng.sample(range(size * 3), size)) for size in sizes]
    right = [
        set(rng.sample(sorted(tokens), int(len(tokens) * frac))) | set(range(-added, 0))
        for tokens in left
        for frac, added in [
            (1, 0),
            (1, 1),
            (0.7, 0),
            (0.9, len(tokens) // 4),
            (1, len(tokens) * 2),
        ]
    ]
    scores = (
        (i, j, len(x & y) / len(x | y))
        for i, x in enumerate(left)
        for j, y in enumerate(right)
    )
    schema = "id int, tokens array<int>"
    input_dfs = (
        create_df(spark, schema, enumerate(map(list, sets))) for sets in (left, right)
    )
    assert_rows(
        jaccard_join(*input_dfs, threshold),
        [row for row in scores if row[2] >= threshold],
    )


def test_clustering_recovers_synthetic_clusters(spark):
    noise = np.random.default_rng(5).normal(0, 0.1, (90, 2))
    centroids = [(-1.0, 0.0)] * 80 + [(0.5, 2.0)] * 8 + [(6.0, 0.0)] * 2
    points_df = create_df(spark, "x double, y double", (noise + centroids).tolist())
    result = with_clusters(points_df, ["x", "y"], 3).groupBy("cluster").count()
    assert_rows(result, [(0, 80), (1, 8), (2, 2)])


@pytest.mark.parametrize("points", [[], [(0.0, 0.0)] * 5])
def test_too_few_distinct_points_yield_single_cluster(spark, points):
    result = with_clusters(
        create_df(spark, "x double, y double", points), ["x", "y"], 3
    )
    assert_rows(result, [(*point, 0) for point in points])


@pytest.mark.parametrize(("signal", "block_size"), [(0, 1000), (0, 25), (3, 25)])
def test_correlations_are_exact_and_peers_are_near_optimal(spark, signal, block_size):
    rng = np.random.default_rng(6)
    sectors = rng.normal(size=(80, 8))[:, np.arange(150) % 8]
    pdf = pd.DataFrame(signal * sectors + rng.normal(size=sectors.shape)).add_prefix(
        "s"
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).reindex(range(200))
    edge_cases = {f"copy{number}": pdf["s0"] for number in range(40)}
    edge_cases["flat"] = pd.Series(1.0, range(80))
    edge_cases["flat_where_shared"] = pd.Series([1.1] * 80 + [2.0, 3.0])
    edge_cases["late_a"] = pd.Series(rng.normal(size=40), range(160, 200))
    edge_cases["late_b"] = -edge_cases["late_a"]
    pdf = pd.concat([pdf, pd.DataFrame(edge_cases)], axis=1)
    expected = pdf.corr(min_periods=30).mask(np.eye(pdf.shape[1], dtype=bool))

    rows = [(name, day, value) for (day, name), value in pdf.stack().dropna().items()]
    observations_df = create_df(spark, "id string, day int, value double", rows)
    result = find_most_correlated(observations_df, 30, block_size=block_size).collect()

    assert sorted(row.id for row in result) == sorted(expected.dropna(how="all").index)
    for row in result:
        assert row.correlation == pytest.approx(expected[row.id][row.peer], abs=1e-9)
        assert row.shared_days == len(pdf[[row.id, row.peer]].dropna())
    assert (
        np.mean([row.correlation >= expected[row.id].max() - 0.05 for row in result])
        >= 0.95
    )


def test_correlation_handles_long_series_and_sketch_collisions(spark):
    rng = np.random.default_rng(7)
    sectors = rng.normal(size=(2000, 10))[:, np.arange(40) % 10]
    pdf = pd.DataFrame(sectors + rng.normal(size=sectors.shape)).add_prefix("s")
    pattern, peer_values = rng.normal(size=(2, 40))
    shifted = {
        f"echo{i}": pd.Series(pattern, np.arange(40) + 512 * i) for i in range(10, 14)
    }
    pdf = pd.concat([pdf, pd.DataFrame(shifted)], axis=1)
    pdf["only_partner"] = pd.Series(peer_values, shifted["echo10"].index)
    expected = (
        pdf.corr(min_periods=30).mask(np.eye(pdf.shape[1], dtype=bool)).max().dropna()
    )

    rows = [(name, day, value) for (day, name), value in pdf.stack().dropna().items()]
    observations_df = create_df(spark, "id string, day int, value double", rows)
    result = find_most_correlated(observations_df, 30, candidates=3).select(
        "id", "correlation"
    )
    assert dict(result.collect()) == pytest.approx(dict(expected), abs=0.05)
