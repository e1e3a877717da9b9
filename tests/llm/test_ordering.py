"""Tests for global ordering and batching. Offsets are checked against a window function."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.batches import batch_slices
from tallyhouse.llm.ordering import with_next_value, with_offsets
from tests.helpers import assert_rows, create_df


@pytest.mark.parametrize("keys", [["key"], []])
def test_offsets_match_window_cumulative_sum(spark, keys):
    rng = random.Random(1)
    positions = [0.0, 0.5, 0.5, 1.0, 7.0, *(rng.random() for _ in range(50))]
    rows = [
        (rng.choice(["a", "a", None]), rng.choice(positions), n, n % 4)
        for n in range(300)
    ]
    rows = create_df(spark, "key string, place double, tie int, size bigint", rows)
    expected_offset = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("place", "tie")
    ) - col("size")
    actual = with_offsets(rows, keys, col("place"), ["tie"], "size", "offset")
    assert_rows(actual, rows.withColumn("offset", expected_offset).collect())


@pytest.mark.parametrize(
    "ids",
    [[], [5], [None, None, -(2**63), 3, 3, 3, *range(2**62, 2**62 + 200), 2**63 - 1]],
)
def test_next_value_comes_from_following_row_with_wraparound(spark, ids):
    rows = [(key, f"{i:03}") for i, key in enumerate(ids)]
    actual = with_next_value(
        create_df(spark, "id bigint, text string", rows[::-1]), "id", "text", "next"
    )
    assert_rows(
        actual, [(*row, rows[(i + 1) % len(rows)][1]) for i, row in enumerate(rows)]
    )


def test_batch_slices_cover_all_items_and_split_at_size_limit():
    sizes = np.array([0, 4, 6, 25, 0, 1, 10])
    assert [sizes[batch].tolist() for batch in batch_slices(sizes, 10)] == [
        [0, 4, 6],
        [25],
        [0, 1],
        [10],
    ]
