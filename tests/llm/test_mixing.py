"""Tests for source mixing, checked against a sequential weighted fair queuing simulation."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.mixing import round_robin_weights, mix_sources, apply_mix
from tallyhouse.llm.ordering import deterministic_random
from tallyhouse.session import checkpoint
from tests.helpers import assert_rows, create_df
from tests.llm.helpers import create_corpus, create_edge_case_corpus, words

WEIGHTS_SCHEMA = "source string, weight double"


def allocate_budget(sizes, weights, budget):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            capped := {
                s for s in uncapped if weights[s] * budget_per_weight > 3 * sizes[s]
            }
        ):
            return targets | {
                source: weights[source] * budget_per_weight for source in uncapped
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        uncapped -= capped
    return targets


@pytest.mark.parametrize("budget", [None, 10**9])
def test_mix_matches_fair_queuing_truncated_at_budget(spark, budget):
    rng = random.Random(1)
    sources = ["hot"] * 30 + ["mid"] * 6 + ["small", "small", "small", None]
    documents = create_corpus(
        spark, ["word " * rng.randint(0, 90) for _ in range(400)], sources
    )
    weights = {"hot": 1.0, "mid": 2.0, "small": 1.7, None: 9.0}
    mix = mix_sources(
        documents, create_df(spark, WEIGHTS_SCHEMA, weights.items()), budget
    ).collect()

    sizes = Counter()
    for row in mix:
        sizes[row.source] += row.size
    budget = budget or sizes.total()
    targets = allocate_budget(sizes, weights, budget)
    assert {row.source: row.target for row in mix} == pytest.approx(targets)
    assert {row.source: row.source_size for row in mix} == sizes

    queued_words, schedule = Counter(), []
    for row in documents.orderBy(deterministic_random(0, "doc_id")).collect() * 3:
        if (size := len(words(row.text))) and queued_words[row.source] < targets[
            row.source
        ]:
            queued_words[row.source] += size
            finish_time = queued_words[row.source] / targets[row.source]
            schedule.append((finish_time, row.source or "", row.doc_id, size))
    offsets = {row.doc_id: [] for row in mix}
    total = 0
    for *_, doc_id, size in sorted(schedule):
        offsets[doc_id] += [total] * (total < budget)
        total += size
    assert {row.doc_id: row.mix_offsets for row in mix} == offsets
    for source, target in targets.items():
        assert abs(sum(row.taken for row in mix if row.source == source) - target) <= 90


def test_assigns_source_weights_in_code_point_order(spark):
    documents = create_corpus(spark, [""] * 12, ["b", None, "a", "B", "😀", "ｚ"])
    expected = zip(["B", "a", "b", "ｚ", "😀", None], [1, 2, 3, 4, 1, 2])
    assert_rows(round_robin_weights(documents, [1, 2, 3, 4]), expected)


def test_handles_edge_case_documents(spark):
    documents = create_edge_case_corpus(spark)
    weights = create_df(
        spark, WEIGHTS_SCHEMA, [("web", 1.0), (None, 1.0), ("", None), ("absent", 5.0)]
    )
    mix = checkpoint(mix_sources(documents, weights, budget=10**7, max_epochs=2))
    rows = documents.collect()
    repeat_counts = [2 if words(row.text) and row.source != "" else 0 for row in rows]
    sizes = [len(words(row.text)) for row in rows]
    expected = [
        (row.doc_id, size, n * size) for row, size, n in zip(rows, sizes, repeat_counts)
    ]
    assert_rows(mix.select("doc_id", "size", "taken"), expected)
    repeated_rows = [row for row, n in zip(rows, repeat_counts) for _ in range(n)]
    assert_rows(apply_mix(documents, mix), repeated_rows)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_samples_nothing_from_empty_or_blank_corpus(spark, texts):
    documents = create_corpus(spark, texts)
    mix = mix_sources(documents, round_robin_weights(documents, [1]))
    assert_rows(mix.select("target", "taken"), [(0, 0)] * len(texts))
