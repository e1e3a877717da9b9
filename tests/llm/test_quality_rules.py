"""Tests for text statistics (against brute force) and the calibrated false rejection bound."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import quality_rules
from tallyhouse.llm.quality_rules import RiskControl, calibrate, max_allowed_failures
from tallyhouse.llm.queries import quality_verdicts
from tallyhouse.llm.statistics import count_text
from tallyhouse.llm.tables import SCHEMAS, read_corpus
from tests.helpers import assert_rows, data_dir, create_df
from tests.llm.helpers import LONG_TEXT, create_edge_case_corpus, words

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        sum(map(text.count, "#*$%&|<>")),
        n_dup_lines,
        len(repeated_positions),
    )


@given(
    st.lists(st.sampled_from([*"ab#é😀\xa0\x1c\t\r\n\n", "a ", "a a a a ", "b\n"])).map(
        "".join
    )
)
@settings(max_examples=300, deadline=None)
def test_counts_match_brute_force(text):
    assert tuple(
        getattr(count_text(text), name) for name in BASE_COUNTS
    ) == reference_counts(text)


@pytest.mark.parametrize("trials", [0, 1, 58, 59, 400, 1500])
@pytest.mark.parametrize("level", [0.05, 1e-5])
def test_max_allowed_failures_matches_exact_binomial_cdf(trials, level):
    rate, cdf, failures = Fraction(1, 20), 0, -1
    while cdf <= level:
        failures += 1
        cdf += (
            math.comb(trials, failures)
            * rate**failures
            * (1 - rate) ** (trials - failures)
        )
    assert max_allowed_failures(trials, 0.05, level) == failures - 1


def test_cutoffs_bound_false_rejection_rate_in_all_strata(spark):
    """Good documents have uniform values, so a cutoff c has a false rejection rate of 1 - c. Bad ones lower c."""
    rng, stratum_size = np.random.default_rng(1), 1200
    strata = [None, *map(str, range(24))] * stratum_size + ["rare"] * 20
    is_good = rng.random(len(strata)) < 0.5
    values = np.where(
        is_good, rng.random(len(strata)), rng.uniform(0.8, 1.1, len(strata))
    )
    metrics = create_df(
        spark,
        "doc_id bigint, stratum string, x double, base_failed boolean",
        [(doc_id, *row, False) for doc_id, row in enumerate(zip(strata, values))],
    )
    labels = create_df(
        spark, "doc_id bigint, quality int", enumerate(is_good.astype(int))
    )
    control = RiskControl(
        false_rejection=0.1, candidates={"x": np.arange(0.8, 1, 0.01)}
    )
    cutoffs = {
        row[:2]: row.cutoffs[0] for row in calibrate(metrics, labels, control).collect()
    }
    assert cutoffs.pop((True, None)) == math.inf
    assert (
        len(cutoffs) == 25
        and 0.9 <= min(cutoffs.values()) <= max(cutoffs.values()) < 0.985
    )


def test_rejects_low_quality_and_keeps_good_held_out_documents(spark):
    documents = read_corpus(spark, data_dir("sf0.1"))
    labels = read_corpus(spark, data_dir("sf0.1"), "labels")
    verdicts = quality_rules.apply_quality_rules(
        documents, labels.filter("doc_id % 3 > 0")
    )
    held_out = verdicts.filter("NOT base_failed").join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    confusion = Counter(map(tuple, held_out.select("quality", "kept").collect()))
    assert (
        confusion[1, False] < 0.02 * confusion[1, True]
        and confusion[0, False] > confusion[0, True]
    )


def test_pooled_calibration_rejects_documents_when_labels_are_sparse(spark):
    verdicts = quality_verdicts(spark, data_dir("sf0.01")).select("base_failed", "kept")
    assert_rows(verdicts.distinct(), [(True, False), (False, False), (False, True)])


def test_handles_edge_case_documents_and_labels(spark):
    documents = create_edge_case_corpus(spark)
    labels = create_df(
        spark, SCHEMAS["labels"], [(10, 0, 0), (10, 1, 0), (3, None, 0), (None, 1, 0)]
    )
    rows = documents.collect()
    verdicts = quality_rules.apply_quality_rules(documents, labels)
    expected = [
        (row.doc_id, *reference_counts(row.text or ""), row.text == LONG_TEXT)
        for row in rows
    ]
    assert_rows(verdicts.select("doc_id", *BASE_COUNTS, "kept"), expected)
    filtered = quality_rules.drop_rejected(documents, labels.limit(0))
    assert_rows(filtered, [row for row in rows if row.text == LONG_TEXT])
    assert_rows(quality_rules.drop_rejected(documents.limit(0), labels), [])
