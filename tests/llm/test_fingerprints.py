"""Tests for prefix hashes, checked against direct string comparison."""

from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm.fingerprints import (
    PrefixHashes,
    compare_texts,
    fingerprint,
    likeness,
)
from tests.helpers import assert_rows, create_df
from tests.llm.helpers import LONG_TEXT, EDGE_CASE_TEXTS, create_edge_case_corpus

TEXTS = st.text("aab\0😀", max_size=40)


@given(TEXTS, TEXTS, TEXTS, st.data())
@settings(max_examples=300, deadline=None)
def test_span_equality_and_common_extension_match_string_comparison(
    left_prefix, right_prefix, shared, data
):
    left = left_prefix + shared
    right = right_prefix + shared + left_prefix
    left_start = data.draw(st.just(len(left_prefix)) | st.integers(0, len(left)))
    right_start = data.draw(st.just(len(right_prefix)) | st.integers(0, len(right)))
    left_hashes = PrefixHashes(left)
    right_hashes = PrefixHashes(right)
    extension = len(commonprefix([left[left_start:], right[right_start:]]))
    assert (
        left_hashes.common_extension(left_start, right_hashes, right_start) == extension
    )
    for length in range(min(len(left) - left_start, len(right) - right_start) + 1):
        assert left_hashes.span_equals(
            left_start, right_hashes, right_start, length
        ) == (length <= extension)
    assert (left_hashes.fingerprint() == right_hashes.fingerprint()) == (left == right)


def test_out_of_bounds_span_raises_index_error():
    with pytest.raises(IndexError):
        PrefixHashes("abc").span_equals(1, PrefixHashes("abcdef"), 0, 3)


def test_likeness_is_within_one_ninth_of_common_prefix_ratio(spark):
    pairs = [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    pairs += [
        (LONG_TEXT, LONG_TEXT[:end] + suffix)
        for end in (1, 17, 999, -1)
        for suffix in ("", "#")
    ]
    pairs = create_df(spark, "a string, b string", pairs)
    likeness_col = likeness(fingerprint("a"), fingerprint("b"))
    for a, b, comparison, fingerprint_likeness in pairs.select(
        "*", compare_texts("a", "b"), likeness_col
    ).collect():
        a, b = a or "", b or ""
        prefix_ratio = 1 if a == b else len(commonprefix([a, b])) / max(len(a), len(b))
        assert comparison.common_prefix == len(commonprefix([a, b]))
        assert (
            8 / 9 * prefix_ratio
            <= comparison.likeness
            == fingerprint_likeness
            <= prefix_ratio
        )
        assert (comparison.left == comparison.right) == (a == b) and len(
            comparison.left
        ) < 600


def test_handles_edge_case_documents(spark):
    documents = create_edge_case_corpus(spark)
    expected = [
        (PrefixHashes(row.text or "").fingerprint(), 0) for row in documents.collect()
    ]
    fingerprints = documents.withColumn("fingerprint", fingerprint("text"))
    assert_rows(
        fingerprints.select("fingerprint", likeness("fingerprint", lit(None))), expected
    )
    assert_rows(documents.limit(0).select(fingerprint("text")), [])
