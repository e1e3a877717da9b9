"""Tests for token counts, checked against full tokenization with a reference unigram tokenizer."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm.queries import COUNTING_VOCABULARY, document_token_counts
from tallyhouse.llm.token_counts import UnigramCounter, count_tokens, read_vocabulary
from tallyhouse.llm.tokenizing import tokenizer_file
from tests.helpers import assert_rows, data_dir
from tests.llm.helpers import (
    create_edge_case_corpus,
    supplied,
    with_conflicting_columns,
)


def make_reference_token_counter(scores, byte_fallback):
    min_score = min(scores.values())
    special_tokens = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256 * byte_fallback)),
    ]
    pieces = [*((piece, min_score) for piece in special_tokens), *scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return lambda text: len(tokenizer.encode(text or ""))


# Use a small alphabet and few distinct scores so segmentations of different lengths often tie.
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0, -0.1, -0.2, -0.3, -30.0]),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.text("aaabb é▁😀\n", max_size=14), max_size=8),
    st.booleans(),
)
@settings(max_examples=400, deadline=None)
def test_counts_match_reference_on_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    expected = map(make_reference_token_counter(scores, byte_fallback), texts)
    assert UnigramCounter(scores, byte_fallback)(texts) == list(expected)


def test_breaks_score_ties_by_longest_last_piece():
    assert UnigramCounter({"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0})(["ab"]) == [2]


def test_counts_match_reference_on_supplied_and_edge_case_documents(spark):
    vocabulary = read_vocabulary(tokenizer_file(COUNTING_VOCABULARY))
    reference_counter = make_reference_token_counter(*vocabulary)
    counter = UnigramCounter(*vocabulary)
    ids, texts = (supplied("documents", name, "sf0.001") for name in ("doc_id", "text"))
    actual = document_token_counts(spark, data_dir("sf0.001")).select(
        "doc_id", "n_tokens"
    )
    assert_rows(actual, zip(ids, map(reference_counter, texts)))

    documents = with_conflicting_columns(create_edge_case_corpus(spark), ["n_tokens"])
    expected = [(*row[:-1], reference_counter(row.text)) for row in documents.collect()]
    assert_rows(count_tokens(documents, counter), expected)
    assert_rows(count_tokens(documents.limit(0), counter), [])
