"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import pii
from tallyhouse.llm.queries import personal_data
from tallyhouse.llm.starter.prose import ProseGenerator
from tallyhouse.llm.starter.spans import generate_labelled_spans
from tallyhouse.llm.tagger import Tagger, viterbi_decode
from tests.helpers import assert_rows, data_dir, create_df
from tests.llm.helpers import (
    LONG_TEXT,
    create_corpus,
    create_edge_case_corpus,
    supplied,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- (a0é_１",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    "4111",
    "4111111111111111",
    "+1 555",
]


def reference_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


def path_score(scores, transitions, tags):
    tag_pairs = itertools.pairwise([0, *tags, 0])
    return sum(map(np.take, scores, tags)) + sum(
        transitions[pair] for pair in tag_pairs
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@settings(max_examples=1000, deadline=None)
def test_pattern_spans_match_reference_regexes(text):
    assert list(pii.find_pattern_spans(text)) == reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "@a", "+1", "1 "])
def test_patterns_handle_long_repetitive_input(unit):
    assert {span.kind for span in pii.find_pattern_spans(unit * 300_000 + "@")} <= {
        "ip"
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    tagger = Tagger("ab", units=3, width=2)
    tagger.parameters = [rng.normal(size=param.shape) for param in tagger.parameters]
    symbols = rng.integers(3, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def compute_loss():
        total = 0
        for scores, true_tags in zip(tagger.scores(symbols).transpose(2, 0, 1), tags.T):
            paths = itertools.product(range(3), repeat=4)
            total += np.logaddexp.reduce(
                [path_score(scores, transitions, p) for p in paths]
            )
            total -= path_score(scores, transitions, true_tags)
        return total

    transitions = tagger.parameters[-1]
    for param, gradient in zip(tagger.parameters, tagger.gradients(symbols, tags)):
        step = 1e-6 * rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        param -= step


def test_viterbi_finds_best_path_for_each_contiguous_run():
    rng = np.random.default_rng(2)
    runs = [[0], [2, 3, 4, 5, 6], [8, 9], [20, 21, 22, 23]]
    positions = np.concatenate(runs)
    scores = rng.normal(size=(24, 3))
    transitions = rng.normal(size=(3, 3))
    expected = [
        max(
            itertools.product(range(3), repeat=len(run)),
            key=lambda tags: path_score(scores[run], transitions, tags),
        )
        for run in runs
    ]
    assert viterbi_decode(positions, scores[positions], transitions).tolist() == [
        *itertools.chain(*expected)
    ]


def test_precision_and_recall_on_held_out_generated_spans():
    texts, expected = zip(*generate_labelled_spans(600, seed=1))
    actual = pii.starter_tagger()(texts)
    true_positives = sum(
        len(set(predicted) & set(labelled))
        for predicted, labelled in zip(actual, expected)
    )
    assert true_positives > 0.9 * sum(
        map(len, expected)
    ) and true_positives > 0.9 * sum(map(len, actual))


def test_detects_spans_across_window_boundaries():
    number = "(415) 555-0132"
    texts = [
        f"{LONG_TEXT[:prefix_length]} {number} and so on"
        for prefix_length in range(300, 780)
    ]
    expected = [
        [("phone", text.index(number), text.index(" and so on"))] for text in texts
    ]
    assert pii.starter_tagger()(texts) == expected


def test_redacts_pattern_and_tagger_spans_but_not_ordinary_numbers(spark):
    cases = {
        "Write to jo.doe@mail.example.org.": "Write to [EMAIL].",
        "or to jodoe [at] example [dot] com today": "or to [EMAIL] today",
        "call 415-555-0132 or +44 20 7946 0958 now": "call [PHONE] or [PHONE] now",
        "ask Dr. Alba Quintero at 12 Harbour Street today": "ask [NAME] at [ADDRESS] today",
        "number 078-05-1120 from 10.0.0.7": "number [ID] from [IP]",
        "4111111111111111@10.0.0.7 overlaps": "[EMAIL] overlaps",
    }
    clean_text = "On 2024-03-09 the General Assembly paid $12.50 for version 3.1, up 14% from 1999."
    redacted = pii.redact_personal_data(create_corpus(spark, [*cases, clean_text]))
    assert_rows(
        redacted.select("doc_id", "text"), enumerate([*cases.values(), clean_text])
    )


def test_tagger_ignores_invalid_card_numbers_and_ips():
    invalid_numbers = [
        "4111111111111112",
        "4111 1111 1111 1112",
        "310.456.7.999",
        "10.0.19045.3803",
    ]
    texts = [f"the parcel {number} left on time" for number in invalid_numbers]
    assert pii.starter_tagger()(texts) == [[]] * len(texts)


def test_tagger_detects_valid_cards_missed_by_pattern():
    numbers = ["3782 822463 10005", "4111111111111112 4111111111111111"]
    texts = [f"paid with {number} last week" for number in numbers]
    assert not any(list(pii.find_pattern_spans(text)) for text in texts)
    assert pii.starter_tagger()(texts) == [
        [("card", 10, 10 + len(number))] for number in numbers
    ]


def test_redacts_part_of_tagged_span_outside_pattern_match(spark):
    def tag_everything(texts):
        return [[("phone", 0, len(text))] for text in texts]

    tag_everything.kinds = ("phone",)
    documents = create_corpus(spark, ["555-0132 10.0.0.7 ok"])
    assert (
        pii.redact_personal_data(documents, tag_everything).first().text
        == "[PHONE] [IP] ok"
    )


def test_reports_pattern_matches_in_supplied_documents_without_flagging_clean_text(
    spark,
):
    texts = dict(zip(supplied("documents", "doc_id"), supplied("documents", "text")))
    for row in personal_data(spark, data_dir("sf0.01")).collect():
        spans = reference_spans(text := texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]{2}", text)
    assert not texts


def test_learns_new_pii_kind_from_labelled_spans(spark):
    def make_example(seed):
        prose = ProseGenerator(seed)
        prefix, badge = prose.words(4) + " ", prose.digits("B/####/K")
        span = {"kind": "badge", "start": len(prefix), "end": len(prefix + badge)}
        return f"{prefix}{badge} {prose.words(4)}", [span]

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    tagger = pii.train_tagger(
        create_df(spark, schema, map(make_example, range(200))), 150, steps=60
    )
    texts, spans = zip(*map(make_example, range(200, 220)))
    assert tagger(texts) == [[tuple(span.values())] for [span] in spans]


def test_handles_edge_case_documents(spark):
    documents = create_edge_case_corpus(spark)
    assert_rows(
        pii.find_personal_data(documents).selectExpr("size(spans)"), [(0,)] * 14
    )
    assert_rows(pii.redact_personal_data(documents), documents.collect())
    assert_rows(pii.redact_personal_data(documents.limit(0)), [])
