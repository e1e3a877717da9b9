"""Detect and redact personally identifiable information (PII).

Regular expressions match the standard formats of email addresses, IP addresses, card numbers and
international phone numbers. A trained character-level tagger also runs on every text to detect what
the patterns miss: national phone formats, obfuscated email addresses, IPv6 addresses, ID and
account numbers, street addresses, and names that follow a title.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyhouse.llm.batches import map_text_batches
from tallyhouse.llm.identifiers import passes_luhn
from tallyhouse.llm.starter.spans import SPAN_VALIDATORS, generate_labelled_spans
from tallyhouse.llm.tagger import Span, Tagger
from tallyhouse.llm.training import bounded_sample
from tallyhouse.session import repartition_if_few_splits

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Match the email domain first: starting from the local part takes quadratic time on long words.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

_UNMATCHED = re.compile(b"\0+")
_MID_WORD = re.compile("(?<=[A-Za-z0-9])[A-Za-z0-9]")
# Spans under six characters are too short to identify a person.
_TRIMMED_SPAN = re.compile(r"(?s)\S.{4,}\S")
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def find_personal_data(
    documents_df: DataFrame, tagger: Tagger | None = None
) -> DataFrame:
    """Add or replace a ``spans`` column of detected PII on ``(doc_id, text)`` rows.

    Spans are ``(kind, start, end, by_pattern)`` with code point offsets, sorted by kind and start.
    All pattern matches are included, even if they overlap. Spans from ``tagger`` (default:
    :func:`starter_tagger`) are included only where they do not overlap a pattern match.

    Null or empty text has no spans, and long text is not truncated. Duplicate rows are processed
    independently, and empty input produces empty output.
    """
    spans = map_text_batches(
        partial(_find_spans, tagger or starter_tagger()), _SPANS_SCHEMA, "text"
    )
    return repartition_if_few_splits(documents_df, "doc_id").withColumn("spans", spans)


def redact_personal_data(
    documents_df: DataFrame, tagger: Tagger | None = None
) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``text`` with a placeholder like ``[EMAIL]``.

    Overlapping spans merge into one placeholder. Null text and other columns are left unchanged.
    """
    find_spans = partial(_find_spans, tagger or starter_tagger())
    redacted = map_text_batches(
        lambda texts: list(map(_redact, texts, find_spans(texts))), "string", "text"
    )
    return repartition_if_few_splits(documents_df, "doc_id").withColumn(
        "text", coalesce(redacted, "text")
    )


def train_tagger(
    labelled_df: DataFrame, max_texts: int = 10_000, steps: int = 700
) -> Tagger:
    """Fit a tagger on up to ``max_texts`` rows of ``text`` and ``(kind, start, end)`` ``spans``."""
    spans = "transform(spans, span -> struct(span.kind, span.start, span.end)) AS spans"
    training_df = labelled_df.selectExpr("text", spans).dropna()
    examples = bounded_sample(training_df, "text", max_texts).collect()
    if not (kinds := {span.kind for row in examples for span in row.spans}):
        raise ValueError("there are no labelled spans to learn from")
    return Tagger(sorted(kinds)).fit(examples, steps)


@cache
def starter_tagger() -> Tagger:
    """Return a tagger for common Western formats, trained on synthetic text on first use."""
    examples = generate_labelled_spans(6000)
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    return Tagger(kinds, SPAN_VALIDATORS).fit(examples)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII kind that pass validation."""
    prev_end = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > prev_end and text[start - 1] in _MAILBOX_CHARACTERS:
            start -= 1
        if start < match.start():
            yield Span("email", start, prev_end := match.end())

    if first_digit := _DIGIT.search(text):
        numeric_patterns = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in numeric_patterns:
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = "".join(_DIGIT.findall(match))
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 8 <= len(_DIGIT.findall(match)) <= 15


def _find_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple]]:
    kinds = (*PATTERN_KINDS, *tagger.kinds)
    spans_per_text = []
    for text, tagger_spans in zip(texts, tagger(texts)):
        matches = list(find_pattern_spans(text))
        spans = [(*span, True) for span in matches]
        spans += [
            (*span, False) for span in _subtract_matches(matches, tagger_spans, text)
        ]
        spans_per_text.append(
            sorted(spans, key=lambda span: (kinds.index(span[0]), span[1]))
        )
    return spans_per_text


def _subtract_matches(
    matches: list[Span], tagger_spans: list[Span], text: str
) -> Iterator[Span]:
    """Yield the parts of ``tagger_spans`` outside ``matches``, skipping any that split a word."""
    match_mask = bytearray(len(text))
    for _, start, end in matches:
        match_mask[start:end] = b"\1" * (end - start)
    for kind, *bounds in tagger_spans:
        for gap in _UNMATCHED.finditer(match_mask, *bounds):
            if trimmed := _TRIMMED_SPAN.search(text, *gap.span()):
                if not any(_MID_WORD.match(text, offset) for offset in trimmed.span()):
                    yield Span(kind, *trimmed.span())


def _redact(text: str, spans: Iterable[tuple]) -> str | None:
    """Return the redacted text, or None if there are no spans to avoid serializing it again."""
    segments, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]]) if segments else None
