"""Text counts and ratios used as quality signals. Words are split on ASCII whitespace."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.batches import map_text_rows
from tallyhouse.session import repartition_if_few_splits

REPEAT_WINDOW = 8

# Character classes to count: whitespace, symbols, uppercase letters, digits and punctuation.
_CHARACTER_CLASSES = (
    string.whitespace,
    "#*$%&|<>",
    string.ascii_uppercase,
    string.digits,
    ".,;:!?",
)
_BYTE_CLASS_TABLE = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES], int
)
# Odd multiplier with well-mixed bits for the polynomial hash over each window of words.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextCounts(NamedTuple):
    """Word, character and line counts for one text."""

    n_words: int
    # Code points inside words.
    word_chars: int
    n_symbols: int
    n_capitals: int
    n_digits: int
    n_punctuation: int
    # Non-blank lines, and how many of them duplicate an earlier line.
    n_lines: int
    n_dup_lines: int
    # Words inside any window of REPEAT_WINDOW words that occurs more than once.
    n_repeat_words: int
    # Words identical to the preceding word.
    n_doubled_words: int
    n_distinct_words: int


def _ratio(numerator: str, denominator: str) -> str:
    return f"{numerator} / greatest({denominator}, 1)"


# SQL expressions over the counts. Each evaluates to 0 for text with no words.
RATIOS = {
    "word_length": _ratio("word_chars", "n_words"),
    "words_per_line": _ratio("n_words", "n_lines"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "punctuation_per_word": _ratio("n_punctuation", "n_words"),
    "capital_share": _ratio("n_capitals", "word_chars"),
    "digit_share": _ratio("n_digits", "word_chars"),
    "dup_line_share": _ratio("n_dup_lines", "n_lines"),
    "repeat_share": _ratio("n_repeat_words", "n_words"),
    "doubled_share": _ratio("n_doubled_words", "n_words"),
    # The exponent of Heaps' law. Unlike the type-token ratio, it barely decreases with length.
    "vocabulary_growth": _ratio("log2(n_distinct_words + 1)", "log2(n_words + 1)"),
}


def text_statistics(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``extra_cols``, and the :class:`TextCounts` and ``RATIOS`` of ``text``."""
    counts_schema = ", ".join(f"{name} bigint" for name in TextCounts._fields)
    return (
        repartition_if_few_splits(
            documents.select("doc_id", *extra_cols, "text"), "doc_id"
        )
        .withColumn("_counts", map_text_rows(count_text, counts_schema, "text"))
        .selectExpr("* EXCEPT (text, _counts)", "_counts.*")
        .selectExpr("*", *(f"{ratio} AS {name}" for name, ratio in RATIOS.items()))
    )


def count_text(text: str) -> TextCounts:
    """Compute counts over the full text. Words and windows are compared by 64-bit hash."""
    encoded = text.encode()
    n_whitespace, *class_counts = _BYTE_CLASS_TABLE @ np.bincount(
        np.frombuffer(encoded, np.uint8), minlength=256
    )
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    word_hashes = np.fromiter(map(xxh3_64_intdigest, encoded.split()), np.uint64)
    return TextCounts(
        len(word_hashes),
        len(text) - n_whitespace,
        *class_counts,
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(word_hashes),
        n_doubled_words=np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        n_distinct_words=len(word_hashes) - len(_find_duplicates(word_hashes)),
    )


def _find_duplicates(values: np.ndarray) -> np.ndarray:
    """Return the duplicate values, excluding the first occurrence of each."""
    sorted_values = np.sort(values)
    return sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]


def _count_repeated_words(word_hashes: np.ndarray) -> int:
    window_hashes = np.zeros(max(len(word_hashes) - REPEAT_WINDOW + 1, 0), np.uint64)
    for offset in range(REPEAT_WINDOW):
        window_hashes = (
            window_hashes * _HASH_MULTIPLIER
            + word_hashes[offset : offset + len(window_hashes)]
        )
    if not len(duplicates := _find_duplicates(window_hashes)):
        return 0
    return np.count_nonzero(
        np.convolve(np.isin(window_hashes, duplicates), np.ones(REPEAT_WINDOW, int))
    )
