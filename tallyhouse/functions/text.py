"""Text normalisation and tokenisation for matching names and labels."""

from __future__ import annotations

from tallyhouse.functions.literals import literal

_WORD = literal(r"[\p{L}\p{M}\p{N}]+")


def normalise_name(name: str) -> str:
    """Strip everything except ASCII letters and digits, and lowercase the result."""
    return f"lower(regexp_replace({name}, '[^A-Za-z0-9]+', ''))"


def words(text: str) -> str:
    """Split text into lowercase tokens of Unicode letters and digits."""
    return f"regexp_extract_all(lower({text}), {_WORD}, 0)"


def trigrams(text: str) -> str:
    """Return the distinct character trigrams."""
    return f"array_distinct(regexp_extract_all({text}, '(?s)(?=(...))', 1))"
