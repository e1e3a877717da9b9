"""Strict numeric parsing. Malformed or out-of-range input returns NULL."""

from __future__ import annotations

from tallyhouse.functions.literals import literal

_INTEGER = literal(r"\A[+-]?\d+\z")
_DECIMAL = literal(r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z")


def to_bigint(text: str) -> str:
    """Parse digits with an optional sign as a 64-bit integer."""
    return f"try_cast(regexp_extract({text}, {_INTEGER}, 0) AS BIGINT)"


def to_double(text: str) -> str:
    """Parse a finite double such as ``2.5E6``, trimming spaces. Rejects ``1,250`` and ``NaN``."""
    number = f"try_cast(regexp_extract({text}, {_DECIMAL}, 0) AS DOUBLE)"
    return f"nullif(nullif({number}, double('inf')), double('-inf'))"


def is_finite(number: str) -> str:
    """Exclude infinities and NaN, using two comparisons that allow Parquet predicate pushdown."""
    return f"({number} > double('-inf') AND {number} < double('inf'))"
