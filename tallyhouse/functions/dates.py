"""Date and timestamp parsing with per-value format detection.

A date format consists of ``yyyy``, ``dd``, either ``MM`` or ``MMM`` (a case-insensitive English
month abbreviation), and punctuation. Input must match those digit counts exactly and be a valid
calendar date; otherwise the result is NULL.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from tallyhouse.functions.literals import literal

ISO_DATE_FORMAT = "yyyy-MM-dd"
AUTO_FORMATS = (ISO_DATE_FORMAT, "dd-MMM-yyyy", "MM/dd/yyyy")

_DATE_PART_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": r"\d\d",
    "dd": r"\d\d",
}
_TIME = r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)?"


def to_date(text: str, formats: Sequence[str] = (ISO_DATE_FORMAT,)) -> str:
    """Parse the entire string as a date, using the first matching format."""
    return f"coalesce({', '.join(_parse_date(text, fmt) for fmt in formats)})"


def detect_format(text: str, formats: Sequence[str]) -> str:
    """Return the format that :func:`to_date` uses to parse ``text``."""
    cases = (
        f"WHEN {_parse_date(text, fmt)} IS NOT NULL THEN {literal(fmt)}"
        for fmt in formats
    )
    return f"CASE {' '.join(cases)} END"


def to_timestamp(text: str, formats: Sequence[str] = (ISO_DATE_FORMAT,)) -> str:
    """Parse a date with an optional time as TIMESTAMP_NTZ, ignoring any time zone suffix."""
    return f"coalesce({', '.join(_parse_timestamp(text, fmt) for fmt in formats)})"


def _format_to_regex(date_format: str) -> str:
    """Validate a date format and convert it to a regular expression."""
    parts = re.findall(r"y+|M+|d+|.", date_format)
    date_fields = sorted(part for part in parts if part.isalpha())
    if date_fields not in (["MM", "dd", "yyyy"], ["MMM", "dd", "yyyy"]):
        raise ValueError(f"a day format needs yyyy, MM or MMM, and dd: {date_format!r}")
    return "".join(_DATE_PART_PATTERNS.get(part) or re.escape(part) for part in parts)


def _extract(text: str, pattern: str, group: int = 0) -> str:
    return f"regexp_extract({text}, {literal(pattern)}, {group})"


def _parse_date(text: str, date_format: str) -> str:
    date_text = _extract(text, rf"\A{_format_to_regex(date_format)}\z")
    if date_format == ISO_DATE_FORMAT:
        return f"try_cast({date_text} AS DATE)"
    return f"try_to_date({date_text}, {literal(date_format)})"


def _parse_timestamp(text: str, date_format: str) -> str:
    date_pattern = _format_to_regex(date_format)
    if date_format == ISO_DATE_FORMAT:
        iso_text = _extract(text, rf"\A{date_pattern}(?:\z|{_TIME}(?={_ZONE}\z))")
    else:
        timestamp_pattern = rf"\A({date_pattern})(?:({_TIME}){_ZONE})?\z"
        date_expr = _parse_date(_extract(text, timestamp_pattern, 1), date_format)
        iso_text = (
            f"concat(string({date_expr}), {_extract(text, timestamp_pattern, 2)})"
        )
    return f"try_cast({iso_text} AS TIMESTAMP_NTZ)"
