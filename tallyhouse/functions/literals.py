"""Quoting and escaping for Spark SQL literals and identifiers."""

from __future__ import annotations

from datetime import date, datetime


def literal(value: str | date | datetime) -> str:
    """Format a value as a SQL string, DATE or TIMESTAMP_NTZ literal."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    # Escape ${...} because Spark applies variable substitution even inside quotes.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a column or view name with backticks."""
    return "`" + name.replace("`", "``") + "`"
