"""Typed views of schemaless JSON documents.

A document table stores each document in the column ``v``, as a variant or as JSON text; both forms
produce the same values. A view is defined by a list of :class:`Field`, or by a shorthand mapping of
column names to types, where each column is read from the top-level key matching its upper-cased
name. Missing keys, JSON nulls and values that cannot be cast all become NULL.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lower, to_json
from pyspark.sql.types import VariantType

from tallyhouse.functions import dates, numbers, variant
from tallyhouse.functions.literals import identifier, literal


class Field(NamedTuple):
    """A view column, defined by its JSON path, type and name."""

    # Case-sensitive JSON path of any depth, such as ORIGIN.page, NOTES[0] or ["a.b"].c.
    path: str
    kind: str
    name: str
    # Whether the top-level value may be a JSON-encoded string, parsed to resolve the subpath.
    embedded: bool = False


Fields = Mapping[str, str] | Sequence[Field]

# SQL builders that cast raw text to each type. 'json' accepts encoded strings and native values.
CONVERSIONS = {
    "string": str,
    "bigint": numbers.to_bigint,
    "double": numbers.to_double,
    "date": dates.to_date,
    "timestamp": dates.to_timestamp,
    "json": variant.parse_json,
}

_PATH_PATTERN = re.compile(
    r'(?:([^.\[]+)|\["([^"]+)"\])((?:\.[^.\[]+|\[\d+\]|\["[^"]+"\])*)'
)
# The fast path for JSON text rounds decimals and leaves keys unsorted. Values matching these
# patterns may be affected, so they are re-extracted from a variant.
_FRACTION_PATTERN = literal(r"\d\.\d|Infinity")
_FRACTION_OR_NESTED_PATTERN = literal(r'\A(?:[\[{]|-?\d+\.\d|"-?Infinity)')


def typed(documents: DataFrame, fields: Fields, strict: bool = False) -> DataFrame:
    """Replace ``v`` with typed columns. Also supports streaming DataFrames.

    With ``strict``, an invalid number, date or timestamp fails the query instead of becoming NULL.
    """
    return with_raw_fields(documents, fields).selectExpr(
        *_build_cast_expressions(fields, strict)
    )


def build_view_query(
    documents: DataFrame, table: str, fields: Fields, strict: bool = False
) -> str:
    """Build the SQL equivalent of :func:`typed` for a ``table`` with the schema of ``documents``."""
    for projection in [
        *_build_extraction_projections(documents, fields),
        _build_cast_expressions(fields, strict),
    ]:
        table = f"(SELECT {', '.join(projection)} FROM {table})"
    return table


def create_view(
    spark: SparkSession, view: str, table: str, fields: Fields, strict: bool = False
) -> DataFrame:
    """Create or replace a typed temporary view over a table, and return it.

    The view is not materialised and resolves ``table`` on every use, so it reflects later changes.
    """
    query = build_view_query(spark.sql(f"SELECT * FROM {table}"), table, fields, strict)
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS {query}")
    return spark.table(view)


def with_raw_fields(documents: DataFrame, fields: Fields) -> DataFrame:
    """Add a raw string column named after each field, plus an ``is_object`` flag."""
    for projection in _build_extraction_projections(documents, fields):
        documents = documents.selectExpr(*projection)
    return documents


def cast_fails_sql(name: str, type_name: str) -> str:
    """Build a SQL predicate for a non-null :func:`with_raw_fields` value that cannot be cast."""
    return f"{identifier(name)} IS NOT NULL AND {CONVERSIONS[type_name](identifier(name))} IS NULL"


def prefilter_by_digits(documents: DataFrame, digits: str) -> DataFrame:
    """Filter out JSON strings in which no field can equal ``digits``, without parsing them.

    A document is kept if it contains the digits or any Unicode-escaped digit.
    """
    if not (digits.isascii() and digits.isdigit()):
        return documents
    return documents.filter(col("v").contains(digits) | col("v").contains("\\u003"))


def prefilter_by_words(documents: DataFrame, words: str) -> DataFrame:
    """Filter out JSON strings in which no field can equal ``words``, without parsing them.

    A document is kept if it contains the words (case-insensitively) or any Unicode escape.
    """
    if not re.fullmatch("[A-Za-z ]+", words):
        return documents
    return documents.filter(
        lower("v").contains(words.lower()) | col("v").contains("\\u")
    )


def parse_json_columns(
    documents: DataFrame, columns: Sequence[str] = ("v",)
) -> DataFrame:
    """Parse JSON string columns into variants for storage. Invalid JSON becomes null."""
    variant.allow_duplicate_keys(documents.sparkSession)
    return documents.withColumns(
        {name: expr(variant.parse_json(name)) for name in columns}
    )


def with_json_text(df: DataFrame) -> DataFrame:
    """Serialise all variant columns to compact JSON so they can be compared and exported."""
    variant_cols = [
        field.name for field in df.schema if field.dataType == VariantType()
    ]
    return df.withColumns({name: to_json(identifier(name)) for name in variant_cols})


def _normalise_fields(fields: Fields) -> list[Field]:
    if isinstance(fields, Mapping):
        return [
            Field(f'["{name.upper()}"]', type_name, name)
            for name, type_name in fields.items()
        ]
    return [Field(*field) for field in fields]


def _split_field_path(field: Field) -> tuple[str, str]:
    """Split a field's path into its top-level key and the remaining subpath."""
    if not (match := _PATH_PATTERN.fullmatch(field.path)):
        raise ValueError(f"not a path: {field.path!r}")
    return match[1] or match[2], match[3]


def _build_extraction_projections(
    documents: DataFrame, fields: Fields
) -> list[list[str]]:
    """Build the projections that, applied in order, add the raw fields and ``is_object``."""
    variant.allow_duplicate_keys(documents.sparkSession)
    fields, is_text = (
        _normalise_fields(fields),
        documents.schema["v"].dataType != VariantType(),
    )
    raw_exprs = [
        f"{_extract_field_sql(field, is_text)} AS {identifier(field.name)}"
        for field in fields
    ]
    if not is_text:
        return [["*", f"{variant.is_object('v')} AS is_object", *raw_exprs]]
    keys = dict.fromkeys(_split_field_path(field)[0] for field in fields)
    if len(set(map(str.lower, keys))) < len(keys):
        # A struct cannot distinguish keys that differ only in case, so parse to a variant.
        parse_exprs = [
            "* EXCEPT (v)",
            f"explode(array({variant.parse_json('v')})) AS v",
        ]
        return [
            parse_exprs,
            *_build_extraction_projections(documents.selectExpr(*parse_exprs), fields),
        ]
    return [
        ["*", f"{variant.extract_json_fields('v', list(keys))} AS _members"],
        # The generator blocks predicate pushdown, which would re-parse the JSON for each filter.
        ["* EXCEPT (_members)", "explode(array(_members)) AS _members"],
        ["* EXCEPT (_members)", "_members IS NOT NULL AS is_object", *raw_exprs],
    ]


def _extract_field_sql(field: Field, is_text: bool) -> str:
    """Build SQL that extracts a field as text: strings unquoted, other values as compact JSON."""
    key, subpath = _split_field_path(field)
    if field.embedded and subpath:
        parent_expr = _extract_field_sql(
            Field(f'["{key}"]', "json", field.name), is_text
        )
        return variant.text_at_path(variant.parse_json(parent_expr), subpath)
    exact_expr = variant.text_at_path(
        "try_parse_json(v)" if is_text else "v", f'["{key}"]{subpath}'
    )
    if not is_text:
        return exact_expr
    fast_expr = f"_members.{identifier(key)}"
    fallback_pattern = (
        _FRACTION_PATTERN
        if field.kind == "json" and not subpath
        else _FRACTION_OR_NESTED_PATTERN
    )
    return f"if({fast_expr} RLIKE {fallback_pattern}, {exact_expr}, {'NULL' if subpath else fast_expr})"


def _build_cast_expressions(fields: Fields, strict: bool) -> list[str]:
    fields = _normalise_fields(fields)
    projection = [
        f"* EXCEPT (v, is_object, {', '.join(identifier(field.name) for field in fields)})"
    ]
    for _, type_name, name, _ in fields:
        cast_expr = CONVERSIONS[type_name](identifier(name))
        if strict and type_name not in ("string", "json"):
            message = (
                f"{literal(f'{name} is not a {type_name}: ')} || {identifier(name)}"
            )
            cast_expr = f"if({cast_fails_sql(name, type_name)}, raise_error({message}), {cast_expr})"
        projection.append(f"{cast_expr} AS {identifier(name)}")
    return projection
