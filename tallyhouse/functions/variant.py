"""SQL expressions for JSON strings and Spark's variant type."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.functions.literals import identifier, literal

END_SENTINEL = uuid.uuid4().hex


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate keys (valid JSON), keeping the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(text: str) -> str:
    """Parse the entire string as a variant, or return NULL if it is not valid JSON.

    Spark's parser stops after the first value, so it accepts ``"A"]`` and ``{} oops``, which are
    typical of misaligned CSV fields. To reject trailing content, the input is wrapped as the first
    field of an object, and is accepted only if the second key is the appended random sentinel.
    """
    keys = f"""json_object_keys(concat('{{"":', {text}, ',"{END_SENTINEL}":0}}'))"""
    return f"if(get({keys}, 1) = '{END_SENTINEL}', try_parse_json({text}), NULL)"


def extract_json_fields(text: str, keys: Sequence[str]) -> str:
    """Extract ``keys`` into a struct of strings, or NULL if ``text`` is not a valid JSON object.

    This is three times as fast as building a variant and reading its fields. Trailing content is
    detected with a sentinel, as in :func:`parse_json`.
    """
    wrapped = f"""concat('[', {text}, ',{{"{END_SENTINEL}":""}}]')"""
    fields_ddl = ", ".join(
        f"{identifier(key)}: string" for key in [*keys, END_SENTINEL]
    )
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    parsed = (
        f"from_json({wrapped}, {literal(f'array<struct<{fields_ddl}>>')}, {options})"
    )
    has_sentinel = f"get(parsed, 1).{identifier(END_SENTINEL)} IS NOT NULL"
    return (
        f"transform(array({parsed}), parsed -> if({has_sentinel}, parsed[0], NULL))[0]"
    )


def as_text(value: str, key: str | None = None) -> str:
    """Return strings unquoted, JSON null as NULL, and any other value as compact JSON.

    If ``key`` is given, read that field of an object instead. Keys are case-sensitive.
    """
    return text_at_path(value, "" if key is None else f'["{key}"]')


def text_at_path(value: str, path: str) -> str:
    """Like :func:`as_text`, but for the value at a JSON path such as ``.a[0]``."""
    return f"try_variant_get({value}, {literal('$' + path)}, 'string')"


def elements(value: str) -> str:
    """Return an array's elements as variants, or NULL for non-arrays."""
    return f"try_variant_get({value}, '$', 'array<variant>')"


def members(value: str) -> str:
    """Return an object's fields as a map of variants, or NULL for non-objects."""
    return f"try_variant_get({value}, '$', 'map<string,variant>')"


def is_object(value: str) -> str:
    """Check whether the value is an object without reading its fields."""
    return f"try_variant_get({value}, '$', 'struct<>') IS NOT NULL"


def object_keys(value: str) -> str:
    """Return an object's top-level keys sorted by code point, or NULL for non-objects."""
    return f"sort_array(map_keys({members(value)}))"


def json_type(value: str) -> str:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return f"""decode(substring_index(schema_of_variant({value}), '<', 1),
        NULL, NULL, 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',
        'ARRAY', 'array', 'OBJECT', 'object', 'number')"""
