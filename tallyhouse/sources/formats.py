"""CSV and JSON formats for parsing staged files into typed rows.

A format's ``read(files, schema)`` returns the output of ``read_records`` plus the schema's columns
and three more: ``_field_count``, ``_bad_column`` and ``_bad_text``. For a bad record, the last two
hold the name and text of the first field that failed to cast, or '*' and the whole record.

Its ``split`` only finds record boundaries, chunk by chunk. Spark parses and validates the records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TextIO

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    StructType,
    TimestampNTZType,
    VariantType,
)

from tallyhouse.functions import dates, variant
from tallyhouse.functions.literals import identifier, literal
from tallyhouse.sources.records import (
    LINES,
    RecordChunk,
    exceeds_max_record_size,
    read_next_chunk,
    read_records,
)

# Layout marker for a malformed record that cannot be split into fields.
UNREADABLE = "unreadable"

_JSON_WHITESPACE = " \t\r\n"
# Number of characters kept from an oversized record, so it can be located in its source file.
_EXCERPT_CHARS = 10_000


@dataclass(frozen=True)
class CsvFormat:
    """Delimited text whose fields map to a table's columns by position.

    A field that starts with ``quote`` runs to its closing quote; inside, a doubled quote is an
    escaped quote and everything else is literal. In an unquoted field, ``escape`` is dropped and
    makes the next character literal. Spark's CSV parser cannot apply both rules at once, so it
    handles the standard records and the rest fall back to a regular expression.

    Empty lines are skipped. Missing fields are null and extra ones are dropped, unless
    ``exact_field_count`` flags such records as bad. A field equal to one of ``null_if`` is null.
    Oversized records and records with an unterminated quote are also treated as bad records.
    """

    delimiter: str = ","
    record_delimiter: str = "\n"
    quote: str = '"'
    escape: str | None = "\\"
    skip_header: int = 1
    trim_space: bool = False
    null_if: tuple[str, ...] = ("",)
    exact_field_count: bool = False
    date_formats: tuple[str, ...] = dates.AUTO_FORMATS

    def __post_init__(self) -> None:
        special_chars = [
            self.delimiter,
            self.record_delimiter.replace("\r\n", "\n"),
            self.quote,
        ]
        special_chars += [self.escape] if self.escape else []
        if any(len(char) != 1 for char in special_chars) or len(
            set(special_chars)
        ) < len(special_chars):
            raise ValueError(
                "delimiters, quote and escape must be different single characters"
            )

    def read(self, files: DataFrame, schema: StructType) -> DataFrame:
        """Split every record into fields and cast each field to its column's type."""
        variant.allow_duplicate_keys(files.sparkSession)
        raw_exprs = {
            field.name: f"get(_fields, {index})" for index, field in enumerate(schema)
        }
        for null_value in self.null_if:
            raw_exprs = {
                name: f"nullif({expr}, {literal(null_value)})"
                for name, expr in raw_exprs.items()
            }
        cast_exprs = [
            f"{self._convert(raw_exprs[field.name], field.dataType)} AS {identifier(field.name)}"
            for field in schema
        ]
        checks = {f"_record IS NOT NULL AND _layout = '{UNREADABLE}'": "'*', _record"}
        checks |= {
            f"{expr} IS NOT NULL AND {identifier(name)} IS NULL": f"{literal(name)}, {expr}"
            for name, expr in raw_exprs.items()
            if schema[name].dataType != StringType()
        }
        count_mismatch = f"{self.exact_field_count} AND size(_fields) != {len(schema)}"
        checks[f"_record IS NOT NULL AND {count_mismatch}"] = "'*', _record"
        error_cases = " ".join(
            f"WHEN {check} THEN array({details})" for check, details in checks.items()
        )
        return (
            self._with_fields(
                read_records(files, self.split, self.skip_header), len(schema)
            )
            .selectExpr("*", *cast_exprs)
            .selectExpr("*", f"CASE {error_cases} END AS _fault")
            .selectExpr(
                "* EXCEPT (_fields, _fault)",
                "bigint(array_size(_fields)) AS _field_count",
                "_fault[0] AS _bad_column",
                "_fault[1] AS _bad_text",
            )
        )

    def split(self, file_path: str, stream: TextIO) -> Iterator[RecordChunk]:
        """Yield a file's records in chunks, including the header, without line terminators."""
        terminator = self.record_delimiter[-1]
        carriage_return = self.record_delimiter[:-1]
        pattern = re.compile(
            f"(?s)({self._record_pattern()}){re.escape(terminator)}|(.+)"
        )

        def split_records(text: str) -> tuple[list[str], str]:
            matches = pattern.findall(text)
            remainder = matches.pop()[1] if matches[-1][1] else ""
            return [
                record
                for line, _ in matches
                if (record := line.removesuffix(carriage_return))
            ], remainder

        buffer, skipping_oversized = "", False
        while chunk := read_next_chunk(stream, buffer):
            records, buffer = split_records(buffer + chunk)
            if records:
                yield RecordChunk(records[skipping_oversized:])
                skipping_oversized = False
            if exceeds_max_record_size(buffer):
                if not skipping_oversized:
                    yield RecordChunk([buffer[:_EXCERPT_CHARS]], UNREADABLE)
                buffer = self._abridged(buffer)
                skipping_oversized = True
        if not skipping_oversized:
            ends_in_escape = self._abridged(buffer) == self.escape
            records, unterminated = split_records(
                buffer[: -1 if ends_in_escape else None] + terminator
            )
            yield (
                RecordChunk([buffer], UNREADABLE)
                if unterminated
                else RecordChunk(records)
            )

    def _record_pattern(self) -> str:
        """Build a regex for one record. Quoting only starts right after a delimiter or line end."""
        terminator = re.escape(self.record_delimiter[-1])
        quote = re.escape(self.quote)
        field_char = f"[^{re.escape(self.delimiter)}{terminator}]"
        escape = re.escape(self.escape or "")
        alternatives = [
            f"(?<!{field_char})(?:{quote}[^{quote}]*+{quote})++(?!{quote})",
            f"(?<={field_char}){quote}",
            *([f"{escape}.{quote}?+"] if escape else []),
        ]
        unquoted = f"[^{quote}{escape}{terminator}]*+"
        return f"{unquoted}(?:(?:{'|'.join(alternatives)}){unquoted})*+"

    def _field_pattern(self) -> str:
        """Build a non-backtracking regex for one field, valid in both Python and Java."""
        quote = re.escape(self.quote)
        escape = re.escape(self.escape or "")
        quoted = f"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}"
        unquoted = f"[^{re.escape(self.delimiter)}{escape}]++" + (
            f"|{escape}." if escape else ""
        )
        return f"(?:{quoted}|(?!{quote}))(?:{unquoted})*+"

    def _abridged(self, partial_record: str) -> str:
        """Reduce ``partial_record`` to one or two characters that give the same parser state."""
        field_pattern = self._field_pattern()
        quote = re.escape(self.quote)
        last_field = re.sub(
            rf"(?s)\A(?:{field_pattern}{re.escape(self.delimiter)})*+",
            "",
            partial_record,
        )
        if not last_field:
            return self.delimiter
        if re.fullmatch(f"(?:{quote}[^{quote}]*+{quote})++", last_field):
            return self.quote * 2
        if not (match := re.match(f"(?s){field_pattern}", last_field)):
            return self.quote
        return "\ufffd" if match.end() == len(last_field) else self.escape

    def _with_fields(self, records: DataFrame, column_count: int) -> DataFrame:
        """Add ``_fields``, an array of each record's field values."""
        names = [f"f{index}" for index in range(column_count)]
        options = {"sep": self.delimiter.replace("\\", "\\\\"), "quote": self.quote}
        options |= {"escape": self.quote, "columnNameOfCorruptRecord": "ragged"}
        options_sql = ", ".join(
            literal(part) for option in options.items() for part in option
        )
        schema = ", ".join(f"{name} string" for name in [*names, "ragged"])
        parse_expr = f"from_csv(if({self._is_unusual()}, NULL, _record), '{schema}', map({options_sql}))"
        parsed_fields = ", ".join(f"coalesce(_parsed.{name}, '')" for name in names)
        fields_expr = f"""if(_parsed IS NOT NULL AND _parsed.ragged IS NULL,
            array({parsed_fields}), {self._split_by_pattern('_record')})"""
        records = records.selectExpr("*", f"{_evaluate_once(parse_expr)} AS _parsed")
        return records.selectExpr(
            "* EXCEPT (_parsed)", f"{_evaluate_once(fields_expr)} AS _fields"
        )

    def _is_unusual(self) -> str:
        """Build a SQL predicate for whether Spark's CSV parser might misparse ``_record``."""
        special_chars = filter(None, ["\r", "\0", "\ufeff", " " * self.trim_space])
        conditions = [f"contains(_record, {literal(char)})" for char in special_chars]
        if self.escape:
            quote, escape, delimiter = map(
                re.escape, (self.quote, self.escape, self.delimiter)
            )
            quoted = f"(?<![^{delimiter}])(?:{quote}[^{quote}]*+{quote})++"
            unescaped = literal(rf"\A(?:[^{quote}{escape}]++|{quoted})*+\z")
            has_escape = f"contains(_record, {literal(self.escape)})"
            conditions.append(f"{has_escape} AND _record NOT RLIKE {unescaped}")
        return " OR ".join(conditions)

    def _split_by_pattern(self, record_expr: str) -> str:
        pattern = rf"(?s)\G({self._field_pattern()}){re.escape(self.delimiter)}"
        fields_expr = f"regexp_extract_all({record_expr} || {literal(self.delimiter)}, {literal(pattern)})"
        quote = literal(self.quote)
        unquoted_expr = "field"
        if self.escape:
            escape_pattern = literal(f"(?s){re.escape(self.escape)}(.)")
            unquoted_expr = f"""if(contains(field, {literal(self.escape)}),
                regexp_replace(field, {escape_pattern}, '$1'), field)"""
        value_expr = f"""if(startswith(field, {quote}) AND endswith(field, {quote}),
            replace(substr(field, 2, length(field) - 2), {quote} || {quote}, {quote}),
            {f'trim({unquoted_expr})' if self.trim_space else unquoted_expr})"""
        return f"transform({fields_expr}, field -> {value_expr})"

    def _convert(self, expr: str, data_type: DataType) -> str:
        if data_type == VariantType():
            return variant.parse_json(expr)
        if data_type == DateType():
            return dates.to_date(expr, self.date_formats)
        if data_type == TimestampNTZType():
            return dates.to_timestamp(expr, self.date_formats)
        return f"try_cast({expr} AS {data_type.simpleString()})"


@dataclass(frozen=True)
class JsonFormat:
    """JSON documents, each loaded whole into a table's single variant column.

    A file whose path contains ``lines_mark`` is read as JSON Lines, skipping empty lines. Any other
    file holds a single value. With ``strip_outer_array``, a top-level array is streamed as one
    document per element, so it may be far larger than memory. Invalid documents are bad records.
    """

    strip_outer_array: bool = True
    lines_mark: str = ".jsonl"

    def read(self, files: DataFrame, schema: StructType) -> DataFrame:
        """Parse every document into the schema's only column."""
        if [field.dataType for field in schema] != [VariantType()]:
            raise ValueError("JSON loads into a table with a single variant column")
        variant.allow_duplicate_keys(files.sparkSession)
        name = schema[0].name
        is_malformed = f"_record IS NOT NULL AND {identifier(name)} IS NULL"
        return (
            read_records(files, self.split, lines_mark=self.lines_mark)
            .selectExpr(
                "*",
                f"{_evaluate_once(variant.parse_json('_record'))} AS {identifier(name)}",
            )
            .selectExpr(
                "*",
                "if(_record IS NOT NULL, 1L, NULL) AS _field_count",
                f"if({is_malformed}, {literal(name)}, NULL) AS _bad_column",
                f"if({is_malformed}, _record, NULL) AS _bad_text",
            )
        )

    def split(self, file_path: str, stream: TextIO) -> Iterator[RecordChunk]:
        """Yield a file's documents in chunks, with the layout 'lines', 'array' or 'single'.

        The file is valid JSON if and only if no ``ValueError`` is raised and all documents parse.
        """
        buffer = ""
        if self.lines_mark in file_path:
            while chunk := read_next_chunk(stream, buffer):
                *lines, buffer = (buffer + chunk).split("\n")
                yield RecordChunk(list(filter(None, lines)), LINES)
            yield RecordChunk(list(filter(None, [buffer])), LINES)
            return

        while not buffer and (chunk := read_next_chunk(stream, "")):
            buffer = chunk.lstrip(_JSON_WHITESPACE)
        if self.strip_outer_array and buffer.startswith("["):
            yield from (
                RecordChunk(elements, "array")
                for elements in _iter_array_elements(buffer[1:], stream)
            )
            return
        while chunk := read_next_chunk(stream, buffer):
            buffer += chunk
        yield RecordChunk([buffer.rstrip(_JSON_WHITESPACE)], "single")


def _evaluate_once(expr: str) -> str:
    """Wrap ``expr`` in a generator so predicate pushdown cannot re-evaluate it for each filter."""
    return f"explode(array({expr}))"


def _iter_array_elements(buffer: str, stream: TextIO) -> Iterator[list[str]]:
    """Yield batches of elements from a JSON array whose opening bracket has been consumed."""
    has_commas = False
    while True:
        boundaries = [-1, *_find_top_level_commas(buffer)]
        yield [buffer[start + 1 : end] for start, end in pairwise(boundaries)]
        buffer, has_commas = (
            buffer[boundaries[-1] + 1 :],
            has_commas or len(boundaries) > 1,
        )
        if not (chunk := read_next_chunk(stream, buffer)):
            break
        buffer += chunk
    last_element, bracket, trailing_text = buffer.rpartition("]")
    if not bracket or trailing_text.strip(_JSON_WHITESPACE):
        raise ValueError("the JSON array is cut off, or text follows it")
    if has_commas or last_element.strip(_JSON_WHITESPACE):
        yield [last_element]


def _find_top_level_commas(text: str) -> list[int]:
    """Return the offsets of commas outside all strings, arrays and objects."""
    masked_bytes = (
        text.encode("ascii", "replace").replace(b"\\\\", b"__").replace(b'\\"', b"__")
    )
    chars = np.frombuffer(
        masked_bytes.translate(bytes.maketrans(b"{}", b"[]")), np.uint8
    )
    unquoted_offsets = np.flatnonzero(~np.logical_xor.accumulate(chars == ord('"')))
    unquoted_chars = chars[unquoted_offsets]
    depth = np.cumsum(
        (unquoted_chars == ord("[")).view(np.int8) - (unquoted_chars == ord("]"))
    )
    return unquoted_offsets[(unquoted_chars == ord(",")) & (depth == 0)].tolist()
