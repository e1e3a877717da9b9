"""Tests for CSV and JSON record splitting and type conversion. Malformed inputs are synthetic."""

import gzip
import io
import json
import random
from datetime import date, datetime
from unittest import mock

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tallyhouse.sources import stage
from tallyhouse.sources.formats import UNREADABLE, CsvFormat, JsonFormat
from tallyhouse.sources.loading import query_files
from tallyhouse.sources.records import TASK_BYTES_SETTING
from tests.helpers import assert_rows, configured, write_files

FIELDS = st.tuples(st.text('a é,"\\\n\r', max_size=5), st.booleans())
RECORDS = st.lists(st.lists(FIELDS, min_size=2, max_size=4), max_size=30)
JSON_VALUES = st.recursive(
    st.none()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text('a"\\,]}\n é', max_size=4),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text("ab"), inner, max_size=3),
)
CHUNK_SIZES = st.sampled_from([1, 2, 7, 1000])


def csv_line(record):
    def encode_field(text, quoted):
        if quoted:
            return '"' + text.replace('"', '""') + '"'
        return "".join("\\" + c if c in ',"\\\n' else c for c in text)

    return ",".join(encode_field(*field) for field in record)


def pieces(file_format, text, chunk_size=1000, path="file"):
    with mock.patch("tallyhouse.sources.records.PIECE_CHARS", chunk_size):
        return list(file_format.split(path, io.StringIO(text, newline="\n")))


def split(*args, **kwargs):
    return [record for chunk in pieces(*args, **kwargs) for record in chunk.records]


def unreadable(*args):
    chunks = pieces(CsvFormat(), *args)
    return [chunk.layout == UNREADABLE for chunk in chunks for _ in chunk.records]


def parse_strictly(text):
    return json.loads(text, parse_constant=int)


def is_json(text):
    try:
        parse_strictly(text)
    except ValueError:
        return False
    return True


def documents(text, chunk_size=1000, path="file"):
    return list(map(parse_strictly, split(JsonFormat(), text, chunk_size, path)))


def read_csv(spark, stage_dir, text, schema, **options):
    files = stage.list_files(spark, write_files(stage_dir, {"data.csv": text}))
    records_df = query_files(files, CsvFormat(**options), schema)
    return records_df.drop("file_path", "record_number", "record_text", "field_count")


@given(RECORDS, CHUNK_SIZES, st.sampled_from(["", "\n", "\n\n"]))
@settings(deadline=None, suppress_health_check=list(HealthCheck))
def test_csv_splitting_is_independent_of_chunk_size(records, chunk_size, ending):
    lines = ["header", *map(csv_line, records)]
    assert split(CsvFormat(), "\n" + "\n".join(lines) + ending, chunk_size) == lines


@given(st.lists(RECORDS, min_size=10, max_size=10))
@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
def test_csv_fields_round_trip(spark, tmp_path, batches):
    records = [record for batch in batches for record in batch]
    text = "\n".join(["header", *map(csv_line, records)])
    expected = [
        ([text or None for text, _ in record] + [None])[:3] for record in records
    ]
    assert_rows(
        read_csv(spark, tmp_path, text, "a string, b string, c string"), expected
    )


def test_csv_parses_mixed_edge_cases_in_one_file(spark, tmp_path):
    cases = {
        '1,"x,y",ok': (1, "x,y", "ok"),
        '2,"q ""z""",ok': (2, 'q "z"', "ok"),
        "3,short": (3, "short", None),
        "4,lo,ng,extra": (4, "lo", "ng"),
        '5,,""': (5, None, None),
        "6, pad ,ok": (6, " pad ", "ok"),
        "7,es\\,c,ok": (7, "es,c", "ok"),
        '8,"two\nlines",ok': (8, "two\nlines", "ok"),
        '9,"b\\s",say "hi"': (9, "b\\s", 'say "hi"'),
        "bad,t,ok": None,
        '10,"' + 'x""' * 400_000 + '",ok': (10, 'x"' * 400_000, "ok"),
        "11,end,\\": (11, "end", None),
    }
    df = read_csv(
        spark, tmp_path, "\n".join(["a,b,c", *cases]), "a bigint, b string, c string"
    )
    assert_rows(df, filter(None, cases.values()))


def test_csv_options(spark, tmp_path):
    text = "'a|b'| 29-Feb-2024 |03/09/2025 02:30:00\r\n\r\n x\\ |-|-\r\nshort|-\r\nbad|2024-02-30|-"
    df = read_csv(
        spark,
        tmp_path,
        text,
        "name string, day date, moment timestamp_ntz",
        delimiter="|",
        record_delimiter="\r\n",
        quote="'",
        escape=None,
        skip_header=0,
        trim_space=True,
        null_if=("-",),
        exact_field_count=True,
    )
    expected = [
        ("a|b", date(2024, 2, 29), datetime(2025, 3, 9, 2, 30)),
        ("x\\", None, None),
    ]
    assert_rows(df, expected)


def test_conflicting_csv_options_raise():
    with pytest.raises(ValueError, match="different"):
        CsvFormat(escape='"')


def test_unclosed_quote_marks_only_remaining_text_unreadable():
    text = 'header\n1,2\na,"b""\nc,d\n'
    assert split(CsvFormat(), text) == ["header", "1,2", 'a,"b""\nc,d\n']
    assert unreadable(text) == [False, False, True]


@given(RECORDS, st.sampled_from([1, 2, 7]), st.integers(3, 15))
@settings(max_examples=300, deadline=None, suppress_health_check=list(HealthCheck))
def test_oversized_record_is_skipped_to_next_record_boundary(
    records, chunk_size, max_length
):
    lines = list(map(csv_line, records))
    with mock.patch("tallyhouse.sources.records.LONGEST_RECORD", max_length):
        text = "\n".join(lines)
        actual = zip(split(CsvFormat(), text, chunk_size), unreadable(text, chunk_size))
    for line, (record, is_unreadable) in zip(lines, actual, strict=True):
        assert (
            line.startswith(record) and len(line) > max_length
            if is_unreadable
            else record == line
        )


def test_spark_and_regex_csv_parsers_split_fields_consistently(spark, tmp_path):
    rng = random.Random(1)
    characters = 'aé😀 \t,,""\n#\'\x01\x7f\ufeff\r\0'

    def generate_field():
        text = "".join(
            rng.choices(characters[: rng.choice([-3, None])], k=rng.randrange(5))
        )
        must_quote = text.startswith('"') or "," in text or "\n" in text
        return text, (
            csv_line([(text, True)]) if must_quote or rng.random() < 0.3 else text
        )

    records = [[generate_field() for _ in range(3)] for _ in range(5000)]
    text = "\n".join(",".join(encoded for _, encoded in record) for record in records)
    schema = "a string, b string, c string"
    df = read_csv(spark, tmp_path, text, schema, skip_header=0, null_if=())
    assert_rows(df, [[text for text, _ in record] for record in records])


@given(st.lists(JSON_VALUES, max_size=5), CHUNK_SIZES, st.sampled_from([None, 2]))
@settings(deadline=None, suppress_health_check=list(HealthCheck))
def test_json_splitting_is_independent_of_chunk_size(values, chunk_size, indent):
    text = f" {json.dumps(values, indent=indent)}\n"
    assert documents(text, chunk_size) == values
    assert split(JsonFormat(strip_outer_array=False), text, chunk_size) == [
        text.strip()
    ]
    lines = "\n\n".join(map(json.dumps, values))
    assert documents(lines, chunk_size, "a.jsonl.gz") == values


@given(st.text('[]{},:"1e.- \n', max_size=8), CHUNK_SIZES)
@settings(max_examples=1000, deadline=None, suppress_health_check=list(HealthCheck))
def test_json_is_rejected_if_and_only_if_invalid(text, chunk_size):
    if is_json(text):
        documents(text, chunk_size)
    else:
        with pytest.raises(ValueError):
            documents(text, chunk_size)


def test_spark_accepts_valid_json_and_rejects_invalid_json(spark, tmp_path):
    rng = random.Random(2)
    tokens = [*'[]{},:"1e.- \\', '"a"', '"a":', "null", "NaN", "0"]
    lines = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(5000)]
    files = stage.list_files(
        spark, write_files(tmp_path, {"a.jsonl": "\n".join(lines)})
    )
    valid_df = query_files(files, JsonFormat(), "v variant").select("record_text")
    assert_rows(valid_df, [(line,) for line in lines if is_json(line)])


@pytest.mark.parametrize(
    "text", ['[{"a":1},{"a":', "[1,]", "[1] x", "[NaN]", "1 2", "{}\n \n{}"]
)
@pytest.mark.parametrize("path", ["a.json", "a.jsonl"])
def test_malformed_json_raises(text, path):
    with pytest.raises(ValueError):
        documents(text, path=path)


def generate_edge_case_lines(seed, line_ending):
    """Return blank lines and CSV records with many quotes, escapes and newlines, as bytes."""
    rng = random.Random(seed)

    def generate_field():
        characters = rng.choices('aé,"\\\n\n', k=rng.choice([0, 2, 5, 90]))
        return "".join(characters), rng.random() < 0.5

    records = ([generate_field() for _ in range(rng.randint(0, 3))] for _ in range(150))
    return [(csv_line(record) + line_ending).encode() for record in records]


@pytest.mark.parametrize("size", [7, 64, 1000])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_edge_case_records_split_correctly_at_any_chunk_size(size, ending):
    lines = [line.decode() for line in generate_edge_case_lines(size, ending)]
    expected = [line.removesuffix(ending) for line in lines if line != ending]
    assert split(CsvFormat(record_delimiter=ending), "".join(lines), size) == expected


def test_spark_reader_preserves_record_numbers_in_large_jsonl_files(spark, tmp_path):
    text = "".join(
        f'{{"n": {n}, "é": "\\r"}}\r\n' + "\n" * (n % 3) for n in range(900)
    ).encode()
    names = [
        "a b+[1]%20*.jsonl",
        "_hidden.jsonl",
        "_day=1/b.jsonl",
        "plain.jsonl.gz",
        "c:d.jsonl",
    ]
    contents = dict.fromkeys(names, text) | {"packed.jsonl": gzip.compress(text, 0)}
    files = stage.list_files(
        spark, write_files(tmp_path, contents | {"blank.jsonl": "\n" * 9000})
    )

    def read_records():
        return JsonFormat().read(files, StructType.fromDDL("v variant")).drop("v")

    whole_file_rows = read_records().collect()
    with configured(
        spark, {TASK_BYTES_SETTING: 5000, "spark.sql.files.maxPartitionBytes": 5000}
    ):
        assert_rows(partitioned_df := read_records(), whole_file_rows)
    assert len(partitioned_df.inputFiles()) == 3


@pytest.mark.parametrize("skip_header", [1, 60])
def test_partitioned_csv_read_matches_whole_file_read(spark, tmp_path, skip_header):
    text = b"".join(generate_edge_case_lines(1, "\n"))
    contents = {
        "a.csv": text,
        "no end.csv": text + b"x,y",
        "packed.csv": gzip.compress(text * 3, 0),
    }
    files = stage.list_files(
        spark, write_files(tmp_path, contents | {"one line.csv": "x" * 5000})
    )
    file_format = CsvFormat(skip_header=skip_header)
    whole_file_rows = query_files(files, file_format, "a string, b string").collect()
    with configured(spark, {TASK_BYTES_SETTING: 2000}):
        assert_rows(
            query_files(files, file_format, "a string, b string"), whole_file_rows
        )


def test_corrupt_records_are_reported_anywhere_in_large_files(spark, tmp_path):
    valid = f'"{"x" * 100}"\n' * 1000
    contents = {
        "ok.jsonl": valid,
        "middle.jsonl": valid + '"\n' + valid,
        "end.jsonl": valid + '"',
    }
    files = stage.list_files(spark, write_files(tmp_path, contents))
    with configured(spark, {TASK_BYTES_SETTING: 30_000}):
        for file_format, dtype, corrupt_files in [
            (JsonFormat(), "variant", ["middle", "end"]),
            (CsvFormat(), "string", ["end"]),
        ]:
            records_df = file_format.read(files, StructType.fromDDL(f"v {dtype}"))
            corrupt_df = records_df.filter("_bad_column IS NOT NULL").select(
                "_file_path"
            )
            assert_rows(corrupt_df, [(f"{name}.jsonl",) for name in corrupt_files])
