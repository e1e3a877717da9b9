"""Tests for typed views over synthetic JSON documents, using the default Spark configuration."""

from datetime import datetime

import pytest

from tallyhouse.plans.deliveries.filings import validate_files
from tallyhouse.plans.filings import views
from tallyhouse.plans.filings.quality import profile_keys
from tallyhouse.plans.filings.views import ATTRIBUTES, INDEX
from tallyhouse.sources.documents import (
    Field,
    parse_json_columns,
    prefilter_by_words,
    typed,
    with_json_text,
)
from tallyhouse.sources.formats import CsvFormat, JsonFormat
from tallyhouse.sources.loading import query_files
from tallyhouse.sources.stage import list_files
from tests.helpers import assert_rows, create_df, write_files

ARRIVAL_TIME = datetime(2025, 1, 1)
DUPLICATE_KEY_JSON = '{"A":1,"A":2}'


@pytest.fixture
def plain(spark):
    session = spark.newSession()
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    return session


@pytest.fixture(params=["text", "variant"])
def check(plain, request):
    def assert_extracted_fields(fields, cases):
        documents_df = create_df(plain, "n int, v string", enumerate(cases))
        documents_df = (
            parse_json_columns(documents_df)
            if request.param == "variant"
            else documents_df
        )
        expected = [(n, *values) for n, values in enumerate(cases.values())]
        assert_rows(with_json_text(typed(documents_df, fields)), expected)

    return assert_extracted_fields


def test_decimals_and_duplicate_keys_parse_consistently_from_text_and_variant(check):
    decimal_json = '{"n":12345678.5}'
    cases = {
        '{"METADATA":{"n":12345678.5}}': (None, None, decimal_json),
        r'{"METADATA":"{\"n\": 12345678.5}"}': (None, None, decimal_json),
        '{"VALUE":1234567.123456789012345}': ("1234567.123456789012345", None, None),
        '{"VALUE":0.00001,"COVERED_QTRS":4.0}': ("0.00001", 4, None),
        '{"VALUE":"1.50","COVERED_QTRS":"4.0"}': ("1.50", None, None),
        '{"VALUE":"[see note]","TAG":1,"TAG":2}': ("[see note]", None, None),
        '{"VALUE":1,"VALUE":{"b":1,"a":2}}': ('{"a":2,"b":1}', None, None),
        '{"METADATA":{"k":1,"k":2}}': (None, None, '{"k":2}'),
    }
    check({"value": "string", "covered_qtrs": "bigint", "metadata": "json"}, cases)


def test_paths_resolve_nested_and_mixed_case_keys(check):
    fields = [
        Field("Meta.deep[1].Key", "bigint", "embedded", embedded=True),
        Field("Meta.deep[1].Key", "bigint", "real"),
        Field('["a.b"].c', "string", "dotted"),
    ]
    cases = {
        '{"Meta":{"deep":[0,{"Key":"7","key":8}]},"a.b":{"c":[1.5, {}]}}': (
            7,
            7,
            "[1.5,{}]",
        ),
        r'{"Meta":"{\"deep\":[0,{\"Key\":7}]}"}': (7, None, None),
        '{"META":{"deep":[0,{"Key":7}]},"a":{"b":{"c":1}}}': (None, None, None),
        '{"Meta":{"deep":{"1":{"Key":7}}},"a.b":5}': (None, None, None),
        '{"a.b":{"c":1}} and more': (None, None, None),
    }
    check(fields, cases)
    case_sensitive_fields = [("cik", "string", "lower"), ("CIK", "string", "upper")]
    check(
        case_sensitive_fields,
        {'{"cik":1,"CIK":2}': ("1", "2"), "{broken": (None, None)},
    )


def test_all_readers_accept_duplicate_keys(spark, tmp_path):
    contents = {
        "a.json": f"[{DUPLICATE_KEY_JSON}, 1]",
        "a.csv": 'v\n"{""A"":1,""A"":2}"',
    }
    stage = write_files(tmp_path, contents)
    for name, file_format in {"a.json": JsonFormat(), "a.csv": CsvFormat()}.items():
        loaded_df = query_files(
            list_files(spark.newSession(), stage, name), file_format, "v variant"
        )
        assert with_json_text(loaded_df).first().v == '{"A":2}'
    validation_df = validate_files(list_files(spark.newSession(), stage, "a.json"))
    assert_rows(validation_df, [("a.json", "array", 2, 1)])
    profile_df = profile_keys(
        create_df(
            spark.newSession(), INDEX, [(1, None, ARRIVAL_TIME, DUPLICATE_KEY_JSON)]
        )
    )
    assert_rows(profile_df.select("field_name", "json_type"), [("A", "number")])


@pytest.mark.parametrize(
    ("report", "table", "query"),
    [
        (views.filings_index_view, INDEX, "SELECT cik FROM sec_filings_index_view"),
        (
            views.filings_attributes_view,
            ATTRIBUTES,
            "SELECT cik FROM sec_filings_attributes_view",
        ),
        (views.nested_path_view, ATTRIBUTES, "SELECT filer FROM fact_details_view"),
    ],
)
def test_report_view_includes_rows_appended_after_creation(
    plain, tmp_path, report, table, query
):
    def append_row(cik):
        df = create_df(
            plain.newSession(), table, [(cik, None, ARRIVAL_TIME, f'{{"CIK":{cik}}}')]
        )
        df.write.mode("append").parquet(f"{tmp_path}/{table}.parquet")

    append_row(1)
    assert report(plain, str(tmp_path)).count() == 1
    append_row(2)
    assert_rows(plain.sql(query), [("1",), ("2",)])


def test_prefilter_drops_only_rows_that_cannot_match(spark):
    matching_rows = [
        ('{"A":"NET Sales"}',),
        ('{"A":"net\\u0020sales"}',),
        ('{"É":1,"A":"net sales"}',),
    ]
    df = create_df(spark, "v string", [*matching_rows, ('{"A":"net\\/income"}',)])
    assert_rows(prefilter_by_words(df, "Net sales"), matching_rows)
    assert prefilter_by_words(df, "net/income").count() == 4
