"""Table-driven tests for scalar SQL expressions. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest

from tallyhouse.functions import dates, numbers, text, variant
from tallyhouse.functions.literals import literal
from tests.helpers import configured, create_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    def assert_expression_results(expression, cases):
        df = create_df(spark, "t string", [(value,) for value in cases])
        with configured(spark, {"spark.sql.ansi.enabled": request.param}):
            assert dict(df.selectExpr("t", expression).collect()) == cases

    return assert_expression_results


def test_parse_json_validates_entire_input(check):
    valid = {
        ' {"b": [1, null], "a": "\\u00e9"}\n': '{"a":"é","b":[1,null]}',
        "null": "null",
    }
    invalid = [
        '"A"]',
        "{} x",
        "1 2",
        "1,2",
        "1],[2",
        "[1,]",
        "NaN",
        "{'a':1}",
        "",
        " ",
        None,
    ]
    check(f"to_json({variant.parse_json('t')})", valid | dict.fromkeys(invalid))


def test_json_types_and_keys(check):
    variant_expr = "parse_json(t)"
    types = {
        '"7"': "string",
        "1.5": "number",
        "true": "boolean",
        "null": "null",
        None: None,
    }
    check(variant.json_type(variant_expr), types | {"[{}]": "array", "{}": "object"})
    check(
        variant.is_object(variant_expr),
        {"{}": True, '{"a":1}': True, "[]": False, "null": False},
    )
    keys = {'{"😀":1,"ｚ":null,"a":2}': ["a", "ｚ", "😀"], "[]": None}
    check(variant.object_keys(variant_expr), keys)


def test_as_text_extracts_object_field(check):
    cases = {
        '{"a.b":" x "}': " x ",
        '{"a.b":7}': "7",
        '{"a.b":{"z":1,"y":2}}': '{"y":2,"z":1}',
    }
    missing = ['{"A.B":1}', '{"a.b":null}', '{"a":{"b":1}}', "[1]"]
    check(variant.as_text("parse_json(t)", "a.b"), cases | dict.fromkeys(missing))


def test_to_bigint_parses_only_valid_integers(check):
    valid = {"007": 7, "+7": 7, "-9223372036854775808": -(2**63)}
    invalid = ["9223372036854775808", "1.0", " 1", "1\n", "１", "", None]
    check(numbers.to_bigint("t"), valid | dict.fromkeys(invalid))


def test_to_double_parses_only_finite_decimals(check):
    valid = {" 2.5E6 ": 2.5e6, "-.5": -0.5, "7.": 7.0}
    invalid = [
        "1,250",
        "(40)",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "\t1",
        ".",
        "",
        None,
    ]
    check(numbers.to_double("t"), valid | dict.fromkeys(invalid))


def test_dates_in_mixed_formats(check):
    formats = dict(zip(["2024-02-29", "29-fEb-2024", "02/29/2024"], dates.AUTO_FORMATS))
    invalid = [
        "2023-02-29",
        "29-Feb-2023",
        "2/29/2024",
        "29-Fbr-2024",
        " 2024-02-29",
        "0000-01-01",
    ]
    valid = dict.fromkeys(formats, date(2024, 2, 29))
    check(dates.to_date("t", dates.AUTO_FORMATS), valid | dict.fromkeys(invalid))
    check(
        dates.detect_format("t", dates.AUTO_FORMATS), formats | dict.fromkeys(invalid)
    )
    check(
        dates.to_date("t", ["dd.MM.yyyy"]),
        {"01.02.2024": date(2024, 2, 1), "01x02x2024": None},
    )


def test_to_timestamp_preserves_wall_clock_time(check):
    valid = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09T02:30:00.25-05:00": datetime(2025, 3, 9, 2, 30, 0, 250_000),
        "09-MAR-2025 02:30:00Z": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        "2025-03-09 24:00:00",
        "2025-03-09 02:30",
        "03/09/2025 02:30:00 UTC",
        "2025-03-09T",
    ]
    check(dates.to_timestamp("t", dates.AUTO_FORMATS), valid | dict.fromkeys(invalid))


def test_incomplete_date_format_raises():
    with pytest.raises(ValueError, match="day format"):
        dates.to_date("t", ["yy-MM-dd"])


def test_text_normalisation_and_tokenisation(check):
    check(text.normalise_name("t"), {" Crème & Co. 2\n": "crmeco2", "食品": ""})
    check(text.words("t"), {"Oils & Fats, 抹茶": ["oils", "fats", "抹茶"]})
    check(text.trigrams("t"), {"ababa": ["aba", "bab"], "ab": []})


def test_string_literals_round_trip(spark):
    for value in [
        "it's",
        "a\\'b\\",
        "50\\%",
        "line\nfeed",
        "${spark.app.name}",
        "{x}",
        "\\u0041",
    ]:
        assert spark.sql(f"SELECT {literal(value)}").first()[0] == value
