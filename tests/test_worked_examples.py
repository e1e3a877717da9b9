"""Tests for the main reports, using datasets small enough to verify by hand."""

import json
from datetime import date, datetime, timedelta

from tallyhouse.plans.filings import revenue, views
from tallyhouse.plans.filings.views import ATTRIBUTES, FIELDS, INDEX
from tallyhouse.plans.filings.vocabulary import harmonise_labels
from tallyhouse.plans.lookups.companies import (
    all_companies,
    companies_by_exchange,
    company_preview,
)
from tallyhouse.plans.lookups.statements import latest_statements
from tallyhouse.plans.prices.corrections import merge_prices
from tallyhouse.plans.prices.feed import CLOSE, VOLUME
from tallyhouse.plans.prices.history import adjust_for_splits
from tallyhouse.plans.prices.trends import compute_price_trend, volume_trend
from tallyhouse.sources.documents import typed
from tests.helpers import assert_rows, data_dir, create_df


def make_time_series(ticker, metric, values, arrival=datetime(2024, 6, 1)):
    days = (date(2024, 1, 1) + timedelta(days=2 * i) for i in range(len(values)))
    return [(ticker, day, metric, value, arrival) for day, value in zip(days, values)]


def view(spark, table, field_names, rows):
    json_rows = [(json.dumps(dict(zip(field_names.split(), row))),) for row in rows]
    return typed(create_df(spark, "v string", json_rows), FIELDS[table])


def test_price_and_volume_trends(spark):
    companies_df = create_df(
        spark, "primary_ticker string, company_name string", [("A", "Acme")]
    )
    rows = make_time_series("A", CLOSE, [10, 20, 10, 40, 20, 60]) + make_time_series(
        "A", VOLUME, [100, 0, 50]
    )
    feed_df = create_df(
        spark, "stock_price_timeseries", rows + make_time_series("unknown", CLOSE, [1])
    )
    id_cols = ["primary_ticker", "company_name", "date"]
    assert_rows(
        compute_price_trend(feed_df, companies_df).drop(*id_cols),
        [
            (10, None, 10),
            (20, 2, 15),
            (10, 0.5, 40 / 3),
            (40, 4, 20),
            (20, 0.5, 20),
            (60, 3, 30),
        ],
    )
    two_day_trend_df = compute_price_trend(feed_df, companies_df, VOLUME, days=2).drop(
        *id_cols
    )
    assert_rows(two_day_trend_df, [(100, None, 100), (0, 0, 50), (50, None, 25)])
    assert_rows(
        volume_trend(feed_df, companies_df).drop(*id_cols),
        [(100, None), (0, 0), (50, None)],
    )


def test_quarterly_revenue(spark):
    filings = [
        ("a1", "10-Q", "2020-05-01"),
        ("a2", "10-Q", "2020-08-01"),
        ("a3", "10-Q", "2020-11-01"),
        ("a4", "10-K", "2021-02-15"),
        ("a5", "10-Q", "2021-05-01"),
        ("a6", "8-K", "2021-06-01"),
    ]
    tea_metadata = '{"ProductOrService":"Tea"}'
    dropped = object()
    q1, q2, q3, q4 = (
        (f"2020-{end}", 1) for end in ("03-31", "06-30", "09-30", "12-31")
    )
    full_year = ("2020-12-31", 4)
    # The malformed metadata is synthetic test data.
    expected_by_fact = {
        ("a1", "Net sales", "100", *q1, '{"ProductOrService":" Tea "}'): dropped,
        ("a5", "Net sales", "110", *q1, tea_metadata): 110,
        ("a2", "Net sales", "120.5", *q2, tea_metadata): 120.5,
        ("a3", "Net sales", "130", *q3, tea_metadata): 130,
        ("a4", "Net sales", "500", *full_year, tea_metadata): 139.5,
        ("a4", "Net sales", "139", *q4, tea_metadata): 139,
        ("a4", "Net sales", "900", *full_year, None): None,
        ("a5", "Net sales", "40", "2021-03-31", 1, "{broken"): 40,
        ("a1", "NET SALES", "70", *q1, tea_metadata): 70,
        ("a6", "Net sales", "999", *q1, tea_metadata): dropped,
        (
            "a1",
            "Net sales",
            "50",
            *q1,
            '{"ProductOrService":"Jam","Geo":"EU"}',
        ): dropped,
        ("a2", "Net sales", "230", "2020-06-30", 2, tea_metadata): dropped,
        ("a5", "Net sales", "-5", *q3, tea_metadata): dropped,
        ("a1", "Net sales", "n/a", *q1, '{"ProductOrService":"Jam"}'): dropped,
        ("a1", "Cost of sales", "60", *q1, tea_metadata): dropped,
        ("zz", "Net sales", "80", *q1, '{"ProductOrService":"Jam"}'): dropped,
        ("a1", "Net sales", "30", *q1, "{}"): dropped,
    }
    field_names = (
        "CIK ADSH MEASURE_DESCRIPTION VALUE PERIOD_END_DATE COVERED_QTRS METADATA"
    )
    facts_df = view(
        spark, ATTRIBUTES, field_names, [("1", *fact) for fact in expected_by_fact]
    )
    index_df = view(
        spark, INDEX, "CIK ADSH FORM_TYPE FILED_DATE", [("1", *f) for f in filings * 2]
    )

    quarterly_df = revenue.convert_annual_to_quarterly(
        revenue.get_latest_segment_figures(facts_df, index_df)
    )
    expected = [(value,) for value in expected_by_fact.values() if value is not dropped]
    assert_rows(quarterly_df.select("quarterly_value"), expected)
    costs_df = revenue.get_latest_segment_figures(
        facts_df, index_df, measure="Cost of Sales"
    )
    assert_rows(costs_df.select("product", "value"), [("Tea", 60)])


def test_company_segment_revenue_is_sorted_with_nulls_last(spark, odd_dir):
    rows = revenue.company_segment_revenue(spark, odd_dir).collect()
    sort_keys = [
        (r.product is None, r.product or "", r.period_end_date or date.max)
        for r in rows
    ]
    assert sort_keys == sorted(sort_keys) and sort_keys[-1] == (True, "", date.max)


def test_lookups_return_sorted_rows(spark, odd_dir):
    companies = companies_by_exchange(spark, odd_dir).collect()
    company_keys = [
        [(value is None, value or "") for value in row] for row in companies
    ]
    assert (
        company_keys == sorted(company_keys)
        and companies[-1].primary_exchange_code is None
    )
    time_keys = [
        (row.start_time, row.seq)
        for row in latest_statements(spark, odd_dir, 99).collect()
    ]
    assert (
        time_keys == sorted(time_keys, reverse=True)
        and time_keys[0][0] > time_keys[-1][0]
    )


def test_previews_are_subsets_of_source_tables(spark):
    input_dir = data_dir("sf0.001")
    filings = set(views.filings_preview(spark, input_dir).collect())
    assert len(filings) == 20 and filings <= set(
        views.filings_index_view(spark, input_dir).collect()
    )
    companies = company_preview(spark, input_dir).collect()
    assert len(companies) == 10 and set(companies) <= set(
        all_companies(spark, input_dir).collect()
    )


def test_adjusts_for_splits_but_not_crashes_or_price_errors(spark):
    adjusted_prices = [30, 31, 30.5, 32, 33, 32, 34, 35]
    split_cases = {
        "split twice": [
            p * f for p, f in zip(adjusted_prices, [6, 6, 6, 3, 3, 3, 1, 1])
        ],
        "reverse split": [
            p / f for p, f in zip(adjusted_prices, [10, 10, 10, 10, 10, 10, 1, 1])
        ],
        "three for two": [p * f for p, f in zip(adjusted_prices, [1.5] * 4 + [1] * 4)],
    }
    non_split_cases = {
        "crash": [100, 101, 55.5, 55, 56],
        "crash with heavy trading": [100, 101, 68, 67, 69],
        "wrong prices": [100, 101, 50, 102, 100, 1000, 1001, 99, 100],
        "wrong first price": [1000, 101, 102, 101, 100],
        "wrong last price": [100, 101, 102, 101, 10.1],
    }
    rows = make_time_series("crash with heavy trading", VOLUME, [10, 12, 90, 40, 15])
    for ticker, prices in (split_cases | non_split_cases).items():
        rows += make_time_series(ticker, CLOSE, prices)
    adjusted_df = adjust_for_splits(create_df(spark, "stock_price_timeseries", rows))
    expected = dict.fromkeys(split_cases, adjusted_prices) | non_split_cases
    assert_rows(
        adjusted_df.select("ticker", "adjusted_close"),
        [
            (ticker, float(price))
            for ticker, prices in expected.items()
            for price in prices
        ],
    )
    assert_rows(
        adjusted_df.select("split_factor").dropna(), [(2.0,), (3.0,), (0.1,), (1.5,)]
    )
    expected_unconfirmed = [("wrong first price", 10.0), ("wrong last price", 10.0)]
    assert_rows(
        adjusted_df.select("ticker", "unconfirmed_factor").dropna(),
        expected_unconfirmed,
    )


def test_labels_are_harmonised_by_spelling_tag_and_category(spark):
    def make_fact(cik, measure, tag, product):
        return cik, measure, tag, {"ProductOrService": product}

    rows = [make_fact(cik, "Net sales", "NetSales", "Green teas") for cik in "123"]
    rows += [make_fact("4", "Revenues", "NetSales", "Acme green teas")] * 2
    rows += [make_fact("5", "NET SALES ", None, " Green-teas\t")]
    rows += [make_fact("5", "Net income", "Income", "Teas")]
    rows += [make_fact(None, None, None, "?"), make_fact("6", "Other", None, None)]
    labels_df = harmonise_labels(
        view(spark, ATTRIBUTES, "CIK MEASURE_DESCRIPTION TAG METADATA", rows)
    )
    expected = [
        ("measure", "Net sales", "Net sales", "same", None, 3),
        ("measure", "NET SALES ", "Net sales", "spelling", None, 1),
        ("measure", "Revenues", "Net sales", "tag", None, 2),
        ("measure", "Net income", "Net income", "same", None, 1),
        ("measure", "Other", "Other", "same", None, 1),
        ("product", "Green teas", "Green teas", "same", "Green teas", 3),
        ("product", " Green-teas\t", "Green teas", "spelling", "Green teas", 1),
        ("product", "Acme green teas", "Acme green teas", "same", "Green teas", 2),
        ("product", "Teas", "Teas", "same", None, 1),
        ("product", "?", "?", "same", None, 1),
    ]
    assert_rows(labels_df, expected)


def test_merge_prices_keeps_latest_values_on_replayed_or_out_of_order_batches(
    spark, warehouse
):
    def merge_batch(rows):
        merged_df = merge_prices(
            warehouse, "prices", create_df(spark, "stock_price_timeseries", rows)
        )
        return merged_df.select("value", "action")

    corrections = make_time_series("A", CLOSE, [9.0], arrival=datetime(2024, 7, 1))
    merge_batch(corrections)
    assert_rows(
        merge_batch(make_time_series("A", CLOSE, [10.0, 11.0, None])),
        [(9, "updated"), (11, "inserted")],
    )
    assert_rows(merge_batch(corrections), [(9, "updated"), (11, "kept")])
    assert warehouse.read("prices__ignored").count() == 1
