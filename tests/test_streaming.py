"""Test that streaming jobs match their batch results after restarts and a replayed micro-batch."""

import json
import os
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.account.access import AccessPolicy, read_roles
from tallyhouse.plans.filings.views import ATTRIBUTES, FIELDS, INDEX
from tallyhouse.plans.prices.feed import CLOSE, FEED, VOLUME
from tallyhouse.sources.documents import typed
from tallyhouse.sources.formats import CsvFormat
from tallyhouse.sources.loading import get_rejected_records
from tallyhouse.sources.tables import SCHEMAS, read_table
from tallyhouse.streaming import access, filings, prices, sql
from tallyhouse.streaming.autoload import autoload, watch_stage
from tallyhouse.streaming.sink import catch_up
from tallyhouse.warehouse.tables import Warehouse, partition_of
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    configured,
    create_df,
    write_files,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def crash_after_next_commit(job, monkeypatch):
    """Fail the job after a batch commits but before Spark checkpoints it, forcing a replay."""

    def raise_connection_error(*_):
        raise ConnectionError("lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Warehouse, "_refresh_views", raise_connection_error)
        catch_up(job)


@pytest.fixture
def replay(spark, odd_dir, tmp_path, monkeypatch):
    def replay(tables, build_job):
        input_dirs = {table: write_files(tmp_path / table, {}) for table in tables}
        job = build_job(
            *(
                spark.readStream.schema(SCHEMAS[t]).parquet(input_dirs[t])
                for t in tables
            )
        )
        for batch_filter in ("= 0", "BETWEEN 1 AND 8", "= 9"):
            for table, input_dir in input_dirs.items():
                df = read_table(spark, odd_dir, table)
                df = df.filter(f"monotonically_increasing_id() % 10 {batch_filter}")
                df.write.mode("append").parquet(input_dir)
            if batch_filter == "= 9":
                crash_after_next_commit(job, monkeypatch)
            catch_up(job)

    return replay


def test_price_performance(spark, odd_dir, warehouse, replay):
    companies_df = read_table(spark, odd_dir, "company_metadata")
    replay(
        [FEED],
        lambda feed: prices.track_performance(feed, companies_df, warehouse, "daily"),
    )
    result = prices.read_current_performance(warehouse, "daily")
    assert_matches_sql(result, sql.CURRENT_PERFORMANCE, odd_dir)


def test_new_month_of_prices_does_not_scan_earlier_months(
    spark, warehouse, tmp_path, monkeypatch
):
    input_dir = write_files(tmp_path / "inbox", {})
    feed = spark.readStream.schema(SCHEMAS[FEED]).parquet(input_dir)
    companies_df = create_df(spark, "primary_ticker string", [("A",)])
    job = prices.track_performance(feed, companies_df, warehouse, "daily", days=3)

    def run_batch(closes):
        rows = [
            ("A", day, CLOSE, close, warehouse.clock()) for day, close in closes.items()
        ]
        create_df(spark, FEED, rows).write.mode("append").parquet(input_dir)
        catch_up(job)

    run_batch({date(2024, 1, 30): 10, date(2024, 1, 31): 20, date(2024, 2, 1): 30})
    scan_spy = Mock(wraps=warehouse.read_directories)
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "read_directories", scan_spy)
        run_batch({date(2024, 9, 2): 70})
    [partition] = {
        partition_of(path) for call in scan_spy.mock_calls for path in call.args[0]
    }
    assert partition.startswith("none_")
    result = prices.read_current_performance(warehouse, "daily").filter(
        "month(date) = 9"
    )
    assert_rows(result, [("A", date(2024, 9, 2), 70, 70 / 30, 40)])


def test_weekly_volume(odd_dir, warehouse, replay):
    replay([FEED], lambda feed: prices.track_weekly_volume(feed, warehouse, "weekly"))
    assert_matches_sql(
        prices.read_weekly_volume(warehouse, "weekly"), sql.WEEKLY_VOLUME, odd_dir
    )


def test_one_late_row_rewrites_one_bucket(spark, warehouse, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {})
    feed = spark.readStream.schema(SCHEMAS[FEED]).parquet(input_dir)
    job = prices.track_weekly_volume(feed, warehouse, "weekly", buckets=4)

    def run_batch(n_tickers):
        rows = [
            (str(n), date(2024, 1, 9), VOLUME, 1, warehouse.clock())
            for n in range(n_tickers)
        ]
        create_df(spark, FEED, rows).write.mode("append").parquet(input_dir)
        catch_up(job)
        return set(warehouse.current("weekly").paths)

    paths_before = run_batch(50)
    paths_after = run_batch(1)
    assert (len(paths_before), len(paths_after), len(paths_after - paths_before)) == (
        4,
        4,
        1,
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_segment_figures(spark, odd_dir, warehouse, replay, settings):
    def build_job(facts_df, index_df):
        streams = typed(facts_df, FIELDS[ATTRIBUTES]), typed(index_df, FIELDS[INDEX])
        return filings.track_segment_figures(*streams, warehouse, "figures")

    with configured(spark, settings):
        replay([ATTRIBUTES, INDEX], build_job)
    result = filings.read_current_segment_figures(warehouse, "figures")
    assert_matches_sql(result, sql.CURRENT_SEGMENT_FIGURES, odd_dir)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_facts_are_buffered_in_table_and_late_index_entry_scans_one_bucket(
    spark, warehouse, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "tallyhouse.warehouse.merge.BROADCAST_KEY_BYTES", broadcast_bytes
    )
    input_dirs = {
        table: write_files(tmp_path / table, {}) for table in (ATTRIBUTES, INDEX)
    }
    streams = (
        typed(spark.readStream.schema("v string").parquet(input_dir), FIELDS[table])
        for table, input_dir in input_dirs.items()
    )
    job = filings.track_segment_figures(*streams, warehouse, "figures", buckets=4)

    def run_batch(table, *documents):
        df = create_df(
            spark, "v string", [(json.dumps(document),) for document in documents]
        )
        df.write.mode("append").parquet(input_dirs[table])
        catch_up(job)
        return filings.read_current_segment_figures(warehouse, "figures").select(
            "cik", "adsh", "value"
        )

    # The filings are synthetic test data.
    base_fact = {"MEASURE_DESCRIPTION": "Net sales", "COVERED_QTRS": 1}
    keys = [{"CIK": str(n // 2), "ADSH": str(n)} for n in range(40)]
    entries = [key | {"FORM_TYPE": "10-Q", "FILED_DATE": "2024-01-01"} for key in keys]
    facts = (base_fact | key | {"VALUE": n + 1} for n, key in enumerate(keys))
    assert_rows(run_batch(ATTRIBUTES, *facts), [])
    assert not list(tmp_path.glob("warehouse/progress/*/state"))
    assert_rows(run_batch(INDEX, *entries[:3]), [("0", "1", 2), ("1", "2", 3)])

    scan_spy = Mock(wraps=warehouse.read_directories)
    monkeypatch.setattr(warehouse, "read_directories", scan_spy)
    result = run_batch(INDEX, entries[0] | {"FILED_DATE": "2024-02-01"})
    assert_rows(result, [("0", "0", 1), ("1", "2", 3)])
    partitions = {
        partition_of(path) for call in scan_spy.mock_calls for path in call.args[0]
    }
    assert sum(name.startswith("fact_") for name in partitions) == 1


@pytest.fixture
def deliver_filings(spark, warehouse, tmp_path):
    """Return a function that runs one micro-batch of facts and index entries.

    Facts are (cik, adsh, value) tuples and entries are (cik, adsh, company name, filed date).
    """
    input_dirs = {
        table: write_files(tmp_path / table, {}) for table in (ATTRIBUTES, INDEX)
    }
    streams = (
        typed(spark.readStream.schema("v string").parquet(input_dir), FIELDS[table])
        for table, input_dir in input_dirs.items()
    )
    job = filings.track_segment_figures(*streams, warehouse, "figures", buckets=1)
    # The filings are synthetic test data.
    common_fields = {
        "MEASURE_DESCRIPTION": "Net sales",
        "COVERED_QTRS": 1,
        "FORM_TYPE": "10-Q",
    }
    fields_by_table = {ATTRIBUTES: ["VALUE"], INDEX: ["COMPANY_NAME", "FILED_DATE"]}

    def run_batch(facts, entries):
        for table, rows in {ATTRIBUTES: facts, INDEX: entries}.items():
            field_names = ["CIK", "ADSH", *fields_by_table[table]]
            documents = [
                (json.dumps(common_fields | dict(zip(field_names, row))),)
                for row in rows
            ]
            create_df(spark, "v string", documents).write.mode("append").parquet(
                input_dirs[table]
            )
        catch_up(job)
        result = filings.read_current_segment_figures(warehouse, "figures")
        return result.select("cik", "company_name", "adsh", "value")

    return run_batch


def make_one_filing_per_filer(ciks):
    facts = [(str(n), "a", 1) for n in ciks]
    return facts, [(cik, adsh, "Acme", "2024-01-01") for cik, adsh, _ in facts]


def record_plans(monkeypatch, target, method_name, rows_at=0):
    """Patch a method to record the physical plan of its DataFrame argument at index `rows_at`.

    Return the list that the plans are appended to, one per call.
    """
    plans, original = [], getattr(target, method_name)

    def record_plan(*args, **kwargs):
        plans.append(args[rows_at]._jdf.queryExecution().sparkPlan().toString())
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, record_plan)
    return plans


def test_large_batch_scans_buffered_and_stored_rows_once(
    spark, warehouse, deliver_filings, monkeypatch
):
    deliver_filings(*make_one_filing_per_filer(range(10)))
    with configured(spark, NO_BROADCAST), monkeypatch.context() as patch:
        join_plans = record_plans(patch, type(spark.range(0)), "checkpoint")
        collect_plans = record_plans(patch, type(spark.range(0)), "collect")
        write_plans = record_plans(patch, warehouse, "write_for", rows_at=1)
        result = deliver_filings(*make_one_filing_per_filer(range(10, 500)))
    assert [plan.count("FileScan") for plan in join_plans] == [2]
    assert "ShuffledHashJoin" in join_plans[0] and "BuildRight" in join_plans[0]
    assert (
        write_plans[-1].count("FileScan"),
        write_plans[-1].count("Scan ExistingRDD"),
    ) == (1, 1)
    assert collect_plans == []
    assert_rows(result, [(str(n), "Acme", "a", 1) for n in range(500)])


def test_small_batch_does_not_shuffle_existing_facts_or_unchanged_figures(
    spark, warehouse, deliver_filings, monkeypatch
):
    deliver_filings(*make_one_filing_per_filer(range(500)))
    join_plans = record_plans(monkeypatch, type(spark.range(0)), "checkpoint")
    write_plans = record_plans(monkeypatch, warehouse, "write_for", rows_at=1)
    assert deliver_filings(*make_one_filing_per_filer([500])).count() == 501
    assert (
        join_plans[0].count("BroadcastHashJoin") == 2 and "LeftAnti" in write_plans[-1]
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_buffered_facts_join_duplicate_and_updated_index_entries(
    spark, deliver_filings, settings
):
    facts = [
        ("1", "a", 5),
        ("1", "b", 7),
        ("2", "c", 9),
        (None, "d", 1),
        ("3", None, 1),
    ]
    entries = [("1", "a", "Acme", "2024-01-01"), ("1", "b", "Acme", "2024-02-01")]
    null_key_entries = [
        (None, "d", "Acme", "2024-01-01"),
        ("3", None, "Acme", "2024-01-01"),
    ]
    updates = [
        ("1", "a", "Acme", "2024-03-01"),
        ("1", "b", None, None),
        ("2", "c", "", None),
    ]
    with configured(spark, settings):
        assert_rows(deliver_filings([], []), [])
        assert_rows(deliver_filings(facts, null_key_entries), [])
        assert_rows(deliver_filings([], entries * 2), [("1", "Acme", "b", 7)])
        assert_rows(deliver_filings([("4", "e", 1)], entries), [("1", "Acme", "b", 7)])
        result = deliver_filings([("2", "c", 8)], entries + updates)
    assert_rows(result, [("1", "Acme", "a", 5), ("1", None, "b", 7), ("2", "", "c", 9)])


def test_hourly_denials(spark, odd_dir, warehouse, replay):
    roles = read_roles(spark, odd_dir)

    def build_job(requests_df):
        return access.track_requests(
            requests_df, AccessPolicy(*roles), warehouse, "hourly"
        )

    replay(["access_requests"], build_job)
    assert_matches_sql(
        access.read_hourly_denials(warehouse, "hourly"), sql.HOURLY_DENIALS, odd_dir
    )


def test_autoload_ingests_each_file_once_regardless_of_age(
    spark, warehouse, tmp_path, monkeypatch
):
    # The malformed record is synthetic test data.
    stage = write_files(
        tmp_path / "a stage", {"a é%20.csv": "n\n1\nx\n2", "notes.txt": "n\n9"}
    )
    warehouse.create("numbers", "n bigint, _file_path string")
    job = autoload(
        watch_stage(spark, stage, ".*csv"), warehouse, "numbers", CsvFormat()
    )
    crash_after_next_commit(job, monkeypatch)
    write_files(
        Path(stage), {"late/[b].csv": "n\n3", "_b.csv": "n\n4", "_late/.c.csv": "n\n5"}
    )
    os.utime(f"{stage}/late/[b].csv", (1e9, 1e9))
    catch_up(job)
    expected = [(1, "a é%20.csv"), (2, "a é%20.csv"), (3, "late/[b].csv")]
    assert_rows(
        warehouse.read("numbers"), [*expected, (4, "_b.csv"), (5, "_late/.c.csv")]
    )
    assert get_rejected_records(warehouse, "numbers").count() == 1


def test_autoload_compacts_directories(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.warehouse.merge.DIRECTORIES_PER_TIER", 2)
    stage = write_files(tmp_path / "stage", {})
    warehouse.create("numbers", "n bigint")
    job = autoload(watch_stage(spark, stage), warehouse, "numbers", CsvFormat())
    for number in range(4):
        # The malformed record is synthetic test data.
        write_files(Path(stage), {f"{number}.csv": f"n\n{number}\nx"})
        catch_up(job)
    catch_up(job)
    table = warehouse.current("numbers")
    rejects = warehouse.current("numbers__rejects")
    assert len(table.paths) == len(table.load_reports) == len(rejects.paths) == 1
    assert_rows(warehouse.read("numbers"), [(number,) for number in range(4)])
    assert get_rejected_records(warehouse, "numbers").count() == 4
