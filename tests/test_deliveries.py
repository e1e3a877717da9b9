"""Tests for the file ingestion jobs and the CLI. The malformed files are synthetic."""

import gzip
import json
import os
from datetime import date

import pytest

from tallyhouse import cli
from tallyhouse.plans.deliveries import daily_run
from tallyhouse.plans.deliveries.companies import (
    COMPANY_TABLE,
    load_companies,
    merge_companies,
)
from tallyhouse.plans.deliveries.filings import validate_files
from tallyhouse.plans.prices.feed import read_feed
from tallyhouse.sources.stage import list_files
from tallyhouse.warehouse.tables import Warehouse
from tests.helpers import assert_rows, write_files


def test_merge_upserts_latest_record_per_security(spark, warehouse, tmp_path):
    existing = "header\nc1,old,S1\nc1,old twin,S1\nc2,kept,S2\nc3,no id\nc3,no id"
    load_companies(warehouse, write_files(tmp_path / "first", {"all.csv": existing}))

    def stage_and_merge(files):
        stage = write_files(
            tmp_path / "stage", {name: text for name, (_, text) in files.items()}
        )
        for name, (mtime, _) in files.items():
            os.utime(f"{stage}/{name}", (mtime, mtime))
        staged_files = list_files(spark, stage, "|".join(files))
        return merge_companies(warehouse, staged_files).select("company_name", "action")

    unchanged_rows = [("kept", "kept"), ("no id", "kept"), ("no id", "kept")]
    newer_file = (
        2e9,
        "header\nc1,first,S1\nc1,,S1\nc1,bad,S1,,,,,,,[\nc4,new,S4\nc5,ignored",
    )
    merged_df = stage_and_merge(
        {"a.csv": newer_file, "b.csv": (1e9, "header\nc1,older,S1")}
    )
    assert_rows(merged_df, [*unchanged_rows, (None, "updated"), ("new", "inserted")])
    warehouse.update(
        COMPANY_TABLE,
        {"company_name": "'corrected'"},
        where="permid_security_id = 'S1'",
    )
    merged_df = stage_and_merge({"late.csv": (1e9, "header\nc4,stale,S4")})
    assert_rows(merged_df, [*unchanged_rows, ("corrected", "kept"), ("new", "updated")])
    assert len(warehouse.read(COMPANY_TABLE).columns) == 12


def test_validate_files_reports_layout_and_counts_per_file(spark, tmp_path):
    cases = {
        "array.json": ("[{}, [{}, {}], null]", "array", 3, 2),
        "none.json": ("[]", "array", 0, 0),
        "single.json": (' {"a": []}\n', "single", 1, 0),
        "lines.jsonl.gz": (" {}\n\n7", "lines", 2, 1),
        "empty.jsonl": ("", "lines", 0, 0),
        "empty.json": ("", "broken", None, None),
        "cut.json": ("[{}, {", "broken", None, None),
        "lines.json": ("{}\n{}", "broken", None, None),
    }
    stage = write_files(tmp_path, {name: case[0] for name, case in cases.items()})
    validation_df = validate_files(list_files(spark, stage))
    assert_rows(validation_df, [(name, *case[1:]) for name, case in cases.items()])


def test_daily_run_recovers_after_failure(spark, odd_dir, tmp_path, monkeypatch):
    filing = {
        "CIK": "1",
        "ADSH": "a",
        "FORM_TYPE": "10-Q",
        "MEASURE_DESCRIPTION": "Net sales",
    }
    filing |= {"VALUE": 5, "COVERED_QTRS": 1, "PERIOD_END_DATE": "2024-03-31"}
    payload = gzip.compress(json.dumps([filing]).encode())
    filings = {
        "report_index.json": payload,
        "x/report_attributes.gz": payload,
        "report_index_2": "[{",
    }
    command = [
        "daily",
        "--data-dir",
        odd_dir,
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    command += [
        "--companies",
        write_files(tmp_path / "c", {"a.csv": "header\nc1,Acme,S1,BB"}),
    ]
    command += [
        "--filings",
        write_files(tmp_path / "f", filings),
        "--out",
        str(tmp_path / "out"),
    ]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily_run, "volume_trend", lambda *_: 1 / 0)
        cli.main(command)
    cli.main(command)

    summary_df = spark.read.parquet(str(tmp_path / "out"))
    prices_df = read_feed(spark, odd_dir).filter("ticker = 'BB'")
    row_counts = dict(prices_df.groupBy("variable_name").count().collect())
    expected = [
        ("price_performance", "BB", row_counts["Post-Market Close"]),
        ("volume_change", "BB", row_counts["Nasdaq Volume"]),
        ("quarterly_segment_revenue", "1", 1),
    ]
    assert_rows(summary_df.select("report", "subject", "row_count"), expected)
    revenue_df = summary_df.filter("subject = '1'").select("last_date", "max_result")
    assert_rows(revenue_df, [(date(2024, 3, 31), 5)])
    reopened = Warehouse(spark.newSession(), str(tmp_path / "warehouse"))
    assert_rows(
        reopened.read("sec_filings_index_view").select("cik", "form_type"),
        [("1", "10-Q")],
    )


def test_cli_lists_and_shows_reports(spark, odd_dir, capsys):
    cli.main(["list"])
    assert "price_performance" in capsys.readouterr().out
    cli.main(["report", "security_statuses", "--data-dir", odd_dir])
    assert "active" in capsys.readouterr().out
