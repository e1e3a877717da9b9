"""Tests for listing and loading staged files. The malformed files are synthetic."""

import bz2
import gzip
import hashlib
import json

import pyarrow as pa
import pytest

from tallyhouse.sources.formats import CsvFormat, JsonFormat
from tallyhouse.sources.loading import (
    LoadError,
    OnError,
    copy_into,
    get_load_history,
    get_rejected_records,
)
from tallyhouse.sources.records import TASK_BYTES_SETTING, fingerprint_files
from tallyhouse.sources.stage import build_inventory, list_files
from tallyhouse.warehouse import branches, merge, recovery
from tallyhouse.warehouse.tables import Warehouse
from tests.helpers import assert_rows, configured, create_df, write_files

FILES = {"good.csv": "n\n1\n2,extra\n", "mixed.csv": "n\n3\nthree\n", "empty.csv": ""}


@pytest.fixture
def stage(tmp_path):
    return tmp_path / "csv stage"


@pytest.fixture
def load(warehouse, stage):
    warehouse.create("numbers", "n bigint")

    def load(
        files, on_error=OnError.CONTINUE, target=warehouse, table="numbers", **options
    ):
        files_df = list_files(target.spark, write_files(stage, files))
        report = copy_into(target, table, files_df, CsvFormat(), on_error, **options)
        return report.select("file_path", "status", "bad_records", "rows_loaded")

    return load


def numbers(warehouse, table="numbers"):
    return sorted(row.n for row in warehouse.read(table).collect())


@pytest.mark.parametrize("requests_per_task", [2, 1000])
def test_listing_finds_every_file(spark, stage, monkeypatch, requests_per_task):
    monkeypatch.setattr("tallyhouse.sources.stage.LISTING_REQUESTS", requests_per_task)
    files = {f"day{n}/deep/er/{n}.csv": "x" * n for n in range(20)}
    files |= {"_a.csv.bak": "", ".b:c %41.CSV": "é", "day1/notes": ""}
    stage_dir = write_files(stage, files)
    expected = [
        (p, p.rpartition("/")[2], "csv" in p, len(t.encode())) for p, t in files.items()
    ]
    assert_rows(build_inventory(spark, stage_dir, ".*csv.*"), expected)

    def list_paths(**filters):
        return {
            row.file_path for row in list_files(spark, stage_dir, **filters).collect()
        }

    assert list_paths(pattern="csv") == list_paths(sub_path="missing") == set()
    assert list_paths(sub_path="day1") == {"day1/deep/er/1.csv", "day1/notes"}
    assert list_paths(sub_path="day1/notes") == {"day1/notes"}
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{stage_dir}-missing")


def test_compression_is_detected_from_content(spark, stage):
    text = "BZh is how this text starts\né\n".encode()
    files = {
        "none.gz": text,
        "gzip.csv": gzip.compress(text[:5]) + gzip.compress(text[5:]),
        "bzip2.gz": bz2.compress(text),
        "zstd.txt": pa.compress(text, "zstd", asbytes=True),
    }
    result = fingerprint_files(list_files(spark, write_files(stage, files))).drop(
        "folder"
    )
    digest = hashlib.sha256(text).hexdigest()
    assert_rows(
        result, [(name, name.partition(".")[0], len(text), 2, digest) for name in files]
    )


def test_on_error_continue_skips_and_quarantines_bad_records(warehouse, load):
    report = load(
        FILES
        | {"cut.csv": gzip.compress(b"n\n7\n8\n")[:-9], "latin.csv": b"n\n9\n\xe9"}
    )
    loaded = [("good.csv", "loaded", 0, 2), ("mixed.csv", "loaded", 1, 1)]
    zero_row_files = [("empty.csv", "loaded", 0, 0), ("cut.csv", "failed", 0, 0)]
    assert_rows(report, [*loaded, *zero_row_files, ("latin.csv", "failed", 0, 0)])
    assert numbers(warehouse) == [1, 2, 3]
    rejected_df = get_rejected_records(warehouse, "numbers").drop("fields")
    assert_rows(rejected_df, [("mixed.csv", 2, "n", "three", 1, "three")])


def test_on_error_continue_rejects_only_unparseable_records(
    warehouse, load, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.records.LONGEST_RECORD", 100)
    monkeypatch.setattr("tallyhouse.sources.records.PIECE_CHARS", 64)
    report = load(
        {"long.csv": 'n\n1\n7,"' + "7\n" * 500 + '"\n2', "open.csv": 'n\n3\n4,"x\n5'}
    )
    assert_rows(report, [("long.csv", "loaded", 1, 2), ("open.csv", "loaded", 1, 1)])
    assert numbers(warehouse) == [1, 2, 3]
    rejected_df = get_rejected_records(warehouse, "numbers")
    result = rejected_df.selectExpr(
        "record_number", "column_name", "left(record_text, 6)"
    )
    assert_rows(result, [(2, "*", '7,"7\n7'), (2, "*", '4,"x\n5')])


def test_skipped_file_loads_after_repair(warehouse, load):
    load(FILES, OnError.SKIP_FILE)
    assert numbers(warehouse) == [1, 2]
    assert load({}, OnError.SKIP_FILE).isEmpty()
    report = load({"mixed.csv": "n\n3\n4\n"}, OnError.SKIP_FILE)
    assert_rows(report, [("mixed.csv", "loaded", 0, 2)])
    assert numbers(warehouse) == [1, 2, 3, 4]
    assert get_load_history(warehouse, "numbers").count() == 4


def test_aborted_load_commits_nothing(warehouse, load):
    with pytest.raises(LoadError, match="mixed.csv"):
        load(FILES, OnError.ABORT)
    assert warehouse.snapshot_log().count() == 1
    assert (
        warehouse.job_log()
        .filter("status = 'failed' AND query_text LIKE 'COPY%'")
        .count()
        == 1
    )


def test_load_is_idempotent_until_table_is_truncated(spark, warehouse, load):
    load(FILES)
    load({"resent.csv": FILES["good.csv"]}, target=Warehouse(spark, warehouse.root))
    assert numbers(warehouse) == [1, 1, 2, 2, 3]
    warehouse.truncate("numbers")
    warehouse.append("numbers", create_df(spark, "n int", [(0,)]))
    load({})
    assert numbers(warehouse) == [0, 1, 1, 2, 2, 3]
    load({}, force=True)
    assert len(numbers(warehouse)) == 11


def test_same_file_name_in_another_stage_is_loaded(spark, warehouse, load, tmp_path):
    load({"day.csv": "n\n1"})
    other_files_df = list_files(
        spark, write_files(tmp_path / "other", {"day.csv": "n\n2"})
    )
    copy_into(warehouse, "numbers", other_files_df, CsvFormat())
    assert numbers(warehouse) == [1, 2]


def test_replacing_table_resets_rejected_records(warehouse, load):
    load(FILES)
    warehouse.create("numbers", "n date", or_replace=True)
    load({})
    rejected_df = get_rejected_records(warehouse, "numbers").select(
        "field_text", "fields.n"
    )
    assert_rows(rejected_df, [(text, None) for text in ("1", "2", "3", "three")])


def test_rolled_back_load_can_be_rerun(warehouse, load):
    load({"first.csv": "n\n1"})
    load({"second.csv": "n\n2"})
    recovery.roll_back(warehouse, "numbers", warehouse.last_query_id)
    assert numbers(warehouse) == [1]
    load({})
    assert numbers(warehouse) == [1, 2]


def test_clone_inherits_load_history(warehouse, load):
    load({"first.csv": "n\n1"})
    branches.clone_table(warehouse, "numbers", "branch")
    load({"second.csv": "n\n2"}, table="branch")
    assert (numbers(warehouse), numbers(warehouse, "branch")) == ([1], [1, 2])


def test_load_interrupted_before_commit_can_be_rerun(warehouse, load):
    with pytest.raises(KeyboardInterrupt), warehouse.statement("COPY INTO numbers"):
        load(FILES)
        raise KeyboardInterrupt
    assert numbers(warehouse) == []
    load({})
    assert numbers(warehouse) == [1, 2, 3]


def test_task_retry_does_not_duplicate_rows(spark, warehouse, stage, tmp_path):
    failure_marker = tmp_path / "failed once"

    class FlakyCsvFormat(CsvFormat):
        def split(self, file_path, text):
            yield from super().split(file_path, text)
            if file_path == "long.csv" and not failure_marker.exists():
                failure_marker.touch()
                raise ConnectionResetError

    warehouse.create("lines", "text string")
    files = {"long.csv": "text\n" + f"{'x' * 1000}\n" * 5000, "short.csv": "text\ny"}
    copy_into(
        warehouse,
        "lines",
        list_files(spark, write_files(stage, files)),
        FlakyCsvFormat(),
    )
    assert failure_marker.exists() and warehouse.read("lines").count() == 5001


def test_update_and_compaction_apply_to_loaded_and_appended_rows(
    spark, warehouse, load
):
    load(FILES)
    warehouse.append("numbers", create_df(spark, "n int", [(4,)]))
    warehouse.update("numbers", {"n": "-n"}, where="n > 2")
    load({"more.csv": "n\n5"})
    merge.compact(warehouse, "numbers")
    assert (
        numbers(warehouse) == [-4, -3, 1, 2, 5]
        and len(warehouse.current("numbers").paths) == 1
    )


def test_splits_large_json_array_across_tasks_and_skips_truncated_file(
    spark, warehouse, stage
):
    array = json.dumps(
        [{"n": number, "note": "x" * 100} for number in range(1, 30_001)]
    )
    files = {
        "whole.json": gzip.compress(array.encode()),
        "cut.json": array[:-1],
        "one.json": "7",
    }
    warehouse.create("documents", "v variant, _record_number bigint")
    with configured(spark, {TASK_BYTES_SETTING: 50_000}):
        files_df = list_files(spark, write_files(stage, files))
        copy_into(warehouse, "documents", files_df, JsonFormat(), OnError.SKIP_FILE)
    loaded_df = warehouse.read("documents")
    counts_df = loaded_df.selectExpr("count(*)", "count_if(v:n::int = _record_number)")
    assert_rows(counts_df, [(30_001, 30_000)])
    assert len(loaded_df.inputFiles()) > 1
