"""Atomic, restartable and idempotent bulk loads from a stage into a warehouse table.

A load adds its rows and its report to the target's state, and its bad records to the companion
table ``<table>__rejects``, all in one commit.
"""

from __future__ import annotations

import logging
from enum import Enum

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyhouse.functions.literals import identifier
from tallyhouse.session import checkpoint
from tallyhouse.sources.formats import CsvFormat, JsonFormat
from tallyhouse.sources.stage import LISTING_COLUMNS, LISTING_SCHEMA
from tallyhouse.warehouse.tables import Warehouse

logger = logging.getLogger(__name__)

# Optional source metadata columns, populated for each row if the table declares them.
LINEAGE_COLUMNS = ("_folder", "_file_path", "_record_number", "_modified_at")
LINEAGE_SCHEMA = "_file_path string, _record_number bigint, _modified_at timestamp_ntz"

# Classifies each parsed row as a good record, a bad record or a file's trailer row.
_OUTCOME = "if(_field_count IS NULL, 'file', if(_bad_column IS NULL, 'good', 'bad')) AS _outcome"
REPORT_SCHEMA = (
    f"{LISTING_SCHEMA}, status string, record_count bigint, short_records bigint,"
    " long_records bigint, good_records bigint, bad_records bigint, error string,"
    " rows_loaded bigint"
)


class OnError(Enum):
    """How a load handles bad records. Truncated and non-UTF-8 files are never loaded."""

    CONTINUE = "skip the record"
    SKIP_FILE = "skip its file"
    ABORT = "load nothing"


class LoadError(RuntimeError):
    """Raised when a load is aborted. No changes are committed."""


def copy_into(
    warehouse: Warehouse,
    table: str,
    files: DataFrame,
    file_format: CsvFormat | JsonFormat,
    on_error: OnError = OnError.ABORT,
    force: bool = False,
) -> DataFrame:
    """Append the listed files to an existing table, and return a report with one row per file.

    Previously loaded files are skipped, unless ``force`` is set or the table has since been
    truncated or replaced. A failed file is retried once it has been modified.

    The files are parsed in a single pass that writes good and bad records to separate directories,
    which are then attached directly to the target and reject tables.
    """
    with warehouse.statement(f"COPY INTO {table} ON_ERROR = {on_error.name}"):
        target = warehouse.current(table)
        target_schema = StructType.fromDDL(target.schema_ddl)
        file_schema = StructType(
            [field for field in target_schema if field.name not in LINEAGE_COLUMNS]
        )
        if target.load_reports and not force:
            files = checkpoint(
                _filter_new_files(files, get_load_history(warehouse, table))
            )
            if files.isEmpty():
                return warehouse.read_directories([], REPORT_SCHEMA)
        records = file_format.read(files, file_schema).selectExpr(
            "* EXCEPT (_record, _layout)",
            "if(_bad_column IS NOT NULL, _record, NULL) AS _record",
        )
        outcome_paths = warehouse.write_directories(
            records.selectExpr("*", _OUTCOME), "_outcome"
        )
        reject_table = f"{table}__rejects"
        if not (target.load_reports and warehouse.exists(reject_table)):
            warehouse.create(reject_table, records.schema, or_replace=True)
        if not outcome_paths:
            return warehouse.read_directories([], REPORT_SCHEMA)

        parsed_df = warehouse.read_directories(
            list(outcome_paths.values()), records.schema
        )
        report_paths = warehouse.write_directories(
            _build_load_report(parsed_df, len(file_schema), on_error)
        ).values()
        report = warehouse.read_directories(list(report_paths), REPORT_SCHEMA)
        totals = _validate_load(table, report, on_error)

        paths = [outcome_paths["good"]] if "good" in outcome_paths else []
        if totals.rows_loaded < totals.good_records or target.partition_by:
            failed_files = report.filter("status = 'failed'").selectExpr(
                "file_path AS _file_path"
            )
            valid_df = warehouse.read_directories(paths, records.schema)
            paths = warehouse.write_for(
                table, valid_df.join(failed_files, "_file_path", "anti")
            )
        warehouse.change(
            table,
            "load",
            target.paths + paths,
            load_reports=[*target.load_reports, *report_paths],
        )
        if "bad" in outcome_paths:
            warehouse.attach(reject_table, [outcome_paths["bad"]])
    return report


def query_files(
    files: DataFrame, file_format: CsvFormat | JsonFormat, schema_ddl: str
) -> DataFrame:
    """Query the files' valid records without loading them. An unreadable file fails the query."""
    schema = StructType.fromDDL(schema_ddl)
    is_record = "if(_error IS NULL, _record IS NOT NULL, raise_error(_file_path || ': ' || _error))"
    return (
        file_format.read(files, schema)
        .filter(f"{is_record} AND _bad_column IS NULL")
        .selectExpr(
            "_file_path AS file_path",
            "_record_number AS record_number",
            "_record AS record_text",
            "_field_count AS field_count",
            *map(identifier, schema.names),
        )
    )


def get_load_history(
    warehouse: Warehouse, table: str, recount: bool = False
) -> DataFrame:
    """Return the reports of the loads that produced a table's current state.

    With ``recount``, ``rows_loaded`` is the number of rows from each file currently in the table.
    This requires the table to have a ``_file_path`` column.
    """
    reports = warehouse.read_directories(
        warehouse.current(table).load_reports, REPORT_SCHEMA
    )
    if not recount:
        return reports
    row_counts = warehouse.read(table).groupBy(expr("_file_path AS file_path")).count()
    return reports.join(row_counts, "file_path", "left").selectExpr(
        "* EXCEPT (rows_loaded, count)", "coalesce(count, 0) AS rows_loaded"
    )


def get_rejected_records(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the location, cause and content of records rejected since the table was last reset."""
    return warehouse.read(f"{table}__rejects").selectExpr(
        "_file_path AS file_path",
        "_record_number AS record_number",
        "_bad_column AS column_name",
        "_bad_text AS field_text",
        "_field_count AS field_count",
        "_record AS record_text",
        "struct(* EXCEPT (_folder, _file_path, _size_bytes, _modified_at, _record_number, _record,"
        " _error, _field_count, _bad_column, _bad_text)) AS fields",
    )


def _filter_new_files(files: DataFrame, load_history: DataFrame) -> DataFrame:
    join_condition = """staged.folder = seen.folder AND staged.file_path = seen.file_path
        AND (seen.status = 'loaded'
            OR staged.size_bytes = seen.size_bytes AND staged.modified_at = seen.modified_at)"""
    return files.alias("staged").join(
        load_history.alias("seen"), expr(join_condition), "anti"
    )


def _build_load_report(
    records: DataFrame, column_count: int, on_error: OnError
) -> DataFrame:
    records = records.selectExpr("*", _OUTCOME)
    counts = records.groupBy(
        *(expr(f"_{name} AS {name}") for name in LISTING_COLUMNS)
    ).agg(
        expr("max(_record_number) FILTER (WHERE _outcome = 'file') AS record_count"),
        expr(f"count_if(_field_count < {column_count}) AS short_records"),
        expr(f"count_if(_field_count > {column_count}) AS long_records"),
        expr("count_if(_outcome = 'good') AS good_records"),
        expr("count_if(_outcome = 'bad') AS bad_records"),
        expr("max(_error) AS error"),
    )
    is_loadable = (
        "error IS NULL"
        if on_error is OnError.CONTINUE
        else "error IS NULL AND bad_records = 0"
    )
    return counts.selectExpr(
        *LISTING_COLUMNS,
        f"if({is_loadable}, 'loaded', 'failed') AS status",
        f"* EXCEPT ({', '.join(LISTING_COLUMNS)})",
        f"if({is_loadable}, good_records, 0L) AS rows_loaded",
    )


def _validate_load(table: str, report: DataFrame, on_error: OnError) -> Row:
    """Log and return the load's totals, or raise ``LoadError`` if the load must be aborted."""
    counts_reconcile = (
        "(error IS NOT NULL OR good_records + bad_records <=> record_count)"
    )
    totals = report.selectExpr(
        "count(*) AS files",
        "count_if(status = 'failed') AS failed_files",
        "coalesce(sum(good_records), 0) AS good_records",
        "coalesce(sum(bad_records), 0) AS bad_records",
        "coalesce(sum(rows_loaded), 0) AS rows_loaded",
        "min(file_path) FILTER (WHERE status = 'failed') AS first_failed",
        f"min(file_path) FILTER (WHERE NOT {counts_reconcile}) AS unbalanced",
    ).first()
    if totals.unbalanced is not None:
        raise LoadError(
            f"the good and bad records of {totals.unbalanced} are not all those read"
        )
    if totals.failed_files and on_error is OnError.ABORT:
        raise LoadError(f"{totals.first_failed} is unreadable or has a bad record")
    logger.info(
        "%(table)s: %(rows_loaded)d rows loaded from %(files)d files;"
        " %(bad_records)d bad records, %(failed_files)d failed files",
        totals.asDict() | {"table": table},
    )
    return totals
