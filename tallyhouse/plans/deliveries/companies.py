"""Company deliveries: CSV files of new and updated company records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import labelled_union, lookup_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.session import checkpoint
from tallyhouse.sources.formats import CsvFormat
from tallyhouse.sources.loading import LINEAGE_SCHEMA, OnError, copy_into
from tallyhouse.sources.stage import list_files
from tallyhouse.sources.tables import COMPANY_JSON_COLUMNS, COMPANY_TEXT_COLUMNS
from tallyhouse.warehouse.merge import upsert
from tallyhouse.warehouse.tables import Warehouse

COMPANY_TABLE = "company_metadata"
COMPANY_SCHEMA = ", ".join(
    [f"{name} string" for name in COMPANY_TEXT_COLUMNS]
    + [f"{name} variant" for name in COMPANY_JSON_COLUMNS]
)
# Path pattern and file format of the staged company files.
COMPANY_FILE_PATTERN = ".*csv.*"
COMPANY_FORMAT = CsvFormat()

_SECURITY_KEY = ["permid_security_id"]
_DELIVERY_SCHEMA = f"{COMPANY_SCHEMA}, _folder string, {LINEAGE_SCHEMA}"


def load_companies(
    warehouse: Warehouse,
    stage: str,
    table: str = COMPANY_TABLE,
    on_error: OnError = OnError.CONTINUE,
    pattern: str = COMPANY_FILE_PATTERN,
) -> DataFrame:
    """Append the stage's new files to the company table, creating it if needed.

    Returns the load report.
    """
    warehouse.create_if_missing(table, COMPANY_SCHEMA)
    files = list_files(warehouse.spark, stage, pattern)
    return copy_into(warehouse, table, files, COMPANY_FORMAT, on_error)


def merge_companies(
    warehouse: Warehouse, files: DataFrame, table: str = COMPANY_TABLE
) -> DataFrame:
    """Upsert the latest record for each security in ``files`` into the company table atomically.

    Other rows are unchanged. Deliveries are retained in ``<table>__deliveries``, so a late-arriving
    older file cannot overwrite newer data. Returns the merged rows, each with the ``action``
    that produced it.
    """
    deliveries = f"{table}__deliveries"
    with warehouse.statement(f"MERGE INTO {table}"):
        warehouse.create_if_missing(deliveries, _DELIVERY_SCHEMA)
        copy_into(warehouse, deliveries, files, COMPANY_FORMAT, OnError.CONTINUE)
        records = warehouse.read(deliveries).dropna(subset=_SECURITY_KEY)
        paths = files.selectExpr("folder AS _folder", "file_path AS _file_path")
        securities = (
            records.join(paths, paths.columns, "semi").select(*_SECURITY_KEY).distinct()
        )
        records = lookup_join(
            records.drop("_folder"), securities, _SECURITY_KEY, "semi"
        )
        order_cols = ["_modified_at", "_file_path", "_record_number"]
        latest = checkpoint(
            latest_per_key(records, _SECURITY_KEY, order_cols).drop(*order_cols)
        )
        existing_keys = warehouse.read(table).select(*_SECURITY_KEY).distinct()
        upsert(warehouse, table, latest, _SECURITY_KEY)

    incoming_keys = latest.select(*_SECURITY_KEY)
    actions = {
        "updated": incoming_keys.join(existing_keys, _SECURITY_KEY, "semi"),
        "inserted": incoming_keys.join(existing_keys, _SECURITY_KEY, "anti"),
    }
    merged = lookup_join(
        warehouse.read(table), labelled_union("done", actions), _SECURITY_KEY, "left"
    )
    return merged.selectExpr("coalesce(done, 'kept') AS action", "* EXCEPT (done)")
