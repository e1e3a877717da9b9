"""Input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.filesystem import qualify_path
from tallyhouse.functions.literals import literal
from tallyhouse.session import new_scratch_path

COMPANY_TEXT_COLUMNS = (
    "company_id",
    "company_name",
    "permid_security_id",
    "primary_ticker",
    "security_name",
    "asset_class",
    "primary_exchange_code",
    "primary_exchange_name",
    "security_status",
)
# Three parallel JSON arrays, with one element per listing of the security.
COMPANY_JSON_COLUMNS = ("global_tickers", "exchange_code", "permid_quote_id")

_FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, codec string, body string"
_DOCUMENTS_SCHEMA = "doc_id bigint, sender string, received_at timestamp_ntz, v string"
_VALIDITY_PERIOD_SCHEMA = "valid_from timestamp_ntz, valid_to timestamp_ntz"
_PRIVILEGE_SCHEMA = (
    "role string, privilege string, object_type string, object_name string"
)

SCHEMAS = {
    "company_files": _FILES_SCHEMA,
    "filing_files": _FILES_SCHEMA,
    "company_metadata": ", ".join(
        f"{name} string" for name in COMPANY_TEXT_COLUMNS + COMPANY_JSON_COLUMNS
    ),
    "sec_filings_index": _DOCUMENTS_SCHEMA,
    "sec_filings_attributes": _DOCUMENTS_SCHEMA,
    "stock_price_timeseries": (
        "ticker string, date date, variable_name string, value double, received_at timestamp_ntz"
    ),
    "job_log": (
        "seq bigint, session_id string, query_id string, query_text string,"
        " start_time timestamp_ntz, user_name string, role string, warehouse_name string,"
        " warehouse_size string, status string, elapsed_ms bigint, bytes_scanned bigint,"
        " tables_read array<string>"
    ),
    "snapshot_log": (
        "seq bigint, query_id string, namespace string, table_name string, op string,"
        " paths array<string>, schema_ddl string, committed_at timestamp_ntz, source_seq bigint"
    ),
    "role_members": f"user_name string, role string, {_VALIDITY_PERIOD_SCHEMA}",
    "role_grants": f"{_PRIVILEGE_SCHEMA}, {_VALIDITY_PERIOD_SCHEMA}",
    "access_requests": f"request_id bigint, ts timestamp_ntz, user_name string, {_PRIVILEGE_SCHEMA}",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def register_external_table(
    spark: SparkSession, data_dir: str, name: str, database: str
) -> str:
    """Register an external table in the catalog and return its qualified name.

    Use this to read data owned by another team without copying it. The database name is suffixed
    with a hash of the directory path, so one session can register several data directories.
    """
    folder = qualify_path(spark, data_dir)
    database = f"{database}_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
    table = f"{database}.{name}"
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)
    else:
        database_location = literal(
            qualify_path(spark, new_scratch_path(spark, "database"))
        )
        table_location = literal(get_table_path(folder, name))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {database_location}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({SCHEMAS[name]})"
            f" USING parquet LOCATION {table_location}"
        )
    return table
