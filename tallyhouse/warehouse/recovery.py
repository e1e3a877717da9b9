"""Time travel and table recovery. Existing data directories are reused, so no data is copied."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from tallyhouse.functions.literals import identifier, literal
from tallyhouse.sources.documents import with_json_text
from tallyhouse.warehouse.logs import Snapshot
from tallyhouse.warehouse.tables import TableError, Warehouse


def read_as_of(warehouse: Warehouse, table: str, timestamp: datetime) -> DataFrame:
    """Read the table as of ``timestamp`` (inclusive), which must be within its retention period."""
    _check_within_retention(warehouse, warehouse.current(table), timestamp)
    snapshot = warehouse.newest_snapshot(table, f"committed_at <= {literal(timestamp)}")
    if snapshot is None or snapshot.op == "drop":
        raise TableError(f"table {table} did not exist at {timestamp}")
    return warehouse.read_directories(snapshot.paths, snapshot.schema_ddl)


def read_before(warehouse: Warehouse, table: str, query_id: str | None) -> DataFrame:
    """Read the table as it was immediately before the given statement modified it."""
    snapshot = _get_snapshot_before(warehouse, table, query_id)
    return warehouse.read_directories(snapshot.paths, snapshot.schema_ddl)


def get_statement_changes(
    warehouse: Warehouse, table: str, query_id: str | None
) -> DataFrame:
    """Return the rows a statement 'removed' and 'added', with their counts in ``copies``.

    Use this to preview a rollback. Only directories that differ between snapshots are scanned.
    """
    before = _get_snapshot_before(warehouse, table, query_id)
    after = warehouse.newest_snapshot(table, col("query_id") == query_id)

    def read_path_diff(snapshot: Snapshot, other: Snapshot, sign: int) -> DataFrame:
        paths = sorted(set(snapshot.paths) - set(other.paths))
        df = with_json_text(warehouse.read_directories(paths, snapshot.schema_ddl))
        return df.withColumn("_sign", lit(sign))

    new_df = read_path_diff(after, before, sign=1)
    old_df = read_path_diff(before, after, sign=-1)
    combined_df = new_df.unionByName(old_df, allowMissingColumns=True)
    columns = [identifier(name) for name in combined_df.columns if name != "_sign"]
    net_df = (
        combined_df.groupBy(*columns)
        .agg(expr("sum(_sign) AS _net"))
        .filter("_net != 0")
    )
    change_expr = "if(_net > 0, 'added', 'removed') AS change"
    return net_df.selectExpr(change_expr, "abs(_net) AS copies", *columns)


def roll_back(warehouse: Warehouse, table: str, query_id: str | None) -> None:
    """Restore a table to the snapshot preceding a statement. The rollback is itself reversible."""
    with warehouse.statement(f"RESTORE TABLE {table} BEFORE STATEMENT {query_id}"):
        snapshot = _get_snapshot_before(warehouse, table, query_id)
        warehouse.record(replace(snapshot, op="replace", source_seq=None))


def undrop(warehouse: Warehouse, table: str) -> None:
    """Restore the most recently dropped table with this name, if still within retention."""
    with warehouse.statement(f"UNDROP TABLE {table}"):
        if warehouse.exists(table):
            raise TableError(f"the name {table} is in use")
        drop_snapshot = warehouse.latest(table)
        snapshot = drop_snapshot and warehouse.newest_snapshot(table, "op != 'drop'")
        if snapshot is None:
            raise TableError(f"no table {table} was dropped")
        _check_within_retention(warehouse, drop_snapshot, drop_snapshot.committed_at)
        warehouse.record(replace(snapshot, op="undrop", source_seq=None))


def capture_query_id(
    warehouse: Warehouse,
    pattern: str = "UPDATE%",
    limit: int = 5,
    variable: str = "query_id",
) -> str | None:
    """Find the latest statement LIKE ``pattern`` among this session's last ``limit`` statements.

    Store its query ID in a SQL session variable and return it. The ID is NULL if nothing matches.
    """
    newest_first = [desc("start_time"), desc("seq")]
    jobs_df = warehouse.job_log().filter(col("session_id") == warehouse.session_id)
    matched_df = (
        jobs_df.orderBy(newest_first)
        .limit(limit)
        .filter(col("query_text").like(pattern))
    )
    qualified_name = f"session.{identifier(variable)}"
    spark = warehouse.spark
    spark.sql(f"DECLARE OR REPLACE VARIABLE {qualified_name} STRING")
    spark.sql(
        f"SET VAR {qualified_name} = (SELECT found.query_id FROM {{newest}} AS found)",
        newest=matched_df.orderBy(newest_first).limit(1),
    )
    return spark.sql(f"VALUES ({qualified_name})").first()[0]


def _get_snapshot_before(
    warehouse: Warehouse, table: str, query_id: str | None
) -> Snapshot:
    if query_id is None:
        raise TableError("no statement was given")
    query_filter = f"query_id = {literal(query_id)}"
    change = warehouse.newest_snapshot(table, query_filter)
    if change is None:
        raise TableError(f"statement {query_id} did not change {table}")
    _check_within_retention(warehouse, change, change.committed_at)
    snapshot = warehouse.newest_snapshot(
        table, f"seq < {change.seq} AND NOT {query_filter}"
    )
    if snapshot is None or snapshot.op == "drop":
        raise TableError(f"table {table} did not exist before statement {query_id}")
    return snapshot


def _check_within_retention(
    warehouse: Warehouse, snapshot: Snapshot, timestamp: datetime
) -> None:
    if timestamp + timedelta(hours=snapshot.retention_hours) <= warehouse.clock():
        raise TableError(
            f"{timestamp} is outside the {snapshot.retention_hours} hours of history"
            f" that {snapshot.table_name} keeps"
        )
