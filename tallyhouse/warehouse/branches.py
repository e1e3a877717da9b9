"""Zero-copy clones, namespaces and databases.

A clone references its source's directories, so it costs one log row regardless of table size.
Changes to either table are written to new directories and do not affect the other.

Namespaces are hierarchical: the table ``prod.public.prices`` belongs to the schema ``prod.public``
in the database ``prod``. Operations on a namespace also apply to all nested namespaces.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit, overlay

from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.warehouse.tables import TableError, Warehouse

TABLE_KEY = ["namespace", "table_name"]
COMMIT_ORDER = ["committed_at", "seq"]


def get_live_tables(snapshot_log: DataFrame) -> DataFrame:
    """Return the latest snapshot of each table, excluding dropped tables."""
    return latest_per_key(snapshot_log, TABLE_KEY, COMMIT_ORDER).filter("op != 'drop'")


def list_tables(warehouse: Warehouse, namespace: str) -> DataFrame:
    """Return the latest snapshot of each live table and view in a database or schema."""
    in_namespace = concat("namespace", lit(".")).startswith(f"{namespace.lower()}.")
    return get_live_tables(warehouse.snapshot_log().filter(in_namespace))


def clone_table(warehouse: Warehouse, source: str, target: str) -> None:
    """Create a zero-copy clone of a table. The target must not already exist."""
    with warehouse.statement(f"CREATE TABLE {target} CLONE {source}"):
        if warehouse.exists(target):
            raise TableError(f"table {target} already exists")
        snapshot = warehouse.current(source)
        target_key = dict(zip(TABLE_KEY, warehouse.key(target)))
        warehouse.record(
            replace(snapshot, **target_key, op="clone", source_seq=snapshot.seq)
        )


def clone_namespace(warehouse: Warehouse, source: str, target: str) -> None:
    """Clone a database or schema in one commit. The target namespace must be empty."""
    with warehouse.statement(f"CREATE NAMESPACE {target} CLONE {source}"):
        if not list_tables(warehouse, target).isEmpty():
            raise TableError(f"namespace {target} already has tables")
        if (snapshots := list_tables(warehouse, source)).isEmpty():
            raise TableError(f"namespace {source} has no tables")
        new_namespace = overlay("namespace", lit(target.lower()), 1, len(source))
        overrides = {
            "namespace": new_namespace,
            "op": lit("clone"),
            "source_seq": col("seq"),
        }
        warehouse.record_all(snapshots.withColumns(overrides))


def drop_namespace(warehouse: Warehouse, namespace: str) -> None:
    """Drop all live tables in a database or schema in one commit, if any exist."""
    with warehouse.statement(f"DROP NAMESPACE IF EXISTS {namespace}"):
        if not (snapshots := list_tables(warehouse, namespace)).isEmpty():
            overrides = {"op": lit("drop"), "paths": array(), "source_seq": lit(None)}
            warehouse.record_all(snapshots.withColumns(overrides))
