"""Named copy-on-write Parquet tables backed by immutable data directories.

Each change writes its rows to a new directory, then commits a single log entry listing the
table's current directories. A job that fails before the commit has no effect visible to readers.
Data is never deleted, which makes clones, undrop and time travel cheap.

A warehouse supports concurrent readers and a single writer. Log entries are numbered and never
overwritten, so if two writers conflict, the later commit fails without changing anything.
"""

from __future__ import annotations

import re
import threading
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from urllib.parse import unquote

from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract
from pyspark.sql.types import StructField, StructType

from tallyhouse.filesystem import connect, qualify_path
from tallyhouse.functions import variant
from tallyhouse.functions.literals import identifier
from tallyhouse.session import new_scratch_path
from tallyhouse.warehouse import logs
from tallyhouse.warehouse.logs import Snapshot, TableKey

NULL_PARTITION = "none"

_PARTITION_COLUMN = "_partition"
_BULK_CHANGE_ERROR = (
    "a statement that changes a whole namespace can change nothing else"
)


class TableError(RuntimeError):
    """Raised for a missing table, name conflict, unavailable snapshot or rejected commit."""


@dataclass
class _Statement:
    query_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    changes: list[Snapshot] = field(default_factory=list)
    tables_read: set[str] = field(default_factory=set)
    # New snapshots for an entire namespace, as snapshot log rows.
    bulk_change: DataFrame | None = None


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. This is the default clock."""
    return datetime.now(UTC).replace(tzinfo=None)


def partition_label(partition_by: str) -> Column:
    """Return a column expression for each row's partition name."""
    return expr(f"coalesce(nullif(string({partition_by}), ''), '{NULL_PARTITION}')")


def partition_of(path: str) -> str:
    """Extract the partition name from a data directory path."""
    return unquote(path.partition(f"/{_PARTITION_COLUMN}=")[2])


def tier_of(path: str) -> int:
    """Return a data directory's tier: the number of times its rows have been compacted."""
    match = re.match(r"data/(\d+)-", path)
    return int(match[1]) if match else 0


class Warehouse:
    """A session for the tables under ``root``, which defaults to a new shared directory.

    Table names are case-insensitive and take the form ``table``, ``namespace.table`` or
    ``database.schema.table``. ``cluster_size`` is a label recorded in the job log so that load
    durations can be compared across cluster sizes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        namespace: str = "main",
        clock: Callable[[], datetime] = utc_now,
        cluster_size: str | None = None,
    ):
        variant.allow_duplicate_keys(spark)
        self.spark = spark
        self.root = qualify_path(spark, root or new_scratch_path(spark, "warehouse"))
        self.namespace = namespace.lower()
        self.clock = clock
        self.cluster_size = cluster_size
        self.session_id = uuid.uuid4().hex
        self.last_query_id: str | None = None
        self._user = spark.sparkContext.sparkUser()
        self._snapshots = logs.SnapshotLog(spark, f"{self.root}/snapshot_log")
        self._jobs = logs.Log(spark, f"{self.root}/job_log", logs.JOB_SCHEMA)
        self._views: dict[str, TableKey] = {}
        self._open: _Statement | None = None
        self._lock = threading.RLock()

    # Logs

    def snapshot_log(self) -> DataFrame:
        """Return the commit history of all tables."""
        return self._snapshots.read()

    def job_log(self) -> DataFrame:
        """Return the statement history of all sessions, including status and duration."""
        return self._jobs.read()

    def newest_snapshot(
        self, table: str, condition: Column | str = "true"
    ) -> Snapshot | None:
        """Return the table's latest committed snapshot matching a snapshot log predicate."""
        return self._snapshots.newest(self.key(table), condition)

    # Reading

    def key(self, table: str) -> TableKey:
        """Resolve a table identifier to its namespace and name."""
        namespace, _, name = table.lower().rpartition(".")
        return namespace or self.namespace, name

    def latest(self, table: str) -> Snapshot | None:
        """Return the latest snapshot, including drops and the open statement's staged changes."""
        key = self.key(table)
        with self._lock:
            if self._open is None:
                self._catch_up()
                return self._snapshots.latest(key)
            staged_changes = [
                change for change in self._open.changes if change.key == key
            ]
            return staged_changes[-1] if staged_changes else self._snapshots.latest(key)

    def exists(self, table: str) -> bool:
        """Return whether the table exists and has not been dropped."""
        latest = self.latest(table)
        return latest is not None and latest.op != "drop"

    def current(self, table: str) -> Snapshot:
        """Return the current snapshot of an existing table."""
        if not self.exists(table):
            raise TableError(f"table {table} does not exist")
        return self.latest(table)

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a view, a table or selected table partitions, pinned to the current snapshot."""
        snapshot = self.current(table)
        if self._open is not None:
            self._open.tables_read.add(f"{snapshot.namespace}.{snapshot.table_name}")
        if snapshot.view_sql:
            return self._run_view(snapshot)
        paths = [
            p
            for p in snapshot.paths
            if partitions is None or partition_of(p) in partitions
        ]
        return self.read_directories(paths, snapshot.schema_ddl)

    def partitions(self, table: str) -> set[str]:
        """Return the table's partition names."""
        return set(map(partition_of, self.current(table).paths))

    def read_directories(
        self, paths: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        """Scan data directories. Paths are relative to the warehouse root."""
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{p}" for p in paths)
        )
        # limit(0) marks the relation as empty so the optimizer can eliminate joins against it.
        return df if paths else df.limit(0)

    def register(self, table: str, view: str | None = None) -> str:
        """Register a table or view as a temp view, named ``namespace__table`` by default.

        Return the temp view's name. It tracks this session's changes and is removed on drop.
        """
        view = view or "__".join(self.key(table)).replace(".", "__")
        self.read(table).createOrReplaceTempView(view)
        self._views[view] = self.key(table)
        return view

    def _run_view(self, view: Snapshot) -> DataFrame:
        aliases = {f"t{i}": name for i, name in enumerate(view.view_tables)}
        tables = {
            alias: self.read(f"{view.namespace}.{name}")
            for alias, name in aliases.items()
        }
        ctes = (
            f"{identifier(name)} AS (FROM {{{alias}}})"
            for alias, name in aliases.items()
        )
        query = view.view_sql.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(
            f"WITH {', '.join(ctes)} SELECT * FROM ({query})", **tables
        )

    # Writing

    def create(
        self,
        table: str,
        content: DataFrame | StructType | str,
        or_replace: bool = False,
        partition_by: str | None = None,
        retention_hours: int = logs.DEFAULT_RETENTION_HOURS,
    ) -> None:
        """Create a table from a schema or a DataFrame, which may read from the table it replaces.

        ``partition_by`` is a low-cardinality SQL expression, such as a month. Each partition has
        its own directories, and a merge rewrites only the affected ones.
        """
        with self.statement(
            f"CREATE {'OR REPLACE ' if or_replace else ''}TABLE {table}"
        ):
            if self.exists(table) and not or_replace:
                raise TableError(f"table {table} already exists")
            logs.check_retention(retention_hours)
            paths = []
            if isinstance(content, DataFrame):
                paths = self._write_partitions(content, partition_by, tier=0)
                content = content.schema
            if isinstance(content, StructType):
                content = StructType(
                    [StructField(f.name, f.dataType) for f in content]
                ).toDDL()
            op = "replace" if self.exists(table) else "create"
            self.record(
                Snapshot(
                    *self.key(table), op, paths, content, partition_by, retention_hours
                )
            )

    def create_view(self, view: str, query: str, tables: Sequence[str]) -> None:
        """Create or replace a view defined by a SQL ``query`` over ``tables`` in its namespace.

        Only the definition is persisted. Later sessions can read the view, and its tables are
        resolved at read time. In a cloned namespace, the view reads the cloned tables.
        """
        with self.statement(f"CREATE OR REPLACE VIEW {view}"):
            if self.exists(view) and not self.current(view).view_sql:
                raise TableError(f"{view} is a table")
            op = "replace" if self.exists(view) else "create"
            snapshot = Snapshot(
                *self.key(view), op, [], "", view_sql=query, view_tables=list(tables)
            )
            self.record(
                replace(snapshot, schema_ddl=self._run_view(snapshot).schema.toDDL())
            )

    def create_if_missing(
        self, table: str, schema: StructType | str, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists(table):
            self.create(table, schema, partition_by=partition_by)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name and casting them to the table's types."""
        with self.statement(f"INSERT INTO {table}"):
            self.attach(table, self.write_for(table, df))

    def attach(self, table: str, paths: Sequence[str]) -> None:
        """Add existing data directories to a table."""
        with self.statement(f"INSERT INTO {table}"):
            self.change(table, "load", [*self.current(table).paths, *paths])

    def update(
        self, table: str, values: Mapping[str, str], where: str | None = None
    ) -> None:
        """Set columns to SQL expressions in rows matching ``where``, or in all rows if omitted.

        Only directories containing matching rows are rewritten.
        """
        assignments = ", ".join(f"{name} = {value}" for name, value in values.items())
        query_text = f"UPDATE {table} SET {assignments}" + (
            f" WHERE {where}" if where else ""
        )
        with self.statement(query_text):
            snapshot = self.current(table)
            affected_paths = (
                self._directories_with(table, where) if where else set(snapshot.paths)
            )
            if where and not affected_paths:
                return
            update_exprs = {
                name: expr(
                    f"if({where}, {value}, {identifier(name)})" if where else value
                )
                for name, value in values.items()
            }
            df = self.read_directories(sorted(affected_paths), snapshot.schema_ddl)
            if unknown_cols := {name.lower() for name in values} - {
                c.lower() for c in df.columns
            }:
                raise TableError(f"table {table} has no column {min(unknown_cols)}")
            unchanged_paths = [
                path for path in snapshot.paths if path not in affected_paths
            ]
            self.change(
                table,
                "update",
                unchanged_paths + self.write_for(table, df.withColumns(update_exprs)),
            )

    def truncate(self, table: str) -> None:
        """Remove all rows, keeping the schema. Previously loaded files can be loaded again."""
        with self.statement(f"TRUNCATE TABLE {table}"):
            self.change(table, "truncate", [], load_reports=[])

    def drop(self, table: str) -> None:
        """Mark a table as dropped and free its name for reuse."""
        with self.statement(f"DROP TABLE {table}"):
            self.change(table, "drop", [])

    def write_for(self, table: str, df: DataFrame, tier: int = 0) -> list[str]:
        """Write rows using the table's schema and partitioning, without committing them."""
        snapshot = self.current(table)
        cast_exprs = (
            f"CAST({identifier(f.name)} AS {f.dataType.simpleString()}) AS {identifier(f.name)}"
            for f in StructType.fromDDL(snapshot.schema_ddl)
        )
        return self._write_partitions(
            df.selectExpr(*cast_exprs), snapshot.partition_by, tier
        )

    def write_directories(
        self, df: DataFrame, partition_col: str | None = None, tier: int = 0
    ) -> dict[str, str]:
        """Write rows to one directory per ``partition_col`` value, without committing them.

        Return the paths keyed by partition value. Unpartitioned output has the single key ''.
        """
        directory = f"data/{tier}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{directory}", partitionBy=partition_col)
        if partition_col is None:
            return {"": directory}
        filesystem, fs_path = connect(f"{self.root}/{directory}")
        names = sorted(
            entry.base_name for entry in filesystem.get_file_info(FileSelector(fs_path))
        )
        return {
            unquote(name.removeprefix(f"{partition_col}=")): f"{directory}/{name}"
            for name in names
            if name.startswith(f"{partition_col}=")
        }

    def _write_partitions(
        self, df: DataFrame, partition_by: str | None, tier: int
    ) -> list[str]:
        if partition_by is None:
            return list(self.write_directories(df, tier=tier).values())
        labeled_df = df.withColumn(_PARTITION_COLUMN, partition_label(partition_by))
        return list(
            self.write_directories(labeled_df, _PARTITION_COLUMN, tier).values()
        )

    def _directories_with(self, table: str, condition: str) -> set[str]:
        if not self.current(table).paths:
            return set()
        directory = regexp_extract("_metadata.file_path", ".*/(data/.+)/[^/]+", 1)
        paths_df = self.read(table).filter(condition).select(directory).distinct()
        return {unquote(row[0]) for row in paths_df.collect()}

    # Committing

    @contextmanager
    def statement(self, query_text: str) -> Iterator[str]:
        """Yield a query ID, then commit the block's changes atomically or discard them on error.

        Nested statements join the enclosing statement.
        """
        with self._lock:
            if self._open is not None:
                yield self._open.query_id
                return
            self._catch_up()
            statement = self._open = _Statement()
            start_time, timer_start, status = self.clock(), time.monotonic(), "failed"
            try:
                yield statement.query_id
                self._commit(statement)
                status = "success"
            finally:
                self._open = None
                elapsed_ms = int((time.monotonic() - timer_start) * 1000)
                self._log_job(statement, query_text, start_time, status, elapsed_ms)
            self._refresh_views()

    def change(
        self, table: str, op: str, paths: list[str], **overrides: object
    ) -> None:
        """Stage new paths and other ``Snapshot`` fields for a table in the open statement."""
        if self.current(table).view_sql and op != "drop":
            raise TableError(f"{table} is a view")
        overrides = {"source_seq": None, "built_from": None} | overrides
        self.record(replace(self.current(table), op=op, paths=paths, **overrides))

    def record(self, snapshot: Snapshot) -> None:
        """Stage a complete table snapshot in the open statement."""
        self._open.changes.append(snapshot)

    def record_all(self, snapshots_df: DataFrame) -> None:
        """Stage table snapshots in bulk. This must be the statement's only change."""
        if self._open.bulk_change is not None:
            raise TableError(_BULK_CHANGE_ERROR)
        self._open.bulk_change = snapshots_df

    def changed_tables(self) -> set[str]:
        """Return the tables modified so far by the open statement."""
        return {".".join(change.key) for change in self._open.changes}

    def _commit(self, statement: _Statement) -> None:
        if statement.changes and statement.bulk_change is not None:
            raise TableError(_BULK_CHANGE_ERROR)
        try:
            if statement.changes:
                self._snapshots.commit(
                    statement.changes, statement.query_id, self.clock()
                )
            elif statement.bulk_change is not None:
                self._snapshots.commit_rows(
                    statement.bulk_change, statement.query_id, self.clock()
                )
        except FileExistsError:
            raise TableError(
                "another session wrote meanwhile; nothing was changed"
            ) from None

    def _log_job(
        self,
        statement: _Statement,
        query_text: str,
        start_time: datetime,
        status: str,
        elapsed_ms: int,
    ) -> None:
        job = {
            "seq": time.time_ns(),
            "session_id": self.session_id,
            "query_id": statement.query_id,
            "query_text": query_text,
            "start_time": start_time,
            "user_name": self._user,
            "warehouse_size": self.cluster_size,
            "status": status,
            "elapsed_ms": elapsed_ms,
            "tables_read": sorted(statement.tables_read),
        }
        self._jobs.add(statement.query_id, [job])
        self.last_query_id = statement.query_id

    def _catch_up(self) -> None:
        if self._snapshots.catch_up():
            self._refresh_views()

    def _refresh_views(self) -> None:
        for view, key in self._views.items():
            try:
                self.read(".".join(key)).createOrReplaceTempView(view)
            except TableError:
                self.spark.catalog.dropTempView(view)
