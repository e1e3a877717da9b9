"""The warehouse's snapshot and job logs, both stored as regular Parquet tables.

``snapshot_log`` has one row per table change, listing the table's directories after that change.
``job_log`` has one row per statement. Entries are published atomically and never overwritten.
Most are too small to justify a Spark job, so they are written directly with PyArrow.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.filesystem import connect, publish_atomically
from tallyhouse.functions.literals import literal
from tallyhouse.operators.windows import with_running_sum

DEFAULT_RETENTION_HOURS = 24
MAX_RETENTION_HOURS = 90 * 24

# A snapshot's seq is its commit number times this value, plus its position within the commit.
_SEQ_PER_COMMIT = 1_000_000_000

# A table's namespace and name.
TableKey = tuple[str, str]

SNAPSHOT_SCHEMA = pa.schema(
    {
        "seq": pa.int64(),
        "query_id": pa.string(),
        "namespace": pa.string(),
        "table_name": pa.string(),
        "op": pa.string(),
        "paths": pa.list_(pa.string()),
        "schema_ddl": pa.string(),
        "committed_at": pa.timestamp("us"),
        "source_seq": pa.int64(),
        "load_reports": pa.list_(pa.string()),
        "partition_by": pa.string(),
        "retention_hours": pa.int64(),
        "built_from": pa.string(),
        "view_sql": pa.string(),
        "view_tables": pa.list_(pa.string()),
    }
)
JOB_SCHEMA = pa.schema(
    {
        "seq": pa.int64(),
        "session_id": pa.string(),
        "query_id": pa.string(),
        "query_text": pa.string(),
        "start_time": pa.timestamp("us"),
        "user_name": pa.string(),
        "warehouse_size": pa.string(),
        "status": pa.string(),
        "elapsed_ms": pa.int64(),
        "tables_read": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Snapshot:
    """One row of the snapshot log: a table's complete state after a change."""

    namespace: str
    table_name: str
    op: str
    paths: list[str]
    schema_ddl: str
    partition_by: str | None = None
    retention_hours: int = DEFAULT_RETENTION_HOURS
    # For a clone, the sequence number of the source snapshot.
    source_seq: int | None = None
    # For a materialized view, a JSON description of its query and input.
    built_from: str | None = None
    # For a view, its query and the tables it references in its own namespace.
    view_sql: str | None = None
    view_tables: list[str] = field(default_factory=list)
    # Directories containing the file load history. Storing them in the snapshot keeps the history
    # consistent with the data across clones, rollbacks and truncations.
    load_reports: list[str] = field(default_factory=list)
    # The following three fields are set at commit time.
    seq: int | None = None
    query_id: str | None = None
    committed_at: datetime | None = None

    @property
    def key(self) -> TableKey:
        """The namespace and name of this snapshot's table."""
        return self.namespace, self.table_name


def check_retention(hours: int) -> int:
    """Validate and return a retention period."""
    if not 0 <= hours <= MAX_RETENTION_HOURS:
        raise ValueError(
            f"retention must be 0 to {MAX_RETENTION_HOURS} hours, not {hours}"
        )
    return hours


class Log:
    """An append-only log stored as a directory of immutable Parquet entries."""

    def __init__(self, spark: SparkSession, folder: str, schema: pa.Schema):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._columns = from_arrow_schema(schema, prefer_timestamp_ntz=True)
        self._filesystem, self._path = connect(folder)
        self._filesystem.create_dir(self._path)

    def read(self) -> DataFrame:
        """Read the full log as a DataFrame."""
        reader = self._spark.read.schema(self._columns)
        return reader.parquet(self._folder, recursiveFileLookup=True)

    def names(self) -> list[str]:
        """Return the names of all entries."""
        files = self._filesystem.get_file_info(FileSelector(self._path))
        return [
            f.base_name.removesuffix(".parquet")
            for f in files
            if f.extension == "parquet"
        ]

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        file_info = self._filesystem.get_file_info(f"{self._path}/{name}.parquet")
        return file_info.type != FileType.NotFound

    def entry(self, name: str) -> list[dict]:
        """Read the rows of an entry that was written directly with PyArrow."""
        path = f"{self._path}/{name}.parquet"
        return pq.read_table(path, filesystem=self._filesystem).to_pylist()

    def add(self, name: str, rows: list[dict] | DataFrame) -> None:
        """Write an entry to a hidden path and publish it atomically. Raise if it already exists."""
        temp_name = f".{uuid.uuid4().hex}"
        target = f"{self._folder}/{name}.parquet"
        if isinstance(rows, DataFrame):
            rows.to(self._columns).write.parquet(f"{self._folder}/{temp_name}")
            publish_atomically(self._spark, f"{self._folder}/{temp_name}", target)
            return
        path = f"{self._path}/{temp_name}"
        pq.write_table(
            pa.Table.from_pylist(rows, self._schema), path, filesystem=self._filesystem
        )
        try:
            publish_atomically(self._spark, f"{self._folder}/{temp_name}", target)
        finally:
            if self._filesystem.get_file_info(path).is_file:
                self._filesystem.delete_file(path)


class SnapshotLog(Log):
    """A session's view of the snapshot log. Each entry is a commit, numbered from 0."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, SNAPSHOT_SCHEMA)
        self._next_commit = 0
        # Cache of the latest snapshot per table. It is complete if this session made every commit.
        self._latest: dict[TableKey, Snapshot | None] = {}
        self._has_met_all = True

    def newest(
        self, key: TableKey, condition: Column | str = "true"
    ) -> Snapshot | None:
        """Query the log for a table's latest snapshot that matches ``condition``."""
        table_filter = (col("namespace") == key[0]) & (col("table_name") == key[1])
        row = (
            self.read()
            .where(table_filter)
            .where(condition)
            .orderBy(desc("seq"))
            .first()
        )
        return Snapshot(**row.asDict()) if row else None

    def latest(self, key: TableKey) -> Snapshot | None:
        """Return a table's latest snapshot, using the cache when possible."""
        if key not in self._latest and not self._has_met_all:
            self._latest[key] = self.newest(key)
        return self._latest.get(key)

    def catch_up(self) -> bool:
        """If other sessions have committed, advance past their commits and invalidate the cache."""
        if is_stale := self.has(str(self._next_commit)):
            self._next_commit = max(map(int, self.names())) + 1
            self._latest.clear()
            self._has_met_all = False
        return is_stale

    def commit(self, snapshots: list[Snapshot], query_id: str, now: datetime) -> None:
        """Commit snapshots atomically, or raise ``FileExistsError`` if this session is stale."""
        numbered = enumerate(snapshots, self._next_commit * _SEQ_PER_COMMIT)
        snapshots = [
            replace(s, seq=seq, query_id=query_id, committed_at=now)
            for seq, s in numbered
        ]
        self.add(str(self._next_commit), [asdict(snapshot) for snapshot in snapshots])
        self._next_commit += 1
        self._latest.update({snapshot.key: snapshot for snapshot in snapshots})

    def commit_rows(self, snapshots: DataFrame, query_id: str, now: datetime) -> None:
        """Like :meth:`commit`, but write with Spark to support any number of snapshots."""
        metadata = {"query_id": lit(query_id), "committed_at": expr(literal(now))}
        order_by = ["namespace", "table_name"]
        numbered_df = with_running_sum(
            snapshots.withColumns(metadata), ["query_id"], order_by, "place", lit(1)
        )
        seq = col("place") + self._next_commit * _SEQ_PER_COMMIT
        self.add(str(self._next_commit), numbered_df.withColumn("seq", seq))
        self.catch_up()
