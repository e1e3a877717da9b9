"""Result caching and materialized views, stored with the lineage of their inputs."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.variant import END_SENTINEL
from tallyhouse.warehouse.logs import Log
from tallyhouse.warehouse.tables import Warehouse

RESULT_LIFETIME = timedelta(hours=24)

_RESULT_SCHEMA = pa.schema(
    {
        "computed_at": pa.timestamp("us"),
        "built_from": pa.string(),
        "path": pa.string(),
        "schema_ddl": pa.string(),
    }
)
# Matches the parts of a query plan that vary between runs.
_VOLATILE_PLAN_PATTERN = re.compile(rf'"id":\d+,"jvmId":"[^"]*"|{END_SENTINEL}')


@dataclass(frozen=True)
class ReportResult:
    """A report's rows and whether they were served from the cache."""

    rows: DataFrame
    reused: bool


def serve_report(
    warehouse: Warehouse,
    name: str,
    report: Callable[..., DataFrame],
    inputs: Sequence[str],
    parameters: Mapping[str, object] | None = None,
    ttl: timedelta = RESULT_LIFETIME,
) -> ReportResult:
    """Return ``report(*input tables, **parameters)``, computing it only on a cache miss.

    Any session can reuse a result if the name, parameters and input table states match and it
    was computed less than ``ttl`` ago. Cache hits do not extend the TTL. Results are stored
    separately from the tables, so serving a report never conflicts with the writer.
    """
    parameters = dict(parameters or {})
    request = {
        "report": name,
        "parameters": parameters,
        "inputs": [*map(warehouse.key, inputs)],
    }
    with warehouse.statement(f"SELECT {_to_json(request)}"):
        cache_key = _to_json(
            request
            | {"states": [_get_table_state(warehouse, source) for source in inputs]}
        )
        cache_dir = f"{warehouse.root}/results/{_digest(cache_key)}"
        cache_log = Log(warehouse.spark, cache_dir, _RESULT_SCHEMA)
        now = warehouse.clock()
        entry = (
            cache_log.entry(max(entry_names))[0]
            if (entry_names := cache_log.names())
            else None
        )
        if not (cache_hit := entry is not None and now - entry["computed_at"] < ttl):
            result_df = report(*map(warehouse.read, inputs), **parameters)
            entry = {
                "computed_at": now,
                "built_from": cache_key,
                "path": warehouse.write_directories(result_df)[""],
                "schema_ddl": result_df.schema.toNullable().toDDL(),
            }
            cache_log.add(f"{now:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex}", [entry])
    return ReportResult(
        warehouse.read_directories([entry["path"]], entry["schema_ddl"]), cache_hit
    )


@dataclass(frozen=True)
class MaterializedView:
    """A single-table query whose result is stored as the table ``name`` and updated on refresh.

    Set ``row_wise`` if the query transforms each source row independently, as a typed view does.
    Refreshes after appends are then incremental and process only the new rows.
    """

    name: str
    source: str
    query: Callable[[DataFrame], DataFrame]
    row_wise: bool = False

    def is_stale(self, warehouse: Warehouse) -> bool:
        """Return whether the materialized table is missing or its query or source has changed."""
        return self._built_from(warehouse) != self._recipe(warehouse)

    def refresh(self, warehouse: Warehouse) -> None:
        """Atomically create or refresh the materialized table."""
        with warehouse.statement(f"REFRESH MATERIALIZED VIEW {self.name}"):
            previous = self._built_from(warehouse)
            current = self._recipe(warehouse)
            if previous == current:
                return
            if self.row_wise and previous and _is_append_only_change(previous, current):
                new_paths = sorted(set(current["paths"]) - set(previous["paths"]))
                new_df = self.query(
                    warehouse.read_directories(new_paths, current["schema"])
                )
                paths = warehouse.current(self.name).paths + warehouse.write_for(
                    self.name, new_df
                )
                warehouse.change(self.name, "load", paths, built_from=_to_json(current))
            else:
                _store_result(
                    warehouse,
                    self.name,
                    self.query(warehouse.read(self.source)),
                    _to_json(current),
                )

    def _recipe(self, warehouse: Warehouse) -> dict:
        """Return the source state and a hash of the query's analyzed plan over an empty source."""
        source_state = _get_table_state(warehouse, self.source)
        query_df = self.query(warehouse.read_directories([], source_state["schema"]))
        plan = query_df._jdf.queryExecution().analyzed().toJSON()
        return source_state | {"query": _digest(_VOLATILE_PLAN_PATTERN.sub("", plan))}

    def _built_from(self, warehouse: Warehouse) -> dict | None:
        built_from = (
            warehouse.exists(self.name) and warehouse.current(self.name).built_from
        )
        return json.loads(built_from) if built_from else None


def _to_json(value: object) -> str:
    return json.dumps(value, sort_keys=True, default=repr)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _get_table_state(warehouse: Warehouse, table: str) -> dict:
    """Fingerprint a table's contents. Directories are immutable, so paths identify the data."""
    snapshot = warehouse.current(table)
    upstream = [
        _get_table_state(warehouse, f"{snapshot.namespace}.{name}")
        for name in snapshot.view_tables
    ]
    return {
        "paths": snapshot.paths,
        "schema": snapshot.schema_ddl,
        "view": [snapshot.view_sql, *upstream],
    }


def _is_append_only_change(previous: dict, current: dict) -> bool:
    return previous | {"paths": current["paths"]} == current and set(
        previous["paths"]
    ) <= set(current["paths"])


def _store_result(
    warehouse: Warehouse, table: str, df: DataFrame, built_from: str
) -> None:
    warehouse.create(table, df.schema, or_replace=True)
    warehouse.change(
        table, "load", warehouse.write_for(table, df), built_from=built_from
    )
