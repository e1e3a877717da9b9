"""Merge changed rows into a warehouse table, rewriting only the affected partitions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Hashable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, concat_ws, lit, octet_length

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.session import checkpoint, estimate_size_bytes
from tallyhouse.warehouse.tables import (
    NULL_PARTITION,
    Warehouse,
    partition_label,
    partition_of,
    tier_of,
)

# Broadcast threshold for the changed keys, including per-key overhead.
BROADCAST_KEY_BYTES = 64 << 20
_BYTES_PER_KEY = 100
# Number of directories in one partition and tier that triggers compaction into the next tier.
DIRECTORIES_PER_TIER = 8


def by_month(date_col: str) -> str:
    """Return a ``partition_by`` expression for the month of a date or ``timestamp_ntz``."""
    return f"trunc(date({date_col}), 'month')"


def by_period_and_bucket(period: str, keys: Sequence[str], buckets: int) -> str:
    """Return a ``partition_by`` expression, ``<period>_<bucket>``, that hash-buckets each period.

    A late row then rewrites only one bucket of its period. Aim for at most 1 GB per bucket.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {buckets:d})"
    return f"concat(coalesce(string({period}), '{NULL_PARTITION}'), '_', {bucket_expr})"


def get_affected_partitions(
    warehouse: Warehouse, table: str, df: DataFrame
) -> set[str]:
    """Return the table partitions that the rows of ``df`` belong to ('' if unpartitioned)."""
    return {row[0] for row in df.select(_label(warehouse, table)).distinct().collect()}


def merge_into(
    warehouse: Warehouse,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    keeps_others: bool = False,
    costly: bool = False,
) -> None:
    """Replace existing rows that match ``changes`` on ``keys`` with ``combine(matched, changes)``.

    Unmatched rows in the affected partitions are copied unchanged, without a shuffle if the changed
    keys can be broadcast. Key comparison is null-safe. A row's key must determine its partition.
    ``changes`` is read more than once, so set ``costly`` if it is expensive to compute. It is then
    checkpointed, and its metrics are collected in the same pass.

    Set ``keeps_others`` if ``combine`` passes unmatched rows through unchanged. Changes that exceed
    the broadcast threshold or the size of the existing data are then combined with entire
    partitions, which saves two joins and a second scan.
    """
    with warehouse.statement(f"MERGE INTO {table}"):
        key_bytes = octet_length(concat_ws("", *keys)) + _BYTES_PER_KEY
        metric_exprs = (
            collect_set(_label(warehouse, table)).alias("partitions"),
            F.sum(key_bytes).alias("size"),
        )
        if costly:
            observation = Observation()
            changes = checkpoint(changes.observe(observation, *metric_exprs))
            metrics = observation.get
        else:
            metrics = changes.agg(*metric_exprs).first()
        partitions = set(metrics["partitions"])
        total_key_bytes = metrics["size"] or 0
        existing_df, keys_df = warehouse.read(table, partitions), changes.select(*keys)
        can_broadcast_keys = total_key_bytes <= BROADCAST_KEY_BYTES
        if keeps_others and not can_broadcast_keys:
            merged_df = _rebalance(warehouse, table, combine(existing_df, changes))
        elif keeps_others and total_key_bytes > estimate_size_bytes(existing_df):
            merged_df = combine(existing_df, changes)
        else:
            keys_df = broadcast(keys_df) if can_broadcast_keys else keys_df.distinct()
            matched_df = lookup_join(
                existing_df, keys_df, keys, "semi", match_nulls=True
            )
            unmatched_df = lookup_join(
                existing_df, keys_df, keys, "anti", match_nulls=True
            )
            merged_df = unmatched_df.union(
                combine(matched_df, changes).select(existing_df.columns)
            )
        _replace_partitions(warehouse, table, partitions, merged_df)


def upsert(
    warehouse: Warehouse, table: str, changes: DataFrame, keys: Sequence[str]
) -> None:
    """Insert ``changes``, replacing all existing rows with matching keys."""
    merge_into(warehouse, table, changes, keys, lambda existing_df, new_df: new_df)


def upsert_latest(
    warehouse: Warehouse,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    unique_keys: bool = False,
    costly: bool = False,
) -> None:
    """Upsert ``changes``, keeping the latest existing or new row per key by ``order_by``.

    Merges are idempotent and order-independent. Set ``unique_keys`` to speed up large merges if
    the table has no duplicate keys. Set ``costly`` to compute ``changes`` only once.
    """

    def keep_latest(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return latest_per_key(existing_df.unionByName(new_df), keys, order_by)

    merge_into(
        warehouse,
        table,
        changes,
        keys,
        keep_latest,
        keeps_others=unique_keys,
        costly=costly,
    )


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact partitions fragmented by repeated appends into appropriately sized files."""
    with warehouse.statement(f"COMPACT TABLE {table}"):
        _compact_directories(
            warehouse,
            table,
            _select_compaction_candidates(
                warehouse.current(table).paths, partition_of, 2
            ),
        )


def compact_recent(warehouse: Warehouse, table: str) -> None:
    """Run tiered compaction to limit the directory count of a table with continuous appends.

    Only directories in the same tier are compacted together. After n appends, each row has been
    rewritten O(log n) times and each partition has O(log n) directories.
    """

    def select_lowest_full_tier(paths: list[str]) -> list[str]:
        candidates = _select_compaction_candidates(
            paths, lambda p: (partition_of(p), tier_of(p)), DIRECTORIES_PER_TIER
        )
        lowest_tier = min(map(tier_of, candidates), default=0)
        return [path for path in candidates if tier_of(path) == lowest_tier]

    with warehouse.statement(f"COMPACT TABLE {table}"):
        while paths := select_lowest_full_tier(warehouse.current(table).paths):
            _compact_directories(warehouse, table, paths)
        while reports := select_lowest_full_tier(
            (snapshot := warehouse.current(table)).load_reports
        ):
            df = warehouse.spark.read.parquet(
                *(f"{warehouse.root}/{path}" for path in reports)
            )
            new_paths = warehouse.write_directories(
                df.hint("rebalance"), tier=_next_tier(reports)
            )
            retained_paths = [
                path for path in snapshot.load_reports if path not in reports
            ]
            warehouse.change(
                table,
                "update",
                snapshot.paths,
                load_reports=[*retained_paths, *new_paths.values()],
            )


def _select_compaction_candidates(
    paths: list[str], group_key: Callable[[str], Hashable], least: int
) -> list[str]:
    group_sizes = Counter(map(group_key, paths))
    return [path for path in paths if group_sizes[group_key(path)] >= least]


def _next_tier(paths: list[str]) -> int:
    return max(map(tier_of, paths)) + 1


def _compact_directories(warehouse: Warehouse, table: str, paths: list[str]) -> None:
    """Compact the given table directories into one directory per partition."""
    if not paths:
        return
    snapshot = warehouse.current(table)
    df = _rebalance(
        warehouse, table, warehouse.read_directories(paths, snapshot.schema_ddl)
    )
    retained_paths = sorted(set(snapshot.paths) - set(paths))
    warehouse.change(
        table,
        "update",
        retained_paths + warehouse.write_for(table, df, _next_tier(paths)),
    )


def _rebalance(warehouse: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Rebalance ``df`` so that each task writes a few appropriately sized files."""
    if warehouse.current(table).partition_by is None:
        return df.hint("rebalance")
    return df.withColumn("_label", _label(warehouse, table)).hint("rebalance", "_label")


def _label(warehouse: Warehouse, table: str) -> Column:
    partition_by = warehouse.current(table).partition_by
    return lit("") if partition_by is None else partition_label(partition_by)


def _replace_partitions(
    warehouse: Warehouse, table: str, partitions: Collection[str], df: DataFrame
) -> None:
    if partitions:
        paths = warehouse.current(table).paths
        retained_paths = [
            path for path in paths if partition_of(path) not in partitions
        ]
        warehouse.change(
            table, "update", retained_paths + warehouse.write_for(table, df)
        )
