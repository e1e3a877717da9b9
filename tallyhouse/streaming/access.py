"""Monitor the access request stream for denials by user and role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.account.access import AccessPolicy
from tallyhouse.session import checkpoint
from tallyhouse.streaming.sink import DEFAULT_BUCKETS, write_stream_to_warehouse
from tallyhouse.warehouse.merge import (
    by_month,
    by_period_and_bucket,
    merge_into,
    get_affected_partitions,
)
from tallyhouse.warehouse.tables import Warehouse

_GROUP_KEY = ["hour_start", "user_name", "role"]
_BUCKET_SCHEMA = "hour_start timestamp_ntz, user_name string"
_HOURLY_SCHEMA = (
    f"{_BUCKET_SCHEMA}, role string, request_count bigint, denied_count bigint,"
    " first_denied_at timestamp_ntz"
)
# Built from timestamp components because date_trunc converts through the session time zone.
_HOUR_START_EXPR = (
    "make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), 0, 0) AS hour_start"
)


def track_requests(
    requests: DataFrame,
    policy: AccessPolicy,
    warehouse: Warehouse,
    table: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Maintain deduplicated hourly request and denial counts per user and role.

    Processed request IDs are stored in ``<table>__seen``. Duplicates have the same timestamp and
    user, so each batch is deduplicated against only the affected partitions. Bucketing by both
    user and hour avoids skew from a single high-volume user.
    """
    seen_table = f"{table}__seen"
    seen_schema = f"request_id bigint, {_BUCKET_SCHEMA}"
    bucket_keys = ["user_name", "hour_start"]
    partition_by = by_period_and_bucket(by_month("hour_start"), bucket_keys, buckets)
    warehouse.create_if_missing(table, _HOURLY_SCHEMA, partition_by)
    warehouse.create_if_missing(
        seen_table, seen_schema, warehouse.current(table).partition_by
    )

    def merge_batch(batch_df: DataFrame) -> None:
        batch_df = batch_df.selectExpr("*", _HOUR_START_EXPR)
        partitions = get_affected_partitions(warehouse, table, batch_df)
        new_requests = batch_df.distinct().join(
            warehouse.read(seen_table, partitions), "request_id", "anti"
        )
        checked_requests = checkpoint(policy.check(new_requests))
        counts = checked_requests.selectExpr(
            *_GROUP_KEY,
            "1L AS request_count",
            "bigint(NOT allowed) AS denied_count",
            "if(allowed, NULL, ts) AS first_denied_at",
        )
        warehouse.append(seen_table, checked_requests)
        merge_into(warehouse, table, counts, _GROUP_KEY, _merge_counts)

    return write_stream_to_warehouse(requests, warehouse, table, merge_batch)


def read_hourly_denials(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the counts for each hour, user and role with at least one denial."""
    return warehouse.read(table).filter("denied_count > 0")


def _merge_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    counts = stored.unionByName(new)
    return counts.groupBy(*_GROUP_KEY).agg(
        expr("sum(request_count) AS request_count"),
        expr("sum(denied_count) AS denied_count"),
        expr("min(first_denied_at) AS first_denied_at"),
    )
