"""Account-wide time travel, derived from the snapshot log.

These jobs accept any log with the warehouse log schema, such as ``Warehouse.snapshot_log()``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lag

from tallyhouse.functions.literals import literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.windows import with_trailing_columns
from tallyhouse.plans.account import REPORT_TIME
from tallyhouse.sources.tables import read_table
from tallyhouse.warehouse.branches import COMMIT_ORDER, TABLE_KEY
from tallyhouse.warehouse.logs import (
    DEFAULT_RETENTION_HOURS,
    MAX_RETENTION_HOURS,
    check_retention,
)

DISTINCT_PATHS = "array_distinct(array_compact(paths))"
MONTH_STARTS = tuple(date(2025, month, 1) for month in range(1, 5))


def catalog_as_of(snapshot_log: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the snapshot of every live table as of the start (midnight) of each of ``days``.

    The log is first reduced to each table's latest snapshot between consecutive dates, so only
    those few rows are exploded across the later dates.
    """
    cutoffs = ", ".join(literal(datetime.combine(day, time())) for day in days)
    later_cutoffs = f"filter(array({cutoffs}), midnight -> midnight >= committed_at)"
    snapshots = snapshot_log.selectExpr(
        *TABLE_KEY,
        "seq",
        "op",
        "committed_at",
        "schema_ddl",
        f"bigint(size({DISTINCT_PATHS})) AS path_count",
        f"size({later_cutoffs}) AS period",
    )
    period_end = latest_per_key(snapshots, [*TABLE_KEY, "period"], COMMIT_ORDER).drop(
        "period"
    )
    exploded = period_end.selectExpr(
        "*", f"explode(CAST({later_cutoffs} AS ARRAY<DATE>)) AS as_of"
    )
    latest = latest_per_key(exploded, [*TABLE_KEY, "as_of"], COMMIT_ORDER)
    return latest.filter("op != 'drop'").select("as_of", *period_end.columns)


def expired_paths(
    snapshot_log: DataFrame, now: datetime, retention_hours: Sequence[int]
) -> DataFrame:
    """For each retention period, return the directories that no retained snapshot references.

    A snapshot of a table or clone is retained for one period after it is superseded. This
    function does not delete anything.
    """
    cutoffs = ", ".join(
        f"{hours:d}L, {literal(now - timedelta(hours=check_retention(hours)))}"
        for hours in dict.fromkeys(retention_hours)
    )
    snapshots = with_trailing_columns(
        snapshot_log.select(*TABLE_KEY, *COMMIT_ORDER, "paths"),
        TABLE_KEY,
        [desc(column) for column in COMMIT_ORDER],
        lookback=1,
        columns=lambda desc_window: {
            "superseded_at": lag("committed_at").over(desc_window)
        },
    )
    paths = (
        snapshots.selectExpr("superseded_at", f"explode({DISTINCT_PATHS}) AS path")
        .groupBy("path")
        .agg(
            expr("bool_or(superseded_at IS NULL) AS is_current"),
            expr("max(superseded_at) AS released_at"),
            expr("count(*) AS snapshot_count"),
        )
    )
    return (
        paths.selectExpr(f"explode(map({cutoffs})) AS (retention_hours, cutoff)", "*")
        .filter("NOT is_current AND released_at <= cutoff")
        .drop("cutoff", "is_current")
    )


def restorable_changes(
    snapshot_log: DataFrame, job_log: DataFrame, now: datetime
) -> DataFrame:
    """Return each destructive change with its author, previous snapshot and restore eligibility."""
    log = snapshot_log.select(*TABLE_KEY, *COMMIT_ORDER, "op", "query_id")
    readable_seq = expr("if(op = 'drop', NULL, seq)")
    changes = with_trailing_columns(
        log,
        TABLE_KEY,
        COMMIT_ORDER,
        lookback=1,
        columns=lambda window: {"restore_seq": lag(readable_seq).over(window)},
    ).filter("op IN ('update', 'truncate', 'replace', 'drop')")

    last_ops = latest_per_key(log.drop("query_id"), TABLE_KEY, COMMIT_ORDER)
    authors = latest_per_key(
        job_log.select("query_id", "seq", "user_name"), ["query_id"], ["seq"]
    )
    changes = lookup_join(
        changes, last_ops.selectExpr(*TABLE_KEY, "op AS last_op"), TABLE_KEY
    )
    changes = lookup_join(changes, authors.drop("seq"), ["query_id"], "left")

    def committed_within(hours: int) -> str:
        return f"committed_at > {literal(now - timedelta(hours=hours))}"

    restore_status = f"""CASE
        WHEN restore_seq IS NULL THEN 'no_state'
        WHEN op = 'drop' AND last_op != 'drop' THEN 'name_in_use'
        WHEN {committed_within(DEFAULT_RETENTION_HOURS)} THEN 'within_24_hours'
        WHEN {committed_within(MAX_RETENTION_HOURS)} THEN 'within_90_days'
        ELSE 'expired' END AS verdict"""
    return changes.selectExpr(
        "seq", *TABLE_KEY, "op", "user_name", "restore_seq", restore_status
    )


def catalog_as_of_time(
    spark: SparkSession, data_dir: str, days: Sequence[date] = MONTH_STARTS
) -> DataFrame:
    """Report each table's snapshot as of ``days``, by default the start of each month."""
    return catalog_as_of(read_table(spark, data_dir, "snapshot_log"), days)


def snapshot_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORT_TIME,
    retention_hours: Sequence[int] = (DEFAULT_RETENTION_HOURS, MAX_RETENTION_HOURS),
) -> DataFrame:
    """Report deletable data directories, by default under 24-hour and 90-day retention."""
    return expired_paths(
        read_table(spark, data_dir, "snapshot_log"), now, retention_hours
    )


def restore_points(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Report whether each destructive change can be rolled back, and to which snapshot."""
    snapshot_log = read_table(spark, data_dir, "snapshot_log")
    return restorable_changes(snapshot_log, read_table(spark, data_dir, "job_log"), now)
