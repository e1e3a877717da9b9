"""Account usage reports: cluster utilisation and unused tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.functions.literals import literal
from tallyhouse.operators.windows import with_running_sum
from tallyhouse.plans.account import REPORT_TIME
from tallyhouse.session import checkpoint
from tallyhouse.sources.tables import read_table
from tallyhouse.warehouse.branches import COMMIT_ORDER, TABLE_KEY, get_live_tables


def cluster_utilisation(
    job_log: DataFrame, auto_suspend_seconds: int = 120
) -> DataFrame:
    """Compute each cluster's resume count, uptime, busy time and peak concurrency.

    A cluster is busy while a statement runs, and stays up for another ``auto_suspend_seconds``.
    Each statement emits a +1 and a -1 event for both states. A running sum of the events gives
    the concurrency, which avoids a self-join on overlapping statements.
    """
    runs = job_log.filter("warehouse_name IS NOT NULL AND elapsed_ms > 0").selectExpr(
        "warehouse_name",
        "timestampdiff(MILLISECOND, TIMESTAMP_NTZ '1970-01-01', start_time) AS start_ms",
        "start_ms + elapsed_ms AS end_ms",
        f"end_ms + {auto_suspend_seconds * 1000:d} AS suspend_ms",
    )
    events_expr = """stack(4, 'busy', start_ms, 1, 'busy', end_ms, -1,
        'awake', start_ms, 1, 'awake', suspend_ms, -1) AS (state, ms, step)"""
    events = checkpoint(
        runs.selectExpr("warehouse_name", events_expr)
        .groupBy("warehouse_name", "state", "ms")
        .agg(expr("sum(step) AS step"))
    )
    levels = with_running_sum(
        events, ["warehouse_name", "state"], ["ms"], "level", col("step")
    )

    def build_duration_expr(state: str) -> str:
        """Return SQL for the seconds spent in a state: the sum of interval ends minus starts."""
        signed = "CASE WHEN level = 0 THEN ms WHEN level = step THEN -ms END"
        return f"double(sum(CAST({signed} AS DECIMAL(20))) FILTER (WHERE state = '{state}')) / 1000"

    return (
        levels.groupBy("warehouse_name")
        .agg(
            expr("count_if(state = 'awake' AND level = step) AS resumes"),
            expr(f"{build_duration_expr('awake')} AS awake_seconds"),
            expr(f"{build_duration_expr('busy')} AS busy_seconds"),
            expr("max(level) FILTER (WHERE state = 'busy') AS peak_statements"),
        )
        .selectExpr("*", "1 - busy_seconds / awake_seconds AS idle_share")
    )


def read_activity(
    snapshot_log: DataFrame, job_log: DataFrame, now: datetime, idle_days: int = 30
) -> DataFrame:
    """Count successful reads per live table, and flag those not read or changed in ``idle_days``."""
    reads = (
        job_log.filter("status = 'success'")
        .selectExpr(
            "user_name", "start_time", "explode(array_distinct(tables_read)) AS name"
        )
        .groupBy("name")
        .agg(
            expr("count(*) AS statements"),
            expr("count(DISTINCT user_name) AS users"),
            expr("max(start_time) AS last_read"),
        )
    )
    tables = get_live_tables(snapshot_log.select(*TABLE_KEY, *COMMIT_ORDER, "op"))
    idle_cutoff = literal(now - timedelta(days=idle_days))
    return tables.join(
        reads, expr("name = namespace || '.' || table_name"), "left"
    ).selectExpr(
        *TABLE_KEY,
        "coalesce(statements, 0) AS read_count",
        "coalesce(users, 0) AS reader_count",
        "last_read",
        "committed_at AS last_changed",
        f"greatest(last_read, committed_at) < {idle_cutoff} AS dormant",
    )


def warehouse_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cluster's idle share of billed time and its peak statement concurrency."""
    return cluster_utilisation(read_table(spark, data_dir, "job_log"))


def table_activity(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Report read activity per live table, flagging tables inactive for thirty days."""
    snapshot_log = read_table(spark, data_dir, "snapshot_log")
    return read_activity(snapshot_log, read_table(spark, data_dir, "job_log"), now)
