"""Query history reports. These jobs also accept ``Warehouse.job_log()``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lag, struct

from tallyhouse.functions.literals import literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_per_key
from tallyhouse.operators.timeline import Timeline
from tallyhouse.operators.windows import with_trailing_columns
from tallyhouse.sources.tables import read_table


def find_latest_match(
    job_log: DataFrame, pattern: str = "UPDATE%", limit: int = 5
) -> DataFrame:
    """Return the latest statement LIKE ``pattern`` among each session's last ``limit`` statements.

    Sessions without a match get a row with null statement columns.
    """
    columns = ["query_id", "query_text", "start_time", "statements_back"]
    recent = top_per_key(
        job_log,
        ["session_id"],
        "start_time DESC, seq DESC",
        limit,
        place="statements_back",
    )
    latest_match = f"""min_by(struct({", ".join(columns)}), statements_back)
        FILTER (WHERE query_text LIKE {literal(pattern)}) AS newest"""
    return (
        recent.groupBy("session_id")
        .agg(expr(latest_match))
        .select("session_id", "newest.*")
    )


def load_times(job_log: DataFrame) -> DataFrame:
    """Summarise each bulk load's duration by warehouse size, with its speedup over SMALL."""
    durations = (
        job_log.filter("status = 'success' AND startswith(query_text, 'COPY INTO')")
        .filter("warehouse_size IS NOT NULL AND elapsed_ms > 0")
        .groupBy("query_text", expr("upper(warehouse_size) AS warehouse_size"))
        .agg(
            expr("count(*) AS runs"),
            expr("avg(elapsed_ms) AS mean_ms"),
            expr("min(elapsed_ms) AS min_ms"),
            expr("max(elapsed_ms) AS max_ms"),
        )
    )
    baseline = durations.filter("warehouse_size = 'SMALL'").selectExpr(
        "query_text", "mean_ms AS small_ms"
    )
    return lookup_join(durations, baseline, ["query_text"], "left").selectExpr(
        "* EXCEPT (small_ms)", "small_ms / mean_ms AS speedup_over_small"
    )


def evaluate_result_reuse(
    job_log: DataFrame, snapshot_log: DataFrame, ttl_hours: int = 24
) -> DataFrame:
    """Determine whether each successful query could have reused the result of its previous run.

    Runs are matched by query text, which can be very long, so only its digest is shuffled. A table
    has changed between two runs if its latest commit as of the second run is later than the first.
    """
    queries = job_log.filter(
        "status = 'success' AND query_text RLIKE '(?i)^select'"
    ).selectExpr(
        "seq",
        "query_id",
        "start_time",
        "tables_read",
        "unhex(sha2(query_text, 256)) AS digest",
    )
    run = struct("query_id", "start_time")
    with_previous_run = with_trailing_columns(
        queries,
        ["digest"],
        ["start_time", "seq"],
        lookback=1,
        columns=lambda window: {"previous": lag(run).over(window)},
    )
    cache_miss_reason = f"""CASE
        WHEN previous IS NULL THEN 'first_run'
        WHEN start_time >= previous.start_time + INTERVAL {ttl_hours:d} HOURS THEN 'expired'
        WHEN tables_read IS NULL THEN 'unknown_inputs' END AS settled"""
    table_reads = with_previous_run.selectExpr("*", cache_miss_reason).selectExpr(
        "* EXCEPT (digest, tables_read)",
        "explode_outer(if(settled IS NULL, array_distinct(tables_read), NULL)) AS table_read",
    )

    commits = snapshot_log.selectExpr(
        "*", "namespace || '.' || table_name AS table_read"
    )
    timeline = Timeline(
        commits, ["table_read"], time="committed_at", value="committed_at"
    )
    has_changed = "bool_or(last_commit > previous.start_time)"
    return (
        timeline.look_up(table_reads, "start_time", "last_commit")
        .groupBy(
            "seq", "query_id", expr("previous.query_id AS previous_query_id"), "settled"
        )
        .agg(
            expr(
                f"coalesce(settled, if({has_changed}, 'data_changed', 'reusable')) AS verdict"
            )
        )
        .drop("settled")
    )


def history_lookup(
    spark: SparkSession, data_dir: str, pattern: str = "UPDATE%", limit: int = 5
) -> DataFrame:
    """Report each session's latest matching statement, which a rollback would undo."""
    return find_latest_match(read_table(spark, data_dir, "job_log"), pattern, limit)


def load_time_by_warehouse_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the durations of identical bulk loads across warehouse sizes."""
    return load_times(read_table(spark, data_dir, "job_log"))


def result_reuse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which logged queries could have been served from the result cache."""
    job_log = read_table(spark, data_dir, "job_log")
    return evaluate_result_reuse(job_log, read_table(spark, data_dir, "snapshot_log"))
