"""Lookup queries on the SQL statement history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyhouse.sources.tables import read_table


def update_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statements that start with UPDATE."""
    return _read_statements(spark, data_dir).filter("query_text LIKE 'UPDATE%'")


def latest_statements(
    spark: SparkSession, data_dir: str, num_rows: int = 10
) -> DataFrame:
    """Return the account's ``num_rows`` most recent statements, latest first."""
    return (
        _read_statements(spark, data_dir)
        .orderBy(desc("start_time"), desc("seq"))
        .limit(num_rows)
    )


def statements_since_last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's latest UPDATE and all statements since, which may have read its changes.

    The update's start time remains in the session variable ``last_update`` for later queries.
    """
    spark.sql("DECLARE OR REPLACE VARIABLE last_update TIMESTAMP_NTZ")
    spark.sql(
        "SET VAR last_update = (SELECT max(start_time) FROM {updates})",
        updates=update_statements(spark, data_dir),
    )
    return _read_statements(spark, data_dir).filter("start_time >= session.last_update")


def _read_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    job_log_df = read_table(spark, data_dir, "job_log")
    return job_log_df.select("seq", "query_id", "user_name", "start_time", "query_text")
