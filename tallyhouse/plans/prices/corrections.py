"""Maintain a current prices table from feed batches with late-arriving and corrected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.literals import literal
from tallyhouse.functions.numbers import is_finite
from tallyhouse.plans.prices.feed import read_feed
from tallyhouse.warehouse.merge import by_month, merge_into
from tallyhouse.warehouse.tables import Warehouse

_MERGE_KEY = ["ticker", "date", "variable_name"]
_SCHEMA = (
    "ticker string, date date, variable_name string, value double, received_at timestamp_ntz,"
    " action string, merged_by string"
)


def merge_prices(warehouse: Warehouse, table: str, batch_df: DataFrame) -> DataFrame:
    """Upsert a batch of feed rows and return the updated table.

    The latest record is kept for each ticker, date and metric, so batches can be replayed or
    arrive out of order. Only the monthly partitions in the batch are rewritten. Rows with a null
    key or a null or non-finite value are quarantined in ``<table>__ignored`` in the same commit.
    The ``action`` column shows whether this merge 'inserted', 'updated' or 'kept' each row.
    """
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in _MERGE_KEY)
    is_valid = f"{has_key} AND value IS NOT NULL AND {is_finite('value')}"

    with warehouse.statement(f"MERGE INTO {table}") as query_id:
        query_id_literal = literal(query_id)

        def merge_rows(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return (
                target_df.unionByName(source_df, allowMissingColumns=True)
                .groupBy(*_MERGE_KEY)
                .agg(
                    expr("max(struct(received_at, value)) AS winner"),
                    expr("if(count(merged_by) > 0, 'updated', 'inserted') AS action"),
                )
                .selectExpr("*", "winner.*", f"{query_id_literal} AS merged_by")
            )

        warehouse.create_if_missing(table, _SCHEMA, partition_by=by_month("date"))
        merge_into(warehouse, table, batch_df.filter(is_valid), _MERGE_KEY, merge_rows)
        warehouse.create_if_missing(f"{table}__ignored", batch_df.schema)
        warehouse.append(f"{table}__ignored", batch_df.filter(f"NOT ({is_valid})"))
    return warehouse.read(table).selectExpr(
        *_MERGE_KEY,
        "value",
        "received_at",
        f"if(merged_by = {query_id_literal}, action, 'kept') AS action",
    )


def price_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time rows into the current prices table, then upsert the late-arriving rows."""
    feed_df = read_feed(spark, data_dir)
    warehouse = Warehouse(spark)
    is_late = "date(received_at) > date"
    merge_prices(
        warehouse, "current_prices", feed_df.filter(f"({is_late}) IS NOT TRUE")
    )
    return merge_prices(warehouse, "current_prices", feed_df.filter(is_late))
