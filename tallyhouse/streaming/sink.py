"""A ``foreachBatch`` sink for writing streams to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.warehouse.merge import compact_recent
from tallyhouse.warehouse.tables import Warehouse

# Number of hash buckets per period in a streaming table. Fixed when the table is created.
DEFAULT_BUCKETS = 8


def write_stream_to_warehouse(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    merge_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Run ``merge_batch`` as one statement per micro-batch, checkpointing in the warehouse."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.statement(f"STREAM INTO {table} BATCH {batch_id}"):
            merge_batch(batch_df)
            for changed_table in sorted(warehouse.changed_tables()):
                compact_recent(warehouse, changed_table)

    checkpoint_dir = f"{warehouse.root}/progress/{'.'.join(warehouse.key(table))}"
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        commit_batch
    )


def catch_up(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
