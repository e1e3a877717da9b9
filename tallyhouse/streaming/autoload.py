"""Continuously ingest files as they arrive in a stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.filesystem import qualify_path
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.sources.formats import CsvFormat, JsonFormat
from tallyhouse.sources.loading import OnError, copy_into
from tallyhouse.sources.stage import list_files_per_folder, path_matches
from tallyhouse.streaming.sink import write_stream_to_warehouse
from tallyhouse.warehouse.tables import Warehouse


def watch_stage(spark: SparkSession, folder: str, pattern: str = ".*") -> DataFrame:
    """Return a stream that lists a stage on every trigger. Set a trigger interval on the query.

    It emits exactly the files that a batch load would select, unlike Spark's built-in file source,
    which skips empty files and names starting with '.' or '_'. File contents are not read.
    """
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    folders = rate_stream.select(lit(qualify_path(spark, folder)).alias("folder"))
    return list_files_per_folder(folders).filter(path_matches(pattern))


def autoload(
    file_events: DataFrame,
    warehouse: Warehouse,
    table: str,
    file_format: CsvFormat | JsonFormat,
    on_error: OnError = OnError.CONTINUE,
) -> DataStreamWriter:
    """Append each new file to an existing table exactly once, quarantining bad records.

    ``file_events`` is a stream with the file listing schema. It can come from :func:`watch_stage`
    or from storage event notifications, which avoid repeatedly listing a large stage. The table's
    load history determines which files are new, so duplicate events are safe, and this job can be
    interleaved with batch loads into the same table.
    """

    def load_batch(batch_df: DataFrame) -> None:
        files = latest_per_key(batch_df, ["folder", "file_path"], ["modified_at"])
        copy_into(warehouse, table, files, file_format, on_error)

    return write_stream_to_warehouse(file_events, warehouse, table, load_batch)
