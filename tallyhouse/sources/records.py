"""Read staged files as numbered records.

Spark's file sources infer compression from the file extension and load a whole JSON array into
memory. Neither suits the incoming files, so tasks decompress them directly and split the text at
record boundaries. Field parsing, casting and validation are left to Spark expressions.
"""

from __future__ import annotations

import hashlib
import io
import math
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TextIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tallyhouse.session import checkpoint
from tallyhouse.sources.stage import (
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    resolve_file_paths,
    open_staged,
)

PIECE_CHARS = 1 << 20
# Spark's maximum variant size.
LONGEST_RECORD = 128 << 20
# Layout marker for line-delimited files.
LINES = "lines"

TASK_BYTES_SETTING = "spark.tallyhouse.stagedBytesPerTask"
DEFAULT_TASK_BYTES = 32 << 20
# Below this size, repartitioning a file's records costs more than it saves.
_SMALL_FILE_BYTES = 1 << 20
# Opening a file takes about as long as loading this many bytes.
_FILE_OPEN_COST_BYTES = 16 << 10
# Paths that Spark's file sources treat as hidden, cannot open, or assume are compressed.
_SPARK_UNSAFE_PATH_PATTERN = (
    r"(?i):|(?:\A|/)[._][^/]*\z|\.(?:_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zstd?)\z"
)

_FILE_COLUMNS = [f"{name} AS _{name}" for name in LISTING_COLUMNS]
_RECORD_SCHEMA = (
    "_folder string, _file_path string, _size_bytes bigint, _modified_at timestamp_ntz,"
    " _record_number bigint, _record string, _layout string, _error string"
)


class RecordChunk(NamedTuple):
    """Consecutive records from a file, with the layout reported by the file format."""

    records: list[str | None]
    layout: str | None = None


Splitter = Callable[[str, TextIO], Iterator[RecordChunk]]


class _Workload(NamedTuple):
    files: DataFrame
    tasks: int
    # Target bytes per task, set only if at least one file exceeds it.
    exceeded_share: int | None = None


def read_records(
    files: DataFrame, splitter: Splitter, skip: int = 0, lines_mark: str | None = None
) -> DataFrame:
    """Split each file into records with ``splitter(file_path, stream)``, omitting the first ``skip``.

    Each record produces a row with its text in ``_record``, its 1-based ``_record_number`` and its
    ``_layout``. Each file also produces a trailer row with a null ``_record``, in which
    ``_record_number`` is the number of records read and ``_error`` holds the read error, if any.
    ``splitter`` reports an unreadable file by raising ``ValueError``.

    Large uncompressed files with ``lines_mark`` in their path are read in parallel by Spark's text
    reader. Any other large file must be read by a single task, so its records are repartitioned
    to parallelise downstream work.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, filesystem, path in resolve_file_paths(batches):
            count, layout, error = -skip, None, None
            try:
                with open_staged(filesystem, path) as (_, byte_stream):
                    stream = io.TextIOWrapper(
                        byte_stream, encoding="utf-8", newline="\n"
                    )
                    for records, layout in splitter(file["file_path"], stream):
                        if data_records := records[max(-count, 0) :]:
                            yield _build_record_batch(
                                file,
                                max(count, 0) + 1,
                                RecordChunk(data_records, layout),
                            )
                        count += len(records)
            except ValueError as exc:
                error = str(exc)
            yield _build_record_batch(
                file, max(count, 0), RecordChunk([None], layout), error
            )

    files, num_tasks, size_threshold = _plan_workload(files)

    def read_files(listing: DataFrame) -> DataFrame:
        return listing.repartition(num_tasks).mapInArrow(read_partition, _RECORD_SCHEMA)

    if size_threshold is None:
        return read_files(files)
    is_large = col("size_bytes") > size_threshold
    records, large_files = read_files(files.filter(~is_large)), files.filter(is_large)
    if lines_mark:
        path = col("file_path")
        splittable_files = large_files.filter(
            path.contains(lines_mark) & ~path.rlike(_SPARK_UNSAFE_PATH_PATTERN)
        )
        splittable_files = checkpoint(
            splittable_files.mapInArrow(_filter_uncompressed_files, LISTING_SCHEMA)
        )
        records, large_files = records.union(
            _read_lines(splittable_files)
        ), large_files.subtract(splittable_files)
    return records.union(
        read_files(large_files).repartition(num_tasks, "_file_path", "_record_number")
    )


def exceeds_max_record_size(partial_record: str) -> bool:
    """Return whether a partially read record exceeds the maximum size Spark supports."""
    return len(partial_record) > LONGEST_RECORD


def read_next_chunk(stream: TextIO, partial_record: str) -> str:
    """Read the next chunk, sized to amortise the cost of rescanning a long ``partial_record``."""
    if exceeds_max_record_size(partial_record):
        raise ValueError(f"a record does not end within {LONGEST_RECORD} characters")
    return stream.read(
        max(PIECE_CHARS, min(len(partial_record), LONGEST_RECORD - len(partial_record)))
    )


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Return each file's detected codec and its decompressed size, line count and SHA-256."""

    def fingerprint_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file, filesystem, path in resolve_file_paths(batches):
            digest, size, line_feeds = hashlib.sha256(), 0, 0
            with open_staged(filesystem, path) as (codec, byte_stream):
                while chunk := byte_stream.read(PIECE_CHARS):
                    digest.update(chunk)
                    size += len(chunk)
                    line_feeds += chunk.count(b"\n")
            yield pa.record_batch(
                {
                    "folder": [file["folder"]],
                    "file_path": [file["file_path"]],
                    "detected_codec": [codec],
                    "text_bytes": [size],
                    "line_feeds": [line_feeds],
                    "text_sha256": [digest.hexdigest()],
                }
            )

    files, num_tasks, _ = _plan_workload(files)
    return files.repartition(num_tasks).mapInArrow(
        fingerprint_partition,
        "folder string, file_path string, detected_codec string, text_bytes bigint,"
        " line_feeds bigint, text_sha256 string",
    )


def _plan_workload(files: DataFrame) -> _Workload:
    """Checkpoint the file listing and compute the task count and large-file threshold.

    The checkpoint ensures a retried task sees the same files, even if the stage has since changed.
    """
    spark = files.sparkSession
    files = checkpoint(files.select(*LISTING_COLUMNS))
    cost_expr = f"sum(size_bytes + {_FILE_OPEN_COST_BYTES})"
    total_cost, max_file_bytes = files.selectExpr(cost_expr, "max(size_bytes)").first()
    if not total_cost:
        return _Workload(files, tasks=1)
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_cost / task_bytes)
    )
    size_threshold = min(task_bytes, max(total_cost // num_tasks, _SMALL_FILE_BYTES))
    return _Workload(
        files, num_tasks, size_threshold if max_file_bytes > size_threshold else None
    )


def _filter_uncompressed_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, (_, filesystem, path) in enumerate(resolve_file_paths([batch])):
            with open_staged(filesystem, path) as (codec, _):
                if codec == "none":
                    yield batch.slice(index, 1)


def _read_lines(files: DataFrame) -> DataFrame:
    """Read the non-empty lines of large uncompressed files as :func:`read_records` rows.

    The first scan counts the lines in each input split so that the second can number them. Only
    file and split metadata is collected or broadcast, and it is bounded by the number of tasks.
    """
    files = files.selectExpr("*", "folder || '/' || file_path AS uri")
    globs = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.uri)
        for row in files.select("uri").collect()
    ]
    if not globs:
        return files.sparkSession.createDataFrame([], _RECORD_SCHEMA).limit(0)
    text_df = files.sparkSession.read.text(
        globs, lineSep="\n", recursiveFileLookup=True
    )
    lines = text_df.filter("value != ''").selectExpr(
        "value",
        "struct(_metadata.file_path AS url, _metadata.file_block_start AS start) AS split",
        "monotonically_increasing_id() AS id",
    )
    splits = checkpoint(
        lines.groupBy("split")
        .agg(
            expr("min(id) AS first_id"),
            expr("count(*) AS size"),
            expr(
                "max(if(is_valid_utf8(value), NULL, 'the text is not UTF-8')) AS error"
            ),
        )
        .withColumn("uri", expr("url_decode(replace(split.url, '+', '%2B'))"))
        .withColumn(
            "before", expr("sum(size) OVER (PARTITION BY uri ORDER BY split) - size")
        )
        .join(files, "uri", "right")
    )
    records = lines.join(broadcast(splits), "split").selectExpr(
        *_FILE_COLUMNS, "before + id - first_id + 1", "value", f"'{LINES}'", "NULL"
    )
    totals = splits.groupBy(*LISTING_COLUMNS).agg(
        expr("coalesce(sum(size), 0) AS size"), expr("max(error) AS error")
    )
    return records.union(
        totals.selectExpr(*_FILE_COLUMNS, "size", "NULL", f"'{LINES}'", "error")
    )


def _build_record_batch(
    file: dict, start_number: int, chunk: RecordChunk, error: str | None = None
) -> pa.RecordBatch:
    def repeat_value(value: object, arrow_type: str) -> pa.Array:
        return pa.repeat(pa.scalar(value, arrow_type), len(chunk.records))

    return pa.record_batch(
        {
            "_folder": repeat_value(file["folder"], "string"),
            "_file_path": repeat_value(file["file_path"], "string"),
            "_size_bytes": repeat_value(file["size_bytes"], "int64"),
            "_modified_at": repeat_value(file["modified_at"], "timestamp[us]"),
            "_record_number": np.arange(
                start_number, start_number + len(chunk.records)
            ),
            "_record": pa.array(chunk.records, "string"),
            "_layout": repeat_value(chunk.layout, "string"),
            "_error": repeat_value(error, "string"),
        }
    )
