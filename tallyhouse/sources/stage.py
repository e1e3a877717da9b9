"""Stages: directories of incoming files waiting to be loaded.

Spark's built-in file listing skips empty and hidden files and collects the rest on the driver.
This module returns the listing as a regular DataFrame that includes every file.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache, partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.filesystem import connect, qualify_path
from tallyhouse.session import checkpoint

LISTING_SCHEMA = (
    "folder string, file_path string, size_bytes bigint, modified_at timestamp_ntz"
)
LISTING_COLUMNS = ["folder", "file_path", "size_bytes", "modified_at"]
# Maximum list requests per task, counted in object store result pages.
LISTING_REQUESTS = 250
_ENTRIES_PER_REQUEST = 1000
_ENTRY_SCHEMA = f"{LISTING_SCHEMA}, is_file boolean"

# Magic bytes that identify each compression codec.
CODEC_SIGNATURES = {
    "gzip": rb"\x1f\x8b",
    "bzip2": rb"BZh[1-9](?:1AY&SY|\x17rE8P\x90)",
    "zstd": rb"\x28\xb5\x2f\xfd",
}


def list_files(
    spark: SparkSession, folder: str, pattern: str | None = None, sub_path: str = ""
) -> DataFrame:
    """Recursively list a stage's files as ``(folder, file_path, size_bytes, modified_at)``.

    ``sub_path`` restricts the listing to one file or subdirectory. ``pattern`` is a regular
    expression that must match the full stage-relative path. No files are opened.

    The listing runs on executors. A task that reaches its request limit returns its unvisited
    subdirectories, which are repartitioned and listed in the next pass.
    """
    folder = qualify_path(spark, folder)
    filesystem, root = connect(folder)
    if filesystem.get_file_info(root).type != FileType.Directory:
        raise FileNotFoundError(f"no stage folder at {folder}")

    def list_entries(paths: DataFrame) -> DataFrame:
        return checkpoint(
            paths.mapInArrow(
                partial(_list_entry_batches, LISTING_REQUESTS), _ENTRY_SCHEMA
            )
        )

    # Start from an RDD so Spark does not estimate downstream results at one row and broadcast them.
    seed_rdd = spark.sparkContext.parallelize(
        [(folder, sub_path.strip("/"))], numSlices=1
    )
    listings = [
        list_entries(spark.createDataFrame(seed_rdd, "folder string, file_path string"))
    ]
    while not (pending_dirs := listings[-1].filter("NOT is_file")).isEmpty():
        listings.append(
            list_entries(
                pending_dirs.repartition(spark.sparkContext.defaultParallelism)
            )
        )
    files = reduce(DataFrame.union, listings).filter("is_file").drop("is_file")
    return files if pattern is None else files.filter(path_matches(pattern))


def list_files_per_folder(folders: DataFrame) -> DataFrame:
    """List each fully qualified ``folder`` within a single task. Supports streaming DataFrames."""
    root_paths = folders.selectExpr("folder", "'' AS file_path")
    return root_paths.mapInArrow(
        partial(_list_entry_batches, math.inf), _ENTRY_SCHEMA
    ).drop("is_file")


def path_matches(pattern: str) -> Column:
    """Return a predicate that matches the full stage-relative path against a regular expression."""
    return col("file_path").rlike(rf"(?s)\A(?:{pattern})\z")


def build_inventory(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List all files in a stage, flagging those that a load with ``pattern`` would select."""
    return list_files(spark, folder).select(
        "file_path",
        expr("substring_index(file_path, '/', -1) AS file_name"),
        path_matches(pattern).alias("selected"),
        "size_bytes",
    )


def resolve_file_paths(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, FileSystem, str]]:
    """Yield each listing row with its filesystem and resolved path. Runs on executors."""
    cached_connect = cache(connect)
    for batch in batches:
        for file in batch.to_pylist():
            filesystem, root = cached_connect(file["folder"])
            yield file, filesystem, f"{root}/{file['file_path']}"


@contextmanager
def open_staged(
    filesystem: FileSystem, path: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Open a file and yield its codec, detected from magic bytes, and a decompressed stream.

    Corrupt compressed data raises ``ValueError``. Storage errors propagate so that Spark retries
    the task.
    """
    with filesystem.open_input_file(path) as raw_file:
        header = raw_file.read(10)
        raw_file.seek(0)
        matches = (
            name for name, magic in CODEC_SIGNATURES.items() if re.match(magic, header)
        )
        codec = next(matches, "none")
        compression = {"none": None, "bzip2": "bz2"}.get(codec, codec)
        try:
            yield codec, pa.input_stream(raw_file, compression=compression)
        except OSError as exc:
            if re.search(
                "inflate failed|decompress failed|compressed stream", str(exc)
            ):
                raise ValueError(f"damaged {codec} data: {exc}") from exc
            raise


def _list_entry_batches(
    limit: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, filesystem, path in resolve_file_paths(batches):
        root = path.removesuffix(row["file_path"])
        for entries in batched(_walk(filesystem, path.rstrip("/"), limit), 10_000):
            yield pa.record_batch(
                {
                    "folder": [row["folder"]] * len(entries),
                    "file_path": [entry.path.removeprefix(root) for entry in entries],
                    "size_bytes": pa.array([entry.size for entry in entries], "int64"),
                    "modified_at": pa.array(
                        [entry.mtime for entry in entries], "timestamp[us]"
                    ),
                    "is_file": [entry.is_file for entry in entries],
                }
            )


def _walk(filesystem: FileSystem, path: str, limit: float) -> Iterator[FileInfo]:
    """Yield files at or under ``path``, then any directories unvisited after ``limit`` requests."""
    entries, pending_dirs, request_count = [filesystem.get_file_info(path)], deque(), 0
    while True:
        yield from (entry for entry in entries if entry.is_file)
        pending_dirs.extend(
            entry for entry in entries if entry.type == FileType.Directory
        )
        if not pending_dirs or request_count >= limit:
            yield from pending_dirs
            return
        entries = filesystem.get_file_info(FileSelector(pending_dirs.popleft().path))
        request_count += 1 + len(entries) // _ENTRIES_PER_REQUEST
