"""Filesystem helpers for operations that Spark's readers and writers do not support."""

from __future__ import annotations

import os
import re

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

_URI = re.compile(r"([a-z][a-z0-9]*):(?://([^/]*))?(/.*|)", re.DOTALL)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return the fully qualified URI that Spark would resolve ``path`` to."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    filesystem = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString()


def connect(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified URI."""
    scheme, authority, path = _URI.fullmatch(uri).groups()
    if scheme == "file":
        return LocalFileSystem(), path
    filesystem, base = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}"
    )
    return filesystem, base.rstrip("/") + path


def publish_atomically(spark: SparkSession, temp_uri: str, target_uri: str) -> None:
    """Atomically publish a file or directory, raising ``FileExistsError`` if the target exists.

    On local disk and HDFS, exactly one of any concurrent writers to the same target succeeds.
    A local file is hard-linked, so the temporary file is not removed.
    """
    if temp_uri.startswith("file:"):
        (_, src), (_, dst) = connect(temp_uri), connect(target_uri)
        try:
            # A rename would overwrite an existing file, but never a non-empty directory.
            (os.rename if os.path.isdir(src) else os.link)(src, dst)
        except OSError as exc:
            if os.path.lexists(dst):
                raise FileExistsError(target_uri) from exc
            raise
        return

    gateway = spark.sparkContext._gateway
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = gateway.jvm.org.apache.hadoop.fs
    src = hadoop.Path(temp_uri)
    dst = hadoop.Path(target_uri)
    no_overwrite = gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(dst.toUri(), conf).rename(
            src, dst, no_overwrite
        )
    except Py4JJavaError as exc:
        if is_instance_of(
            gateway, exc.java_exception, hadoop.FileAlreadyExistsException
        ):
            raise FileExistsError(target_uri) from exc
        raise
