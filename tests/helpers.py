"""Helpers for building test data and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@dataclass
class FakeClock:
    """A clock that tests advance manually."""

    now: datetime = datetime(2025, 4, 1)

    def __call__(self) -> datetime:
        return self.now

    def advance(self, **duration: float) -> None:
        self.now += timedelta(**duration)


def data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql: str, directory: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        if path.stem in sql:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
    return connection.sql(sql)


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding errors."""
    actual_counts = Counter(map(_to_hashable, actual.collect()))
    expected_counts = Counter(map(_to_hashable, expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_rounded_sort_key)
    missing = sorted(
        (expected_counts - actual_counts).elements(), key=_rounded_sort_key
    )
    mismatches = [pair for pair in zip(extra, missing) if not all(map(_close, *pair))]
    assert len(extra) == len(missing) and not mismatches, (
        f"{actual_counts.total()} rows, expected {expected_counts.total()};"
        f" first difference (found, expected): {mismatches[:1] or (extra[-1:], missing[-1:])}"
    )


def assert_matches_sql(actual: DataFrame, sql: str, directory: str) -> None:
    expected = run_sql(sql, directory)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types))
    assert_rows(actual, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, omitting AQE's initial plans."""
    df.collect()
    plan_lines, skip_depth = [], math.inf
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if depth < skip_depth:
            skip_depth = depth if line.endswith("== Initial Plan ==") else math.inf
            plan_lines.append(line)
    return "\n".join(plan_lines)


def _to_hashable(row: tuple) -> tuple:
    return tuple("NaN" if value != value else value for value in row)


def _rounded_sort_key(row: tuple) -> list[str]:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values + [f"{value:.7e}" for value in row if isinstance(value, float)]


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
