"""Arrow UDF helpers that process text columns in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_MAX_BATCH_BYTES = 1 << 20


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``. Oversized items get their own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        cutoff = np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
        stop = max(int(cutoff), start + 1)
        yield slice(start, stop)
        start = stop


def map_arrow_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    *cols: Column | str,
    bytes_at_once: int,
) -> Column:
    """Apply ``func`` to Arrow batches of text columns, returning a ``return_type`` column.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as U+FFFD. Every task unpickles
    its own copy of ``func``, so a callable object can safely keep a cache.
    """

    def apply(*arrays: pa.Array) -> pa.Array:
        row_bytes = sum(pc.binary_length(array).to_numpy() for array in arrays)
        batches = batch_slices(row_bytes, bytes_at_once)
        return pa.concat_arrays(
            [func(*(array[batch] for array in arrays)) for batch in batches]
        )

    clean_cols = (make_valid_utf8(coalesce(col, lit(""))) for col in cols)
    return arrow_udf(apply, DataType.fromDDL(return_type))(*clean_cols)


def map_text_batches(
    func: Callable[..., Sequence], return_type: str, *cols: Column | str
) -> Column:
    """Like :func:`map_arrow_batches`, but ``func`` takes lists of about 1 MB and returns a list."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*(array.to_pylist() for array in arrays)), arrow_type)

    return map_arrow_batches(apply, return_type, *cols, bytes_at_once=_MAX_BATCH_BYTES)


def map_text_rows(
    func: Callable[..., object], return_type: str, *cols: Column | str
) -> Column:
    """Like :func:`map_text_batches`, but ``func`` is called once per row."""
    return map_text_batches(lambda *lists: list(map(func, *lists)), return_type, *cols)
