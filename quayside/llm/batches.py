"""Apply vectorised functions to a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from quayside.session import ship_library

SLICE_BYTES = 1 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap Arrow batches at 8 MB unless a limit is already set.

    The default batch size is 10,000 rows. With full documents copied in both the JVM and the
    Python worker, that uses hundreds of megabytes per task.
    """
    ship_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")


def to_valid_utf8(column: Column | str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    text_col = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text_col.cast("string"), lit("")))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``max_size``; an oversized item gets its own."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + max_size
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice a string or binary array without nulls by byte length, using :func:`slice_by_size`."""
    return slice_by_size(pc.binary_length(values).to_numpy() + 1, max_bytes)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    min_size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Buffer batches into tables, flushing at ``min_size`` (rows by default) or end of input."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size_fn(batch)
        if buffered_size >= min_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield pa.Table.from_batches(buffer)


def contiguous_bytes(values: pa.Array) -> memoryview:
    """Return a zero-copy view of the concatenated bytes of a null-free string or binary array."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)
    return memoryview(data_buffer)[
        offsets[large_binary.offset] : offsets[large_binary.offset + len(large_binary)]
    ]


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Apply ``func`` to each Arrow batch of ``column``, returning a column of ``return_type``."""
    prepare_workers(SparkSession.active())

    def process_batch(values: pa.Array) -> pa.Array:
        return func(values)

    # Mark the UDF nondeterministic so Catalyst does not rerun it for each filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()(column)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str = "text",
) -> Column:
    """Apply ``func`` via :func:`apply_batch_udf` to roughly 1 MB slices of full, non-null texts."""

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in slice_by_bytes(texts)])

    return apply_batch_udf(process_slices, return_type, to_valid_utf8(text_col))
