"""Look up and read small files inside tasks, from a file system mounted on all executors.

To plan a scan, Spark looks up each file individually from a single process. With a large number of
small files, this takes far longer than reading them.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quayside.session import ship_library

_OUTPUT_SCHEMA = (
    "file string, readable boolean, unread boolean, line_no long, value binary"
)
_COMPRESSED_SUFFIXES = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".lzo",
    ".snappy",
    ".zst",
    ".zstd",
)
_BATCH_BYTES = 1 << 20


class _File(NamedTuple):
    """An existing file. Each line in ``text`` is prefixed with a line feed."""

    path: str
    readable: bool
    unread: bool
    text: bytes = b""


def read_small_files(paths_df: DataFrame, folder: str, most_bytes: int) -> DataFrame:
    """Expand ``file, readable`` rows into one row per line, with ``line_no`` and binary ``value``.

    Every file that exists under ``folder`` also gets an empty sentinel row at line 0. Files that
    are unreadable, compressed or larger than ``most_bytes`` get only that row, flagged ``unread``.
    """
    spark = paths_df.sparkSession
    ship_library(spark)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Each row is tiny but costs a file lookup, so partitions must not be coalesced by size.
    repartitioned_df = paths_df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), "file"
    )
    sorted_df = repartitioned_df.distinct().sortWithinPartitions("file")
    return sorted_df.mapInArrow(
        partial(_read_file_batches, folder, most_bytes), _OUTPUT_SCHEMA
    )


def _read_file_batches(
    folder: str, most_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files, buffered_bytes = [], 0
        for path, readable in zip(
            batch["file"].to_pylist(), batch["readable"].to_pylist()
        ):
            if file := _read_file(folder, path, readable, most_bytes):
                files.append(file)
                buffered_bytes += len(file.text)
            if buffered_bytes >= _BATCH_BYTES:
                yield _lines(files)
                files, buffered_bytes = [], 0
        if files:
            yield _lines(files)


def _read_file(folder: str, path: str, readable: bool, most_bytes: int) -> _File | None:
    full_path = f"{folder}/{path}".encode()
    if not os.path.isfile(full_path):
        return None
    if (
        not readable
        or path.lower().endswith(_COMPRESSED_SUFFIXES)
        or os.path.getsize(full_path) > most_bytes
    ):
        return _File(path, readable, unread=True)
    with open(full_path, "rb") as stream:
        content = stream.read().removeprefix(codecs.BOM_UTF8)
    return _File(
        path, readable, unread=False, text=(b"\n" + content).removesuffix(b"\n")
    )


def _lines(files: list[_File]) -> pa.RecordBatch:
    *metadata_arrays, contents = map(pa.array, zip(*files))
    lines = pc.split_pattern(contents, b"\n")
    file_indices = pc.list_parent_indices(lines).to_numpy()
    line_numbers = (
        np.arange(len(file_indices), dtype=np.int64)
        - lines.offsets.to_numpy()[file_indices]
    )
    columns = [
        *(array.take(file_indices) for array in metadata_arrays),
        line_numbers,
        lines.flatten(),
    ]
    return pa.record_batch(
        columns, names=["file", "readable", "unread", "line_no", "value"]
    )
