"""Pack many small integer records into a few Spark rows to reduce shuffle size.

One row per token would be several times larger than the text, so a batch's records for each shard
are serialized into a single varint-encoded row, called a *cell*. Each record has a signed *label*
and some unsigned *values*. Labels are delta- and run-length encoded, so ascending or repeated
labels take almost no space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quayside.llm import varints
from quayside.llm.batches import slice_by_bytes, contiguous_bytes
from quayside.llm.words import sizes_to_offsets

CELL_SCHEMA = "shard int, n_runs int, runs binary, values binary"

_UNPACKED_BYTES = 1 << 18


def pack(shards: np.ndarray, labels: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Pack records in order into :data:`CELL_SCHEMA` rows. ``values`` has one column per record."""
    sort_keys = np.sort(shards.astype(np.int64) << 32 | np.arange(len(shards)))
    shards = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    labels = labels[order]
    is_cell_start = np.diff(shards, prepend=-1) != 0
    deltas = np.where(is_cell_start, labels, np.diff(labels, prepend=0))
    run_starts = np.flatnonzero(is_cell_start | (deltas != 0))
    runs = np.array([deltas[run_starts], np.diff(run_starts, append=len(labels))]).view(
        np.uint64
    )
    cell_offsets = np.append(np.flatnonzero(is_cell_start), len(labels))
    run_offsets = np.searchsorted(run_starts, cell_offsets)
    return pa.record_batch(
        {
            "shard": shards[is_cell_start].astype(np.int32),
            "n_runs": np.diff(run_offsets).astype(np.int32),
            "runs": _encode(runs, run_offsets),
            "values": _encode(values.take(order, axis=1), cell_offsets),
        }
    )


def unpack(cells: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the labels and values serialized by :func:`pack`, in chunks of bounded size."""
    for chunk in slice_by_bytes(cells["values"], _UNPACKED_BYTES):
        deltas, lengths = _decode(cells["runs"][chunk]).view(np.int64).reshape(-1, 2).T
        n_runs = cells["n_runs"][chunk].to_numpy()
        sums = sizes_to_offsets(deltas)
        labels = np.repeat(
            sums[1:] - np.repeat(sums[sizes_to_offsets(n_runs)[:-1]], n_runs), lengths
        )
        records = _decode(cells["values"][chunk]).reshape(len(labels), -1)
        yield labels, np.ascontiguousarray(records.T)


def _encode(records: np.ndarray, cell_offsets: np.ndarray) -> pa.BinaryArray:
    data, byte_offsets = varints.encode(records.T.ravel())
    buffers = [
        None,
        pa.py_buffer(byte_offsets[:: len(records)][cell_offsets]),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(cell_offsets) - 1, buffers
    ).cast(pa.binary())


def _decode(cells: pa.BinaryArray) -> np.ndarray:
    return varints.decode(np.frombuffer(contiguous_bytes(cells), np.uint8))
