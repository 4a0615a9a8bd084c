"""Vectorised LEB128 encoding and decoding of unsigned 64-bit integers (seven bits per byte)."""

import numpy as np

from quayside.llm.words import sizes_to_offsets

_CONTINUATION_BIT = np.uint8(0x80)

# Most values fit in four bytes and are processed as 32-bit integers. The tail of a longer value is
# processed recursively as a separate value.
_HEAD_BYTES = 4
_HEAD_BITS = 7 * _HEAD_BYTES


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and their offsets: each value's start, then the total length."""
    heads = values.astype(np.uint32)
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, _HEAD_BITS, 7):
        sizes += (heads >= 1 << bits).view(np.uint8)
    long_indices = np.flatnonzero(values >= 1 << _HEAD_BITS)
    if len(long_indices):
        tails, tail_offsets = encode(values[long_indices] >> _HEAD_BITS)
        sizes[long_indices] = _HEAD_BYTES + np.diff(tail_offsets)
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1] + _HEAD_BYTES, np.uint8)
    # Iterate in reverse so that bytes written past the end of a short value get overwritten.
    for i in reversed(range(_HEAD_BYTES)):
        continuation = (sizes > i + 1).view(np.uint8) * _CONTINUATION_BIT
        data[i:][offsets[:-1]] = (heads >> 7 * i).astype(
            np.uint8
        ) & ~_CONTINUATION_BIT | continuation
    if len(long_indices):
        shifts = np.repeat(
            offsets[long_indices] + _HEAD_BYTES - tail_offsets[:-1],
            np.diff(tail_offsets),
        )
        data[shifts + np.arange(len(tails))] = tails
    return data[: offsets[-1]], offsets


def decode(data: np.ndarray) -> np.ndarray:
    """Decode bytes produced by :func:`encode` back into integers."""
    starts = np.flatnonzero(np.append(True, data < _CONTINUATION_BIT)[:-1])
    padded = np.append(data, np.zeros(_HEAD_BYTES, np.uint8))
    return _decode_at(np.ndarray(len(data), "<u4", padded, strides=(1,)).copy(), starts)


def _decode_at(uint32_windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    heads = uint32_windows.take(starts)
    stop_bits = ~heads & 0x80808080
    heads &= stop_bits ^ stop_bits - 1
    heads = heads & 0x007F007F | heads >> 1 & 0x3F803F80
    values = (heads & 0x3FFF | heads >> 2 & 0x0FFFC000).astype(np.uint64)
    long_indices = np.flatnonzero(stop_bits == 0)
    if len(long_indices):
        values[long_indices] |= (
            _decode_at(uint32_windows, starts[long_indices] + _HEAD_BYTES) << _HEAD_BITS
        )
    return values
