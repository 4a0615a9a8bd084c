"""Tokenise and hash batches of text with NumPy, without allocating a Python object per word.

Words, lines and word n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values using the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of integers."""
    return mix64(
        first.astype(np.uint64, copy=False) * _GOLDEN_GAMMA
        + second.astype(np.uint64, copy=False)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


class TextBuffer:
    """A contiguous buffer of UTF-8 texts, each terminated by a newline."""

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.data = b"\n".join([*encoded, b""])
        self.offsets = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1)

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes matching ``byte_set`` in each text, including its trailing newline."""
        return np.add.reduceat(self._among(byte_set), self.offsets[:-1], dtype=np.int64)

    def split(self, separators: bytes = WHITESPACE) -> TextSpans:
        """Split into non-empty spans on ``separators``, which must include the newline."""
        boundaries = np.flatnonzero(np.diff(self._among(separators), prepend=True))
        starts, ends = boundaries[0::2], boundaries[1::2]
        return TextSpans(
            self.data, starts, ends - starts, np.searchsorted(starts, self.offsets)
        )

    def _among(self, byte_set: bytes) -> np.ndarray:
        lookup_table = bytes(value in byte_set for value in range(256))
        return np.frombuffer(self.data.translate(lookup_table), np.bool_)


@dataclass(frozen=True)
class TextSpans:
    """Word or line spans in a :class:`TextBuffer`. Text ``i`` has ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of spans from each span to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each span's full contents."""
        hashes = self.stem_hashes(8)
        long_indices = np.flatnonzero(self.lengths > 8)
        block_counts = (self.lengths[long_indices] - 1) // 8
        span_indices = np.repeat(long_indices, block_counts)
        byte_offsets = 8 * (get_segment_positions(block_counts) + 1)
        bytes_left = self.lengths[span_indices] - byte_offsets
        tails = combine_hashes(
            mix64(
                self._load(
                    self.starts[span_indices] + byte_offsets, np.minimum(bytes_left, 8)
                )
            ),
            bytes_left,
        )
        hashes[long_indices] = combine_hashes(
            hashes[long_indices],
            np.add.reduceat(tails, sizes_to_offsets(block_counts)[:-1]),
        )
        return hashes

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash the first ``prefix_length`` bytes of each span. The length must be at most 8."""
        sizes = np.minimum(self.lengths, prefix_length)
        return combine_hashes(mix64(self._load(self.starts, sizes)), sizes)

    def window_hashes(self, window_size: int) -> np.ndarray:
        """Hash the ``window_size`` spans starting at each span, stopping at the end of its text."""
        windows = self.hashes.copy()
        for offset in range(1, window_size):
            extended = combine_hashes(windows[:-offset], self.hashes[offset:])
            np.copyto(
                windows[:-offset], extended, where=self.remaining[:-offset] > offset
            )
        return windows

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span integers or booleans for each text."""
        return np.diff(sizes_to_offsets(values)[self.offsets])

    def greatest(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum per-span count for each text, or 0 if the text has no spans."""
        return np.maximum.reduceat(np.append(values, 0), self.offsets[:-1]) * (
            self.counts > 0
        )

    def _load(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        return uint64_windows[starts] & _LOW_BYTE_MASKS[sizes]
