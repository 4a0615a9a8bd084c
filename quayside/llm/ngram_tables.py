"""Per-shard n-gram tables and their compact serialization format.

A shard stores only its sorted, distinct windows and their counts. Every n-gram is a suffix of some
window, so keys, lower-order n-grams and probabilities are derived when the shard is loaded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from quayside.llm import varints
from quayside.llm.ngram_layout import NO_WORD, ShardLayout, ngram_keys


@dataclass(frozen=True)
class Ngrams:
    """Distinct n-grams or windows of equal size, one per column of ``words``, last word first."""

    words: np.ndarray
    counts: np.ndarray

    @cached_property
    def keys(self) -> np.ndarray:
        """The key of each n-gram."""
        return ngram_keys(self.words)[-1]

    def where(self, mask: np.ndarray) -> Ngrams:
        """Filter the n-grams by a boolean mask."""
        return Ngrams(self.words.compress(mask, 1), self.counts.compress(mask))

    def ends(self, size: int) -> Ngrams:
        """Sum the counts by distinct suffix of ``size`` words. The windows must be sorted."""
        is_start = np.ones(len(self.counts), bool)
        is_start[1:] = (self.words[:size, 1:] != self.words[:size, :-1]).any(axis=0)
        starts = np.flatnonzero(is_start)
        return Ngrams(
            self.words[:size].take(starts, 1), np.add.reduceat(self.counts, starts)
        )

    def packed(self) -> bytes:
        """Serialize sorted windows, delta-encoding each word within runs of the same suffix."""
        deltas, same_suffix = self.words.copy(), True
        for delta, words in zip(deltas, self.words):
            delta[1:] -= words[:-1] * same_suffix
            same_suffix = same_suffix & (words[1:] == words[:-1])
        rows = [np.array([len(deltas)]), self.counts, *deltas]
        return compress_array(
            np.concatenate([varints.encode(row.view(np.uint64))[0] for row in rows])
        )

    @classmethod
    def unpacked(cls, data: bytes) -> Ngrams:
        """Deserialize windows written by :meth:`packed`."""
        values = varints.decode(decompress_array(data, np.uint8))
        rows = values[1:].reshape(int(values[0]) + 1, -1)
        is_start = np.arange(rows.shape[1]) == 0
        for deltas in rows[1:]:
            starts = np.flatnonzero(is_start)
            prefix_sums = np.cumsum(deltas)
            is_start |= deltas != 0
            run_offsets = prefix_sums[starts] - deltas[starts]
            deltas[:] = prefix_sums - np.repeat(
                run_offsets, np.diff(starts, append=len(deltas))
            )
        return cls(rows[1:], rows[0].view(np.int64))


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array with zstd, prefixing the result with its uncompressed length in bytes."""
    data = values.tobytes()
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def decompress_array(data: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of :func:`compress_array` into a flat array."""
    return np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), dtype
    )


@dataclass(frozen=True)
class SharedModelState:
    """Model state that is broadcast to every shard. Its size does not grow with the corpus.

    Attributes:
        factors: For each n-gram size, the discount factors for counts from 1 up. The last factor
            also applies to all higher counts.
        word_total: The denominator of unigram probabilities.
        common: The common n-grams of each size.
        sums: The :attr:`Shard.sums` of the common n-grams that are contexts.
    """

    min_counts: tuple[int, ...]
    factors: list[list[float]]
    word_total: int
    log_unknown: float
    common: list[Ngrams]
    sums: np.ndarray | None = None

    def discounted(self, sizes: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts for n-grams of the given sizes."""
        factors = np.array(self.factors)
        max_count = factors.shape[1]
        return counts * factors.take(
            np.minimum(counts, max_count) + ((sizes - 1) * max_count - 1)
        )


class Shard:
    """A lookup table of the common and shard-local (``own``) n-grams of up to ``max_order`` words.

    N-grams are indexed in ascending order of size. Index -1 denotes a missing n-gram.
    """

    def __init__(
        self,
        layout: ShardLayout,
        shared: SharedModelState,
        max_order: int,
        windows: Ngrams | None = None,
        sums: bytes | None = None,
    ):
        self.shared = shared
        self._layout = layout
        self._own_sums = sums
        self.own = []
        suffixes = windows or Ngrams(
            np.empty((max_order, 0), np.uint64), np.empty(0, np.int64)
        )
        for size in range(max_order, 0, -1):
            suffixes = suffixes if len(suffixes.words) == size else suffixes.ends(size)
            self.own.insert(0, self.own_among(suffixes))
        parts = [part for pair in zip(shared.common, self.own) for part in pair]
        lengths = [len(part.counts) for part in parts]
        self.counts = np.concatenate([part.counts for part in parts])
        self.sizes = np.repeat([len(part.words) for part in parts], lengths)
        self.is_own = np.repeat([False, True] * max_order, lengths)
        self._keys = pd.Index(np.concatenate([part.keys for part in parts]))

    def own_among(self, suffixes: Ngrams) -> Ngrams:
        """Return the suffixes that are unpadded, meet the minimum count and are not common."""
        min_count = self.shared.min_counts[len(suffixes.words) - 1]
        in_model = (suffixes.words[-1] != NO_WORD) & (suffixes.counts >= min_count)
        return suffixes.where(in_model & ~self._layout.is_common(suffixes.keys))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram, or -1 if it is missing."""
        return self._keys.get_indexer(keys)

    @cached_property
    def sums(self) -> np.ndarray:
        """Two rows with one column per context: the summed discounted counts of its continuations,
        and those of the same words after the lower-order context (first word dropped).
        """
        local_sums = (
            decompress_array(self._own_sums, np.float64)
            if self._own_sums
            else np.empty(0)
        )
        is_local = self.is_own[self.sizes < len(self.shared.common)]
        sums = np.empty((2, len(is_local)))
        for row, local_row, common_row in zip(
            sums, local_sums.reshape(2, -1), self.shared.sums
        ):
            row[is_local], row[~is_local] = local_row, common_row
        return sums

    @cached_property
    def totals(self) -> np.ndarray:
        """The denominator of each context's continuation probabilities. It is incremented if the
        continuations leave no probability mass, so that no word has zero probability.
        """
        continuation_sums = self.sums[0]
        counts = self.counts[: len(continuation_sums)]
        return counts + (counts - continuation_sums < 1e-9)

    def log_backoffs(
        self, contexts: np.ndarray, lower_contexts: np.ndarray | None
    ) -> np.ndarray:
        """Return the log backoff weights that distribute each context's leftover probability mass
        over unseen words. ``lower_contexts`` indexes the contexts without their first word, and is
        ``None`` for single-word contexts."""
        continuation_sums, lower_sums = self.sums.take(contexts, 1)
        lower_totals = (
            self.shared.word_total
            if lower_contexts is None
            else self.totals[lower_contexts]
        )
        return np.log10(
            (1 - continuation_sums / self.totals[contexts])
            / (1 - lower_sums / lower_totals)
        )
