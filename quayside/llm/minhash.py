"""Compute word shingle sets and their MinHash signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, bit_count, lit, zip_with

from quayside.llm.batches import slice_by_bytes, apply_text_udf
from quayside.llm.words import TextBuffer, combine_hashes, mix64, sizes_to_offsets

PATH_LABELS = 8
"""Number of tree levels below the roots. Each is labelled by one byte of a 64-bit path."""

_SIGNATURE_SCHEMA = "n_shingles long, digest long, roots array<long>, paths array<long>, bits array<long>"


@dataclass(frozen=True)
class MinHash:
    """Converts texts to shingle sets and hashes those sets into LSH forest keys.

    Two sets with Jaccard similarity ``j`` share no root with probability
    ``(1 - j ** root_depth) ** n_trees``: by default 7e-10 at 0.8 and 2e-5 at 0.7. Lower
    ``root_depth`` to find less similar sets.
    """

    shingle_words: int = 5
    n_trees: int = 40
    root_depth: int = 4

    @property
    def n_hashes(self) -> int:
        """Number of hashes in a signature."""
        return self.n_trees * (self.root_depth + PATH_LABELS)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each non-null text.

        Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter
        than ``shingle_words`` produces a single shingle, and a text with no words produces none.
        """
        sets = []
        for chunk in slice_by_bytes(texts):
            words = TextBuffer(pc.ascii_lower(texts[chunk])).split()
            window_hashes = words.window_hashes(self.shingle_words)
            shingle_counts = np.maximum(
                words.counts - self.shingle_words + 1, words.counts > 0
            )
            for start, count in zip(words.offsets, shingle_counts):
                hashes = np.sort(window_hashes[start : start + count])
                sets.append(
                    np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
                )
        return sets

    def shingles(self, text: Column | str = "text") -> Column:
        """Return the text's shingle set as an array of distinct hashes."""
        return apply_text_udf(self._list_shingles, "array<long>", text)

    def signature(self, text: Column | str = "text") -> Column:
        """Return the MinHash signature of the text's shingle set as a struct.

        It contains ``n_shingles``, a ``digest`` of the full set, a hash of each tree's leading
        MinHash values (``roots``), one byte of each remaining value per tree (``paths``), and one
        bit of every MinHash value (``bits``).
        """
        return apply_text_udf(self._sign, _SIGNATURE_SCHEMA, text)

    def could_reach(
        self, similarity: float, bits: Column, other_bits: Column
    ) -> Column:
        """Check whether two signatures could meet the ``similarity`` threshold.

        False if their Hamming distance is over six standard deviations above the expected distance
        at that similarity.
        """
        p_diff = (1 - similarity) / 2
        max_distance = (
            self.n_hashes * p_diff
            + 6 * math.sqrt(self.n_hashes * p_diff * (1 - p_diff))
            + 2
        )
        diff_counts = zip_with(
            bits, other_bits, lambda a, b: bit_count(a.bitwiseXOR(b))
        )
        return (
            aggregate(diff_counts, lit(0), lambda acc, count: acc + count)
            <= max_distance
        )

    def _list_shingles(self, texts: pa.Array) -> pa.ListArray:
        sets = self.shingle_sets(texts)
        offsets = sizes_to_offsets(np.fromiter(map(len, sets), np.int64)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))

    def _sign(self, texts: pa.Array) -> pa.StructArray:
        sets = self.shingle_sets(texts)
        sizes = np.fromiter(map(len, sets), np.int64)
        shingles = np.concatenate(sets)
        non_empty = sizes > 0
        starts = sizes_to_offsets(sizes)[:-1][non_empty]
        digests = np.zeros(len(sets), np.uint64)
        digests[non_empty] = np.add.reduceat(mix64(shingles), starts)
        labels = np.zeros((len(sets), self.n_hashes), np.uint64)
        labels[non_empty] = combine_hashes(
            np.arange(self.n_hashes), self._minima(shingles, starts).T
        )

        levels = labels.reshape(len(sets), self.n_trees, -1)
        bits = np.packbits(labels >> 63 > 0, axis=1)
        columns = {
            "n_shingles": sizes,
            "digest": digests.view(np.int64),
            "roots": _to_int64_lists(levels[:, :, : self.root_depth].sum(axis=2)),
            "paths": _to_int64_lists(levels[:, :, self.root_depth :].astype(np.uint8)),
            "bits": _to_int64_lists(np.pad(bits, [(0, 0), (0, -bits.shape[1] % 8)])),
        }
        return pa.record_batch(columns).to_struct_array()

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each permutation (multiplication by an odd number)."""
        values = shingles.astype(np.uint32)
        factors = (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        permuted = np.empty_like(values)
        return np.array(
            [
                np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
                for factor in factors
            ]
        )


def _to_int64_lists(rows: np.ndarray) -> pa.ListArray:
    """Reinterpret the bytes of each row as a list of signed 64-bit integers."""
    values = rows.ravel().view(np.int64)
    lists = pa.FixedSizeListArray.from_arrays(values, len(values) // len(rows))
    return lists.cast(pa.list_(pa.int64()))
