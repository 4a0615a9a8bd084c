"""Partition tokens and n-grams so that each token is co-located with every n-gram ending in it.

A token is shuffled as its *window*: the token and the words preceding it. The partition key is the
shortest suffix of the window that is not *common*, and n-grams are partitioned by the same rule.
The few common n-grams are broadcast to all shards. This avoids skew: the tokens of a frequent word
or phrase are distributed by the preceding word, or evenly if the whole window is common.

Frequent words are encoded as small integer IDs instead of hashes, following Brants et al., "Large
Language Models in Machine Translation" (EMNLP 2007).

The layout only determines where work is done. It does not affect counts or scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from quayside.llm.batches import (
    slice_by_bytes,
    coalesce_batches,
    prepare_workers,
    to_valid_utf8,
)
from quayside.llm.words import TextBuffer, combine_hashes, sizes_to_offsets
from quayside.sources.scratch import materialize, scratch_scope

NO_WORD = 0
BOUNDARY = 1
"""The end-of-text token. It also serves as the context of a text's first word."""

EVERY_SHARD = -1

_BLOCK_BYTES_RANGE = (1 << 19, 4 << 20)
_BLOCK_BYTES_PER_SHARD = 2048
_COUNT_BATCH_SIZE = 1 << 20
_MAX_NUMBERED_WORDS = 1 << 20
_HASH_BIT = np.uint64(1 << 62)
_NO_KEY, _SEVERAL_KEYS = -1, -2


@dataclass(frozen=True)
class Tokens:
    """The flattened token hashes or IDs of a batch of texts, with the token count of each text."""

    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Lowercase ASCII letters, split on ASCII whitespace and append a boundary to each text."""
        words = TextBuffer(pc.ascii_lower(texts)).split()
        hashes = words.hashes >> 2 | _HASH_BIT
        return cls(np.insert(hashes, words.offsets[1:], BOUNDARY), words.counts + 1)

    def windows(self, order: int) -> np.ndarray:
        """Return one column per token, where row ``k`` holds the word ``k`` positions before it."""
        text_starts = sizes_to_offsets(self.counts)[:-1]
        windows = np.empty((order, len(self.words)), np.uint64)
        windows[0] = self.words
        for lag in range(1, order):
            windows[lag, 1:] = windows[lag - 1, :-1]
            windows[lag, text_starts] = BOUNDARY if lag == 1 else NO_WORD
        return windows


def ngram_keys(windows: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Return the 63-bit key of each window's suffix, for every n-gram length from 1 up.

    A window shorter than a given length repeats the key of its longest n-gram.
    """

    def extend_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
        extended = combine_hashes(keys, words) >> 1
        np.copyto(extended, keys, where=words == NO_WORD)
        return extended

    keys_by_size = accumulate(windows, extend_keys)
    return [keys.view(np.int64) for keys in keys_by_size]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], n_shards: int = 1
) -> Iterator[pa.RecordBatch]:
    """Slice batches by ``text`` size to fit the CPU cache, or larger if needed to fill cells."""
    block_bytes = np.clip(n_shards * _BLOCK_BYTES_PER_SHARD, *_BLOCK_BYTES_RANGE)
    for batch in batches:
        yield from (batch[part] for part in slice_by_bytes(batch["text"], block_bytes))


def factorize_and_count(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Encode keys as integer codes. Return the code of each key and, for each code, the index of
    one occurrence and its count or total weight."""
    codes, unique_keys = pd.factorize(keys)
    example_indices = np.empty(len(unique_keys), np.int64)
    example_indices[codes] = np.arange(len(codes))
    return codes, example_indices, np.bincount(codes, weights).astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """The partitioning scheme for n-grams of up to ``order`` words.

    Attributes:
        common: The keys of the common n-grams.
        numbered: The hashes of the frequent words. A word's position in this index is its ID.
    """

    order: int
    n_shards: int
    common: pd.Index
    numbered: pd.Index

    @classmethod
    @scratch_scope(free_shuffles=True)
    def of(
        cls,
        texts: DataFrame,
        order: int,
        shard_tokens: int = 500_000,
        common_one_in: int = 50_000,
    ) -> ShardLayout:
        """Build a layout for a corpus with a ``text`` column.

        An n-gram is common if it occurs more than once per ``common_one_in`` tokens. The driver
        therefore collects fewer than that many n-grams per length, plus a bounded vocabulary.
        """
        prepare_workers(texts.sparkSession)
        word_cols = [f"back_{lag}" for lag in range(order)]
        partial_counts = texts.select(to_valid_utf8().alias("text")).mapInArrow(
            partial(_count_frequent_per_chunk, word_cols, common_one_in),
            ", ".join(f"{name} long" for name in (*word_cols, "count")),
        )
        counts = materialize(
            partial_counts.groupBy(*word_cols).agg(F.sum("count").alias("n")), "counts"
        )
        n_tokens = counts.where(f"back_0 = {NO_WORD}").agg(F.sum("n")).first()[0] or 0
        unigrams = counts.where(f"back_0 > {BOUNDARY} AND back_1 = {NO_WORD}")
        frequent_words = unigrams.where(
            col("n") > n_tokens // (32 * _MAX_NUMBERED_WORDS)
        )
        top_words = frequent_words.orderBy(desc("n"), "back_0").limit(
            _MAX_NUMBERED_WORDS
        )
        hashes = top_words.select("back_0").toArrow()["back_0"].to_numpy()
        vocab = pd.Index(np.append([NO_WORD, BOUNDARY], hashes))

        common = (
            counts.where(col("n") > n_tokens // common_one_in)
            .select(*word_cols)
            .toArrow()
        )
        ngrams = np.array(
            [_encode_word_hashes(vocab, column.to_numpy()) for column in common.columns]
        )
        sizes = np.count_nonzero(ngrams != NO_WORD, axis=0)
        keys = [
            suffix_keys[sizes == size]
            for size, suffix_keys in enumerate(ngram_keys(ngrams), 1)
        ]
        return cls(
            order, n_tokens // shard_tokens + 1, pd.Index(np.concatenate(keys)), vocab
        )

    def is_common(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams that are broadcast to all shards."""
        slot_keys = self._common_slots.take(keys & len(self._common_slots) - 1)
        mask = slot_keys == keys
        collisions = np.flatnonzero(slot_keys == _SEVERAL_KEYS)
        mask[collisions] = self.common.get_indexer(keys[collisions]) >= 0
        return mask

    @cached_property
    def _common_slots(self) -> np.ndarray:
        """A hash table of common keys by their low bits. Nearly all lookups need only one probe."""
        slots = np.full(8 << len(self.common).bit_length(), _NO_KEY)
        keys = self.common.to_numpy(np.int64)
        indices = keys & len(slots) - 1
        slots[indices] = np.where(
            np.bincount(indices)[indices] > 1, _SEVERAL_KEYS, keys
        )
        return slots

    def tokens(self, texts: pa.Array) -> Tokens:
        """Tokenize texts, encoding each frequent word as its vocabulary ID."""
        hashed = Tokens.of(texts)
        return Tokens(_encode_word_hashes(self.numbered, hashed.words), hashed.counts)

    def shards(
        self, keys: list[np.ndarray], salts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the shard of each window, given its :func:`ngram_keys`.

        A window whose suffixes are all common can go to any shard, chosen by ``salts`` if given.
        """
        unassigned = np.arange(len(keys[0]))
        shard_keys = (
            unassigned + np.bitwise_xor.reduce(keys[-1]) // 2
            if salts is None
            else salts.copy()
        )
        for suffix_keys in keys:
            candidates = suffix_keys.take(unassigned)
            is_common = self.is_common(candidates)
            shard_keys[unassigned.compress(~is_common)] = candidates.compress(
                ~is_common
            )
            unassigned = unassigned.compress(is_common)
        return shard_keys % self.n_shards


def _encode_word_hashes(vocab: pd.Index, hashes: np.ndarray) -> np.ndarray:
    word_ids = vocab.get_indexer(hashes.view(np.int64))
    return np.minimum(word_ids.view(np.uint64), hashes.view(np.uint64))


def _count_frequent_per_chunk(
    places: list[str], one_in: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the repeated words and frequent longer n-grams in each chunk of text.
    The chunk's total token count is emitted as the count of the empty n-gram."""

    def build_windows(block: pa.RecordBatch) -> pa.RecordBatch:
        windows = Tokens.of(block["text"]).windows(len(places))
        return pa.record_batch(list(windows), names=places)

    def build_count_batch(
        words: list[np.ndarray], counts: np.ndarray
    ) -> pa.RecordBatch:
        padding = [np.full(len(counts), NO_WORD)] * (len(places) - len(words))
        columns = [column.view(np.int64) for column in (*words, *padding, counts)]
        return pa.record_batch(columns, names=[*places, "count"])

    for chunk in coalesce_batches(
        map(build_windows, iter_text_blocks(batches)), _COUNT_BATCH_SIZE
    ):
        yield build_count_batch([], np.array([len(chunk)]))
        windows = [column.to_numpy() for column in chunk.columns]
        threshold = max(1, len(chunk) // one_in)
        for size in range(1, len(places) + 1):
            codes, example_indices, counts = factorize_and_count(
                ngram_keys(windows[:size])[-1]
            )
            frequent = counts > (1 if size == 1 else threshold)
            yield build_count_batch(
                [words[example_indices[frequent]] for words in windows[:size]],
                counts[frequent],
            )
            if size < len(places):
                # Apriori pruning: an n-gram can only be frequent if its suffix is frequent.
                extendable = (counts[codes] > threshold) & (windows[size] != NO_WORD)
                windows = [words.compress(extendable) for words in windows]
