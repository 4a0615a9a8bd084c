"""Tests for the vectorized text helpers against pure Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from quayside.llm import cells, varints
from quayside.llm.batches import slice_by_size
from quayside.llm.shards import iter_shards
from quayside.llm.text_statistics import compute_batch_statistics, statistics
from quayside.llm.words import TextBuffer
from tests.llm.texts import EDGE_CASE_TEXTS, split

TEXT_FRAGMENTS = [
    "a",
    "b",
    "a b ",
    " ",
    "\n",
    "\r",
    "\x00",
    "#",
    "é",
    " ",
    "abcdefgh",
    "A",
    "1.",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=6,
)
LABELS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 2)


def compute_reference_counts(text: str) -> dict[str, int]:
    words = split(text)
    lines = [line for line in text.split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_echoes": sum(a == b for a, b in zip(words, words[1:])),
        "longest_word": max((len(word.encode()) for word in words), default=0),
    }


def assert_counts_match_reference(texts):
    for text, stats in zip(
        texts, compute_batch_statistics(pa.array(texts)).to_pylist()
    ):
        assert compute_reference_counts(text).items() <= stats.items()


@settings(deadline=None)
@given(TEXTS)
def test_batch_statistics_match_per_text_reference(texts):
    assert_counts_match_reference(texts)


def test_statistics_match_reference_for_edge_case_and_long_texts():
    assert_counts_match_reference([text or "" for text in EDGE_CASE_TEXTS])


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    words = [word for text in texts for word in split(text)]
    hashes = TextBuffer(pa.array(texts)).split().hashes.tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_slice_by_size_respects_limit_without_splitting_oversized_items():
    assert list(slice_by_size(np.array([4, 4, 30, 9, 1, 1]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)))
def test_varints_round_trip(values):
    data, offsets = varints.encode(np.array(values, np.uint64))
    assert varints.decode(data).tolist() == values
    assert np.diff(offsets).tolist() == [
        max(1, -(-value.bit_length() // 7)) for value in values
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 3), LABELS, st.integers(0, 2**64 - 1)), min_size=1
    )
)
def test_cells_round_trip_groups_records_by_shard_and_preserves_order(records):
    shards, labels, values = zip(*records)
    packed = cells.pack(
        np.array(shards), np.array(labels), np.array([values], np.uint64)
    )
    assert sorted(records, key=lambda record: record[0]) == [
        (shard, *record)
        for shard, chunks in iter_shards([packed[:2], packed[2:]])
        for chunk in chunks
        for decoded_labels, (decoded_values,) in cells.unpack(chunk)
        for record in zip(decoded_labels.tolist(), decoded_values.tolist())
    ]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    invalid_text = unhex(lit("61ff20c3")).cast("string")
    stats = spark.range(1).select(statistics(invalid_text)).first()[0]
    assert (stats.n_words, stats.word_chars) == (2, 3)
