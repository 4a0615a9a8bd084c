"""Language-agnostic text statistics shared by the quality rules and the quality model.

Words are delimited by ASCII whitespace. Every statistic is 0 for an empty text.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from quayside.llm.batches import apply_text_udf
from quayside.llm.examples import sample_labels, get_valid_labels, attach_texts
from quayside.llm.words import TextSpans, TextBuffer, combine_hashes

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
SHORT_WORD_BYTES = 3

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that the text has more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_echoes": "words that equal the word before them",
    "n_short_words": "words of up to SHORT_WORD_BYTES bytes, a stand-in for function words",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_stops": "full stops, commas, colons and semicolons",
    "n_shouts": "exclamation and question marks",
    "longest_word": "bytes of the longest word",
}

RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "shouts_per_word": ("n_shouts", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}

FEATURES = (*RATIOS, "n_words", "n_lines", "longest_word")
"""The statistics used as model features."""

_SCHEMA = ", ".join(
    [*(f"{name} long" for name in COUNTS), *(f"{name} double" for name in RATIOS)]
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def statistics(text: Column | str = "text") -> Column:
    """Return a struct of all :data:`COUNTS` and :data:`RATIOS` for a text column."""
    return apply_text_udf(
        lambda texts: compute_batch_statistics(texts).to_struct_array(), _SCHEMA, text
    )


def labelled_statistics(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``label`` and statistics for up to ``max_examples`` documents, ordered by ID hash."""
    sample_df = attach_texts(
        sample_labels(get_valid_labels(documents, labels), max_examples), documents
    )
    stats_df = sample_df.select("doc_id", "label", statistics().alias("statistics"))
    return (
        stats_df.orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        .select("label", "statistics.*")
    )


def feature_matrix(stats: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in :data:`FEATURES`."""
    return np.column_stack([stats[name].to_numpy() for name in FEATURES])


def compute_batch_statistics(batch: pa.Array) -> pa.RecordBatch:
    """Compute the statistics for a batch of non-null texts."""
    texts = TextBuffer(batch)
    words, lines = texts.split(), texts.split(b"\n")
    line_word_bounds = np.searchsorted(
        words.starts, [lines.starts, lines.starts + lines.lengths]
    )
    has_word = line_word_bounds[1] > line_word_bounds[0]
    is_new_line, _ = _occurrences(lines, lines.hashes)
    is_new_word, word_frequency = _occurrences(words, words.hashes)
    equals_next_word = (words.hashes == np.roll(words.hashes, -1)) & (
        words.remaining > 1
    )
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(words.lengths) - texts.count(_CONTINUATION_BYTES),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": lines.total(has_word & ~is_new_line),
        "n_repeat_words": words.total(_in_repeated_window(words)),
        "n_lines": lines.total(has_word),
        "n_distinct_words": words.total(is_new_word),
        "n_top_word": words.greatest(word_frequency),
        "n_echoes": words.total(equals_next_word),
        "n_short_words": words.total(words.lengths <= SHORT_WORD_BYTES),
        "n_capitals": texts.count(string.ascii_uppercase.encode()),
        "n_digits": texts.count(string.digits.encode()),
        "n_stops": texts.count(b".,:;"),
        "n_shouts": texts.count(b"!?"),
        "longest_word": words.greatest(words.lengths),
    }
    ratios = {
        name: counts[num] / np.maximum(counts[denom], 1)
        for name, (num, denom) in RATIOS.items()
    }
    return pa.record_batch(counts | ratios)


def _occurrences(spans: TextSpans, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a first-occurrence flag and a frequency for each span's hash within its text."""
    codes = (
        pa.array(combine_hashes(spans.owners, hashes))
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Dictionary codes are assigned in order of first occurrence.
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return is_first, np.bincount(codes)[codes]


def _in_repeated_window(words: TextSpans) -> np.ndarray:
    _, frequency = _occurrences(words, words.window_hashes(REPEAT_WINDOW))
    starts = np.flatnonzero((frequency > 1) & (words.remaining >= REPEAT_WINDOW))
    mask = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask
