"""A word n-gram model with Good-Turing discounting and Katz backoff, stored in partitioned tables.

The method is from Katz, "Estimation of Probabilities from Sparse Data for the Language Model
Component of a Speech Recognizer" (IEEE ASSP 1987). Each text is split on ASCII whitespace, has its
ASCII letters lowercased and ends with one boundary token. For any context, the probabilities of the
in-vocabulary tokens and the single unknown token sum to exactly 1.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, octet_length

from quayside.llm.batches import prepare_workers, to_valid_utf8
from quayside.llm.ngram_counts import (
    count_windows,
    aggregate_context_sums,
    aggregate_counts,
    totals_of_sums,
    with_common_shard,
)
from quayside.llm.ngram_layout import ShardLayout, ngram_keys
from quayside.llm.ngram_scoring import sum_over_tokens
from quayside.llm.ngram_tables import Ngrams, Shard, SharedModelState
from quayside.sources.scratch import materialize_and_clean_up

MAX_DISCOUNTED_COUNT = 5
"""Counts above this threshold are not discounted."""

_NGRAM_SCHEMA = (
    "size long, shard long, key long, context long, count long, kept double, total long, "
    "log_backoff double"
)


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model. All logarithms are base 10.

    Attributes:
        windows: Packed token ``windows`` per ``shard``. The shard's n-grams are their suffixes.
        sums: Packed ``sums`` over the continuations of each context, per ``shard``.
        train_tokens: Number of training tokens.
        n_words: Vocabulary size (number of distinct training tokens).
    """

    layout: Broadcast[ShardLayout]
    shared: Broadcast[SharedModelState]
    windows: DataFrame
    sums: DataFrame
    train_tokens: int
    n_words: int

    @property
    def log_unknown(self) -> float:
        """Log of the probability mass that unigram discounting reserves for unknown words."""
        return self.shared.value.log_unknown

    @property
    def ngrams(self) -> DataFrame:
        """The unpacked model, with one row per n-gram ``key``: its ``size``, ``shard``, ``count``,
        ``log_prob`` and ``log_backoff`` (its backoff weight when used as a context)."""
        prepare_workers(self.windows.sparkSession)
        tables = with_common_shard(self.windows.join(self.sums, "shard"))
        ngram_rows = tables.mapInArrow(
            partial(_emit_ngram_rows, self.layout, self.shared), _NGRAM_SCHEMA
        )
        context_totals = ngram_rows.where("total > 0").selectExpr(
            "key AS context", "total AS among"
        )
        return ngram_rows.join(context_totals, "context", "left").selectExpr(
            "int(size) AS size",
            "int(shard) AS shard",
            "key",
            "count",
            f"log10(kept / coalesce(among, {self.shared.value.word_total})) AS log_prob",
            "log_backoff",
        )

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        min_counts: tuple[int, ...] = (1, 1, 1),
        layout: ShardLayout | None = None,
    ) -> KatzModel:
        """Count all n-grams in the ``text`` column and estimate the model from the counts.

        ``min_counts`` has one cutoff per n-gram order, so the default is an unpruned trigram model.
        N-grams below their cutoff are pruned but still contribute to all totals and discounts, and
        their probability mass goes to the backoff. ``layout`` is derived from the documents by
        default; pass the layout of the corpus to be scored if its frequent words are very
        different. With no training documents, every token is treated as unknown.
        """
        if (
            len(min_counts) < 2
            or min_counts[0] != 1
            or list(min_counts) != sorted(min_counts)
        ):
            raise ValueError("min_counts needs two or more entries that ascend from 1")
        spark = documents.sparkSession
        prepare_workers(spark)
        texts = documents.select(to_valid_utf8().alias("text"))
        broadcast = spark.sparkContext.broadcast
        layout_bc = broadcast(layout or ShardLayout.of(texts, len(min_counts)))
        window_counts = materialize_and_clean_up(
            lambda: count_windows(texts, layout_bc), "ngram-counts"
        )
        windows = window_counts.where("shard IS NOT NULL").select("shard", "windows")
        common, frequencies = aggregate_counts(window_counts, min_counts)
        spectra, train_tokens, n_words = _summarise_frequencies(
            frequencies, len(min_counts)
        )
        reserved_mass = sum(
            (1 - d) * r * spectra[0][r]
            for r, d in enumerate(discount_factors(spectra[0]), 1)
        )
        total = train_tokens + (reserved_mass == 0)
        factors = [[*discount_factors(spectrum), 1.0] for spectrum in spectra]
        shared = SharedModelState(
            tuple(min_counts),
            factors,
            total,
            math.log10((reserved_mass or 1) / total),
            common,
        )
        context_sums = materialize_and_clean_up(
            lambda: aggregate_context_sums(windows, layout_bc, broadcast(shared)),
            "context-sums",
        )
        sums = context_sums.where("shard IS NOT NULL").select("shard", "sums")
        shared_bc = broadcast(
            replace(shared, sums=totals_of_sums(context_sums, common))
        )
        return cls(layout_bc, shared_bc, windows, sums, train_tokens, n_words)

    def score(self, documents: DataFrame, shard_bytes: int = 16_000_000) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``score`` and ``perplexity`` for each ``doc_id``.

        ``score`` is the log probability of the text, and ``base_score`` is an add-one unigram
        baseline. Null or empty text is scored as just the boundary token. Rows with the same id,
        including null, are aggregated into one document. Other columns are ignored.

        Shards are replicated when the corpus exceeds ``shard_bytes`` per shard, so a small model
        gets the same parallelism as a large one.
        """
        prepare_workers(documents.sparkSession)
        texts = documents.select(
            col("doc_id").cast("long"), to_valid_utf8().alias("text")
        )
        corpus_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
        n_replicas = corpus_bytes // (self.layout.value.n_shards * shard_bytes) + 1
        tables = self.windows.unionByName(self.sums, allowMissingColumns=True)
        sums = materialize_and_clean_up(
            lambda: sum_over_tokens(
                texts, self.layout, self.shared, tables, n_replicas
            ),
            "scores",
        )
        log_total = math.log10(self.train_tokens + self.n_words + 1)
        return sums.select(
            "doc_id",
            "n_tokens",
            "n_known",
            (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
            "score",
            expr("pow(10, -score / n_tokens) AS perplexity"),
        )

    def save(self, uri: str) -> None:
        """Write the model to a new directory as Parquet tables, for reuse by later applications."""
        self.windows.write.parquet(f"{uri}/windows")
        self.sums.write.parquet(f"{uri}/sums")
        layout = self.layout.value
        shared = self.shared.value
        summary = {
            name: getattr(self, name)
            for name in ("train_tokens", "n_words", "log_unknown")
        }
        summary |= {"order": layout.order, "n_shards": layout.n_shards}
        summary |= {
            "common": layout.common.to_numpy(),
            "numbered": layout.numbered.to_numpy(),
        }
        summary |= {
            name: getattr(shared, name)
            for name in ("min_counts", "factors", "word_total")
        }
        summary |= {
            "common_words": [
                ngrams.words.ravel().view(np.int64) for ngrams in shared.common
            ],
            "common_counts": [ngrams.counts for ngrams in shared.common],
            "common_sums": shared.sums.ravel(),
        }
        summary_df = self.windows.sparkSession.createDataFrame(
            pa.Table.from_pylist([summary])
        )
        summary_df.write.parquet(f"{uri}/summary")

    @classmethod
    def load(cls, spark: SparkSession, uri: str) -> KatzModel:
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(f"{uri}/summary").first()
        layout = ShardLayout(
            row.order, row.n_shards, pd.Index(row.common), pd.Index(row.numbered)
        )
        common = [
            Ngrams(
                np.array(words, np.uint64).reshape(size, -1), np.array(counts, np.int64)
            )
            for size, (words, counts) in enumerate(
                zip(row.common_words, row.common_counts), 1
            )
        ]
        sums = np.array(row.common_sums).reshape(2, -1)
        settings = (tuple(row.min_counts), row.factors, row.word_total, row.log_unknown)
        return cls(
            spark.sparkContext.broadcast(layout),
            spark.sparkContext.broadcast(SharedModelState(*settings, common, sums)),
            spark.read.parquet(f"{uri}/windows"),
            spark.read.parquet(f"{uri}/sums"),
            row.train_tokens,
            row.n_words,
        )


def discount_factors(spectrum: Counter[int]) -> list[float]:
    """Compute discount factors for counts 1 to :data:`MAX_DISCOUNTED_COUNT` from a frequency
    spectrum (counts of counts). If irregular data gives a factor outside (0, 1], use 1 instead.
    """
    if not spectrum[1]:
        return [1.0] * MAX_DISCOUNTED_COUNT
    cutoff_ratio = (
        (MAX_DISCOUNTED_COUNT + 1) * spectrum[MAX_DISCOUNTED_COUNT + 1] / spectrum[1]
    )

    def compute_factor(count: int) -> float:
        if not spectrum[count] or cutoff_ratio >= 1:
            return 1.0
        good_turing = (count + 1) * spectrum[count + 1] / (count * spectrum[count])
        katz = (good_turing - cutoff_ratio) / (1 - cutoff_ratio)
        return katz if 0 < katz <= 1 else 1.0

    return [compute_factor(count) for count in range(1, MAX_DISCOUNTED_COUNT + 1)]


def _summarise_frequencies(
    frequencies: DataFrame, order: int
) -> tuple[list[Counter[int]], int, int]:
    """Return each order's capped frequency spectrum, the token count and the vocabulary size."""
    capped = least("count", lit(MAX_DISCOUNTED_COUNT + 2)).alias("capped")
    histogram = frequencies.groupBy("size", capped).agg(
        F.sum("ngrams"), expr("sum(ngrams * count)")
    )
    spectra: list[Counter[int]] = [Counter() for _ in range(order)]
    train_tokens = 0
    for size, count, n_ngrams, n_tokens in histogram.collect():
        spectra[size - 1][count] = n_ngrams
        train_tokens += n_tokens if size == 1 else 0
    return spectra, train_tokens, spectra[0].total()


def _emit_ngram_rows(
    layout: Broadcast[ShardLayout],
    shared: Broadcast[SharedModelState],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per n-gram. Only possible contexts have a positive ``total``."""
    column_names = [column.split()[0] for column in _NGRAM_SCHEMA.split(",")]
    for row in (row for batch in batches for row in batch.to_pylist()):
        windows = row["windows"] and Ngrams.unpacked(row["windows"])
        shard = Shard(
            layout.value, shared.value, layout.value.order, windows, row["sums"]
        )
        for size, ngrams in enumerate(shard.own if windows else shared.value.common, 1):
            context_keys = 0
            backoff_indices = None
            totals = 0
            log_backoffs = 0.0
            if size > 1:
                context_keys = ngram_keys(ngrams.words[1:])[-1]
                backoff_indices = shard.find(ngram_keys(ngrams.words[:-1])[-1])
            if size < layout.value.order:
                indices = shard.find(ngrams.keys)
                totals = shard.totals[indices]
                log_backoffs = shard.log_backoffs(indices, backoff_indices)
            base_columns = (
                size,
                row["shard"],
                ngrams.keys,
                context_keys,
                ngrams.counts,
            )
            weights = (
                shared.value.discounted(size, ngrams.counts),
                totals,
                log_backoffs,
            )
            yield pa.record_batch(
                [*map(np.array, np.broadcast_arrays(*base_columns, *weights))],
                column_names,
            )
