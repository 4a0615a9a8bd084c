"""Count all n-grams in a corpus with one shuffle, then aggregate them by context with another."""

from __future__ import annotations

from collections.abc import Iterator, Sized
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm import cells
from quayside.llm.ngram_layout import (
    EVERY_SHARD,
    NO_WORD,
    ShardLayout,
    iter_text_blocks,
    ngram_keys,
    factorize_and_count,
)
from quayside.llm.ngram_tables import Ngrams, Shard, SharedModelState, compress_array
from quayside.llm.shards import iter_shards, repartition_by_shard

_COUNTS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "windows": pa.binary()}
    | {
        "size": pa.int32(),
        "words": pa.list_(pa.int64()),
        "count": pa.int64(),
        "ngrams": pa.int64(),
    }
)
_SUMS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "sums": pa.binary()}
    | {"place": pa.int64(), "taken": pa.float64(), "lower_taken": pa.float64()}
)
_CONTINUATIONS_SCHEMA = pa.schema(
    dict.fromkeys(["shard", "n_runs"], pa.int32())
    | dict.fromkeys(["runs", "values", "windows", "sums"], pa.binary())
)


def count_windows(texts: DataFrame, layout: Broadcast[ShardLayout]) -> DataFrame:
    """Return packed ``windows`` per ``shard``, plus partial counts for :func:`aggregate_counts`."""
    windows = texts.select("text").mapInArrow(
        partial(_distinct_windows, layout), cells.CELL_SCHEMA
    )
    sharded = repartition_by_shard(windows, layout.value.n_shards)
    return sharded.mapInArrow(
        partial(_count_shards, layout), from_arrow_schema(_COUNTS_SCHEMA)
    )


def aggregate_counts(
    shard_counts: DataFrame, min_counts: tuple[int, ...]
) -> tuple[list[Ngrams], DataFrame]:
    """Return the common n-grams that meet the minimum count for their size, and the counts of
    counts: the number of ``ngrams`` per ``size`` and ``count``, including rare n-grams.
    """
    partial_counts = shard_counts.where("words IS NOT NULL")
    totals = partial_counts.groupBy("size", "words").agg(F.sum("count").alias("count"))
    totals_pdf = totals.toArrow().to_pandas()
    common = []
    for size, min_count in enumerate(min_counts, 1):
        frequent = totals_pdf[
            (totals_pdf["size"] == size) & (totals_pdf["count"] >= min_count)
        ]
        words = np.array(list(frequent["words"]), np.uint64).reshape(-1, size)
        common.append(
            Ngrams(np.ascontiguousarray(words.T), frequent["count"].to_numpy())
        )
    shard_histograms = shard_counts.where("ngrams IS NOT NULL").select(
        "size", "count", "ngrams"
    )
    return common, shard_histograms.union(totals.selectExpr("size", "count", "1L"))


def aggregate_context_sums(
    windows: DataFrame,
    layout: Broadcast[ShardLayout],
    shared: Broadcast[SharedModelState],
) -> DataFrame:
    """Return packed context ``sums`` per ``shard`` and partial sums for :func:`totals_of_sums`."""
    continuations = with_common_shard(windows).mapInArrow(
        partial(_emit_continuations, layout, shared),
        from_arrow_schema(_CONTINUATIONS_SCHEMA),
    )
    sharded = shuffle_tables_first(continuations, layout.value.n_shards)
    return sharded.mapInArrow(
        partial(_sum_shard_contexts, layout, shared), from_arrow_schema(_SUMS_SCHEMA)
    )


def totals_of_sums(shard_sums: DataFrame, common: list[Ngrams]) -> np.ndarray:
    """Aggregate the partial sums of the ``common`` contexts across all shards."""
    partial_sums = shard_sums.where("place IS NOT NULL").groupBy("place")
    indices, *columns = (
        partial_sums.agg(F.sum("taken"), F.sum("lower_taken")).toArrow().columns
    )
    sums = np.zeros((2, sum(len(ngrams.counts) for ngrams in common[:-1])))
    sums[:, indices.to_numpy()] = [column.to_numpy() for column in columns]
    return sums


def with_common_shard(tables: DataFrame) -> DataFrame:
    """Append a placeholder shard row that represents the common n-grams."""
    common = tables.sparkSession.range(0, 1, 1, 1).select(
        lit(EVERY_SHARD).alias("shard")
    )
    return tables.unionByName(common, allowMissingColumns=True)


def shuffle_tables_first(df: DataFrame, n_shards: int) -> DataFrame:
    """Repartition by shard, sorting ``windows`` and ``sums`` first so cells can be streamed."""
    return repartition_by_shard(
        df.withColumn("is_cell", isnotnull("runs")), n_shards, "is_cell"
    )


def load_shards(
    layout: ShardLayout,
    shared: SharedModelState,
    max_order: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Shard, Iterator[tuple[np.ndarray, np.ndarray]]]]:
    """Yield ``(shard id, shard, cell records)`` from a :func:`shuffle_tables_first` partition."""
    for shard_id, shard_batches in iter_shards(batches):
        tables = {}
        for batch in shard_batches:
            n_tables = batch["is_cell"].false_count
            for row in batch[:n_tables].select(["windows", "sums"]).to_pylist():
                tables |= {name: data for name, data in row.items() if data}
            if n_tables < len(batch):
                break
        records = chain.from_iterable(
            map(cells.unpack, chain([batch[n_tables:]], shard_batches))
        )
        windows = Ngrams.unpacked(tables["windows"]) if "windows" in tables else None
        yield shard_id, Shard(
            layout, shared, max_order, windows, tables.get("sums")
        ), records


def _distinct_windows(
    layout: Broadcast[ShardLayout], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, layout.value.n_shards):
        windows = layout.value.tokens(block["text"]).windows(layout.value.order)
        keys = ngram_keys(windows)
        _, unique_idx, counts = factorize_and_count(keys[-1])
        yield cells.pack(
            layout.value.shards(keys)[unique_idx], counts, windows.take(unique_idx, 1)
        )


def _count_shards(
    layout: Broadcast[ShardLayout], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's windows, partial counts of common n-grams, and local counts of counts."""
    for shard_id, shard_batches in iter_shards(batches):
        unpacked = (part for batch in shard_batches for part in cells.unpack(batch))
        weights, windows = (np.concatenate(parts, axis=-1) for parts in zip(*unpacked))
        sort_idx = _argsort_windows(windows)
        suffixes = Ngrams(windows.take(sort_idx, 1), weights[sort_idx])
        for size in range(len(windows), 0, -1):
            suffixes = suffixes.ends(size)
            if size == len(windows):
                yield _rows(
                    _COUNTS_SCHEMA, shard=[shard_id], windows=[suffixes.packed()]
                )
            is_complete = suffixes.words[-1] != NO_WORD
            is_common = layout.value.is_common(suffixes.keys)
            common = suffixes.where(is_complete & is_common)
            words = pa.FixedSizeListArray.from_arrays(
                common.words.T.ravel().view(np.int64), size
            )
            yield _rows(
                _COUNTS_SCHEMA,
                size=np.full(len(words), size),
                words=words,
                count=common.counts,
            )
            counts, n_ngrams = np.unique(
                suffixes.counts[is_complete & ~is_common], return_counts=True
            )
            yield _rows(
                _COUNTS_SCHEMA,
                size=np.full(len(counts), size),
                count=counts,
                ngrams=n_ngrams,
            )


def _argsort_windows(windows: np.ndarray) -> np.ndarray:
    """Return the indices that sort windows by last word, then second-to-last word, and so on."""
    ranks = np.zeros(windows.shape[1], np.int64)
    n_ranks = 1
    for words in windows.astype(np.int64):
        hashed_idx = np.flatnonzero(words >= 1 << 32)
        codes = np.unique(words[hashed_idx], return_inverse=True)[1]
        words[hashed_idx] = 0
        words[hashed_idx] = words.max() + 1 + codes
        n_codes = int(words.max()) + 1
        if n_ranks * n_codes >= 1 << 63:
            ranks, n_ranks = np.unique(ranks, return_inverse=True)[1], len(ranks)
        ranks = ranks * n_codes + words
        n_ranks = n_ranks * n_codes
    return ranks.argsort()


def _emit_continuations(
    layout: Broadcast[ShardLayout],
    shared: Broadcast[SharedModelState],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's contexts, plus cells that route continuation counts to their contexts.
    Each record is labelled with its lower-order count (the n-gram without its first word).
    """
    order = layout.value.order
    for row in (row for batch in batches for row in batch.to_pylist()):
        ngram_tables = shared.value.common
        windows = row["windows"] and Ngrams.unpacked(row["windows"])
        contexts = windows and windows.ends(order - 1)
        shard = Shard(layout.value, shared.value, order - 1, contexts)
        if windows:
            ngram_tables = [*shard.own, shard.own_among(windows)]
            yield _rows(
                _CONTINUATIONS_SCHEMA, shard=[row["shard"]], windows=[contexts.packed()]
            )
        for ngrams in (table for table in ngram_tables[1:] if len(table.counts)):
            lower_counts = shard.counts[shard.find(ngram_keys(ngrams.words[:-1])[-1])]
            records = np.full((order, len(lower_counts)), NO_WORD, np.uint64)
            records[0], records[1 : len(ngrams.words)] = ngrams.counts, ngrams.words[1:]
            sort_idx = (
                np.minimum(lower_counts, 255).astype(np.uint8).argsort(kind="stable")
            )
            records = records.take(sort_idx, 1)
            packed = cells.pack(
                layout.value.shards(ngram_keys(records[1:])),
                lower_counts[sort_idx],
                records,
            )
            yield _rows(
                _CONTINUATIONS_SCHEMA, **dict(zip(packed.column_names, packed.columns))
            )


def _sum_shard_contexts(
    layout: Broadcast[ShardLayout],
    shared: Broadcast[SharedModelState],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    max_order = layout.value.order - 1
    apply_discount = shared.value.discounted
    for shard_id, shard, records in load_shards(
        layout.value, shared.value, max_order, batches
    ):
        sums = np.zeros((2, len(shard.counts)))
        for lower_counts, (counts, *words) in records:
            context_idx = shard.find(ngram_keys(words)[-1])
            sizes = np.count_nonzero(words, axis=0)
            np.add.at(
                sums[0], context_idx, apply_discount(sizes + 1, counts.view(np.int64))
            )
            np.add.at(sums[1], context_idx, apply_discount(sizes, lower_counts))
        yield _rows(
            _SUMS_SCHEMA,
            shard=[shard_id],
            sums=[compress_array(sums.compress(shard.is_own, 1))],
        )
        common_sums, lower_sums = sums.compress(~shard.is_own, 1)
        indices = np.flatnonzero(common_sums)
        yield _rows(
            _SUMS_SCHEMA,
            place=indices,
            taken=common_sums[indices],
            lower_taken=lower_sums[indices],
        )


def _rows(schema: pa.Schema, **columns: Sized) -> pa.RecordBatch:
    """Build a record batch from ``columns``, filling the other ``schema`` fields with nulls."""
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in schema.names}
    ).cast(schema)
