"""Score every token with a backoff model, in the shard that holds the token's n-grams.

In log space, the probability of a word ``w`` given the context ``h`` is

    P(w | h) = discounted count(h w) - total(h)   if the model has the n-gram h w,
    P(w | h) = backoff(h) + P(w | shorter h)      otherwise.

A token's contexts are the n-grams ending in the previous token, so their totals and weights are
stored in the previous token's shard. Each token therefore applies the total of the next token's
full context in advance. Only tokens that back off need a second shuffle, to their context's shard,
where that total is reversed and the backoff terms are applied. The last token of a text is the
boundary, so it applies the total for the text's first token.

A large model is applied in several passes, each over a range of shards, so that shuffle files hold
only part of the tokens and of the model at any time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, nullif, pmod, sequence

from quayside.llm import cells
from quayside.llm.ngram_counts import load_shards, shuffle_tables_first
from quayside.llm.ngram_layout import (
    BOUNDARY,
    NO_WORD,
    ShardLayout,
    iter_text_blocks,
    ngram_keys,
)
from quayside.llm.ngram_tables import Shard, SharedModelState
from quayside.llm.shards import repartition_by_shard
from quayside.llm.words import mix64, get_segment_positions
from quayside.sources.scratch import materialize, scratch_scope

# Log values are summed as fixed-point integers in this unit. Integer sums are exact in any order,
# so identical texts get identical scores regardless of partitioning.
_FIXED_POINT_UNIT = 2.0**-32
_SUM_COLUMNS = ("n_tokens", "n_known", "log_counts", "surprise")
_NULL_ID = -(2**63)
_ROWS_PER_BATCH = 1 << 19
_PASSES = 2
_MAX_SINGLE_PASS_SHARDS = 16

_Records = tuple[np.ndarray, np.ndarray]


def sum_over_tokens(
    texts: DataFrame,
    layout: Broadcast[ShardLayout],
    shared: Broadcast[SharedModelState],
    tables: DataFrame,
    n_replicas: int,
) -> DataFrame:
    """Aggregate per ``doc_id``: ``n_tokens``, ``n_known``, the model ``score`` and ``log_counts``,
    the sum of ``log10(1 + token count)``. Each shard's tokens are distributed across
    ``n_replicas`` replicas of its ``tables``."""
    n_shards = layout.value.n_shards
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_parts = min(n_shards * n_replicas, shuffle_partitions)
    texts = texts.fillna(_NULL_ID, "doc_id")

    def reduce_sums(sums: DataFrame) -> DataFrame:
        schema = ", ".join(f"{name} long" for name in ("doc_id", *_SUM_COLUMNS))
        return repartition_by_shard(sums, n_parts).mapInArrow(
            _reduce_document_sums, schema
        )

    totals, backoff_dfs = [], []
    n_passes = _PASSES if n_shards > _MAX_SINGLE_PASS_SHARDS else 1
    for start, stop in pairwise(n_shards * i // n_passes for i in range(n_passes + 1)):
        tokens = texts.mapInArrow(
            partial(_pack_token_cells, layout, start, stop), cells.CELL_SCHEMA
        )
        pass_tables = tables.where(col("shard").between(start, stop - 1))
        lookup_df = _copartition(
            pass_tables, tokens, stop - start, n_replicas
        ).mapInArrow(
            partial(_look_up_tokens, layout, shared, n_parts),
            f"{cells.CELL_SCHEMA}, backs_off boolean",
        )
        with scratch_scope(free_shuffles=True) as scratch:
            lookup_df = materialize(lookup_df, "looked-up")
            totals.append(
                scratch.keep(reduce_sums(lookup_df.where("NOT backs_off")), "totals")
            )
            backoff_df = lookup_df.where("backs_off").drop("backs_off")
            backoff_dfs.append(scratch.keep(backoff_df, "backing-off"))
    backoff_input = _copartition(
        tables, reduce(DataFrame.union, backoff_dfs), n_shards, n_replicas
    )
    adjustments = backoff_input.mapInArrow(
        partial(_back_off, layout, shared, n_parts), cells.CELL_SCHEMA
    )
    totals = reduce(DataFrame.union, totals, reduce_sums(adjustments))
    return totals.groupBy(nullif("doc_id", lit(_NULL_ID)).alias("doc_id")).agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        (F.sum("log_counts") * _FIXED_POINT_UNIT).alias("log_counts"),
        (-F.sum("surprise") * _FIXED_POINT_UNIT).alias("score"),
    )


def _copartition(
    tables: DataFrame, tokens: DataFrame, n_shards: int, n_replicas: int
) -> DataFrame:
    all_replicas = (
        explode(sequence(lit(0), lit(n_replicas - 1))) if n_replicas > 1 else lit(0)
    )
    salt = pmod(F.hash("runs", "values"), lit(n_replicas))
    combined = tables.withColumn("copy", all_replicas).unionByName(
        tokens.withColumn("copy", salt), allowMissingColumns=True
    )
    salted = combined.withColumn("shard", col("shard") * n_replicas + col("copy"))
    return shuffle_tables_first(salted, n_shards * n_replicas)


def _to_fixed_point(log_values: np.ndarray) -> np.ndarray:
    return np.rint(log_values / _FIXED_POINT_UNIT).astype(np.int64)


def _log_totals(shard: Shard) -> np.ndarray:
    """Return fixed-point log totals by context index, with 0 for a missing context (index -1)."""
    return _to_fixed_point(np.log10(np.append(shard.totals, 1)))


def _pack_token_cells(
    layout: Broadcast[ShardLayout],
    start: int,
    stop: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack the tokens of a shard range into cells. Shard assignment is independent of batching."""
    for block in iter_text_blocks(batches, layout.value.n_shards):
        block = block.sort_by("doc_id")
        tokens = layout.value.tokens(block["text"])
        windows = tokens.windows(layout.value.order)
        doc_ids = block["doc_id"].to_numpy()
        salts = np.repeat(mix64(doc_ids.view(np.uint64)).view(np.int64), tokens.counts)
        shard_ids = layout.value.shards(
            ngram_keys(windows), salts + get_segment_positions(tokens.counts)
        )
        indices = np.flatnonzero((shard_ids >= start) & (shard_ids < stop))
        if len(indices):
            yield cells.pack(
                shard_ids[indices],
                np.repeat(doc_ids, tokens.counts)[indices],
                windows.take(indices, 1),
            )


def _look_up_tokens(
    layout: Broadcast[ShardLayout],
    shared: Broadcast[SharedModelState],
    n_parts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield cells of per-document sums, and of backoff tokens routed to their context's shard."""

    def add_backoff_flag(batch: pa.RecordBatch, backs_off: bool) -> pa.RecordBatch:
        return batch.append_column("backs_off", pa.repeat(backs_off, len(batch)))

    shards = load_shards(layout.value, shared.value, layout.value.order, batches)
    results = (
        result
        for _, shard, records in shards
        for result in _score_tokens(shard, records)
    )
    for group in _batch_parts(
        results, lambda result: sum(len(ids) for ids, _ in result)
    ):
        sums, backoff_parts = zip(*group)
        yield add_backoff_flag(
            _pack_document_sums(_sum_by_document(sums), n_parts), False
        )
        doc_ids, records = (
            np.concatenate(parts, axis=-1) for parts in zip(*backoff_parts)
        )
        if len(doc_ids):
            sort_order = doc_ids.argsort()
            records = records.take(sort_order, 1)
            context_shards = layout.value.shards(ngram_keys(records[1:]))
            yield add_backoff_flag(
                cells.pack(context_shards, doc_ids[sort_order], records), True
            )


def _score_tokens(
    shard: Shard, records: Iterable[_Records]
) -> Iterator[tuple[_Records, _Records]]:
    """Yield per-document partial sums and the tokens that back off. Each backoff token is encoded
    as the length of its longest matching n-gram, followed by its context."""
    shared = shard.shared
    is_unigram = shard.sizes == 1
    discounted = shared.discounted(shard.sizes, shard.counts)
    discounted[is_unigram] /= shared.word_total
    log_discounted = _to_fixed_point(
        np.append(np.log10(discounted), shared.log_unknown)
    )
    log_counts = _to_fixed_point(np.log10(np.append(shard.counts[is_unigram], 0) + 1))
    log_totals = _log_totals(shard)
    for doc_ids, windows in records:
        indices = np.array([shard.find(keys) for keys in ngram_keys(windows)])
        next_contexts = np.where(windows[0] == BOUNDARY, indices[0], indices[-2])
        surprisals = log_totals[next_contexts] - log_discounted[indices.max(axis=0)]
        sums = np.array(
            [
                np.ones_like(surprisals),
                indices[0] >= 0,
                log_counts[indices[0]],
                surprisals,
            ]
        )
        unseen = np.flatnonzero(indices[-1] < 0)
        backoff_records = windows.take(unseen, 1)
        backoff_records[0] = np.count_nonzero(indices.take(unseen, 1) >= 0, axis=0)
        yield _sum_by_document([(doc_ids, sums)]), (doc_ids[unseen], backoff_records)


def _back_off(
    layout: Broadcast[ShardLayout],
    shared: Broadcast[SharedModelState],
    n_parts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shards = load_shards(layout.value, shared.value, layout.value.order - 1, batches)
    for sums in _combine_partial_sums(
        part
        for _, shard, records in shards
        for part in _backoff_adjustments(shard, records)
    ):
        yield _pack_document_sums(sums, n_parts)


def _backoff_adjustments(
    shard: Shard, records: Iterable[_Records]
) -> Iterator[_Records]:
    """Yield per-document surprisal adjustments from the contexts of tokens that back off."""
    log_totals = _log_totals(shard)
    for doc_ids, (match_sizes, *words) in records:
        indices = [shard.find(keys) for keys in ngram_keys(words)]
        sums = np.zeros((len(_SUM_COLUMNS), len(doc_ids)), np.int64)
        surprisals = sums[-1]
        surprisals -= log_totals[indices[-1]]
        for size, contexts in enumerate(indices, 1):
            surprisals += log_totals[contexts] * (match_sizes == size + 1)
            backed_off = np.flatnonzero(
                (match_sizes <= size) & (contexts >= 0) & (words[size - 1] != NO_WORD)
            )
            lower_contexts = indices[size - 2][backed_off] if size > 1 else None
            surprisals[backed_off] -= _to_fixed_point(
                shard.log_backoffs(contexts[backed_off], lower_contexts)
            )
        yield _sum_by_document([(doc_ids, sums)])


def _pack_document_sums(document_sums: _Records, n_parts: int) -> pa.RecordBatch:
    doc_ids, sums = document_sums
    # Zigzag-encode the surprisal so that small negative values take few bytes.
    encoded = np.vstack([sums[:-1], sums[-1] << 1 ^ sums[-1] >> 63])
    return cells.pack(
        pd.util.hash_array(doc_ids) % n_parts, doc_ids, encoded.view(np.uint64)
    )


def _reduce_document_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def decode_partial_sums() -> Iterator[_Records]:
        for doc_ids, sums in (
            part for batch in batches for part in cells.unpack(batch)
        ):
            sums[-1] = sums[-1] >> 1 ^ -(sums[-1] & 1)
            yield doc_ids, sums.view(np.int64)

    for doc_ids, sums in _combine_partial_sums(decode_partial_sums()):
        yield pa.record_batch({"doc_id": doc_ids} | dict(zip(_SUM_COLUMNS, sums)))


def _combine_partial_sums(parts: Iterable[_Records]) -> Iterator[_Records]:
    """Partially aggregate consecutive parts by document, using bounded memory."""
    return map(_sum_by_document, _batch_parts(parts, lambda part: len(part[0])))


def _batch_parts(
    parts: Iterable[tuple], count_rows: Callable[[tuple], int]
) -> Iterator[list[tuple]]:
    buffer, n_rows = [], 0
    for part in parts:
        buffer.append(part)
        n_rows += count_rows(part)
        if n_rows >= 2 * _ROWS_PER_BATCH:
            yield buffer
            buffer, n_rows = [], 0
    if buffer:
        yield buffer


def _sum_by_document(parts: Sequence[_Records]) -> _Records:
    """Return the sorted, distinct document IDs in ``parts`` and the totals for each."""
    doc_indices, doc_ids = pd.factorize(
        np.concatenate([ids for ids, _ in parts]), sort=True
    )
    totals = np.zeros((len(_SUM_COLUMNS), len(doc_ids)), np.int64)
    for total, *partial_sums in zip(totals, *(sums for _, sums in parts)):
        np.add.at(total, doc_indices, np.concatenate(partial_sums))
    return doc_ids, totals
