"""Count and filter the shingles of candidate clusters (crowds) without exploding them into rows.

Nearly every shingle of a cluster member occurs either in most other members or in none. Both cases
are handled inside the tasks, so only the few shingles that discriminate between members become rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from quayside.llm import cells
from quayside.llm.batches import apply_batch_udf, prepare_workers, slice_by_size
from quayside.llm.shards import iter_shards, repartition_by_shard
from quayside.llm.words import sizes_to_offsets

SHINGLES_TOGETHER = 1 << 17
"""Approximate number of shingles a task aggregates at a time, before and after the shuffle."""

_SHINGLE_STATS_COLUMNS = ("crowd", "shingle", "count", "least", "greatest")
_MAX_BITMAP_WORDS = 1 << 19


def recurring_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return each ``shingle`` found in multiple sets of a ``crowd``, with the ``count`` of those
    sets and their minimum (``least``) and maximum (``greatest``) component."""
    spark = shingle_sets.sparkSession
    prepare_workers(spark)
    n_shingles = shingle_sets.agg(F.sum(size("shingles"))).first()[0] or 0
    n_shards = max(
        n_shingles // SHINGLES_TOGETHER + 1, spark.sparkContext.defaultParallelism
    )
    partial_stats = shingle_sets.select("crowd", "component", "shingles").mapInArrow(
        partial(_pack_shingle_stats, n_shards, SHINGLES_TOGETHER), cells.CELL_SCHEMA
    )
    schema = ", ".join(f"{name} long" for name in _SHINGLE_STATS_COLUMNS)
    return repartition_by_shard(partial_stats, n_shards).mapInArrow(
        _find_recurring, schema
    )


def prefilter_shingles(allowlist: DataFrame) -> Column:
    """Filter the ``shingles`` array to values in ``allowlist.shingle``, allowing false positives.

    The filter is a bitmap of at most 4 MB. Its false positive rate rises as more bits are set.
    """
    n_words = min(allowlist.count() + 1, _MAX_BITMAP_WORDS)
    masks = allowlist.groupBy(
        expr(f"pmod(shiftright(shingle, 6), {n_words}) AS word")
    ).agg(expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits"))
    mask_table = masks.toArrow()
    bitmap = np.zeros(n_words, np.int64)
    bitmap[mask_table["word"].to_numpy()] = mask_table["bits"].to_numpy()
    bitmap_bc = allowlist.sparkSession.sparkContext.broadcast(bitmap)

    def filter_batch(arrays: pa.ListArray) -> pa.ListArray:
        shingles = arrays.flatten().to_numpy()
        is_match = (
            bitmap_bc.value[(shingles >> 6) % n_words] >> (shingles & 63)
        ) & 1 == 1
        offsets = sizes_to_offsets(is_match)[
            sizes_to_offsets(pc.list_value_length(arrays).to_numpy())
        ]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), shingles[is_match])

    return apply_batch_udf(filter_batch, "array<long>", col("shingles"))


def _pack_shingle_stats(
    n_shards: int, together: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["shingles"]).to_numpy()
        for chunk in slice_by_size(sizes, together):
            shingles = batch["shingles"][chunk].flatten().to_numpy()
            if not len(shingles):
                continue
            clusters = np.repeat(batch["crowd"][chunk].to_numpy(), sizes[chunk])
            components = np.repeat(batch["component"][chunk].to_numpy(), sizes[chunk])
            initial_stats = np.array(
                [shingles, np.ones_like(shingles), components, components]
            )
            clusters, stats = _merge_shingle_stats(clusters, initial_stats)
            yield cells.pack(stats[0] % n_shards, clusters, stats.view(np.uint64))


def _find_recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in iter_shards(batches):
        unpacked = (chunk for batch in shard_batches for chunk in cells.unpack(batch))
        clusters, stats = (np.concatenate(chunks, axis=-1) for chunks in zip(*unpacked))
        clusters, stats = _merge_shingle_stats(clusters, stats.view(np.int64))
        is_recurring = stats[1] > 1
        yield pa.record_batch(
            [column[is_recurring] for column in (clusters, *stats)],
            names=_SHINGLE_STATS_COLUMNS,
        )


def _merge_shingle_stats(
    clusters: np.ndarray, stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate to one column of (shingle, count, min and max component) per cluster and shingle."""
    order = np.lexsort((stats[0], clusters))
    clusters, (shingles, counts, min_ids, max_ids) = clusters[order], stats.take(
        order, axis=1
    )
    is_new_group = (clusters[1:] != clusters[:-1]) | (shingles[1:] != shingles[:-1])
    starts = np.flatnonzero(np.append(True, is_new_group))
    return clusters[starts], np.array(
        [
            shingles[starts],
            np.add.reduceat(counts, starts),
            np.minimum.reduceat(min_ids, starts),
            np.maximum.reduceat(max_ids, starts),
        ]
    )
