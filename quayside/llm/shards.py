"""Repartition rows by shard ID, and stream each shard without loading it fully into memory."""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MAX_SHARDS_PER_TASK = 256


def repartition_by_shard(df: DataFrame, n_shards: int, *sort_cols: str) -> DataFrame:
    """Repartition by ``shard`` and sort each shard by ``sort_cols``, for :func:`iter_shards`.

    Shards are assigned round-robin. Hash partitioning would give some tasks twice the work.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(
        n_shards, max(shuffle_partitions, n_shards // _MAX_SHARDS_PER_TASK)
    )
    return df.repartitionById(n_partitions, "shard").sortWithinPartitions(
        "shard", *sort_cols
    )


def iter_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a partition's batches by shard without buffering. Input must be sorted by shard."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.flatnonzero(
                np.diff(batch["shard"].to_numpy(), prepend=-1, append=-1)
            )
            yield from (batch[start:stop] for start, stop in zip(bounds, bounds[1:]))

    return groupby(split_batches(), key=lambda batch: batch["shard"][0].as_py())
