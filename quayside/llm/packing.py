"""Pack tokenized documents into full training sequences with balanced compute cost.

With attention confined to each document, a piece of ``n`` tokens costs ``a * n + b * n ** 2``, so
sequences of equal length can differ in cost, and the most expensive one bottlenecks its batch.

Documents are hash-partitioned into pools of bounded size, which also mixes the sources. No further
shuffle is needed: each pool is tokenized and packed independently, and retries are deterministic.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.batches import coalesce_batches, prepare_workers, to_valid_utf8
from quayside.llm.shards import iter_shards, repartition_by_shard
from quayside.llm.words import sizes_to_offsets

TOKEN_TYPE = np.dtype("<u4")

_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "tokens": pa.binary(),
        "n_tokens": pa.int64(),
        "cost": pa.float64(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_ROW_OVERHEAD_BYTES = 64


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in the document with index ``document``."""

    document: int
    start: int
    length: int


@dataclass
class Sequence:
    """A training sequence under construction, with ``room`` tokens of remaining capacity."""

    room: int
    cost: float = 0.0
    pieces: list[Piece] = field(default_factory=list)


@dataclass(frozen=True)
class Packer:
    """A sequence packer, configured with a sequence format and a cost model.

    Attributes:
        capacity: The number of tokens per sequence.
        end_id: The end-of-document token ID.
        pad_id: The padding token ID. Each pool has fewer than ``capacity`` padding tokens.
        linear_cost: The cost per token, excluding attention.
        quadratic_cost: The cost per pair of tokens. For a causal transformer of width ``d`` it is
            about ``linear_cost / (12 * d)``.
        pool_bytes: The average size in bytes of a pool of texts that are packed together.
    """

    capacity: int = 1024
    end_id: int = 0
    pad_id: int = 0
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / (12 * 768)
    pool_bytes: int = 2_000_000

    def pack(
        self, documents: DataFrame, encode: Callable[[pa.Array], pa.ListArray]
    ) -> DataFrame:
        """Tokenize each ``text`` with ``encode`` and return one row per packed sequence.

        The output columns are a unique ``sequence_id``, the padded ``tokens`` as little-endian
        unsigned 32-bit integers, ``n_tokens`` excluding padding, ``cost`` and ``pieces``. Each
        piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
        tokens, and its ``offset`` in the sequence.

        Every row is treated as a document, even if its ID is null or duplicated. A null or empty
        text produces only ``end_id``. Other columns are ignored. Empty input gives no sequences.
        """
        prepare_workers(documents.sparkSession)
        texts = documents.select(
            col("doc_id").cast("long"), to_valid_utf8().alias("text")
        )
        row_bytes = octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES
        n_pools = (texts.agg(F.sum(row_bytes)).first()[0] or 0) // self.pool_bytes + 1

        def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_id, shard_batches in iter_shards(batches):
                next_id = shard_id << 32
                # Only heavily duplicated rows can overfill a pool, which is then packed in chunks.
                for pool in coalesce_batches(
                    shard_batches, 4 * self.pool_bytes, lambda batch: batch.nbytes
                ):
                    token_ids = encode(pool["text"].combine_chunks())
                    sequences = self._sequences(
                        next_id, pool["doc_id"].to_pylist(), token_ids
                    )
                    next_id += len(sequences)
                    yield sequences

        pool_id = pmod(xxhash64("doc_id", "text"), lit(n_pools)).cast("int")
        pools = repartition_by_shard(
            texts.withColumn("shard", pool_id), n_pools, "doc_id", "text"
        )
        return pools.mapInArrow(pack_pools, from_arrow_schema(_SEQUENCE_SCHEMA))

    def cost(self, length: int) -> float:
        """Estimate the cost of training on a piece of ``length`` tokens."""
        return length * (self.linear_cost + self.quadratic_cost * length)

    def arrange(self, lengths: Iterable[int]) -> list[Sequence]:
        """Bin-pack documents of the given lengths into the minimum number of sequences.

        The longest remaining piece is assigned to the lowest-cost sequence that fits it. If none
        does, it is split to fill the sequence with the most free space, and the rest is requeued.
        """
        queue = [
            (-length, Piece(index, 0, length)) for index, length in enumerate(lengths)
        ]
        heapq.heapify(queue)
        n_sequences = math.ceil(sum(piece.length for _, piece in queue) / self.capacity)
        sequences = [Sequence(self.capacity) for _ in range(n_sequences)]
        # Piece lengths never increase, so a sequence that fits this piece fits any later one.
        cost_heap: list[tuple[float, int]] = []
        capacity_heap = [(-self.capacity, 0.0, index) for index in range(n_sequences)]
        while queue:
            _, piece = heapq.heappop(queue)
            while capacity_heap and -capacity_heap[0][0] >= piece.length:
                heapq.heappush(cost_heap, heapq.heappop(capacity_heap)[1:])
            index = heapq.heappop(cost_heap or capacity_heap)[-1]
            sequence = sequences[index]
            n_packed = min(piece.length, sequence.room)
            if remainder := piece.length - n_packed:
                heapq.heappush(
                    queue,
                    (
                        -remainder,
                        Piece(piece.document, piece.start + n_packed, remainder),
                    ),
                )
            sequence.pieces.append(Piece(piece.document, piece.start, n_packed))
            sequence.room -= n_packed
            sequence.cost += self.cost(n_packed)
            if sequence.room:
                heapq.heappush(capacity_heap, (-sequence.room, sequence.cost, index))
        return sequences

    def _sequences(
        self, first_id: int, doc_ids: list[int | None], token_ids: pa.ListArray
    ) -> pa.RecordBatch:
        sizes = token_ids.value_lengths().to_numpy()
        flat_tokens = np.insert(
            token_ids.flatten().to_numpy().astype(TOKEN_TYPE),
            sizes.cumsum(),
            self.end_id,
        )
        lengths = (sizes + 1).tolist()
        doc_offsets = sizes_to_offsets(sizes + 1).tolist()
        rows = []
        for sequence_id, sequence in enumerate(self.arrange(lengths), first_id):
            tokens = np.full(self.capacity, self.pad_id, TOKEN_TYPE)
            pieces = []
            offset = 0
            for doc_index, start, length in sequence.pieces:
                tokens[offset : offset + length] = flat_tokens[
                    doc_offsets[doc_index] + start :
                ][:length]
                pieces.append(
                    (doc_ids[doc_index], start, length, lengths[doc_index], offset)
                )
                offset += length
            rows.append((sequence_id, tokens.tobytes(), offset, sequence.cost, pieces))
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_SEQUENCE_SCHEMA))
        )


def unpack(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its fields, ``sequence_id`` and ``tokens``."""
    token_bytes = TOKEN_TYPE.itemsize
    piece_tokens = substring(
        "tokens", col("offset") * token_bytes + 1, col("length") * token_bytes
    )
    pieces = sequences.select("sequence_id", "tokens", inline("pieces"))
    return pieces.withColumn("tokens", piece_tokens)
