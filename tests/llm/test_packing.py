"""Tests for sequence packing, using a linear-scan reference and round-trip checks."""

import random
import statistics
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import jobs
from quayside.llm.packing import TOKEN_TYPE, Packer, Piece, Sequence
from tests.llm.texts import documents, prose
from tests.support import to_multiset, records


def pack_with_reference(packer: Packer, lengths: list[int]) -> list[Sequence]:
    sequences = [
        Sequence(packer.capacity) for _ in range(0, sum(lengths), packer.capacity)
    ]
    pending = [Piece(index, 0, length) for index, length in enumerate(lengths)]
    while pending:
        pending.remove(piece := min(pending, key=lambda p: (-p.length, p)))
        if candidates := [seq for seq in sequences if seq.room >= piece.length]:
            target = min(candidates, key=lambda seq: seq.cost)
        else:
            target = min(sequences, key=lambda seq: (-seq.room, seq.cost))
            pending.append(
                Piece(
                    piece.document,
                    piece.start + target.room,
                    piece.length - target.room,
                )
            )
            piece = Piece(piece.document, piece.start, target.room)
        target.pieces.append(piece)
        target.room -= piece.length
        target.cost += packer.cost(piece.length)
    return sequences


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    packer = Packer(capacity=16, quadratic_cost=0.5)
    assert packer.arrange(lengths) == pack_with_reference(packer, lengths)


def test_packing_balances_costs_better_than_concatenation():
    rng = random.Random(0)
    packer = Packer(linear_cost=0, quadratic_cost=1)
    lengths = [1 + int(rng.expovariate(1 / 60)) for _ in range(4000)]
    stream = [index for index, length in enumerate(lengths) for _ in range(length)]
    chunks = [Counter(stream[i : i + 1024]) for i in range(0, len(stream) - 1024, 1024)]
    baseline_stdev = statistics.stdev(
        sum(map(packer.cost, chunk.values())) for chunk in chunks
    )
    assert (
        statistics.stdev(seq.cost for seq in packer.arrange(lengths))
        < 0.6 * baseline_stdev
    )


def test_packs_every_token_of_edge_case_rows_exactly_once(
    codec, tokenizer, odd_documents, no_documents
):
    packer = Packer(capacity=512, end_id=7, pad_id=9)
    packed_counts = Counter()
    for sequence in records(packer.pack(odd_documents, codec.encode_batch)):
        tokens = np.frombuffer(sequence["tokens"], TOKEN_TYPE).tolist()
        assert len(tokens) == 512 and set(tokens[sequence["n_tokens"] :]) <= {9}
        for piece in sequence["pieces"]:
            piece_tokens = tokens[piece["offset"] :][: piece["length"]]
            packed_counts.update(
                (piece["doc_id"], *entry)
                for entry in enumerate(piece_tokens, piece["start"])
            )
    assert packed_counts == Counter(
        (row.doc_id, *entry)
        for row in odd_documents.collect()
        for entry in enumerate(
            [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 7]
        )
    )
    assert packer.pack(no_documents, codec.encode_batch).isEmpty()


def test_packing_is_partition_independent_with_unique_ids_across_pools(spark, codec):
    rng = random.Random(1)
    packer = Packer(capacity=128, pool_bytes=20_000)
    docs_df = documents(spark, [prose(rng, rng.randrange(90)) for _ in range(300)])
    packed_df = packer.pack(docs_df, codec.encode_batch).drop("pieces")
    assert to_multiset(packed_df) == to_multiset(
        packer.pack(docs_df.repartition(7), codec.encode_batch).drop("pieces")
    )
    ids = [row.sequence_id for row in packed_df.collect()]
    assert (
        len(set(ids)) == len(ids)
        and len({sequence_id >> 32 for sequence_id in ids}) > 3
    )


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, sample_dir, tokenizer
):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    encodings = tokenizer.encode_batch(table["text"], add_special_tokens=False)
    token_ids = {
        doc_id: [*encoding.ids, 0]
        for doc_id, encoding in zip(table["doc_id"], encodings)
    }
    pieces = jobs.pack_documents(spark, sample_dir).collect()
    sequence_lengths = defaultdict(int)
    doc_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda p: p.offset):
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(token_ids[piece.doc_id]),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda p: p.start):
        assert piece.start == doc_lengths[piece.doc_id]
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert (
        max(sequence_lengths.values()) == 1024
        and statistics.mean(sequence_lengths.values()) > 1020
    )
