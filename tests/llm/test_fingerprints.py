"""Test syncmer anchors against their definition, and similarity scores on edits of known size."""

import random

import pytest
from pyspark.sql.functions import col, xxhash64

from quayside.llm.fingerprints import Syncmers, aligned_anchors, likeness
from tests.llm.texts import documents, has_native_plan, words
from tests.support import create_df

SYNCMERS = Syncmers()


def compare_pairs(spark, compare, pairs) -> list:
    texts = create_df(
        spark, "a string, b string", [map(" ".join, pair) for pair in pairs]
    )
    fingerprinted = texts.select(
        *(SYNCMERS.fingerprint(name).alias(name) for name in "ab")
    )
    return [
        row[0] for row in fingerprinted.select(compare(col("a"), col("b"))).collect()
    ]


@pytest.mark.parametrize("k, s", [(10, 2), (4, 3), (5, 1)])
def test_anchors_match_closed_syncmer_definition(spark, k, s):
    text = random.Random(0).choices("abcdefg", k=300)
    smers = create_df(
        spark, "run array<string>", [(text[i : i + s],) for i in range(301 - s)]
    )
    hashes = [row[0] for row in smers.select(xxhash64("run")).collect()]
    windows = {i: hashes[i - (k - s) : i + 1] for i in range(k - s, len(hashes))}
    expected_positions = [
        i for i, window in windows.items() if min(window) in (window[0], window[-1])
    ]

    anchors = (
        documents(spark, [" ".join(text)]).select(Syncmers(k, s).anchors()).first()[0]
    )
    assert [
        anchor.position for anchor in anchors if anchor.position in windows
    ] == expected_positions
    assert (
        max(b - a for a, b in zip(expected_positions, expected_positions[1:])) <= k - s
    )


def test_shared_passage_aligns_regardless_of_context(spark):
    rng = random.Random(1)
    passage = words(rng, 60)
    pair = (words(rng, 10) + passage + words(rng, 50), words(rng, 85) + passage)
    (matches,) = compare_pairs(spark, aligned_anchors, [pair])
    assert len(matches) >= 6 and {second - first for first, second in matches} == {75}


def test_similarity_tracks_fraction_of_shared_text(spark):
    rng = random.Random(2)
    text = words(rng, 3000)
    unrelated = words(rng, 3000)
    variants = [
        text,
        text[:2000] + unrelated[:1000],
        text[1500:] + text[:1500],
        unrelated,
        [],
    ]
    scores = compare_pairs(spark, likeness, [(text, variant) for variant in variants])
    assert scores == [
        1,
        pytest.approx(2 / 3, abs=0.05),
        pytest.approx(1, abs=0.03),
        0,
        0,
    ]
    assert (
        compare_pairs(spark, likeness, [(variant, text) for variant in variants])
        == scores
    )


def test_similarity_handles_short_empty_and_unspaced_texts(spark):
    cjk_text = "".join(map(chr, random.Random(3).choices(range(0x4E00, 0x5E00), k=900)))
    pairs = [
        ([], []),
        ("a", "a"),
        ("a", "b"),
        ("abcd", "abcx"),
        ([cjk_text], [cjk_text[:600] + cjk_text[:300][::-1]]),
    ]
    empty, same, different, edited, unspaced = compare_pairs(spark, likeness, pairs)
    assert (
        (empty, same, different) == (1, 1, 0)
        and 0 < edited < 1
        and 0.55 < unspaced < 0.75
    )


def test_fingerprints_edge_case_rows_without_truncation_or_python_udfs(
    odd_documents, no_documents
):
    fingerprinted = odd_documents.select("text", SYNCMERS.fingerprint().alias("own"))
    result = fingerprinted.withColumn("likeness", likeness(col("own"), col("own")))
    rows = result.collect()
    fingerprints = {row.text: row.own for row in rows}
    assert all(row.own == fingerprints[row.text] and row.likeness == 1 for row in rows)
    assert fingerprints[None] == fingerprints[""] == "" != fingerprints["one"]
    assert (
        max(int(anchor, 16) >> 32 for row in rows for anchor in row.own.split())
        >= 399_998
    )
    assert (
        has_native_plan(result)
        and no_documents.select(SYNCMERS.fingerprint()).isEmpty()
    )
