"""Tests for near-duplicate grouping against a brute-force pairwise Jaccard comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from quayside.llm import crowds, jobs
from quayside.llm.expected import NEAR_DUPLICATE_GROUPS_SQL
from quayside.llm.lsh_forest import candidate_pairs, build_forest
from quayside.llm.minhash import MinHash
from quayside.llm.near_duplicates import NearDuplicateDetector
from quayside.sources.scratch import materialize
from tests.llm.texts import documents, lowercase_ascii, split, words
from tests.support import assert_tables_equal, to_multiset, configured, create_df


def shingles(text) -> set:
    tokens = split(lowercase_ascii(text))
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def group_by_brute_force(texts, threshold_pct: int) -> list[tuple]:
    sets, group_ids = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if group_ids[a] == group_ids[b]:
            continue
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b]) > 0:
            merged_ids = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                merged_ids[0] if group_id == merged_ids[1] else group_id
                for group_id in group_ids
            ]
    return [
        (i, len(sets[i]), group_ids[i], group_ids[i] == i) for i in range(len(texts))
    ]


def mutate_words(rng: random.Random, original: list[str], n_edits: int) -> list[str]:
    edit_positions = dict.fromkeys(rng.sample(range(len(original)), n_edits))
    return [
        f"e{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(original)
    ]


def test_groups_match_brute_force_for_chains_clusters_and_pairs_at_threshold(spark):
    rng = random.Random(1)
    base = words(rng, 150)
    template = words(rng, 100)
    chain = [words(rng, 200)]
    for _ in range(25):
        chain.append(mutate_words(rng, chain[-1], 2))
    cluster = [base, *(mutate_words(rng, base, rng.randint(1, 6)) for _ in range(300))]
    cluster += [mutate_words(rng, variant, 1) for variant in cluster[-30:]]
    templated = [template + words(rng, rng.randint(5, 40)) for _ in range(150)]
    boundary = words(rng, 24)
    texts = [
        " ".join(tokens)
        for tokens in (
            *chain,
            *cluster,
            *templated,
            boundary,
            boundary[:21],
            boundary[4:],
        )
    ]
    texts += [
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "",
        "",
        None,
        *[texts[40].upper()] * 50,
    ]
    rng.shuffle(texts)
    detector = NearDuplicateDetector(0.85, bundle_shingles=200_000)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_multiset(detector.groups(documents(spark, texts))) == to_multiset(
            group_by_brute_force(texts, 85)
        )


def test_candidate_count_scales_linearly_with_cluster_size(spark):
    rng = random.Random(2)
    base = words(rng, 150)
    cluster_df = documents(
        spark, [" ".join(mutate_words(rng, base, 1)) for _ in range(3000)]
    )
    signatures_df = cluster_df.select(
        "doc_id", MinHash().signature().alias("s")
    ).select("doc_id", "s.*")
    forest = build_forest(materialize(signatures_df, "signatures"), 32)
    assert 3000 <= candidate_pairs(forest, lambda *pair: lit(True)).count() < 100 * 3000


def test_finds_all_matches_in_cluster_just_below_threshold(spark):
    """All pairs have a Jaccard similarity of 0.842, except for 150 pairs at 0.851."""
    rng = random.Random(4)
    template, texts = words(rng, 196), []
    for _ in range(150):
        prefix = [*template, f"p{rng.random()}"]
        texts += [
            " ".join(prefix + [f"u{rng.random()}" for _ in range(17)]) for _ in range(2)
        ]
    expected = group_by_brute_force(texts, 85)
    assert sum(is_kept for *_, is_kept in expected) == 150
    assert to_multiset(
        NearDuplicateDetector(0.85).groups(documents(spark, texts))
    ) == to_multiset(expected)


def collect_cluster_pairs(spark, sets, components) -> set:
    rows = [
        (i, components[i], 0, sorted(shingle_set)) for i, shingle_set in enumerate(sets)
    ]
    cluster_df = create_df(
        spark, "doc_id long, component long, crowd long, shingles array<long>", rows
    )
    pairs_df = crowds.pairs_across_components(materialize(cluster_df, "sets"), 4, 5)
    return {pair[:2] for pair in pairs_df.collect()}


def merge_components(components: list, edges) -> list:
    for a, b in edges:
        min_id, max_id = sorted((components[a], components[b]))
        components = [
            min_id if component == max_id else component for component in components
        ]
    return components


@pytest.mark.parametrize("seed, n_bases", [(5, 1), (6, 2), (7, 8)])
def test_cluster_search_yields_same_components_as_brute_force(
    spark, monkeypatch, seed, n_bases
):
    monkeypatch.setattr(crowds, "HOSTS_PER_BLOCK", 3)
    rng = random.Random(seed)
    bases = [set(rng.sample(range(40), rng.randint(18, 24))) for _ in range(n_bases)]
    sets = [
        rng.choice(bases) ^ set(rng.sample(range(60), rng.randint(3, 7)))
        for _ in range(300)
    ]
    components = [i if i % 10 else 0 for i in range(len(sets))]

    def filter_similar(pairs):
        return [
            (a, b)
            for a, b in pairs
            if len(sets[a] & sets[b]) >= 4 * len(sets[a] ^ sets[b])
        ]

    expected = merge_components(
        components, filter_similar(combinations(range(len(sets)), 2))
    )
    assert 20 < len(set(expected)) < 250
    assert (
        merge_components(
            components, filter_similar(collect_cluster_pairs(spark, sets, components))
        )
        == expected
    )


def test_cluster_search_does_not_pair_large_component_with_outliers(spark):
    rng = random.Random(8)
    edit_counts = [rng.choice((5, 15)) for _ in range(4000)]
    sets = [
        {*rng.sample(range(100), 100 - count), *range(100 * i, 100 * i + count)}
        for i, count in enumerate(edit_counts, 1)
    ]
    components = [-1 if count == 5 else i for i, count in enumerate(edit_counts)]
    assert collect_cluster_pairs(spark, sets, components) == set()


def test_signature_collision_rate_tracks_jaccard_similarity(spark):
    rng = random.Random(3)
    texts = [
        " ".join(tokens[start:][:94])
        for tokens in (words(rng, 104) for _ in range(100))
        for start in (0, 10)
    ]
    signature_rows = (
        documents(spark, texts).select(MinHash().signature()["roots"]).collect()
    )
    roots = np.array([row[0] for row in signature_rows])
    collision_rates = (roots[0::2] == roots[1::2]).mean(axis=1)
    assert (
        collision_rates.mean() == pytest.approx(0.8**4, abs=0.03)
        and collision_rates.min() > 0.15
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, odd_documents):
    rows = odd_documents.collect()
    longest = max(rows, key=lambda row: len(row.text or ""))
    duplicates = [
        (100, longest.text + " end", *longest[2:]),
        (101, "ONE", *longest[2:]),
    ]
    input_df = odd_documents.union(
        create_df(spark, odd_documents.schema.toDDL(), duplicates)
    )
    assert to_multiset(NearDuplicateDetector().keep_one_each(input_df)) == to_multiset(
        set(rows)
    )


def test_deduplication_handles_empty_input(no_documents):
    assert NearDuplicateDetector().keep_one_each(no_documents).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_tables_equal(
        jobs.group_near_duplicates(spark, sample_dir).toArrow(), expected
    )


def test_component_lookup_runs_once_per_document_across_trees(spark, monkeypatch):
    def spy_attach(df, lookup_df, keys, *args):
        if keys == ["doc_id"]:
            row_counts.append(df.count())
        return original_attach(df, lookup_df, keys, *args)

    rng = random.Random(9)
    base = words(rng, 150)
    texts = [" ".join(mutate_words(rng, base, 1)) for _ in range(200)]
    row_counts, original_attach = [], crowds.attach
    monkeypatch.setattr(crowds, "attach", spy_attach)
    assert to_multiset(
        NearDuplicateDetector().groups(documents(spark, texts))
    ) == to_multiset(group_by_brute_force(texts, 80))
    assert row_counts == [len(texts)]
