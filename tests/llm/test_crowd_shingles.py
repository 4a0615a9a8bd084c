"""Test in-task shingle counting and prefiltering against naive reference results."""

import random
from collections import defaultdict

from quayside.llm import crowd_shingles, crowds
from quayside.sources.scratch import materialize
from tests.support import to_multiset, get_executed_plan, create_df

SHINGLE_SET_SCHEMA = "crowd long, component long, shingles array<long>"


def hashes(rng: random.Random, count: int) -> list[int]:
    return [rng.randrange(-(2**63), 2**63) for _ in range(count)]


def test_shingle_counts_are_exact_without_explode(spark, monkeypatch):
    monkeypatch.setattr(crowd_shingles, "SHINGLES_TOGETHER", 200)
    rng = random.Random(1)
    pool = hashes(rng, 900)
    components_by_key = defaultdict(list)
    rows = [(i % 3 - 1, i // 4 - 5, rng.sample(pool, i % 40)) for i in range(200)]
    for crowd, component, shingles in rows:
        for shingle in shingles:
            components_by_key[crowd, shingle].append(component)
    shingle_sets = materialize(create_df(spark, SHINGLE_SET_SCHEMA, rows), "sets")
    assert to_multiset(crowd_shingles.recurring_shingles(shingle_sets)) == to_multiset(
        (*key, len(ids), min(ids), max(ids))
        for key, ids in components_by_key.items()
        if len(ids) > 1
    )
    assert "Generate" not in get_executed_plan(crowds._vocabulary(shingle_sets))


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    pool = hashes(random.Random(2), 5000)
    target_shingles = create_df(spark, "shingle long", zip(pool[:100]))
    shingle_sets = create_df(spark, SHINGLE_SET_SCHEMA, [(0, 0, pool), (0, 1, [])])
    filtered = dict(
        shingle_sets.select(
            "component", crowd_shingles.prefilter_shingles(target_shingles)
        ).collect()
    )
    assert (
        filtered[0][:100] == pool[:100] and len(filtered[0]) < 300 and filtered[1] == []
    )
