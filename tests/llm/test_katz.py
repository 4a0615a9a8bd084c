"""Test the sharded language model against a dictionary-based Katz backoff reference."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import jobs
from quayside.llm.katz import KatzModel, discount_factors
from quayside.llm.ngram_layout import ShardLayout, ngram_keys
from quayside.sources import scratch
from tests.llm.texts import documents, lowercase_ascii, split
from tests.support import to_multiset

END = None


def tokens(text) -> list:
    return [*split(lowercase_ascii(text)), END]


class ReferenceKatz:
    def __init__(self, texts, min_counts):
        self.order = len(min_counts)
        self.counts = Counter(
            g[i:] for text in texts for g in self.windows(text) for i in range(len(g))
        )
        orders = range(1, self.order + 1)
        discounts = [
            discount_factors(Counter(c for g, c in self.counts.items() if len(g) == n))
            for n in orders
        ]
        self.seen = Counter()
        self.kept = defaultdict(dict)
        for ngram, count in self.counts.items():
            self.seen[ngram[:-1]] += count
            if count >= min_counts[len(ngram) - 1]:
                discount = discounts[len(ngram) - 1][count - 1] if count <= 5 else 1
                self.kept[ngram[:-1]][ngram[-1]] = count * discount
        self.shares = cache(self.shares)

    def windows(self, text):
        padded = [END, *tokens(text)]
        return [
            tuple(padded[max(0, end - self.order) : end])
            for end in range(2, len(padded) + 1)
        ]

    def shares(self, context):
        """Return the context's total count and backoff weight for words with no stored n-gram."""
        discounted_total = sum(self.kept[context].values())
        total = self.seen[context] + math.isclose(
            discounted_total, self.seen[context], rel_tol=1e-12
        )
        lower_order_mass = (
            sum(self.probability(context[1:], w) for w in self.kept[context])
            if context
            else 0
        )
        return total, (1 - discounted_total / total) / (1 - lower_order_mass)

    def probability(self, context, word):
        total, backoff_weight = self.shares(context)
        if word in self.kept[context]:
            return self.kept[context][word] / total
        return backoff_weight * (self.probability(context[1:], word) if context else 1)

    def scores(self, text):
        counts = [self.counts[(word,)] for word in tokens(text)]
        total = self.seen[()] + len(self.kept[()]) + 1
        return (
            len(counts),
            sum(count > 0 for count in counts),
            pytest.approx(
                sum(math.log10((count + 1) / total) for count in counts), rel=1e-10
            ),
            pytest.approx(
                sum(
                    math.log10(self.probability(g[:-1], g[-1]))
                    for g in self.windows(text)
                ),
                rel=1e-6,
            ),
        )


def generate_zipf_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(40)))
        for _ in range(count)
    ]


def collect_scores(model, df) -> list[tuple]:
    scored = model.score(df).orderBy("doc_id")
    return list(
        map(
            tuple, scored.select("n_tokens", "n_known", "base_score", "score").collect()
        )
    )


TRAINING_TEXTS = generate_zipf_texts(1, 400)


@pytest.fixture(scope="module")
def model(spark):
    return KatzModel.fit(documents(spark, TRAINING_TEXTS))


@pytest.mark.parametrize("min_counts", [(1, 1), (1, 1, 2, 2)])
def test_scores_match_reference_with_many_shards(spark, min_counts):
    training_docs = documents(spark, TRAINING_TEXTS)
    texts = [*TRAINING_TEXTS[:30], *generate_zipf_texts(2, 60), "new w1", ""]
    layout = ShardLayout.of(
        training_docs, len(min_counts), shard_tokens=300, common_one_in=60
    )
    assert layout.n_shards > 20 and len(layout.common) > 10
    fitted = KatzModel.fit(training_docs, min_counts, layout)
    reference = ReferenceKatz(TRAINING_TEXTS, min_counts)
    assert (fitted.train_tokens, fitted.n_words) == (
        reference.seen[()],
        len(reference.kept[()]),
    )
    assert collect_scores(fitted, documents(spark, texts)) == [
        reference.scores(text) for text in texts
    ]


def test_singleton_ngrams_are_not_pruned_by_default(spark, model):
    reference = ReferenceKatz(TRAINING_TEXTS, (1, 1, 1))
    texts = [*TRAINING_TEXTS[:30], *generate_zipf_texts(2, 60)]
    assert model.ngrams.count() == len(reference.counts)
    assert collect_scores(model, documents(spark, texts)) == [
        reference.scores(text) for text in texts
    ]


@pytest.mark.parametrize(
    "context", [(), (END,), ("w1",), ("w1", "w2"), ("new", "w3"), ("a", "b")]
)
def test_reference_probabilities_are_positive_and_sum_to_one(context):
    reference = ReferenceKatz(TRAINING_TEXTS + ["a b c"] * 9, (1, 2, 2))
    probabilities = [
        reference.probability(context, word)
        for word in [*reference.kept[()], "unknown"]
    ]
    assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1, abs=1e-12)


def test_discounts_reserve_singleton_mass_and_handle_degenerate_counts():
    count_of_counts = Counter({1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 40})
    reserved_mass = sum(
        (1 - d) * count * count_of_counts[count]
        for count, d in enumerate(discount_factors(count_of_counts), 1)
    )
    assert reserved_mass == pytest.approx(1000)
    assert (
        discount_factors(Counter())
        == discount_factors(Counter({1: 1, 6: 50}))
        == [1.0] * 5
    )


@pytest.mark.parametrize("min_counts", [(1, 1, 1), (1, 2, 2)])
def test_fits_and_scores_edge_case_rows_without_truncation(odd_documents, min_counts):
    rows = odd_documents.collect()
    reference = ReferenceKatz([row.text for row in rows], min_counts)
    fitted = KatzModel.fit(odd_documents, min_counts)
    null_id_scores, *unique_id_scores, duplicate_id_scores = collect_scores(
        fitted, odd_documents
    )
    assert unique_id_scores == [
        reference.scores(row.text) for row in rows[: len(unique_id_scores)]
    ]
    assert (null_id_scores[0], duplicate_id_scores[0]) == (
        1 + 6,
        2 * len(tokens(rows[len(unique_id_scores)].text)),
    )


def test_empty_training_set_treats_all_words_as_unknown(spark, model, no_documents):
    assert collect_scores(KatzModel.fit(no_documents), documents(spark, ["a b"])) == [
        (3, 0, 0, 0)
    ]
    assert model.score(no_documents).isEmpty()


def test_frequent_phrase_does_not_skew_shards(spark):
    rng = random.Random(3)
    texts = [
        " ".join(map(str, rng.sample(range(10**6), 200))) + " a b" * 50
        for _ in range(200)
    ]
    layout = ShardLayout.of(documents(spark, texts), 3, shard_tokens=2000)
    shard_sizes = np.bincount(
        layout.shards(ngram_keys(layout.tokens(pa.array(texts)).windows(3)))
    )
    assert (
        len(shard_sizes) == layout.n_shards
        and shard_sizes.max() < 1.2 * shard_sizes.mean()
    )


def test_replicating_shards_for_large_corpus_preserves_scores(spark, model):
    docs = documents(spark, generate_zipf_texts(5, 300)).repartition(8)
    assert to_multiset(model.score(docs, shard_bytes=3000)) == to_multiset(
        model.score(docs)
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(str(tmp_path / "model"))
    docs = documents(spark, generate_zipf_texts(4, 20))
    loaded = KatzModel.load(spark, str(tmp_path / "model"))
    assert to_multiset(loaded.score(docs)) == to_multiset(model.score(docs))


def test_job_outperforms_add_one_smoothing_on_held_out_documents(spark, sample_dir):
    scored = jobs.score_with_language_model(spark, sample_dir).toPandas()
    train = scored[~scored.held_out]
    held_out = scored[scored.held_out]
    assert set(scored.train_tokens) == {train.n_tokens.sum()} == {train.n_known.sum()}
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
    assert held_out.score.sum() > held_out.base_score.sum()


def test_model_storage_is_under_five_bytes_per_ngram(spark, tmp_path, monkeypatch):
    rng = random.Random(6)
    texts = [
        " ".join(f"w{rng.randrange(3000)}" for _ in range(300)) for _ in range(1000)
    ]
    training_docs = documents(spark, texts)
    layout = ShardLayout.of(training_docs, 3)
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    fitted = KatzModel.fit(training_docs, layout=layout)
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    n_ngrams = len(ReferenceKatz(texts, (1, 1, 1)).counts)
    assert fitted.ngrams.count() == n_ngrams and 0 < stored_bytes < 5 * n_ngrams
