"""Tests for the CNN toxicity classifier and its thresholds, using nonsense words as insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import convnet, jobs
from quayside.llm.convnet import HashedWords, ConvNetTrainer, compute_gradient
from quayside.llm.corpus import Corpus
from quayside.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityClassifier,
    best_thresholds,
)
from tests.llm.texts import documents, make_labels, prose, words
from tests.support import to_multiset, create_df

INSULTS = ["zorx", "blurgh", "quaxx", "wrzt"]


def rude(rng: random.Random, count: int) -> str:
    tokens = words(rng, count) + rng.choices(INSULTS, k=3)
    return " ".join(rng.sample(tokens, len(tokens)))


def hash_texts(*texts: str) -> HashedWords:
    return HashedWords.of(pa.array(texts))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [int(i % 5 == 0) for i in range(400)]
    texts = [
        (rude if is_toxic else prose)(rng, rng.randint(20, 600)) for is_toxic in labels
    ]
    return ToxicityClassifier.fit(documents(spark, texts), make_labels(spark, labels))


@pytest.fixture
def random_net():
    net = ConvNetTrainer(steps=0).fit(pa.array(["a"]), np.array([0]))
    net.embeddings[:] = np.random.default_rng(0).normal(0, 0.2, net.embeddings.shape)
    return net


def test_gradient_matches_finite_differences(random_net, monkeypatch):
    monkeypatch.setattr(convnet, "_BLOCK_WORDS", 7)
    batch = hash_texts(prose(random.Random(0), 20), "", "ba ce")
    labels = np.array([1, 0, 0])
    gradient = compute_gradient(random_net, batch, labels)

    def estimate_gradient(weights, index, step=1e-3):
        losses = []
        for delta in (step, -2 * step):
            weights[index] += delta
            losses.append(-np.log(np.abs(1 - labels - random_net.predict(batch))).sum())
        weights[index] += step
        return pytest.approx((losses[0] - losses[1]) / (2 * step), rel=0.02, abs=1e-3)

    for name, index in [
        ("filters", (20, 17)),
        ("biases", 3),
        ("output", 30),
        ("prior", ()),
    ]:
        assert gradient.dense[name][index] == estimate_gradient(
            getattr(random_net, name), index
        )
    for row, row_gradient in list(zip(gradient.rows, gradient.embeddings))[:10]:
        assert row_gradient[0] == estimate_gradient(random_net.embeddings, (row, 0))


def test_scores_are_independent_of_block_size_and_batching(random_net, monkeypatch):
    texts = [prose(random.Random(size), size) for size in (30, 0, 1, 2, 50)]
    unbatched_scores = [random_net.predict(hash_texts(text))[0] for text in texts]
    monkeypatch.setattr(convnet, "_BLOCK_WORDS", 4)
    assert random_net.predict(hash_texts(*texts)) == pytest.approx(
        unbatched_scores, rel=1e-5
    )


def test_wide_filters_learn_toxic_bigram_of_non_toxic_words():
    rng = random.Random(3)
    labels = np.arange(1200) % 2
    doc_parts = [
        words(rng, 12) + (["zorx quaxx"] if is_toxic else ["zorx ba", "quaxx"])
        for is_toxic in labels
    ]
    texts = [" ".join(rng.sample(parts, len(parts))) for parts in doc_parts]
    net = ConvNetTrainer().fit(pa.array(texts[:1000]), labels[:1000])
    assert (
        np.mean((net.predict(hash_texts(*texts[1000:])) > 0.5) == labels[1000:]) > 0.9
    )


def test_detects_insults_in_uppercase_and_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    long_text = prose(rng, 40_000)
    texts = [
        prose(rng, 100),
        long_text,
        rude(rng, 100).upper(),
        long_text + "«zorx», quaxx! blurgh " * 300,
    ]
    scores = [row[0] for row in documents(spark, texts).select(model.score()).collect()]
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [
        False,
        False,
        True,
        True,
    ]


def test_thresholds_maximize_f1_per_language(spark):
    rng = random.Random(4)
    rows = [
        (lang, label, min(1.0, max(0.0, rng.gauss(mean + 0.3 * label, 0.1))))
        for lang, mean, count in [("en", 0.1, 300), (None, 0.55, 300), ("rare", 0.1, 5)]
        for label in (0, 1) * count
    ]
    rows += [("clear", 0, 0.0), ("clear", 1, 1.0)] * 30

    def compute_f1(lang, threshold):
        outcomes = [
            (label, score >= threshold)
            for row_lang, label, score in rows
            if row_lang == lang
        ]
        return (
            2
            * outcomes.count((1, True))
            / sum(label + predicted for label, predicted in outcomes)
        )

    thresholds = dict(
        best_thresholds(
            create_df(spark, "lang string, label int, score double", rows)
        ).collect()
    )
    assert thresholds.pop("clear") == TOXICITY_THRESHOLD and set(thresholds) == {
        "en",
        None,
    }
    for lang, threshold in thresholds.items():
        assert compute_f1(lang, threshold) == max(
            compute_f1(lang, step / 100) for step in range(1, 100)
        )


def test_filters_edge_case_rows_by_language_threshold(spark, model, odd_documents):
    thresholds_df = create_df(spark, "lang string, threshold double", [(None, 0.0)])
    assert to_multiset(model.keep_clean(odd_documents, thresholds_df)) == to_multiset(
        odd_documents.where("lang = 'en'")
    )


def test_model_fit_without_labels_keeps_all_documents(
    odd_documents, no_documents, no_labels
):
    untrained_model = ToxicityClassifier.fit(no_documents, no_labels)
    thresholds_df = untrained_model.calibrate(no_documents, no_labels)
    assert to_multiset(
        untrained_model.keep_clean(odd_documents, thresholds_df)
    ) == to_multiset(odd_documents)
    assert untrained_model.keep_clean(no_documents, thresholds_df).isEmpty()


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scored_df = jobs.score_toxicity(spark, data_dir).where("held_out")
    labelled_df = scored_df.join(Corpus(spark, data_dir).table("labels"), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
