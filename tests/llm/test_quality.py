"""Tests for boosted trees and learned quality rules on synthetic data and held-out documents."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from quayside.llm import jobs
from quayside.llm.boosting import Boosting, logistic
from quayside.llm.corpus import Corpus
from quayside.llm.covering import SequentialCovering, Rule, Threshold
from quayside.llm.examples import get_valid_labels
from quayside.llm.quality_classifier import QualityClassifier
from quayside.llm.quality_rules import BASE_RULE, QualityRules
from quayside.llm.text_statistics import labelled_statistics
from tests.llm.texts import documents, make_labels, prose, words
from tests.support import to_multiset, get_executed_plan, create_df


@pytest.fixture(scope="module")
def training(spark):
    """Return documents and quality labels: 1 for prose, 0 for pipe-delimited word lists."""
    rng = random.Random(1)
    labels = [int(i % 4 > 0) for i in range(120)]
    texts = [
        prose(rng, 80) if is_good else " | ".join(words(rng, 40)) for is_good in labels
    ]
    return documents(spark, texts), make_labels(spark, labels)


def test_trees_learn_feature_interaction_and_match_per_tree_traversal():
    samples = np.random.default_rng(0).random((3000, 3))
    labels = ((samples[:, 0] > 0.3) != (samples[:, 1] > 0.6)).astype(int)
    model = Boosting().fit(samples[:2000], labels[:2000])
    assert np.mean((model.predict(samples[2000:]) > 0.5) == labels[2000:]) > 0.98

    def get_leaf_value(sample, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if sample[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(model.features, model.thresholds, model.leaves))
    leaf_sums = np.array(
        [
            sum(get_leaf_value(sample, *tree) for tree in trees)
            for sample in samples[:50]
        ]
    )
    assert model.predict(samples[:50]) == pytest.approx(
        logistic(model.prior + leaf_sums)
    )


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(rng.integers(0, 10, (4000, 4)), columns=[*"abcd"])
    labels = ((examples.a > 5) & (examples.b <= 4)) | (examples.c > 8)
    rules = SequentialCovering().learn(examples, labels ^ (rng.random(4000) < 0.02))
    assert {frozenset(map(str, rule.thresholds)) for rule in rules} == {
        frozenset({"a > 5.5", "b <= 4.5"}),
        frozenset({"c > 8.5"}),
    }


def test_rejection_reason_is_first_matching_rule_as_sql_predicate(spark):
    many_symbols = Threshold("symbols_per_word", True, 0.5)
    few_words = Threshold("n_words", False, 12.0)
    rules = QualityRules((Rule((many_symbols, few_words)), Rule((many_symbols,))))
    tokens = [f"w{i}" for i in range(50)]
    texts = [
        "# ".join(tokens[:9]),
        "# ".join(tokens[:10]),
        "# ".join(tokens),
        " ".join(tokens),
    ]
    texts += [" ".join(tokens[:45] + tokens[:5]), " ".join(tokens[:44] + tokens[:5])]
    result_df = rules.judge(documents(spark, texts))
    reasons = [BASE_RULE, *map(str, rules.rules), None, None, BASE_RULE]
    assert result_df.select("rejected_by", "kept").collect() == [
        (r, r is None) for r in reasons
    ]
    assert result_df.select("statistics.*").where(str(rules.rules[0])).count() == 2
    assert result_df.select("statistics.*").where(BASE_RULE).count() == 2


def test_rules_reject_long_text_with_low_quality_suffix(spark, training):
    rng = random.Random(2)
    prefix = prose(rng, 5_000)
    docs_df = documents(spark, [prefix, prefix + " | ".join(words(rng, 300_000))])
    assert QualityRules.fit(*training).judge(docs_df).select("kept").collect() == [
        (True,),
        (False,),
    ]


def test_scores_edge_case_rows_once_without_shuffle_and_preserves_columns(
    training, odd_documents
):
    model = QualityClassifier.fit(*training)
    scored_rows = odd_documents.select("text", model.score().alias("score")).collect()
    scores = dict(scored_rows)
    assert all(0 < score == scores[text] < 1 for text, score in scored_rows)
    assert scores[None] == scores[""]
    filtered_df = model.keep_good(odd_documents)
    assert to_multiset(filtered_df) == to_multiset(
        row for row in odd_documents.collect() if scores[row.text] >= 0.5
    )
    plan = get_executed_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rules_evaluate_all_edge_case_rows_and_replace_conflicting_columns(
    training, odd_documents
):
    result_df = QualityRules.fit(*training).judge(odd_documents)
    assert result_df.count() == odd_documents.count()
    assert result_df.where("text IS NULL").select("base_failed", "kept").first() == (
        True,
        False,
    )
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1


def test_fit_without_labels_returns_default_models(
    odd_documents, no_documents, no_labels
):
    model = QualityClassifier.fit(no_documents, no_labels)
    assert to_multiset(odd_documents.select(model.score()).distinct()) == to_multiset(
        [(0.5,)]
    )
    assert model.keep_good(no_documents).isEmpty()
    assert QualityRules.fit(odd_documents, no_labels) == QualityRules()
    assert QualityRules().judge(no_documents).isEmpty()


def test_keeps_only_unambiguous_binary_labels_of_known_documents(spark, odd_documents):
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (8, 0),
        (999, 1),
    ]
    valid_df = get_valid_labels(
        odd_documents, create_df(spark, "doc_id long, label int", label_rows)
    )
    assert to_multiset(valid_df) == to_multiset([(0, 1), (8, 0)])


def test_sample_is_bounded_and_partition_independent(training):
    docs_df, labels_df = training
    sample = labelled_statistics(docs_df, labels_df, 30).collect()
    assert len(sample) == 30
    assert (
        labelled_statistics(
            docs_df.repartition(5), labels_df.repartition(3), 30
        ).collect()
        == sample
    )


def test_classifier_and_rules_are_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = Corpus(spark, sample_dir).table("labels")
    scored_df = (
        jobs.score_quality(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert scored_df.agg(expr("avg(int(predicted = quality))")).first()[0] > 0.97
    rule_results_df = jobs.apply_quality_rules(spark, sample_dir).where(
        "held_out AND NOT base_failed"
    )
    accuracy = expr("avg(int(int(kept) = quality))")
    assert rule_results_df.join(labels_df, "doc_id").agg(accuracy).first()[0] > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_label = when(jobs.QUALITY_FOLD.held_out, 1 - col("quality")).otherwise(
        col("quality")
    )
    flipped_labels_df = (
        Corpus(spark, sample_dir).table("labels").withColumn("quality", flipped_label)
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir) / "documents.parquet")
    scored_df = jobs.score_quality(spark, str(tmp_path))
    assert to_multiset(scored_df) == to_multiset(jobs.score_quality(spark, sample_dir))
