"""Tests for driver memory usage during model fitting, using synthetic text."""

import gc

import pyarrow as pa

from quayside.llm import toxicity
from quayside.llm.convnet import ConvNetTrainer
from tests.support import create_df


def test_fit_holds_one_copy_of_sample_and_releases_it(spark, monkeypatch):
    def release_and_record():
        original_release()
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)

    rows = [(doc_id, "word " * 10_000, doc_id % 2) for doc_id in range(40)]
    examples_df = create_df(spark, "doc_id long, text string, label int", rows)
    sample_bytes = sum(len(text) for _, text, _ in rows)
    gc.collect()
    allocated_bytes = []
    original_release = toxicity.release_freed_memory
    baseline_bytes = pa.total_allocated_bytes()
    monkeypatch.setattr(toxicity, "release_freed_memory", release_and_record)
    toxicity.ToxicityClassifier.fit(
        examples_df, examples_df, training=ConvNetTrainer(steps=1)
    )
    bytes_during_fit, bytes_after_fit = allocated_bytes
    assert (
        bytes_during_fit < 1.2 * sample_bytes and bytes_after_fit < 0.1 * sample_bytes
    )
