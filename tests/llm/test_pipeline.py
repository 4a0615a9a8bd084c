"""Pipeline tests on the sample corpus with injected duplicates, edge cases and empty input."""

import pytest
from pyspark.sql.functions import col, concat, explode, lit

import corpus_pipeline
from quayside.llm.corpus import Corpus
from quayside.sources.scratch import materialize
from quayside.threads import run_concurrently


def test_drops_low_quality_toxic_and_duplicate_documents_before_packing(
    spark, sample_dir, tmp_path
):
    corpus = Corpus(spark, sample_dir)
    labels_df = corpus.table("labels")
    duplicates_df = corpus.documents.where("n_chars > 1000").withColumns(
        {"doc_id": col("doc_id") + 10**6, "text": concat("text", lit(" Fine."))}
    )
    corpus.documents.union(duplicates_df).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    sequences_df = corpus_pipeline.run(spark, str(tmp_path))
    packed_ids = {
        row[0] for row in sequences_df.select(explode("pieces.doc_id")).collect()
    }

    def get_packed_fraction(df):
        ids = {row.doc_id for row in df.collect()}
        return len(ids & packed_ids) / len(ids)

    assert not any(doc_id - 10**6 in packed_ids for doc_id in packed_ids)
    assert get_packed_fraction(labels_df.where("quality = 0")) < 0.05
    assert get_packed_fraction(labels_df.where("toxic = 1")) < 0.2
    assert get_packed_fraction(labels_df.where("quality = 1 AND toxic = 0")) > 0.8


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, odd_documents, no_documents, stage
):
    name, run_stage = stage
    data_dir = sample_dir.replace("sf0.01", "sf0.001")
    edge_case_result, empty_result = run_concurrently(
        spark,
        lambda: materialize(run_stage(spark, odd_documents, data_dir), name),
        lambda: materialize(run_stage(spark, no_documents, data_dir), name),
    )
    assert empty_result.isEmpty() and not edge_case_result.isEmpty()
    if stage != corpus_pipeline.STAGES[-1]:
        assert edge_case_result.dtypes == odd_documents.dtypes
        assert edge_case_result.exceptAll(odd_documents).isEmpty()
