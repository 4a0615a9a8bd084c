"""Build training sequences from raw documents: filter, deduplicate, tokenise and pack.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
Both classifiers are trained on that directory's ``documents`` and ``labels`` tables.
"""

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.corpus import Corpus, repartition_if_small
from quayside.llm.jobs import default_codec, fit_quality, fit_toxicity
from quayside.llm.near_duplicates import NearDuplicateDetector
from quayside.llm.packing import Packer
from quayside.sources.scratch import materialize, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality classifier. Null text is treated as empty."""
    return fit_quality(Corpus(spark, sf_dir)).keep_good(repartition_if_small(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents scoring below their language's toxicity threshold (or the default)."""
    model, thresholds = fit_toxicity(Corpus(spark, sf_dir))
    return model.keep_clean(repartition_if_small(docs), thresholds)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.
    Rows with no words or no id are all kept; exact duplicate rows are kept once."""
    return NearDuplicateDetector(similarity=0.8).keep_one_each(
        repartition_if_small(docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per 1024-token sequence, with its ``pieces`` and their ``doc_ids``."""
    sequences = Packer().pack(docs, default_codec(spark).encode_batch)
    return sequences.withColumn("doc_ids", sequences["pieces.doc_id"])


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared directory.

    Every stage except the last preserves its input columns. Empty input yields no sequences.
    """
    *filters, (last_name, last_stage) = STAGES
    docs = Corpus(spark, sf_dir).documents
    with scratch_scope(free_shuffles=True) as scratch:
        for name, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return scratch.keep(last_stage(spark, docs, sf_dir), last_name)
