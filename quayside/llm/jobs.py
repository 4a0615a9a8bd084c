"""Jobs that run the operators on a corpus directory with ``documents`` and ``labels`` tables.

Jobs that train a model exclude one fold of the documents from training and flag it as ``held_out``,
so accuracy can be evaluated directly from the job output.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size

from quayside.llm.bpe import BytePairCodec
from quayside.llm.corpus import Corpus, Fold, repartition_if_small
from quayside.llm.katz import KatzModel
from quayside.llm.near_duplicates import NearDuplicateDetector
from quayside.llm.packing import Packer, unpack
from quayside.llm.quality_classifier import QUALITY_THRESHOLD, QualityClassifier
from quayside.llm.quality_rules import QualityRules
from quayside.llm.toxicity import TOXICITY_THRESHOLD, ToxicityClassifier

QUALITY_FOLD = Fold(modulus=3, remainder=1)
TOXICITY_FOLD = Fold(modulus=4, remainder=2)
LANGUAGE_MODEL_FOLD = Fold(modulus=7, remainder=2)
TOKENIZER_FILE = "byte_bpe_50k.json"


def default_codec(spark: SparkSession) -> BytePairCodec:
    """Load :data:`TOKENIZER_FILE` from the directory given by ``$TOKENIZER_DIR``."""
    return BytePairCodec.load(spark, Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)


def fit_quality(corpus: Corpus) -> QualityClassifier:
    """Train a quality classifier on the corpus, holding out :data:`QUALITY_FOLD`."""
    return QualityClassifier.fit(
        corpus.documents, corpus.training_labels("quality", QUALITY_FOLD)
    )


def fit_toxicity(corpus: Corpus) -> tuple[ToxicityClassifier, DataFrame]:
    """Train a toxicity classifier and calibrate thresholds, holding out :data:`TOXICITY_FOLD`."""
    documents = corpus.documents
    labels = corpus.training_labels("toxic", TOXICITY_FOLD)
    model = ToxicityClassifier.fit(documents, labels)
    return model, model.calibrate(documents, labels)


def score_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity and apply the global and per-language thresholds."""
    corpus = Corpus(spark, corpus_dir)
    model, thresholds = fit_toxicity(corpus)
    predictions = model.judge(repartition_if_small(corpus.documents), thresholds)
    return predictions.withColumn("doc_id", col("document.doc_id")).select(
        "doc_id",
        TOXICITY_FOLD.held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        col("threshold").alias("language_threshold"),
        col("toxic").alias("flagged"),
    )


def score_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for quality."""
    corpus = Corpus(spark, corpus_dir)
    score = fit_quality(corpus).score().alias("score")
    scored = repartition_if_small(corpus.documents).select(
        "doc_id", QUALITY_FOLD.held_out.alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def apply_quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit a decision list and report which rule, if any, rejects each document."""
    corpus = Corpus(spark, corpus_dir)
    rules = QualityRules.fit(
        corpus.documents, corpus.training_labels("quality", QUALITY_FOLD)
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return rules.judge(repartition_if_small(corpus.documents)).select(
        "doc_id",
        *(f"statistics.{name}" for name in count_fields),
        "base_failed",
        "kept",
        "rejected_by",
        QUALITY_FOLD.held_out.alias("held_out"),
    )


def encode_and_decode(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests to verify both steps."""
    codec = default_codec(spark)
    encoded = repartition_if_small(Corpus(spark, corpus_dir).documents).select(
        "doc_id", codec.encode().alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each chunk's location and token checksum."""
    sequences = Packer().pack(
        Corpus(spark, corpus_dir).documents, default_codec(spark).encode_batch
    )
    checksum = crc32("tokens").alias("ids_crc32")
    return unpack(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def group_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 over five-word shingles."""
    return NearDuplicateDetector(similarity=0.85).groups(
        repartition_if_small(Corpus(spark, corpus_dir).documents)
    )


def score_with_language_model(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit a trigram model on the training split and return every document's log probability."""
    documents = repartition_if_small(Corpus(spark, corpus_dir).documents)
    held_out = LANGUAGE_MODEL_FOLD.held_out
    model = KatzModel.fit(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
