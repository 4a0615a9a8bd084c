"""Score documents for toxicity with a convolutional network, and flag them language by language."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_entries,
    octet_length,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from quayside.llm.batches import apply_text_udf
from quayside.llm.convnet import ConvNet, HashedWords, ConvNetTrainer
from quayside.llm.examples import sample_labels, get_valid_labels, attach_texts
from quayside.llm.memory import release_freed_memory
from quayside.operators.joins import attach
from quayside.operators.sizes import broadcast_if_small
from quayside.sources.scratch import materialize, scratch_scope

TOXICITY_THRESHOLD = 0.3

_SCORE_BINS = 100


@dataclass(frozen=True)
class ToxicityClassifier:
    """A network of a fixed size (16 MB by default), applied row by row without a shuffle.

    The score depends on the text alone, so repeated rows score alike and other columns may hold
    anything. A null text scores as one without words. Long texts are convolved block by block.
    """

    network: Broadcast[ConvNet]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 8_000,
        max_bytes: int = 32 << 20,
        training: ConvNetTrainer = ConvNetTrainer(),
    ) -> ToxicityClassifier:
        """Learn from whole texts: at most ``max_examples`` of them, with ``max_bytes`` in all.

        ``labels`` has a ``doc_id`` and a ``label`` that is 1 for toxic and 0 for clean. Each label
        may fill half of the sample, and the scores are corrected for that afterwards. Without any
        usable label, every score is close to 0.
        """
        with scratch_scope():
            usable = materialize(get_valid_labels(documents, labels), "labels")
            available = dict(usable.groupBy("label").count().collect())
            texts, is_toxic = _balanced_sample(
                documents, usable, max_examples // 2, max_bytes // 2
            )
        release_freed_memory()
        network = training.fit(texts, is_toxic)
        del texts
        release_freed_memory()
        clean, toxic = (
            (available.get(label, 0) + 1) / (np.sum(is_toxic == label) + 1)
            for label in (0, 1)
        )
        network.prior += math.log(toxic / clean)
        return cls(documents.sparkSession.sparkContext.broadcast(network))

    def score(self, text: Column | str = "text") -> Column:
        """The probability that the text is toxic."""
        return apply_text_udf(self._score_batch, "double", text)

    def calibrate(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """The :func:`best_thresholds` over every labelled document, not just the sampled ones."""
        usable = materialize(get_valid_labels(documents, labels), "labels")
        labelled = documents.select("doc_id", "lang", "text").join(
            broadcast_if_small(usable), "doc_id"
        )
        scored = labelled.select("lang", "label", self.score().alias("score"))
        return materialize(best_thresholds(scored), "thresholds")

    def judge(self, documents: DataFrame, thresholds: DataFrame) -> DataFrame:
        """Each row as the struct ``document``, with its ``score``, ``threshold`` and ``toxic``.

        A language that ``thresholds`` does not list gets :data:`TOXIC_FROM`.
        """
        rows = documents.select(
            struct("*").alias("document"), "lang", self.score().alias("score")
        )
        threshold = coalesce("threshold", lit(TOXICITY_THRESHOLD))
        return attach(rows, broadcast_if_small(thresholds), ["lang"]).select(
            "document",
            "score",
            threshold.alias("threshold"),
            (col("score") >= threshold).alias("toxic"),
        )

    def keep_clean(self, documents: DataFrame, thresholds: DataFrame) -> DataFrame:
        """The rows that score below their language's threshold, with their columns unchanged."""
        return self.judge(documents, thresholds).where("NOT toxic").select("document.*")

    def _score_batch(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.network.value.predict(HashedWords.of(texts)))


def best_thresholds(scored: DataFrame, min_examples: int = 20) -> DataFrame:
    """For rows of ``lang``, ``label`` and ``score``, each language's ``threshold`` of greatest F1.

    Thresholds are whole hundredths, and of equally good ones the closest to :data:`TOXIC_FROM` is
    taken. Null is a language like any other. One with fewer than ``min_examples`` rows of either
    label is left out. Only a histogram of each language is shuffled, however large it is.
    """
    step = least(floor(col("score") * _SCORE_BINS), lit(_SCORE_BINS - 1))
    seen = scored.groupBy("lang", step.alias("step")).agg(
        struct(count("*").alias("rows"), F.sum("label").alias("toxic")).alias("tally")
    )
    histograms = seen.groupBy("lang").agg(
        map_from_entries(collect_list(struct("step", "tally"))).alias("histogram"),
        F.sum("tally.rows").alias("rows"),
        F.sum("tally.toxic").alias("toxic"),
    )
    steps = histograms.where(
        least("toxic", expr("rows - toxic")) >= min_examples
    ).withColumn("step", explode(sequence(lit(1), lit(_SCORE_BINS - 1))))
    from_here_up = Window.partitionBy("lang").orderBy(desc("step"))
    flagged, caught = (
        zeroifnull(F.sum(expr(f"histogram[step].{name}")).over(from_here_up))
        for name in ("rows", "toxic")
    )
    threshold = col("step") / _SCORE_BINS
    merit = struct(
        (2 * caught / (flagged + col("toxic"))).alias("f1"),
        (-F.abs(threshold - TOXICITY_THRESHOLD)).alias("closeness"),
        threshold.alias("threshold"),
    )
    rated = steps.select("lang", merit.alias("merit"))
    return rated.groupBy("lang").agg(F.max("merit")["threshold"].alias("threshold"))


def _balanced_sample(
    documents: DataFrame, labels: DataFrame, rows_each: int, bytes_each: int
) -> tuple[pa.Array, np.ndarray]:
    """The texts and labels of as many documents of each label as both bounds allow."""
    clean, toxic = (
        sample_labels(labels.where(col("label") == label), rows_each)
        for label in (0, 1)
    )
    drawn = materialize(attach_texts(clean.union(toxic), documents), "sample")
    sizes = drawn.select("doc_id", "label", octet_length("text").alias("size"))
    so_far = F.sum("size").over(Window.partitionBy("label").orderBy(xxhash64("doc_id")))
    affordable = (
        sizes.where(col("size") <= bytes_each)
        .select("doc_id", so_far.alias("so_far"))
        .where(col("so_far") <= bytes_each)
    )
    # Sorting the collected table would copy the texts twice more.
    sample = (
        drawn.join(broadcast(affordable), "doc_id", "left_semi")
        .orderBy("doc_id")
        .toArrow()
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy().copy()
