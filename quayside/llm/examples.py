"""Bounded samples of labelled documents, the only text or features collected to the driver.

Sampling is deterministic: it depends only on the ids, not on partitioning or task retries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from quayside.llm.batches import to_valid_utf8


def get_valid_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one ``label`` of 0 or 1 for each labelled ``doc_id`` in ``documents``.

    Null ids, other label values and ids with conflicting labels are dropped.
    """
    binary = labels.select("doc_id", col("label").cast("double")).where(
        "label IN (0, 1)"
    )
    consistent = (
        binary.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    matched = consistent.join(documents.select("doc_id"), "doc_id", "left_semi")
    return matched.withColumn("label", col("label").cast("int"))


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic pseudo-random sample of at most ``max_rows`` rows."""
    return labels.orderBy(xxhash64("doc_id")).limit(max_rows)


def attach_texts(sampled_labels: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``text`` to rows from :func:`sample_labels`. Duplicate ids keep the minimum text."""
    texts = documents.select("doc_id", to_valid_utf8().alias("text"))
    matches = texts.join(broadcast(sampled_labels), "doc_id")
    return matches.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
