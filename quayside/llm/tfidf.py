"""Sparse TF-IDF cosine similarity between passages and fixed templates, using a join on terms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    lit,
    log,
    lower,
    regexp_extract_all,
    sqrt,
    transform,
    zeroifnull,
)

from quayside.llm.expressions import let
from quayside.operators.sizes import broadcast_if_small
from quayside.sources.scratch import materialize


def cosine_similarities(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute ``similarity`` for each ``passage_id`` and ``template_id`` pair that shares a term.

    Each input needs its unique ID column and ``text``. Terms are lowercased unigrams and bigrams,
    weighted by ``(1 + ln tf) * (1 + ln((1 + n) / (1 + df)))``, where ``df`` is the document
    frequency across the ``n`` templates. A passage's result is therefore independent of other
    passages, and passages are not shuffled by term alone, which avoids skew from frequent terms.
    """
    n_templates = templates.count()

    def compute_tfidf(doc_frequency: Column) -> Column:
        return (1 + log("tf")) * (1 + log((1 + n_templates) / (1 + doc_frequency)))

    def l2_normalize(id_col: str) -> Column:
        return col("weight") / sqrt(
            F.sum(col("weight") ** 2).over(Window.partitionBy(id_col))
        )

    postings = materialize(
        _term_counts(templates, "template_id")
        .withColumn("df", count("*").over(Window.partitionBy("term")))
        .withColumn("weight", compute_tfidf(col("df")))
        .select(
            "term",
            "df",
            "template_id",
            l2_normalize("template_id").alias("template_weight"),
        )
        .coalesce(1),
        "postings",
    )
    passage_vectors = (
        _term_counts(passages, "passage_id")
        .join(
            broadcast_if_small(postings.select("term", "df").distinct()), "term", "left"
        )
        .withColumn("weight", compute_tfidf(zeroifnull("df")))
        .select("passage_id", "term", l2_normalize("passage_id").alias("weight"))
    )
    shared_terms = passage_vectors.join(broadcast_if_small(postings.drop("df")), "term")
    # Round so that floating-point summation order does not affect ties.
    similarity = expr("round(sum(weight * template_weight), 9) AS similarity")
    return shared_terms.groupBy("passage_id", "template_id").agg(similarity)


def _term_counts(df: DataFrame, id_col: str) -> DataFrame:
    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    terms = let(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0), append_bigrams
    )
    exploded_df = df.select(id_col, explode(terms).alias("term"))
    return exploded_df.groupBy(id_col, "term").agg(count("*").alias("tf"))
