"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree is one sort order of the signatures, and a node is the range of documents that share a
prefix. A document's region is the first node on its path with at most ``region_size`` members. The
other documents in the region share its longest prefixes and become its candidates. Depth therefore
adapts to density: a sparse root is a single region, while a dense root is split.

No documents are dropped from an oversized node (a "crowd"). They move down to its children, and
each is also paired with two hubs of its root and two of its deepest oversized node. One hub is the
member with the greatest total depth across all trees, which is closest to the text that all members
are variants of. The other is the smallest member, which is every member's best match when each adds
its own words to a common passage. Oversized nodes are only counted and joined, so one can hold any
fraction of the corpus without increasing the number of candidates per document. If an oversized
root still spans several components, ``crowds`` runs an exact search on it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    min_by,
    struct,
    when,
    xxhash64,
)

from quayside.llm.minhash import PATH_LABELS
from quayside.operators.joins import attach
from quayside.operators.sizes import broadcast_if_small
from quayside.sources.scratch import materialize

PairPredicate = Callable[[Column, Column], Column]
"""Tests whether two documents (structs of ``doc_id``, ``n_shingles`` and ``bits``) could match."""


def build_forest(signatures: DataFrame, region_size: int) -> DataFrame:
    """Materialize each document's region in every tree, skipping single-document roots.

    ``signatures`` contains ``doc_id`` and the signature fields, and is read several times.
    """
    entries = signatures.selectExpr(
        "doc_id", "inline(arrays_zip(roots, paths)) AS (root, path)"
    )
    shared_roots = _keys_with_count_above(1, entries, "root")
    shared_entries = materialize(
        attach(entries, shared_roots, ["root"], "left_semi"), "tree-entries"
    )
    doc_structs = signatures.select(
        "doc_id", struct("doc_id", "n_shingles", "bits").alias("own")
    )
    return materialize(
        _assign_regions(shared_entries, region_size).join(doc_structs, "doc_id"),
        "regions",
    )


def crowded_roots(forest: DataFrame) -> DataFrame:
    """Collect each ``doc_id``'s oversized ``roots``, where it is not paired with every member."""
    return (
        forest.where("depth > 0")
        .groupBy("doc_id")
        .agg(collect_set("root").alias("roots"))
    )


def candidate_pairs(forest: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Return distinct pairs with ``doc_id > other_id`` and their total shingles as ``load``."""
    candidates = _region_neighbours(forest).union(
        _attach_hubs(forest.where("depth > 0"))
    )
    filtered_others = F.filter("others", lambda other: predicate(col("own"), other))
    return (
        candidates.select("own", explode(filtered_others).alias("other"))
        .where("own.doc_id != other.doc_id")
        .selectExpr(
            "greatest(own.doc_id, other.doc_id) AS doc_id",
            "least(own.doc_id, other.doc_id) AS other_id",
            "own.n_shingles + other.n_shingles AS load",
        )
        .distinct()
    )


def _keys_with_count_above(threshold: int, df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().where(col("count") > threshold).select(key)


def _node_at(depth: Column) -> Column:
    """Hash an entry's root and the first ``depth`` labels of its path into a node id. Past the end
    of the path, each entry gets its own node."""
    shift = 8 * (PATH_LABELS - depth)
    prefix = when(depth > PATH_LABELS, col("doc_id")).when(
        depth > 0, call_function("shiftrightunsigned", col("path"), shift)
    )
    return xxhash64("root", shift, prefix)


def _assign_regions(entries: DataFrame, region_size: int) -> DataFrame:
    """Add the ``depth`` and ``node`` of each entry's region, and its parent node as ``crowd``."""
    depth = col("depth")
    levels = entries.withColumn(
        "depth", expr(f"explode(sequence(0, {PATH_LABELS + 1}))")
    )
    levels = levels.withColumn("node", _node_at(depth))
    oversized = broadcast_if_small(
        materialize(_keys_with_count_above(region_size, levels, "node"), "crowds")
    )
    sparse = attach(levels, oversized, ["node"], "left_anti").withColumn(
        "crowd", _node_at(depth - 1)
    )
    child_regions = attach(
        sparse.where(depth > 0), oversized.toDF("crowd"), ["crowd"], "left_semi"
    )
    return sparse.where(depth == 0).union(child_regions)


def _region_neighbours(forest: DataFrame) -> DataFrame:
    """For each entry, collect the preceding entries in its region's sort order as ``others``."""
    window = Window.partitionBy("node").orderBy("path", "doc_id")
    preceding = collect_list("own").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return forest.select("own", preceding.alias("others"))


def _attach_hubs(entries: DataFrame) -> DataFrame:
    """Collect the hubs of each document's oversized nodes as ``others``, at most four per tree."""
    members = entries.selectExpr(
        "doc_id", "own", "explode(array(root, crowd)) AS crowd"
    )
    centrality = entries.groupBy("doc_id").agg((-F.sum("depth")).alias("remoteness"))
    hubs = (
        members.join(centrality, "doc_id")
        .groupBy("crowd")
        .agg(
            min_by("own", struct("remoteness", "doc_id")).alias("central"),
            min_by("own", struct("own.n_shingles", "remoteness", "doc_id")).alias(
                "smallest"
            ),
        )
    )
    return (
        attach(members, hubs, ["crowd"], "inner")
        .groupBy("own")
        .agg(concat(collect_set("central"), collect_set("smallest")).alias("others"))
    )
