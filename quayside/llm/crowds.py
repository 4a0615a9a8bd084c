"""Exact similarity join for the edges that an LSH forest leaves unresolved in oversized roots.

Members of a candidate cluster (``crowd``) have most shingles in common, so a shared shingle is not
a selective join key. Each member is instead represented by its *differences*: the shingles it adds
to or lacks from the cluster's centroid, the set of shingles that most members have. For a Jaccard
threshold ``num / den``, a set of ``n`` shingles with ``d`` differences has the *excess*
``(den + num) d - (den - num) n``, and two sets are similar if and only if

    2 * (den + num) * (number of shared differences) >= the sum of their excesses.

If that sum is not positive, both are also similar to the member with the minimum excess, which
connects them. Otherwise they share a difference and are found by prefix filtering on differences,
rarest first (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Documents already in the same connected component are never paired.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from quayside.llm.crowd_shingles import recurring_shingles, prefilter_shingles
from quayside.operators.components import connected_components
from quayside.operators.joins import attach
from quayside.operators.sizes import broadcast_if_small
from quayside.sources.scratch import materialize

HOSTS_PER_BLOCK = 256
"""Target number of indexed documents per join key. Differences with more are salted."""


def unresolved_crowds(doc_roots: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``component`` and ``crowd`` for members of multi-component roots.

    ``doc_roots`` holds the ``roots`` of each ``doc_id``, and ``components`` the ``component`` of
    each linked document, so the lookup runs once per document rather than once per tree. Roots
    that share a component are merged into one cluster, so each document appears once.
    """
    entries = attach(doc_roots, components, ["doc_id"]).selectExpr(
        "doc_id", "coalesce(component, doc_id) AS component", "explode(roots) AS root"
    )
    entries = materialize(entries, "root-members")
    roots = _aggregate_by_key(entries, "root").where("least < greatest")
    unresolved = attach(entries, roots, ["root"], "inner")
    members = materialize(
        unresolved.select("doc_id", "component", "least").distinct(), "open-roots"
    )
    clusters = connected_components(members.select("component", "least")).toDF(
        "component", "crowd"
    )
    assignments = attach(members.drop("least").distinct(), clusters, ["component"])
    return assignments.withColumn("crowd", coalesce("crowd", "component"))


def pairs_across_components(shingle_sets: DataFrame, num: int, den: int) -> DataFrame:
    """Generate candidate pairs whose matches connect the same components as all similar pairs.

    ``shingle_sets`` is a materialized table of ``doc_id``, ``component``, ``crowd`` and distinct
    ``shingles``, and ``num / den`` is the Jaccard threshold. Each pair has a ``doc_id``, a smaller
    ``other_id`` and their combined shingle count as ``load``.
    """
    vocabulary = materialize(_vocabulary(shingle_sets), "crowd-shingles")
    members = _diff_from_centroid(shingle_sets, vocabulary, num, den)
    member_stats = materialize(members.select("crowd", "own"), "excesses")
    pivots = member_stats.groupBy("crowd").agg(F.min("own").alias("other"))
    pivot_pairs = attach(member_stats, pivots, ["crowd"]).where(
        "own.excess + other.excess <= 0"
    )
    prefixes = materialize(_prefixes(members, vocabulary, num, den), "prefixes")
    return (
        pivot_pairs.select("own", "other")
        .union(_join_prefixes(prefixes))
        .where("own.component != other.component")
        .selectExpr(
            "greatest(own.doc_id, other.doc_id) AS doc_id",
            "least(own.doc_id, other.doc_id) AS other_id",
            "own.n_shingles + other.n_shingles AS load",
        )
        .distinct()
    )


def _aggregate_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the row ``count`` and min (``least``) and max (``greatest``) component per key."""
    return rows.groupBy(*keys).agg(
        count("*").alias("count"),
        F.min("component").alias("least"),
        F.max("component").alias("greatest"),
    )


def _vocabulary(shingle_sets: DataFrame) -> DataFrame:
    """Return each cluster's shingles that are in the centroid (``central``) or in multiple
    components. No other difference can connect two components. ``differing`` counts the members
    that differ from the centroid on the shingle."""
    cluster_sizes = shingle_sets.groupBy("crowd").agg(count("*").alias("members"))
    return (
        attach(recurring_shingles(shingle_sets), cluster_sizes, ["crowd"])
        .withColumn("central", expr("2 * count > members"))
        .where("central OR least < greatest")
        .selectExpr(
            "crowd", "shingle", "central", "least(count, members - count) AS differing"
        )
    )


def _diff_from_centroid(
    shingle_sets: DataFrame, vocabulary: DataFrame, num: int, den: int
) -> DataFrame:
    """Return each set with its missing centroid shingles (``lacking``) and its stats (``own``).

    A centroid is smaller than twice the mean size of its members, regardless of cluster size.
    """
    centroids = (
        vocabulary.where("central").groupBy("crowd").agg(collect_list("shingle"))
    )
    centroids = broadcast_if_small(
        materialize(centroids.toDF("crowd", "centre"), "centres")
    )
    centroid = coalesce("centre", array().cast("array<long>"))
    size = F.size("shingles").cast("long")
    n_differences = size - F.size(centroid) + 2 * F.size("lacking")
    stats = struct(
        ((den + num) * n_differences - (den - num) * size).alias("excess"),
        "doc_id",
        xxhash64("shingles").alias("digest"),
        "component",
        size.alias("n_shingles"),
    )
    return (
        attach(shingle_sets, centroids, ["crowd"])
        .withColumn("lacking", array_except(centroid, "shingles"))
        .select("crowd", stats.alias("own"), "shingles", "lacking")
    )


def _prefixes(
    members: DataFrame, vocabulary: DataFrame, num: int, den: int
) -> DataFrame:
    """Return the differences that could be the rarest one a set shares with another component.

    ``reach`` is the maximum excess of such a match, attained only if it also shares all the more
    frequent differences. ``min_excess`` is a lower bound for any set of a compatible size.
    """
    filtered = members.withColumn(
        "sifted", prefilter_shingles(vocabulary.where("NOT central"))
    )
    added = filtered.selectExpr(
        "crowd", "own", "explode(sifted) AS shingle", "false AS central"
    )
    missing = members.selectExpr(
        "crowd", "own", "explode(lacking) AS shingle", "true AS central"
    )
    join_keys = ["crowd", "shingle", "central"]
    differences = attach(
        added.union(missing), broadcast_if_small(vocabulary), join_keys, "inner"
    )
    frequency_window = Window.partitionBy("own").orderBy(desc("differing"), "shingle")
    max_overlap = row_number().over(frequency_window).cast("long")
    max_excess = 2 * (den + num) * max_overlap - col("own.excess")
    min_excess = expr(f"{num - den}L * (({den}L * own.n_shingles) DIV {num})")
    return differences.select(
        xxhash64("crowd", "shingle").alias("difference"),
        "own",
        max_excess.alias("reach"),
    ).where(col("reach") >= min_excess)


def _join_prefixes(prefixes: DataFrame) -> DataFrame:
    """Pair ``own`` and ``other`` on a difference where neither excess exceeds the other's ``reach``.

    The set with the lower excess is on the index side, so indexed rows satisfy ``excess <= reach``.
    Probe rows from the component with the most indexed rows for a difference are joined only to
    indexed rows from other components.
    """
    is_indexed = expr("reach >= own.excess")
    component_counts = (
        prefixes.where(is_indexed).groupBy("difference", "own.component").count()
    )
    top_components = component_counts.groupBy("difference").agg(
        max_by("component", struct("count", "component")).alias("leader")
    )
    joined = attach(prefixes, top_components, ["difference"], "inner")
    entries = materialize(
        joined.withColumn("leading", expr("own.component = leader")), "entries"
    )
    join_keys = ["difference", "leading"]
    probe_flags = expr("explode(IF(leading, array(false), array(false, true)))")
    index = entries.where(is_indexed).withColumn("leading", probe_flags)
    key_stats = index.groupBy(*join_keys).agg(
        F.min("own.excess").alias("least_excess"),
        F.max("reach").alias("most_reach"),
        ceil(count("*") / HOSTS_PER_BLOCK).alias("blocks"),
    )
    probes = (
        attach(entries, key_stats, join_keys, "inner")
        .where(
            "reach >= least_excess AND own.excess BETWEEN least_excess AND most_reach"
        )
        .selectExpr(
            *join_keys, "own", "reach", "explode(sequence(0, blocks - 1)) AS block"
        )
    )
    salted_index = attach(index, key_stats, join_keys, "inner").selectExpr(
        *join_keys,
        "own AS other",
        "reach AS other_reach",
        "pmod(own.digest, blocks) AS block",
    )
    return (
        attach(probes, salted_index, [*join_keys, "block"], "inner")
        .where("other.excess <= least(own.excess, reach) AND own.excess <= other_reach")
        .select("own", "other")
    )
