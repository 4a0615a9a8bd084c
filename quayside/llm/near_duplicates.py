"""Group near-duplicate documents by word shingle similarity and keep one document per group.

1. A first scan computes MinHash signatures. After that, only ids and signatures are shuffled.
2. Documents with identical shingle sets are deduplicated, so exact copies add no further cost.
3. An LSH forest generates candidate pairs, which are prefiltered by set size and signature bits.
4. A second scan fetches the texts of the remaining pairs to verify them on their full shingle sets.
5. The groups are the connected components of the verified pairs.
6. Oversized roots that still span several groups are searched exactly, and matching groups merged.

There are no false positives. A false negative occurs only if two signatures differ by chance, which
is independent of the other documents; see :class:`MinHash`.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from quayside.llm.batches import to_valid_utf8
from quayside.llm.crowds import unresolved_crowds, pairs_across_components
from quayside.llm.lsh_forest import candidate_pairs, crowded_roots, build_forest
from quayside.llm.minhash import MinHash
from quayside.operators.components import connected_components
from quayside.operators.joins import attach
from quayside.operators.sizes import broadcast_if_small
from quayside.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    scratch_scope,
)


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds and removes near-duplicate documents using MinHash LSH.

    Texts with no words and rows with a null id never match anything. Rows that share an id are
    treated as one document, which can match through any of their texts.

    Attributes:
        similarity: Minimum Jaccard similarity for a match, compared as an exact fraction.
        region_size: Maximum number of documents in a tree node for all-pairs comparison.
        bundle_shingles: Approximate number of shingles that one task compares at a time.
    """

    similarity: float = 0.8
    minhash: MinHash = MinHash()
    region_size: int = 32
    bundle_shingles: int = 4_000_000

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

        ``component_id`` is the smallest id in the connected component, and that document is kept.
        Columns other than ``doc_id`` and ``text`` are ignored.
        """
        return materialize_and_clean_up(lambda: self._groups(documents), "groups")

    def keep_one_each(self, documents: DataFrame) -> DataFrame:
        """Return one unmodified row per group. Rows that share an id are also deduplicated."""
        groups = self.groups(documents).where("doc_id IS NOT NULL")
        duplicates = (
            groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
        )
        duplicates = materialize(duplicates, "verdicts")
        unique_docs = attach(
            documents,
            broadcast_if_small(duplicates[["doc_id"]]),
            ["doc_id"],
            "left_anti",
        )
        repeated_ids = duplicates.where("kept").select("doc_id")
        if repeated_ids.isEmpty():
            return unique_docs
        repeated_docs = attach(
            documents, broadcast_if_small(repeated_ids), ["doc_id"], "left_semi"
        )
        rows = repeated_docs.select("doc_id", struct("*").alias("row"))
        deduplicated = rows.groupBy("doc_id").agg(
            min_by("row", to_json("row")).alias("row")
        )
        return unique_docs.union(deduplicated.select("row.*"))

    def _groups(self, documents: DataFrame) -> DataFrame:
        texts = documents.select(
            col("doc_id").cast("long"), to_valid_utf8().alias("text")
        )
        hashed = texts.select("doc_id", self.minhash.signature().alias("signature"))
        signatures = materialize(hashed.select("doc_id", "signature.*"), "signatures")
        dedup_keys = ["n_shingles", "digest"]
        is_valid = expr("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_signatures = materialize(
            signatures.where(is_valid)
            .groupBy(*dedup_keys)
            .agg(
                F.min("doc_id").alias("doc_id"),
                *(first(name).alias(name) for name in ("roots", "paths", "bits")),
            ),
            "distinct-sets",
        )
        with scratch_scope(free_shuffles=True) as scratch:
            forest = build_forest(distinct_signatures, self.region_size)
            pairs = scratch.keep(candidate_pairs(forest, self._plausible), "pairs")
            oversized_roots = scratch.keep(crowded_roots(forest), "crowded-roots")
        canonical_ids = distinct_signatures.select(
            *dedup_keys, col("doc_id").alias("other_id")
        )
        exact_matches = attach(
            signatures.where(is_valid).select("doc_id", *dedup_keys),
            canonical_ids,
            dedup_keys,
        )
        components = self._connect(
            exact_matches.select("doc_id", "other_id"), pairs, texts
        )
        missed_pairs = materialize_and_clean_up(
            lambda: self._crowd_pairs(oversized_roots, components, texts), "missed"
        )
        if not missed_pairs.isEmpty():
            components = self._connect(components, missed_pairs, texts)
        return attach(
            signatures.select("doc_id", "n_shingles"), components, ["doc_id"]
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, doc_id) AS component_id",
            "component IS NULL AS kept",
        )

    def _connect(
        self, edges: DataFrame, pairs: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Map each linked ``doc_id`` to a ``component``, using ``edges`` and verified ``pairs``."""
        return materialize_and_clean_up(
            lambda: connected_components(self._confirm(pairs, texts).union(edges)),
            "components",
        ).withColumnRenamed("node", "doc_id")

    def _crowd_pairs(
        self, oversized_roots: DataFrame, components: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return candidates for all matches between ``components`` that share an oversized root."""
        members = materialize(
            unresolved_crowds(oversized_roots, components), "crowd-members"
        )
        if members.isEmpty():
            return members.selectExpr("doc_id", "doc_id AS other_id", "0L AS load")
        sets = attach(texts, broadcast_if_small(members), ["doc_id"], "inner")
        sets = sets.select(*members.columns, self.minhash.shingles().alias("shingles"))
        return pairs_across_components(
            materialize(sets, "crowd-sets"), *self._fraction()
        )

    def _plausible(self, left: Column, right: Column) -> Column:
        numerator, denominator = self._fraction()
        sizes = (left["n_shingles"], right["n_shingles"])
        close_in_size = denominator * least(*sizes) >= numerator * greatest(*sizes)
        return close_in_size & self.minhash.could_reach(
            self.similarity, left.bits, right.bits
        )

    def _confirm(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify candidate ``pairs`` and return edges with the connectivity of the true matches."""
        bundled = materialize(self._in_bundles(pairs), "bundled-pairs")
        endpoints = bundled.select("bundle", "doc_id").union(
            bundled.select("bundle", "other_id")
        )
        members = materialize(endpoints.distinct(), "bundle-members")
        member_ids = broadcast_if_small(members.select("doc_id").distinct())
        member_texts = attach(
            members,
            texts.join(member_ids, "doc_id", "left_semi").distinct(),
            ["doc_id"],
        )

        def verify_bundle(bundle_pairs: pa.Table, bundle_texts: pa.Table) -> pa.Table:
            return self._spanning_links(bundle_pairs, bundle_texts)

        cogrouped = bundled.groupBy("bundle").cogroup(member_texts.groupBy("bundle"))
        return cogrouped.applyInArrow(verify_bundle, "doc_id long, other_id long")

    def _in_bundles(self, pairs: DataFrame) -> DataFrame:
        """Assign pairs with the same anchor document to one ``bundle``, so each text is shuffled
        roughly once rather than once per pair. Skewed anchors are salted across several bundles.
        """
        n_bundles = (
            pairs.agg(F.sum("load")).first()[0] or 0
        ) // self.bundle_shingles + 1
        anchors = pairs.groupBy("doc_id").agg(
            F.min("other_id").alias("anchor"), F.sum("load").alias("load")
        )
        salt_counts = anchors.groupBy("anchor").agg(
            ceil(F.sum("load") / self.bundle_shingles).alias("parts")
        )
        anchored = attach(
            pairs, attach(anchors.drop("load"), salt_counts, ["anchor"]), ["doc_id"]
        )
        salt = pmod(xxhash64("doc_id", "other_id"), col("parts"))
        bundle = pmod(xxhash64("anchor", salt), lit(n_bundles))
        return anchored.select(bundle.alias("bundle"), "doc_id", "other_id")

    def _spanning_links(self, pairs: pa.Table, texts: pa.Table) -> pa.Table:
        """Verify pairs by exact Jaccard similarity, using union-find to skip connected pairs."""
        sets = defaultdict(list)
        shingled = self.minhash.shingle_sets(texts["text"].combine_chunks())
        for doc_id, shingles in zip(texts["doc_id"].to_pylist(), shingled):
            sets[doc_id].append(shingles)
        parents = {doc_id: doc_id for doc_id in sets}
        numerator, denominator = self._fraction()

        def find_root(doc_id: int) -> int:
            while parents[doc_id] != doc_id:
                parents[doc_id] = parents[parents[doc_id]]
                doc_id = parents[doc_id]
            return doc_id

        def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
            merged = np.sort(np.concatenate([left, right]), kind="stable")
            intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
            return denominator * intersection_size >= numerator * (
                len(merged) - intersection_size
            )

        for a, b in zip(pairs["doc_id"].to_pylist(), pairs["other_id"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            if min_root != max_root and any(
                is_similar(*pair) for pair in product(sets[a], sets[b])
            ):
                parents[max_root] = min_root
        return pa.table(
            {"doc_id": list(sets), "other_id": [find_root(doc_id) for doc_id in sets]}
        )

    def _fraction(self) -> tuple[int, int]:
        return Fraction(self.similarity).limit_denominator(1_000_000).as_integer_ratio()
