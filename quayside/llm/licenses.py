"""Detect the license of every file across many repositories using only built-in Spark functions.

A file's own license header takes precedence. A file without one inherits from the license file in
its nearest enclosing directory. The text is scanned once and filtered to passages that contain
license keywords. Passages are deduplicated, so each is compared with the templates only once.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    contains,
    exists,
    explode,
    expr,
    format_string,
    greatest,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from quayside.functions.text import quoted
from quayside.llm.expressions import let
from quayside.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from quayside.llm.tfidf import cosine_similarities
from quayside.operators.joins import attach
from quayside.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)^((mit|bsd|apache|un)-?)?(licen[cs]e|copying|copyright)"
    r"([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser|lib|mit|bsd|apache))?$"
)
_LINE_WITHOUT_WORDS = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_END = r"(?<=[.!?;])\s+"
_RESULT_COLUMNS = ("license", "similarity", "origin", "license_path")


@dataclass(frozen=True)
class LicenseScanner:
    """Detects licenses by matching file contents against license templates.

    Attributes:
        templates: Template texts for each license.
        cues: Lowercase keywords. A passage must contain one to be treated as part of a header.
        min_similarity: Minimum cosine similarity for a passage to match a template.
    """

    templates: Mapping[str, Sequence[str]] = field(default_factory=TEMPLATES.copy)
    cues: Sequence[str] = (
        "licens",
        "licenc",
        "copyright",
        "rights reserved",
        "released under",
        "permission",
        "redistribut",
        "public domain",
    )
    min_similarity: float = 0.5

    def scan(self, files: DataFrame) -> DataFrame:
        """Detect the license of each file, given its ``repo``, ``path`` and ``text``.

        Returns all input columns except ``text``, plus:

        - ``license`` and ``similarity``: the best match, with ties broken by license name. "All
          rights reserved" applies only if no other license matches. A full line or paragraph that
          grants a license takes precedence over a notice embedded in a longer line. An unmatched
          license file is :data:`UNRECOGNISED` and still overrides those in parent directories.
        - ``origin``: ``license_file``, ``header`` or ``inherited``.
        - ``license_path``: the file that declares the license.

        These overwrite input columns of the same name and are null for files with no license. A
        header may appear anywhere in the text, and null text has no header. A null repo is treated
        as a regular repository. A file with a null path inherits nothing. Duplicate rows are kept.
        """
        passthrough_cols = [
            name
            for name in files.columns
            if name.lower() not in ("text", *_RESULT_COLUMNS)
        ]
        segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
        is_license_file = (
            try_element_at(segments, lit(-1)).rlike(_LICENSE_FILE).eqNullSafe(True)
        )
        scanned = materialize(
            files.select(
                struct(*map(quoted, passthrough_cols)).alias("file"),
                "repo",
                "path",
                F.slice(segments, 1, greatest(size(segments) - 1, lit(0))).alias(
                    "directory"
                ),
                is_license_file.alias("is_license_file"),
                self._passages(col("text"), is_license_file).alias("passages"),
            ),
            "license-passages",
        ).withColumn("wording", xxhash64("passages"))
        matches = materialize(self._best_matches(scanned), "license-matches")
        metadata = scanned.drop("passages")
        license_files = attach(metadata.where("is_license_file"), matches, ["wording"])
        inherited = _find_inherited_licenses(
            metadata, license_files.fillna(UNRECOGNISED, "license")
        )
        joined = attach(
            attach(metadata, matches, ["wording"]), inherited, ["repo", "directory"]
        )
        license_info = struct(
            coalesce("license", lit(UNRECOGNISED)).alias("license"),
            "similarity",
            expr("IF(is_license_file, 'license_file', 'header') AS origin"),
            col("path").alias("license_path"),
        )
        declared = when(expr("is_license_file OR license IS NOT NULL"), license_info)
        resolved = joined.select(
            "file", declared.otherwise(col("inherited")).alias("verdict")
        )
        return resolved.select("file.*", "verdict.*")

    def _passages(self, text: Column, is_license_file: Column) -> Column:
        """Extract the candidate passages to match against the templates.

        These are each line and paragraph containing a keyword, the concatenation of those
        paragraphs and, for a license file, the full text.
        """

        def split_passages(lowered: Column) -> Column:
            lines = F.filter(split(lowered, "\n"), self._has_cue)
            paragraphs = let(
                F.filter(split(lowered, _LINE_WITHOUT_WORDS), self._has_cue),
                lambda matched: array_append(matched, array_join(matched, "\n\n")),
            )
            full_text = array(when(is_license_file, lowered))
            passages = array_distinct(
                array_compact(concat(lines, paragraphs, full_text))
            )
            return when(is_license_file | self._has_cue(lowered), passages)

        return let(lower(text), split_passages)

    def _has_cue(self, passage: Column) -> Column:
        return exists(lit(list(self.cues)), lambda keyword: contains(passage, keyword))

    def _excerpts(self, passage: Column) -> Column:
        """Extract the sentences containing a keyword and the templates quoted verbatim.

        Surrounding text lowers cosine similarity, so short notices are also compared in isolation.
        """
        sentences = F.filter(split(passage, _SENTENCE_END), self._has_cue)
        texts = (text for texts in self.templates.values() for text in texts)
        templates = lit([re.sub(r"[\W_]+", " ", f" {text.lower()} ") for text in texts])
        verbatim = let(
            regexp_replace(format_string(" %s ", passage), r"[^\p{L}\p{N}]+", " "),
            lambda words: F.filter(
                templates.cast("array<string>"), lambda t: contains(words, t)
            ),
        )
        return concat(sentences, verbatim)

    def _best_matches(self, scanned: DataFrame) -> DataFrame:
        """Return the best ``license`` and its ``similarity`` for each ``wording`` with a match."""
        passages = scanned.select("wording", explode("passages").alias("text"))
        passages = passages.withColumn("part_id", xxhash64("text"))
        text_and_excerpts = array_union(array("text"), self._excerpts(col("text")))
        candidates = materialize(
            passages.dropDuplicates(["part_id"])
            .select("part_id", posexplode(text_and_excerpts).alias("at", "text"))
            .selectExpr(
                "part_id",
                "at > 0 AS is_excerpt",
                "xxhash64(text) AS passage_id",
                "text",
            ),
            "license-excerpts",
        )
        templates = self._template_rows(scanned.sparkSession)
        template_matches = (
            cosine_similarities(
                candidates.select("passage_id", "text").dropDuplicates(["passage_id"]),
                templates,
            )
            .where(col("similarity") >= self.min_similarity)
            .join(templates.drop("text"), "template_id")
        )
        passage_matches = attach(
            candidates.drop("text"), template_matches, ["passage_id"], "inner"
        )
        matched = attach(
            passages.drop("text").distinct(), passage_matches, ["part_id"], "inner"
        )
        best = min_by(
            struct("license", "similarity"), struct(*_license_sort_keys("is_excerpt"))
        )
        return (
            matched.groupBy("wording")
            .agg(best.alias("best"))
            .select("wording", "best.*")
        )

    def _template_rows(self, spark: SparkSession) -> DataFrame:
        licenses = [name for name, texts in self.templates.items() for _ in texts]
        texts = [text for texts in self.templates.values() for text in texts]
        licenses, texts = (
            lit(values).cast("array<string>") for values in (licenses, texts)
        )
        df = spark.range(0, 1, 1, 1).select(
            posexplode(texts).alias("template_id", "text")
        )
        return df.withColumn("license", licenses[col("template_id")])


def _license_sort_keys(*priority_cols: str) -> list[Column]:
    """Return sort keys that put the preferred license first.

    ``priority_cols`` take precedence over similarity.
    """
    no_grant_flags = [
        col("license") == name for name in (UNRECOGNISED, ALL_RIGHTS_RESERVED)
    ]
    return [
        *no_grant_flags,
        *map(col, priority_cols),
        -col("similarity"),
        col("license"),
    ]


def _find_inherited_licenses(files: DataFrame, license_files: DataFrame) -> DataFrame:
    """Return the ``inherited`` license for each directory with a license file in or above it."""
    license_info = struct(
        "license",
        "similarity",
        lit("inherited").alias("origin"),
        col("path").alias("license_path"),
    )
    declared = license_files.groupBy("repo", col("directory").alias("ancestor")).agg(
        min_by(license_info, struct(*_license_sort_keys(), "path")).alias("inherited")
    )
    ancestors = expr(
        "transform(sequence(0, size(directory)), n -> slice(directory, 1, n))"
    )
    directories = (
        files.where("directory IS NOT NULL").select("repo", "directory").distinct()
    )
    directory_ancestors = directories.withColumn("ancestor", explode(ancestors))
    return (
        attach(directory_ancestors, declared, ["repo", "ancestor"], "inner")
        .groupBy("repo", "directory")
        .agg(max_by("inherited", size("ancestor")).alias("inherited"))
    )
