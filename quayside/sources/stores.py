"""Read job output from the object store, either directly from files or from mirror tables."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Protocol
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    substr,
    substring_index,
    url_decode,
)
from pyspark.sql.types import BooleanType, StringType

from quayside.operators.sizes import (
    can_broadcast,
    compute_total_bytes,
    estimate_row_bytes,
)
from quayside.schemas import FILE_LINES, schema_of
from quayside.sources.delimited import DelimitedFiles
from quayside.sources.folders import Folder, escape_glob
from quayside.sources.frames import create_empty_df, create_local_df
from quayside.sources.mounted import read_small_files
from quayside.sources.scratch import materialize
from quayside.threads import parallel_map

_PATHS_SCHEMA = schema_of(file=StringType())
_LISTING_SCHEMA = schema_of(file=StringType(), readable=BooleanType())
_LOOKUP_THREADS = 32
_UNSAFE_PATH_SEGMENTS = ("", ".", "..")
_LINE_EXPR = (
    "IF(endswith(value, chr(13)), left(value, length(value) - 1), value) AS line"
)


class OpenedFiles(NamedTuple):
    """A listing of existing files (``file, readable``) and their lines (``file, line_no, line``)."""

    listing: DataFrame
    lines: DataFrame


class FileStore(Protocol):
    """The storage interface that importers use to read job output."""

    def open(self, requested_df: DataFrame, suffix: str) -> OpenedFiles:
        """Look up the paths in ``requested_df.file``, which must all end in ``suffix``."""


@dataclass(frozen=True)
class TableStore:
    """A file store mirrored in two tables: a file listing and the lines of its text files."""

    listing: DataFrame
    lines: DataFrame

    def open(self, requested_df: DataFrame, suffix: str) -> OpenedFiles:
        """Filter both tables by suffix, and by the requested paths if those can be broadcast.

        Otherwise, downstream joins drop the files that were not requested.
        """
        paths_df, path = requested_df.select("file"), col("file")
        size_bytes, min_path, max_path = paths_df.agg(
            F.sum(estimate_row_bytes(_PATHS_SCHEMA)), F.min(path), F.max(path)
        ).first()
        # The range predicate is pushed down, so the scan skips most of a table sorted by path.
        path_filter = path.endswith(suffix) & path.between(min_path, max_path)
        listing_df = self.listing.selectExpr("file", "true AS readable")
        filtered_dfs = [listing_df.where(path_filter), self.lines.where(path_filter)]
        if not can_broadcast(requested_df.sparkSession, size_bytes or 0):
            paths_df = materialize(paths_df.distinct(), "paths")
            size_bytes = compute_total_bytes(paths_df)
        if can_broadcast(requested_df.sparkSession, size_bytes or 0):
            filtered_dfs = [
                df.join(broadcast(paths_df), "file", "left_semi") for df in filtered_dfs
            ]
        return OpenedFiles(*filtered_dfs)


@dataclass(frozen=True)
class FolderStore:
    """A store backed by a file system. Paths start with a bucket and are relative to ``base_uri``.

    Paths that could escape the base (``..``) are treated as missing. A file is unreadable if its
    name starts with ``_`` or ``.``, which Spark silently skips, or contains a colon, which fails
    the whole scan. Errors from the underlying storage are propagated. Both LF and CRLF line
    endings are supported.

    On a mounted file system (``file:``), tasks look up the files and read those no larger than
    ``small_file_bytes``. The remaining files, and those on other file systems, use Spark's reader.
    """

    base_uri: str = "s3a://"
    paths_per_scan: int = 100_000
    small_file_bytes: int = 1 << 20

    def open(self, requested_df: DataFrame, suffix: str) -> OpenedFiles:
        """Materialize the requested files' lines so that all later passes see the same content."""
        paths_df = requested_df.select(
            "file", _is_readable(col("file")).alias("readable")
        )
        mount_point = self._mount_point(requested_df.sparkSession)
        if mount_point is None:
            return self._scan(paths_df)
        safe_paths_df = paths_df.where(
            ~arrays_overlap(split("file", "/"), lit(list(_UNSAFE_PATH_SEGMENTS)))
        )
        raw_df = materialize(
            read_small_files(safe_paths_df, mount_point, self.small_file_bytes), "text"
        )
        listing_df = raw_df.where("line_no = 0")
        text_df = raw_df.where("line_no > 0").withColumn(
            "value", col("value").cast("string")
        )
        remaining_files = self._scan(
            listing_df.where("readable AND unread").select(*_LISTING_SCHEMA.names)
        )
        lines_df = text_df.selectExpr("file", "line_no", _LINE_EXPR).union(
            remaining_files.lines
        )
        return OpenedFiles(listing_df.select(*_LISTING_SCHEMA.names), lines_df)

    def existing(self, spark: SparkSession, paths: Iterable[str]) -> list[str]:
        """Return the paths that exist as files under ``base_uri``."""
        existing_paths = []
        for bucket, keys in _group_by_bucket(filter(_is_safe_path, paths)).items():
            exists_mask = parallel_map(
                self._folder(spark, bucket).has_file, keys, _LOOKUP_THREADS
            )
            existing_paths += [
                bucket + key for key in itertools.compress(keys, exists_mask)
            ]
        return existing_paths

    def _mount_point(self, spark: SparkSession) -> str | None:
        """Return ``base_uri`` as a local file system path, or ``None`` if it is not one."""
        if urlsplit(self.base_uri).scheme not in ("", "file"):
            return None
        scheme, _, path = self._folder(spark, ".").full_uri().partition(":")
        return path if scheme == "file" and not path.startswith("//") else None

    def _scan(self, paths_df: DataFrame) -> OpenedFiles:
        """Read files in batches, because Spark plans each scan from an in-memory list of paths."""
        spark = paths_df.sparkSession
        listing_dfs = [create_empty_df(spark, _LISTING_SCHEMA)]
        lines_dfs = [create_empty_df(spark, FILE_LINES)]
        rows = paths_df.distinct().toLocalIterator()
        while readable_by_path := dict(itertools.islice(rows, self.paths_per_scan)):
            existing_paths = self.existing(spark, readable_by_path)
            entries = (
                {"file": path, "readable": readable_by_path[path]}
                for path in existing_paths
            )
            listing_dfs.append(
                materialize(create_local_df(spark, entries, _LISTING_SCHEMA), "listing")
            )
            lines_dfs.append(
                self._read_lines(spark, filter(readable_by_path.get, existing_paths))
            )
        return OpenedFiles(
            reduce(DataFrame.union, listing_dfs), reduce(DataFrame.union, lines_dfs)
        )

    def _read_lines(self, spark: SparkSession, paths: Iterable[str]) -> DataFrame:
        """Read the lines of existing files, numbered from 1. Large files are read in parallel."""
        bucket_dfs = [
            _scan_text(spark, self._folder(spark, bucket).full_uri(), bucket, keys)
            for bucket, keys in _group_by_bucket(paths).items()
        ]
        if not bucket_dfs:
            return create_empty_df(spark, FILE_LINES)
        return _with_line_numbers(
            materialize(reduce(DataFrame.union, bucket_dfs), "text")
        )

    def _folder(self, spark: SparkSession, bucket: str) -> Folder:
        base = self.base_uri if self.base_uri.endswith("/") else self.base_uri + "/"
        return Folder(spark, (base + bucket).rstrip("/"))


def read_delimited_files(
    spark: SparkSession,
    paths: Iterable[str],
    base_uri: str,
    columns: Sequence[str],
    separator: str = "\t",
) -> DataFrame:
    """Parse files with :meth:`DelimitedFiles.rows`, raising if any is missing or unreadable."""
    requested_df = create_local_df(
        spark, ({"file": path} for path in paths), _PATHS_SCHEMA
    )
    listing_df, lines_df = FolderStore(base_uri).open(requested_df, "")
    missing_df = requested_df.subtract(listing_df.where("readable").select("file"))
    if missing_paths := ", ".join(
        row.file for row in missing_df.orderBy("file").take(20)
    ):
        raise FileNotFoundError(f"No readable file under {base_uri}: {missing_paths}")
    return DelimitedFiles(lines_df, separator).rows(columns)


def _is_safe_path(path: str) -> bool:
    return set(_UNSAFE_PATH_SEGMENTS).isdisjoint(path.split("/"))


def _is_readable(path: Column) -> Column:
    return ~substring_index(path, "/", -1).rlike(r"\A[_.]|:")


def _group_by_bucket(paths: Iterable[str]) -> dict[str, list[str]]:
    """Group keys by bucket, splitting after the first slash. With no slash, the bucket is empty."""
    keys_by_bucket = defaultdict(list)
    for path in paths:
        key_start = path.find("/") + 1
        keys_by_bucket[path[:key_start]].append(path[key_start:])
    return keys_by_bucket


def _scan_text(
    spark: SparkSession, bucket_uri: str, bucket: str, keys: list[str]
) -> DataFrame:
    file_uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    text_df = spark.read.text(
        [escape_glob(f"{bucket_uri}/{key}") for key in keys], lineSep="\n"
    )
    return text_df.select(
        concat(lit(bucket), substr(file_uri, lit(len(bucket_uri) + 2))).alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        expr(_LINE_EXPR),
    )


def _with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Convert ``serial`` IDs, which are consecutive within each file block, to line numbers."""
    cumulative_window = Window.partitionBy("file").orderBy("block")
    offsets_df = (
        text_df.groupBy("file", "block")
        .agg(count("*").alias("lines"), F.max("serial").alias("last"))
        .select(
            "file",
            "block",
            (F.sum("lines").over(cumulative_window) - col("last")).alias("shift"),
        )
    )
    return text_df.join(
        materialize(offsets_df, "blocks"), ["file", "block"]
    ).selectExpr("file", "serial + shift AS line_no", "line")
