"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.folders import ManagedFolder, escape_glob

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir or _get_process_temp_dir()


@cache
def _get_process_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='quayside-')}"


def new_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a uniquely named scratch directory in shared storage."""
    return ManagedFolder(spark, f"{shared_folder(spark).rstrip('/')}/quayside", label)


def materialize(
    rows: DataFrame, label: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``reader`` session if given.

    Like ``checkpoint()``, this truncates the lineage. It also allows column pruning and gives the
    planner accurate size statistics, so the result is broadcast exactly when it is small. Files
    are deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    return _write_and_reload(
        rows, label, reader or rows.sparkSession, _current_scope.get()
    )


@dataclass
class ScratchScope:
    """A group of scratch directories that are cleaned up together."""

    outer: ScratchScope | None
    free_shuffles: bool
    folders: list[ManagedFolder] = field(default_factory=list)

    def keep(self, rows: DataFrame, label: str) -> DataFrame:
        """Like :func:`materialize`, but use the outer scope so the result outlives this one."""
        return _write_and_reload(rows, label, rows.sparkSession, self.outer)


@contextmanager
def scratch_scope(free_shuffles: bool = False) -> Iterator[ScratchScope]:
    """Delete the data materialized inside the block or decorated function when it exits.

    With ``free_shuffles``, each result's shuffle files are deleted as soon as it is written rather
    than at a later garbage collection. This changes a session config for the duration of each write.
    """
    scope = ScratchScope(_current_scope.get(), free_shuffles)
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for folder in scope.folders:
            folder.remove()


def materialize_and_clean_up(
    build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete intermediate scratch and shuffle files."""
    with scratch_scope(free_shuffles=True) as scope:
        return scope.keep(build_df(), label)


def _write_and_reload(
    rows: DataFrame, label: str, reader: SparkSession, scope: ScratchScope | None
) -> DataFrame:
    folder = new_folder(reader, label)
    if scope is not None:
        scope.folders.append(folder)
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(folder.uri)
    if scope is None:
        folder.remove_on_exit()
    return reader.read.schema(rows.schema).parquet(escape_glob(folder.uri))


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    scope = _current_scope.get()
    if (
        not (scope and scope.free_shuffles)
        or spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    ):
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
