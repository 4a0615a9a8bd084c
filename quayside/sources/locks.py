"""A distributed lock backed by marker files in a shared directory."""

from __future__ import annotations

import random
import threading
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from quayside.sources.folders import Folder

LOCK_LEASE_SECONDS = 600

_MAX_BACKOFF_SECONDS = 5.0
_LEASE_FRESHNESS_FRACTION = 1 / 600


class Lease:
    """A lease on an acquired lock. Other processes ignore it if it is not renewed in time."""

    def __init__(
        self, lock_dir: Folder, marker: str, exit_stack: ExitStack, lease_seconds: float
    ):
        self._claims = lock_dir
        self._claim = marker
        self._filed = exit_stack
        self._seconds = lease_seconds
        self._renewed_at = time.time()
        self._lapsed = False
        self._renewing = threading.Lock()

    def renew(self) -> bool:
        """Renew the lease and return whether it is still valid. Call this before every change."""
        with self._renewing:
            now = time.time()
            if (
                not self._lapsed
                and now - self._renewed_at > _LEASE_FRESHNESS_FRACTION * self._seconds
            ):
                with self._filed.pop_all():
                    marker = self._filed.enter_context(self._claims.marker("claim"))
                    # Check expiry against the storage system's clock, as all other processes do.
                    mtimes = self._claims.entries()
                    self._lapsed = (
                        mtimes[marker] - mtimes.get(self._claim, 0)
                        >= self._seconds * 1000
                    )
                self._claim, self._renewed_at = marker, now
            return not self._lapsed


@contextmanager
def exclusive(
    spark: SparkSession, uri: str, lease_seconds: float = LOCK_LEASE_SECONDS
) -> Iterator[Lease]:
    """Acquire an exclusive lock on the directory ``uri`` and yield its lease.

    A process creates a marker file and then lists the directory. It holds the lock if it sees no
    other marker; otherwise it deletes its own and retries with backoff. This requires consistent
    listings but no atomic rename, so it also works on object stores. Markers older than
    ``lease_seconds`` are assumed to belong to dead processes and are ignored.
    """
    lock_dir = Folder(spark, uri)
    backoff_seconds = 0.05
    while True:
        with ExitStack() as exit_stack:
            marker = exit_stack.enter_context(lock_dir.marker("claim"))
            lease = Lease(lock_dir, marker, exit_stack, lease_seconds)
            mtimes = lock_dir.entries()
            expiry_cutoff_ms = mtimes.pop(marker) - lease_seconds * 1000
            if all(mtime < expiry_cutoff_ms for mtime in mtimes.values()):
                yield lease
                return
        time.sleep(random.uniform(0, backoff_seconds))
        backoff_seconds = min(backoff_seconds * 1.5, _MAX_BACKOFF_SECONDS)
