"""Built-in jobs. Each takes a session and a directory of input tables, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs import (
    analyses,
    audits,
    checks,
    dispatch,
    files,
    imports,
    merges,
    recovery,
    streams,
    tables,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    imports,
    dispatch,
    recovery,
    streams,
    files,
    tables,
    merges,
    checks,
    audits,
    analyses,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
"""Registry of all public functions in the job modules, keyed by name."""
