"""Helpers for building column expressions over arrays."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, transform, when


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. An expression referenced directly
    inside a higher-order function's lambda is re-evaluated for every element."""
    return transform(array(value), lambda x: func(x))[0]


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
