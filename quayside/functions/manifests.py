"""Select file paths from a job event's manifest (``outputs``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, coalesce, sort_array


def listed_paths(suffix: Column | str) -> Column:
    """Return the manifest paths ending in ``suffix``, including duplicates. Never null."""
    paths = coalesce("outputs.file", array())
    return F.filter(paths, lambda path: path.endswith(suffix))


def listed_files(suffix: Column | str) -> Column:
    """Return the distinct paths ending in ``suffix``, sorted for order-independent comparison."""
    return sort_array(array_distinct(listed_paths(suffix)))
