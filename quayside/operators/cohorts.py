"""Group keys with identical location sets into cohorts, so one key can represent each cohort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, struct, xxhash64

from quayside.functions.text import quoted


def assign_cohorts(
    df: DataFrame, key_cols: Sequence[str], location_col: str
) -> DataFrame:
    """Return each key's location count (``places``), minimum location (``least``) and ``cohort``.

    The cohort is a 128-bit digest of the key's location set. It is aggregated incrementally, so a
    hot key's locations are never collected. Each (key, location) pair must be unique.
    """
    digest_halves = (
        bit_xor(xxhash64(lit(seed), location_col)).alias(f"half_{seed}")
        for seed in (0, 1)
    )
    return df.groupBy(*map(quoted, key_cols)).agg(
        struct(*digest_halves).alias("cohort"),
        count("*").alias("places"),
        F.min(location_col).alias("least"),
    )
