"""Tests for counting rows that have no match in another table."""

import math

from quayside.operators.tallies import count_unmatched_rows
from tests.support import to_multiset, get_executed_plan, create_df


def test_counts_unmatched_rows_without_shuffling_value_columns(spark):
    schema = "label string, first_cell float, second_cell float"
    common_rows = [("a", None, None), ("a", math.nan, 1.0)]
    left_rows = [
        *common_rows,
        *common_rows,
        ("a", 0.0, 0.0),
        ("a", 7.0, None),
        ("a", 7.0, None),
        ("b", None, None),
    ]
    right_rows = [*common_rows, ("a", -0.0, 0.0), ("a", None, 7.0)]
    counts_df = count_unmatched_rows(
        create_df(spark, schema, left_rows),
        create_df(spark, schema, right_rows),
        ["label"],
    )
    assert to_multiset(counts_df) == to_multiset([("a", 2), ("b", 1)])
    (exchange,) = (
        line for line in get_executed_plan(counts_df).splitlines() if "Exchange" in line
    )
    assert "_cell" not in exchange
