"""Tests for generic DataFrame operators, using brute-force results as a reference."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql.types import StructType

from quayside import Comparison, SchemaMismatchError, conform, stamp_job
from quayside.operators.components import connected_components
from quayside.operators.joins import with_match_flag
from quayside.operators.ordered import (
    LARGE_GROUP_ROWS,
    OrderedScan,
    first_per_key,
    last_per_key,
)
from quayside.operators.tallies import count_by_key
from tests.support import to_multiset, configured, create_df


def test_stamp_job_and_conform_overwrite_job_id_and_enforce_schema(spark):
    raw_df = create_df(
        spark, "extra string, size string, job_id string", [("x", "7.9", "forged")] * 2
    )
    conformed_df = conform(
        stamp_job(raw_df, "job"), StructType.fromDDL("job_id string, size int")
    )
    assert conformed_df.dtypes == [("job_id", "string"), ("size", "int")]
    assert to_multiset(conformed_df) == {("job", 7): 2}


def test_conform_reports_missing_columns_case_sensitively(spark):
    with pytest.raises(SchemaMismatchError, match="Missing columns: Name, size$"):
        conform(
            create_df(spark, "name string", []),
            StructType.fromDDL("Name string, size int"),
        )


def test_with_match_flag_is_null_safe(spark):
    left_df, right_df = (
        create_df(spark, "k int", keys)
        for keys in ([(1,), (None,)], [(None,), (None,)])
    )
    assert to_multiset(
        with_match_flag(left_df, right_df, ["k"], "found")
    ) == to_multiset([(1, False), (None, True)])


def test_first_and_last_per_key_keep_entire_rows_and_sort_nulls_first(spark):
    df = create_df(
        spark, "k int, rank int, v string", [(1, None, "a"), (1, 2, None), (1, 1, "b")]
    )
    assert to_multiset(first_per_key(df, ["k"], ["rank"])) == to_multiset(
        [(1, None, "a")]
    )
    assert to_multiset(last_per_key(df, ["k"], ["rank"])) == to_multiset([(1, 2, None)])


def test_count_by_key_returns_zero_for_keys_missing_from_an_input(spark):
    a_df = create_df(spark, "k int", [(1,), (1,)])
    b_df = create_df(spark, "k int", [(2,)])
    assert to_multiset(
        count_by_key(["k"], a=(a_df, "count(*)"), b=(b_df, "sum(k)"))
    ) == to_multiset([(1, 2, 0), (2, 0, 2)])


@pytest.mark.parametrize("large_group_rows", [20, 10_000])
def test_ordered_scan_result_is_independent_of_large_group_threshold(
    spark, large_group_rows
):
    rng = random.Random(3)
    group_keys = ["hot"] * 6 + [None] * 3 + list("abcdefghijk")
    rows = [
        (rng.choice(group_keys), position, rng.choice([None, 1, 5]))
        for position in range(300)
    ]
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        group_rows = list(group_rows)
        values = [None, *(row[2] for row in group_rows), None]
        for index, row in enumerate(group_rows, 1):
            running_total = sum(filter(None, values[: index + 1])) or None
            expected.append((*row, running_total, values[index - 1], values[index + 1]))

    scan = OrderedScan(["g"], ["place"], {"sum": "v"}, {"lag": "v"}, {"lead": "v"})
    unordered_df = create_df(
        spark, "g string, place int, v int", rng.sample(rows, len(rows))
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(
        spark, no_coalesce_conf | {LARGE_GROUP_ROWS: str(large_group_rows)}
    ):
        assert to_multiset(scan.over(unordered_df)) == to_multiset(expected)


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    rng = random.Random(5)
    path_nodes = rng.sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (999, 999),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(create_df(spark, "a int, b int", edges))
    ) == to_multiset(expected)


def test_comparison_pairs_duplicate_keys_in_value_order(spark):
    schema = "k string, x double, note string"
    common_rows = [("inf", math.inf, None), (None, None, "")]
    stored_rows = [
        ("a", 2.0, "x"),
        ("a", 1.0, "x"),
        ("b", 1.0, None),
        ("nan", math.nan, None),
        *common_rows,
    ]
    replica_rows = [
        ("a", 1.0000005, "x"),
        ("b", 1.1, ""),
        ("nan", math.nan, None),
        *common_rows,
        common_rows[1],
    ]
    comparison = Comparison(
        create_df(spark, schema, stored_rows),
        create_df(spark, schema, replica_rows),
        ["k"],
    )
    assert to_multiset(comparison.differences()) == to_multiset(
        [
            ("a", 2, "*", "only_stored", None, None, None, None),
            (None, 2, "*", "only_replica", None, None, None, None),
            ("b", 1, "x", "cell", 1.0, 1.1, None, None),
            ("b", 1, "note", "cell", None, None, None, ""),
            ("nan", 1, "x", "cell", math.nan, math.nan, None, None),
        ]
    )
    assert dict(comparison.summary(["k"]).select("k", "verdict").collect()) == {
        "a": "count_mismatch",
        None: "count_mismatch",
        "b": "value_mismatch",
        "nan": "value_mismatch",
        "inf": "equal",
    }


def test_comparison_rejects_schema_mismatch(spark):
    with pytest.raises(SchemaMismatchError, match="x int, y int"):
        Comparison(
            create_df(spark, "k int, x int", []),
            create_df(spark, "k int, y int", []),
            ["k"],
        )
