"""Tests for merges, using DuckDB's ``MERGE INTO`` and pairwise row comparison as references."""

import logging
import random

import duckdb
import pytest

from quayside import (
    AmbiguousMergeError,
    Condition,
    Keys,
    NoSuchTableError,
    SchemaMismatchError,
    merge_into,
    merge_into_each,
)
from quayside.operators.merge import OUTCOME, Merge
from quayside.operators.ordered import LARGE_GROUP_ROWS
from quayside.operators.sizes import BROADCAST_LIMIT
from tests.support import to_multiset, configured, create_df

SCHEMA = "name string, size int, note string"
SCHEMA_WITH_TARGET_TABLE = f"target_table string, {SCHEMA}"
TOLERANCE_CONDITION = "t.name = s.name AND 10 * abs(t.size - s.size) <= t.size"
OFFSET_CONDITION = "t.name = s.name AND s.size = t.size + 10"
OR_CONDITION = "t.name = s.name AND t.size > 9 OR t.size = s.size"

MATCH_RULES = {
    "key": (Keys(["name"]), "t.name = s.name"),
    "broadcast key": (Keys(["name"], small_source=True), "t.name = s.name"),
    "two keys": (Keys(["name", "size"]), "t.name = s.name AND t.size = s.size"),
    "null-safe key": (
        Keys(["name"], null_safe=True),
        "t.name IS NOT DISTINCT FROM s.name",
    ),
    "default aliases": ("target.NAME == source.Name", "t.name = s.name"),
    "null-safe text": (
        "source.name <=> target.name",
        "t.name IS NOT DISTINCT FROM s.name",
    ),
    "inequality": (
        Condition(f"{TOLERANCE_CONDITION} + 0", "t", "s"),
        TOLERANCE_CONDITION,
    ),
    "neighbours only": (Condition(TOLERANCE_CONDITION, "t", "s"), TOLERANCE_CONDITION),
    "far from its neighbours": (
        Condition(OFFSET_CONDITION, "t", "s"),
        OFFSET_CONDITION,
    ),
    "either of two": (Condition(OR_CONDITION, "t", "s"), OR_CONDITION),
    "no equality": ("target.size > source.size + 4", "t.size > s.size + 4"),
}


def generate_random_tables(rng, note: str) -> list[tuple]:
    """Generate rows for 150 small tables, each an independent test case."""
    return [
        (
            f"db.t{table_index}",
            rng.choice([*"aaabcd", None]),
            rng.choice([*range(8, 24), None]),
            note,
        )
        for table_index in range(150)
        for _ in range(rng.randrange(7))
    ]


@pytest.mark.parametrize("rule, sql", MATCH_RULES.values(), ids=MATCH_RULES)
def test_merge_matches_duckdb_merge_into(spark, rule, sql):
    rng = random.Random(7)
    target_rows = generate_random_tables(rng, "old")
    source_rows = generate_random_tables(rng, None)
    with configured(spark, {LARGE_GROUP_ROWS: "50"}):
        merge = Merge(
            create_df(spark, SCHEMA_WITH_TARGET_TABLE, target_rows),
            create_df(spark, SCHEMA_WITH_TARGET_TABLE, source_rows),
            rule,
        )

    condition = f"t.target_table = s.target_table AND ({sql})"
    with duckdb.connect() as conn:
        for table_name, rows in {
            "t": target_rows,
            "s": source_rows,
            "appended": target_rows,
        }.items():
            conn.from_arrow(
                create_df(spark, SCHEMA_WITH_TARGET_TABLE, rows).toArrow()
            ).create(table_name)
        matches_query = (
            f"SELECT min(t.target_table) FROM t JOIN s ON {condition} GROUP BY t.rowid"
        )
        ambiguous_tables = {
            row[0]
            for row in conn.sql(f"{matches_query} HAVING count(*) > 1").fetchall()
        }
        insert_clause = f"USING s ON {condition} WHEN NOT MATCHED THEN INSERT"
        conn.execute(f"MERGE INTO appended t {insert_clause}")
        conn.execute("DELETE FROM s WHERE target_table IN ?", [list(ambiguous_tables)])
        conn.execute(f"MERGE INTO t {insert_clause} WHEN MATCHED THEN UPDATE")
        expected_appended, expected_upserted = (
            conn.table(name).fetchall() for name in ("appended", "t")
        )

    def exclude_ambiguous_tables(rows):
        return to_multiset(row for row in rows if row[0] not in ambiguous_tables)

    assert {row.target_table for row in merge.ambiguous().collect()} == ambiguous_tables
    assert to_multiset(target_rows) + to_multiset(
        merge.inserted().drop(OUTCOME.name)
    ) == to_multiset(expected_appended)
    assert exclude_ambiguous_tables(
        merge.upserted().drop(OUTCOME.name).collect()
    ) == exclude_ambiguous_tables(expected_upserted)


@pytest.mark.parametrize("rule", ["key", "neighbours only"])
def test_skewed_key_does_not_cause_join_explosion(spark, rule):
    skewed_df = spark.range(200_000).selectExpr(
        "'hot' AS name", "int(id + 1000) AS size"
    )
    merge = Merge(skewed_df, skewed_df, MATCH_RULES[rule][0])
    assert not merge.ambiguous().isEmpty()
    assert merge.inserted().isEmpty()


@pytest.mark.parametrize(
    "rest, band",
    [
        ("abs(t.size - s.size) < 3", "size"),
        ("0.01 * S.Size >= abs(CAST(s.size AS bigint) - t.size)", "size"),
        ("abs(t.size - s.size) <= 2 * t.size", None),
        ("abs(t.size - s.size) >= 3", None),
        ("abs(t.size - t.size) <= 3", None),
        ("abs(t.note - s.note) <= 3", None),
        ("abs(t.size - s.size) <= 3 AND s.note = 'x'", None),
    ],
)
def test_detects_only_valid_band_join_predicates(spark, rest, band):
    shape = Condition(f"(t.name = s.name) AND {rest}", "t", "s").shape(
        create_df(spark, SCHEMA, [])
    )
    assert (shape.equal, shape.band) == (["name"], band)


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_upsert_behavior_is_independent_of_broadcast_limit(spark, warehouse, limit):
    def upsert(*row):
        return merge_into(
            warehouse, "db.t", create_df(spark, SCHEMA, [row]), Keys(["name"]), True
        )

    warehouse.overwrite(
        create_df(spark, SCHEMA_WITH_TARGET_TABLE, [("db.t", "a", 1, None)])
    )
    initial_snapshot = warehouse.snapshot(warehouse.table("db.t").schema)
    with configured(spark, {BROADCAST_LIMIT: limit}):
        results = [upsert("b", 1), upsert("c", 1), upsert("a", 1)]
        assert set(initial_snapshot.rows().inputFiles()) < set(
            warehouse.table("db.t").inputFiles()
        )
        results += [upsert("b", 2), upsert("d", 1)]
    assert to_multiset(initial_snapshot.rows()) == to_multiset([("db.t", "a", 1, None)])
    assert [
        dict(result.outcomes().select("name", OUTCOME.name).collect())
        for result in results
    ] == [
        {"a": "kept", "b": "inserted"},
        {"a": "kept", "b": "kept", "c": "inserted"},
        {"a": "replaced", "b": "kept", "c": "kept"},
        {"a": "kept", "b": "replaced", "c": "kept"},
        {"a": "kept", "b": "kept", "c": "kept", "d": "inserted"},
    ]


@pytest.mark.parametrize(
    "on", ["target.name = source.name", "lower(target.name) = source.name"]
)
def test_noop_merge_writes_no_files(spark, warehouse, on):
    rows = [("a", 1, None), ("b", None, "x")]
    merge_into(warehouse, "db.t", create_df(spark, SCHEMA, rows), on, create=True)
    initial_files = set(warehouse.table("db.t").inputFiles())
    for source_rows in (rows, []):
        merge_into(
            warehouse, "db.t", create_df(spark, SCHEMA, source_rows), on, update=True
        )
        assert set(warehouse.table("db.t").inputFiles()) == initial_files
    merge_into(
        warehouse, "db.t", create_df(spark, SCHEMA, [("c", 1, None)]), on, update=True
    )
    assert set(warehouse.table("db.t").inputFiles()) > initial_files


def test_value_moved_between_columns_is_detected_as_change(spark, warehouse):
    for row in [(1, 7, None, [None]), (1, None, 7, [None]), (1, None, 7, [])]:
        source_df = create_df(spark, "key int, a int, b int, c array<int>", [row])
        merge_into(
            warehouse, "db.t", source_df, Keys(["key"]), update=True, create=True
        )
        assert warehouse.table("db.t").collect() == [row]


def test_merge_into_missing_table_raises_without_creating_it(spark, warehouse):
    with pytest.raises(NoSuchTableError, match="db.typo"):
        merge_into(
            warehouse,
            "db.typo",
            create_df(spark, SCHEMA, [("a", 1, None)]),
            Keys(["name"]),
        )
    assert warehouse.catalog.table_names() == []


def test_upsert_keeps_target_row_with_higher_precedence(spark):
    target_df = create_df(
        spark, SCHEMA, [("a", 5, "old"), ("b", 5, "old"), ("c", None, "old")]
    )
    source_df = create_df(
        spark, SCHEMA, [("a", 4, "new"), ("b", 6, "new"), ("c", 1, "new")]
    )
    upserted_df = Merge(
        target_df, source_df, Keys(["name"], unique_source=True)
    ).upserted(["size"])
    assert dict(upserted_df.select("name", "note").collect()) == {
        "a": "old",
        "b": "new",
        "c": "new",
    }


def test_merge_is_insert_only_by_default_and_update_replaces_entire_rows(
    spark, warehouse
):
    first_batch = [("a", 1, "x"), ("a", 1, "x")]
    second_batch = [("a", 2, None), ("b", 2, None)]
    condition = "target.name = source.name"
    merge_into(
        warehouse, "db.t", create_df(spark, SCHEMA, first_batch), condition, create=True
    )
    merge_into(warehouse, "db.t", create_df(spark, SCHEMA, second_batch), condition)
    assert to_multiset(warehouse.table("db.t")) == to_multiset(
        [*first_batch, second_batch[1]]
    )
    reordered_df = create_df(spark, SCHEMA, second_batch).select("note", "size", "name")
    merge_into(warehouse, "db.t", reordered_df, condition, update=True)
    assert to_multiset(warehouse.table("db.t")) == to_multiset(
        [second_batch[0], *second_batch]
    )


def test_ambiguous_upsert_skips_only_the_affected_table(spark, warehouse, caplog):
    warehouse.overwrite(
        create_df(
            spark,
            SCHEMA_WITH_TARGET_TABLE,
            [("db.bad", "a", 1, None), ("db.ok", "a", 1, None)],
        )
    )
    rows_with_duplicates = [("a", 2, None), ("a", 2, None), ("new", 2, None)]
    with pytest.raises(AmbiguousMergeError, match="db.bad"):
        merge_into(
            warehouse,
            "db.bad",
            create_df(spark, SCHEMA, rows_with_duplicates),
            Keys(["name"]),
            update=True,
        )

    caplog.clear()
    source_df = create_df(
        spark,
        SCHEMA_WITH_TARGET_TABLE,
        [
            *(("db.bad", *row) for row in rows_with_duplicates),
            ("db.ok", *rows_with_duplicates[0]),
        ],
    )
    result = merge_into_each(warehouse, source_df, Keys(["name"]), update=True)
    assert (result.merged, result.refused) == (["db.ok"], ["db.bad"])
    assert [r.levelno for r in caplog.records if "db.bad" in r.message] == [
        logging.ERROR
    ]
    assert to_multiset(warehouse.table("db.bad")) == to_multiset([("a", 1, None)])
    assert to_multiset(warehouse.table("db.ok")) == to_multiset([("a", 2, None)])


@pytest.mark.parametrize("update", [True, False])
def test_merge_retries_after_concurrent_write_conflict(
    spark, warehouse, monkeypatch, update
):
    original_publish = warehouse.publish

    def publish_after_concurrent_write(*args, **kwargs):
        monkeypatch.undo()
        merge_into(
            warehouse,
            "db.t",
            create_df(spark, SCHEMA, [("rival", 1, None)]),
            Keys(["name"]),
        )
        original_publish(*args, **kwargs)

    source_df = create_df(
        spark,
        SCHEMA_WITH_TARGET_TABLE,
        [("db.t", "mine", 2, None), ("db.t", "rival", 2, None)],
    )
    warehouse.ensure(["db.t"], source_df.drop("target_table").schema)
    monkeypatch.setattr(warehouse, "publish", publish_after_concurrent_write)
    assert merge_into_each(warehouse, source_df, Keys(["name"]), update).attempts == 2
    assert to_multiset(warehouse.table("db.t")) == to_multiset(
        [("mine", 2, None), ("rival", 1 + update, None)]
    )


def test_merge_supports_special_column_names_and_complex_types(spark, warehouse):
    schema = (
        "`a.b` int, outcome string, tags map<string,int>, parts array<struct<n:int>>"
    )
    for label in ("old", "new"):
        source_df = create_df(spark, schema, [(1, label, {label: 1}, [{"n": 1}])])
        merge_into(
            warehouse,
            "db.t",
            source_df,
            "target.`a.b` = source.`a.b`",
            True,
            create=True,
        )
    assert warehouse.table("db.t").collect() == source_df.collect()


def test_merge_rejects_source_schema_mismatch(spark, warehouse):
    warehouse.ensure(["db.t"], create_df(spark, SCHEMA, []).schema)
    with pytest.raises(SchemaMismatchError, match="db.t"):
        merge_into(
            warehouse,
            "db.t",
            create_df(spark, "name string, size long", []),
            Keys(["name"]),
        )


@pytest.mark.parametrize(
    "parts", [(" ",), (None,), ("true", ""), ("true", "t", "\n"), ("true", "t", "T")]
)
def test_condition_rejects_blank_expressions_and_invalid_aliases(parts):
    with pytest.raises(ValueError, match="blank|different aliases"):
        Condition(*parts)


def test_merge_rejects_blank_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="not a valid table name"):
        merge_into(warehouse, " ", create_df(spark, SCHEMA, []), Keys(["name"]))
