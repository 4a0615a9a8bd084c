"""Query plan properties that matter at scale, tested on small data with lowered thresholds."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from quayside import Keys, merge_into_each
from quayside.jobs import JOBS
from quayside.operators import matching
from quayside.operators.merge import Merge
from quayside.operators.ordered import OrderedScan, last_per_key
from quayside.operators.sizes import BROADCAST_LIMIT
from quayside.reports import history
from quayside.sources import delimited
from quayside.sources.dataset import Dataset
from quayside.sources.delimited import DelimitedFiles, read_file_headers
from quayside.sources.scratch import materialize
from tests.samples import make_report
from tests.support import to_multiset, configured, get_executed_plan, create_df

NUM_ROWS = 240_000

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share the same name."""
    name_expr = "IF(id % 3 = 0, 'hot', string(id)) AS name"
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        name_expr, "xxhash64(id) AS value"
    )


@pytest.fixture
def stored_by(monkeypatch):
    """Return a function that captures the DataFrames a module materializes, keyed by label."""

    def capture_materialized(module) -> dict:
        def materialize_spy(df, label):
            dfs_by_label[label] = df
            return materialize(df, label)

        dfs_by_label = {}
        monkeypatch.setattr(module, "materialize", materialize_spy)
        return dfs_by_label

    return capture_materialized


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.select(
        spark_partition_id().alias("task"), F.hash(*df.columns)
    ).toPandas()
    return partition_ids["task"].value_counts(normalize=True).max()


def test_merge_splits_skewed_target_key_across_partitions(as_if_large, skewed):
    source_df = skewed.groupBy("name").agg(F.max("value").alias("value"))
    upserted_df = Merge(
        skewed, source_df, Keys(["name"], unique_source=True)
    ).upserted()
    assert "skew=true" in get_executed_plan(upserted_df)
    assert max_partition_fraction(upserted_df) < 0.1


def test_large_source_is_aggregated_once_and_inserts_are_not_reshuffled(
    as_if_large, skewed
):
    source_df = last_per_key(materialize(skewed, "source"), ["name"], ["value"])
    merge = Merge(
        materialize(skewed, "target"), source_df, Keys(["name"], unique_source=True)
    )
    assert get_executed_plan(merge.upserted()).count("partial_max_by") == 1
    assert get_executed_plan(merge.inserted()).count("Exchange") == 2


@pytest.mark.parametrize("limit, moved", [("10000", False), ("10", True)])
def test_target_is_shuffled_only_for_large_source(
    spark, warehouse, skewed, limit, moved
):
    def get_min_name_per_file():
        df = warehouse.table("db.t0")
        return {
            row[1]
            for row in df.groupBy("_metadata.file_path").agg(F.min("name")).collect()
        }

    target_df = skewed.selectExpr(
        "'db.t' || (value & 1) AS target_table", "*"
    ).coalesce(2)
    schema = target_df.drop("target_table").schema
    warehouse.publish(target_df, [], warehouse.snapshot(schema))
    min_names_before = get_min_name_per_file()
    source_df = create_df(
        spark, target_df.schema.toDDL(), [("db.t0", "hot", 0), ("db.t1", "hot", 1)]
    )
    with configured(
        spark, {BROADCAST_LIMIT: limit, "spark.sql.files.maxPartitionBytes": "4m"}
    ):
        merge_into_each(warehouse, source_df, Keys(["name"]), update=True)
    assert (get_min_name_per_file() != min_names_before) == moved
    assert warehouse.table("db.t0").where("name = 'hot' AND value != 0").isEmpty()


def test_small_upsert_rewrites_only_tables_with_matches(spark, warehouse):
    schema = "target_table string, name string, value int"
    warehouse.overwrite(
        create_df(spark, schema, [("db.hit", "a", 1), ("db.missed", "a", 1)])
    )
    files_before = {
        name: set(warehouse.table(name).inputFiles())
        for name in ("db.hit", "db.missed")
    }
    new_rows = [("db.missed", f"new {i}", 2) for i in range(100)]
    source_df = create_df(spark, schema, [("db.hit", "a", 2), *new_rows])
    merge_into_each(warehouse, source_df, Keys(["name"]), update=True)

    matched_df = warehouse.table("db.hit")
    unmatched_df = warehouse.table("db.missed")
    assert matched_df.collect() == [("a", 2)] and not files_before["db.hit"] & set(
        matched_df.inputFiles()
    )
    assert (
        unmatched_df.count() == 101
        and len(files_before["db.missed"] ^ set(unmatched_df.inputFiles())) == 1
    )


def test_sql_equality_condition_is_planned_like_join_keys(as_if_large, skewed):
    def get_shuffles_and_joins(condition):
        return re.findall(
            "Exchange|Join",
            get_executed_plan(Merge(small_df, small_df, condition).upserted()),
        )

    small_df = materialize(skewed.limit(100), "few")
    assert get_shuffles_and_joins(
        "target.name = source.name"
    ) == get_shuffles_and_joins(Keys(["name"]))


def test_skewed_join_key_is_salted_across_partitions(spark, as_if_large):
    sizes_df = spark.range(20_000).selectExpr("'hot' AS name", "int(id) AS size")
    merge = Merge(
        sizes_df,
        sizes_df,
        "target.name = source.name AND source.size > target.size + 19990",
    )
    assert (merge.matched().count(), merge.inserted().count()) == (9, 19_991)
    salted_df, *_ = matching._salt_skewed_keys(
        sizes_df, sizes_df.withColumn("_id", lit(0)), ["name"], ["size"]
    )
    assert max_partition_fraction(salted_df) < 0.1


def test_batch_key_range_is_pushed_down_to_log_scan(spark):
    log_df = materialize(spark.range(1000), "log")
    batch_df = spark.range(990, 1010)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            Merge(
                log_df, batch_df, Keys(["id"], null_safe=True).measured(batch_df)
            ).inserted()
        )
    assert "GreaterThanOrEqual(id,990)" in plan


def test_file_shared_by_many_deliveries_is_stored_once(scenario):
    shared_file_event = scenario.send(
        "hot", make_report(**{f"g{i}": 1 for i in range(2000)})
    )
    for i in range(100):
        event = scenario.send(
            f"job {i}", make_report(**{"g7" if i == 99 else f"c{i}": 2})
        )
        event["outputs"] = event["outputs"] + shared_file_event["outputs"]
    intake = scenario.intake()
    assert intake.file_rows.count() == 2100
    assert to_multiset(intake.deliveries.select("fault")) == {
        (None,): 100,
        ("bad_names",): 1,
    }
    assert to_multiset(
        intake.sound_rows().where("genome_size = 1").select("job_id")
    ) == {("job 98",): 2000}


def test_headers_are_read_without_sorting_lines(spark, dirty_dir, stored_by):
    materialized_dfs = stored_by(delimited)
    read_file_headers(Dataset(spark, dirty_dir).lines, "\t")
    first_stage = get_executed_plan(materialized_dfs["outlines"]).rpartition(
        "Exchange"
    )[2]
    assert re.findall(r"\w*Aggregate|Sort", first_stage) == ["HashAggregate"]


def test_merge_counts_groups_names_shared_by_redelivered_files(scenario, stored_by):
    sizes_by_name = {f"g{i}": 1 for i in range(2000)}
    events = [scenario.send(f"job {i}", make_report(**sizes_by_name)) for i in range(3)]
    for i in range(300):
        scenario.resend(events[i % 3])
    intake = scenario.intake()
    materialized_dfs = stored_by(history)
    counts_df = history.merge_counts(intake, intake.sound_rows().limit(0))
    assert materialized_dfs["writers"].count() == 303
    assert to_multiset(counts_df.select("taken_over_rows")) == {(0,): 1, (2000,): 302}


def test_large_file_is_parsed_in_parallel(spark, as_if_large):
    lines_df = spark.range(NUM_ROWS).selectExpr(
        "'one' AS file", "id AS line_no", "IF(id = 0, 'A', string(id)) AS line"
    )
    assert max_partition_fraction(DelimitedFiles(lines_df, ",").rows(["A"])) < 0.2


def test_duplicate_rows_are_numbered_in_parallel(as_if_large, skewed):
    df = skewed.selectExpr("name", "1 AS value")
    numbered_df = OrderedScan(["name"], ["value"], totals={"number": "value"}).over(df)
    assert max_partition_fraction(numbered_df) < 0.1
    hot_key_stats_df = numbered_df.where("name = 'hot'").selectExpr(
        "count(DISTINCT number)", "max(number)"
    )
    assert tuple(hot_key_stats_df.first()) == (NUM_ROWS // 3, NUM_ROWS // 3)


def test_large_table_is_written_in_parallel(as_if_large, warehouse, skewed):
    target_table_expr = "IF(name = '1', 'db.small', 'db.large') AS target_table"
    warehouse.overwrite(skewed.selectExpr(target_table_expr, "*"))
    assert len(warehouse.table("db.large").inputFiles()) >= 8
    assert len(warehouse.table("db.small").inputFiles()) == 1


def test_requested_paths_are_pushed_down_and_broadcast_only_below_limit(
    spark, dirty_dir
):
    paths_df = create_df(spark, "file string", [("b/7/quality_report.tsv",)])
    store = Dataset(spark, dirty_dir).store
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        below_limit_plan = get_executed_plan(store.open(paths_df, ".tsv").lines)
    with configured(spark, {BROADCAST_LIMIT: "10"}):
        above_limit_plan = get_executed_plan(store.open(paths_df, ".tsv").lines)
    assert (
        "BroadcastHashJoin" in below_limit_plan and "Broadcast" not in above_limit_plan
    )
    assert "GreaterThanOrEqual(file,b/7/" in below_limit_plan


def test_summary_prunes_unused_columns(spark, dirty_dir):
    plan = get_executed_plan(JOBS["quality_tiers"](spark, dirty_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "target_table:string,completeness:float,contamination:float"
    ]


@pytest.mark.parametrize(
    "job", [name for name in JOBS if name.startswith(("check_", "find_"))]
)
def test_field_checks_do_not_shuffle(spark, dirty_dir, job):
    assert "Exchange" not in get_executed_plan(JOBS[job](spark, dirty_dir))


@pytest.mark.parametrize(
    "job", ["conform_schema", "merge_dry_run", "diff_tables", "scan_sorted"]
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, dirty_dir, job
):
    plan = get_executed_plan(JOBS[job](spark, dirty_dir))
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
