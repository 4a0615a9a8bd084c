"""Tests for warehouse table creation, overwrites and concurrent access."""

import threading
import time
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from quayside import (
    ConcurrentWriteError,
    Keys,
    SchemaMismatchError,
    Warehouse,
    merge_into,
)
from quayside.sources import warehouse as warehouse_module
from quayside.sources.folders import Folder
from quayside.sources.locks import exclusive
from quayside.sources.scratch import materialize, scratch_scope, shared_folder
from quayside.threads import run_concurrently
from tests.support import to_multiset, create_df


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("n int")


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, "target_table string, n int", records)


def uri_to_local_path(uri: str) -> Path:
    return Path("/" + uri.removeprefix("file:").lstrip("/"))


def test_ensure_creates_only_missing_tables(warehouse, rows, schema):
    warehouse.overwrite(rows(("db.old", 1)))
    assert warehouse.ensure(["db.old", "other.new"], schema) == ["other.new"]
    assert warehouse.ensure(["db.old", "other.new"], schema) == []
    assert warehouse.table("other.new").schema == schema
    assert to_multiset(warehouse.snapshot(schema).rows()) == to_multiset(
        [("db.old", 1)]
    )


def test_invalid_table_name_creates_no_tables(warehouse, rows, schema):
    with pytest.raises(ValueError, match="not a valid table name"):
        warehouse.ensure(["db.fine", "db.t; DROP TABLE x"], schema)
    with pytest.raises(ValueError, match="not a valid table name"):
        warehouse.overwrite(rows(("db.fine", 1), (None, 1)))
    assert warehouse.catalog.table_names() == []


def test_overwrite_replaces_only_targeted_tables(warehouse, rows, schema):
    warehouse.overwrite(rows(("db.a", 1), ("db.b", 1), ("db.c", 1)))
    warehouse.overwrite(rows(("db.a", 2), ("db.a", 2)), tables=["db.c"])
    assert to_multiset(warehouse.snapshot(schema).rows()) == {
        ("db.a", 2): 2,
        ("db.b", 1): 1,
    }


def test_tables_are_snappy_parquet_readable_by_spark_sql(spark, warehouse, rows):
    warehouse.overwrite(rows(("db.t", 1)))
    table_df = spark.sql(f"SELECT * FROM {warehouse.catalog.sql_name('db.t')}")
    (file_uri,) = table_df.inputFiles()
    assert to_multiset(table_df) == to_multiset([(1,)])
    assert (
        pq.read_metadata(uri_to_local_path(file_uri)).row_group(0).column(0).compression
        == "SNAPPY"
    )


def test_failed_write_preserves_rows_and_leaves_no_orphan_files(spark, warehouse, rows):
    warehouse.overwrite(rows(("db.t", 1)))
    failing_expr = "int(IF(id = 9, raise_error('disk full'), id)) AS n"
    with pytest.raises(Exception, match="disk full"):
        warehouse.overwrite(
            spark.range(10).selectExpr("'db.t' AS target_table", failing_expr)
        )
    assert to_multiset(warehouse.table("db.t")) == to_multiset([(1,)])
    assert len(list(uri_to_local_path(warehouse.root).rglob("*.parquet"))) == 1


def test_snapshot_reads_are_isolated_and_stale_writes_are_rejected(
    warehouse, rows, schema
):
    warehouse.overwrite(rows(("db.a", 1), ("db.b", 1)))
    snapshot = warehouse.snapshot(schema)
    warehouse.overwrite(rows(("db.a", 2)))
    with pytest.raises(ConcurrentWriteError) as exc_info:
        warehouse.replace(rows(("db.a", 3), ("db.b", 3)), [], based_on=snapshot)
    assert exc_info.value.tables == ["db.a"]
    assert to_multiset(warehouse.snapshot(schema).rows()) == to_multiset(
        [("db.a", 2), ("db.b", 3)]
    )
    assert to_multiset(snapshot.rows()) == to_multiset([("db.a", 1), ("db.b", 1)])


def test_superseded_folders_are_listed_but_not_deleted(spark, tmp_path, rows, schema):
    warehouse = Warehouse(spark, str(tmp_path / "it's a root 100%"), "odd_root_")
    warehouse.overwrite(rows(("db.a", 0), ("db.b", 1)))
    warehouse.overwrite(rows(("db.a", 1)))
    merge_into(
        warehouse,
        "db.a",
        create_df(spark, "n int", [(1,), (2,)]),
        Keys(["n"]),
        update=True,
    )
    (unused_folder,) = warehouse.unused_folders(
        datetime.now(UTC) + timedelta(minutes=1)
    )
    assert unused_folder.endswith("db.a") and uri_to_local_path(unused_folder).is_dir()
    assert warehouse.unused_folders(datetime.now(UTC) - timedelta(hours=1)) == []
    assert to_multiset(warehouse.table("db.a")) == to_multiset([(1,), (2,)])


def test_stale_write_is_rejected_after_interrupted_append(warehouse, rows, monkeypatch):
    def move_and_crash(*args):
        monkeypatch.undo()
        Folder.hand_over(*args)
        raise OSError("connection lost")

    warehouse.overwrite(rows(("db.t", 1)))
    snapshot = warehouse.snapshot(warehouse.table("db.t").schema)
    monkeypatch.setattr(Folder, "hand_over", move_and_crash)
    for expected_error in (OSError, ConcurrentWriteError):
        with pytest.raises(expected_error):
            warehouse.append(rows(("db.t", 2)), [], based_on=snapshot)
    assert to_multiset(warehouse.table("db.t")) == to_multiset([(1,), (2,)])


def test_next_reader_completes_interrupted_append(warehouse, rows, monkeypatch):
    def crash_before_move(*args):
        raise OSError("connection lost")

    warehouse.overwrite(rows(("db.t", 1)))
    schema = warehouse.table("db.t").schema
    monkeypatch.setattr(Folder, "hand_over", crash_before_move)
    with pytest.raises(OSError):
        warehouse.append(rows(("db.t", 2)), [], based_on=warehouse.snapshot(schema))
    monkeypatch.undo()
    assert to_multiset(warehouse.snapshot(schema).rows()) == to_multiset(
        [("db.t", 1), ("db.t", 2)]
    )


def test_writer_with_expired_lease_cannot_commit(
    spark, warehouse, rows, schema, monkeypatch
):
    def describe_with_delay(table_names):
        states = warehouse.catalog.describe(table_names)
        time.sleep(0.3)
        return states

    warehouse.overwrite(rows(("db.old", 1)))
    slow_warehouse = Warehouse(
        spark, warehouse.root, warehouse.database_prefix, lease_seconds=0.2
    )
    monkeypatch.setattr(slow_warehouse.catalog, "describe", describe_with_delay)
    with pytest.raises(ConcurrentWriteError, match="db.new, db.old"):
        slow_warehouse.replace(
            rows(("db.old", 2), ("db.new", 2)), [], based_on=warehouse.snapshot(schema)
        )
    assert to_multiset(warehouse.snapshot(schema).rows()) == to_multiset(
        [("db.old", 1)]
    )


def test_lease_is_renewable_only_until_it_expires(spark, tmp_path):
    with exclusive(spark, str(tmp_path), lease_seconds=1.5) as lease:
        for delay_seconds, should_renew in [(0.4, True)] * 5 + [
            (1.6, False),
            (0.1, False),
        ]:
            time.sleep(delay_seconds)
            assert lease.renew() == should_renew
    assert list(tmp_path.iterdir()) == []


def test_default_warehouse_dir_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(warehouse_module, "is_local", lambda session: False)
    with pytest.raises(ValueError, match="spark.sql.warehouse.dir"):
        Warehouse(spark, str(Path("spark-warehouse").absolute()))


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    for n in range(3):
        merge_into(
            warehouse,
            "db.t",
            create_df(spark, "n int", [(n,)]),
            Keys(["n"]),
            create=True,
        )
    assert warehouse.is_fragmented("db.t", spare_files=2)
    warehouse.compact("db.t")
    assert to_multiset(warehouse.table("db.t")) == to_multiset([(0,), (1,), (2,)])
    assert len(warehouse.table("db.t").inputFiles()) == 1


def test_root_path_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Warehouse(spark, str(tmp_path / "[root]"))


def test_merge_supports_native_spark_tables_unless_partitioned(spark):
    spark.sql("CREATE DATABASE adopted")
    create_df(spark, "n int, m int", [(1, 1)]).write.saveAsTable("adopted.plain")
    create_df(spark, "n int, m int", [(1, 1)]).write.partitionBy("m").saveAsTable(
        "adopted.split"
    )
    source_df = create_df(spark, "n int, m int", [(1, 2), (2, 2)])
    merge_keys = Keys(["n"])
    merge_into(Warehouse(spark), "adopted.plain", source_df, merge_keys, update=True)
    assert to_multiset(spark.table("adopted.plain")) == to_multiset(source_df)
    with pytest.raises(SchemaMismatchError, match="unpartitioned"):
        merge_into(Warehouse(spark), "adopted.split", source_df, merge_keys)


def test_concurrent_writers_do_not_lose_rows(spark, warehouse):
    def merge_row(n):
        writer_warehouse = Warehouse(
            spark.newSession(), warehouse.root, warehouse.database_prefix
        )
        source_df = create_df(writer_warehouse.spark, "n int", [(n,)])
        merge_into(
            writer_warehouse,
            "db.t",
            source_df,
            Keys(["n"]),
            update=n % 2 == 0,
            create=True,
        )

    run_concurrently(spark, *(partial(merge_row, n) for n in range(4)))
    assert to_multiset(warehouse.table("db.t")) == to_multiset((n,) for n in range(4))


def test_lock_enforces_mutual_exclusion(spark, tmp_path):
    critical_section_lock = threading.Lock()

    def hold_lock():
        with exclusive(spark, str(tmp_path)):
            assert critical_section_lock.acquire(blocking=False)
            time.sleep(0.02)
            critical_section_lock.release()

    run_concurrently(spark, *[hold_lock] * 6)
    assert list(tmp_path.iterdir()) == []


def test_stale_lock_file_expires_but_is_not_deleted(spark, tmp_path):
    (tmp_path / "claim-of-the-dead").touch()
    with exclusive(spark, str(tmp_path), lease_seconds=0.2):
        assert len(list(tmp_path.glob("claim-*"))) == 2
    assert [entry.name for entry in tmp_path.iterdir()] == ["claim-of-the-dead"]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(1), "outer")
    with scratch_scope():
        (inner_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(1), "inner")
        )
        scratch_file = uri_to_local_path(inner_df.inputFiles()[0])
        assert (
            scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()
    assert outer_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
