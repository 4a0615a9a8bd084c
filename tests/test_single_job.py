"""End-to-end tests for the single-event entry point, from files on disk to a table."""

import logging

import pytest

from quayside import QUALITY, TAXONOMY, DeliveryError, FolderStore, run_import
from tests.samples import (
    TAXONOMY_HEADER,
    HEADER,
    POND_TABLE,
    TENANT,
    read_quality_rows,
    line,
    make_report,
    store_rows,
    make_table_row,
    write_file,
)
from tests.support import to_multiset, records

METADATA = {"deltatable": "lab.quality"}


def make_job_event(job_id, *paths, prefix=TENANT) -> dict:
    outputs = [{"file": path, "crc64nvme": "unused"} for path in paths]
    return {"id": job_id, "namespace_prefix": prefix, "outputs": outputs}


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Write and import a job's reports. The manifest also lists a nonexistent log file."""

    def write_and_import(job_id, *reports, also=(), **options):
        paths = [
            write_file(tmp_path, f"bucket/{job_id}/{i}/{QUALITY.suffix}", lines)
            for i, lines in enumerate(reports)
        ]
        event = make_job_event(job_id, *paths, f"bucket/{job_id}/run.log", *also)
        store = FolderStore(str(tmp_path))
        run_import(
            lambda: spark, event, METADATA, store=store, warehouse=warehouse, **options
        )

    return write_and_import


def test_single_report_creates_table_in_session_catalog(spark, tmp_path, caplog):
    lines = [
        HEADER,
        line("reed", 10, Additional_Notes="ok"),
        line("alga", "20.9", GC_Content="?"),
    ]
    event = make_job_event(
        "job1", write_file(tmp_path, f"bucket/{QUALITY.suffix}", lines)
    )
    with caplog.at_level(logging.INFO, "quayside"):
        assert (
            run_import(lambda: spark, event, METADATA, store=FolderStore(str(tmp_path)))
            == POND_TABLE
        )

    table_df = spark.sql(f"SELECT * FROM {POND_TABLE} ORDER BY Name")
    assert table_df.schema == QUALITY.table_schema
    assert records(table_df) == [
        make_table_row("alga", "job1", 20, GC_Content=None),
        make_table_row("reed", "job1", 10, Additional_Notes="ok"),
    ]
    assert "Importing 1 files of job job1" in caplog.text


def test_upsert_of_multiple_reports_is_idempotent(deliver, warehouse):
    store_rows(warehouse, [("kept", "old", 1), ("replaced", "old", 1)])
    for _ in range(2):
        deliver("new", make_report(replaced=None, a=2), make_report(b=3))
        assert read_quality_rows(warehouse) == to_multiset(
            [
                ("kept", "old", 1),
                ("replaced", "new", None),
                ("a", "new", 2),
                ("b", "new", 3),
            ]
        )


def test_keep_history_preserves_rows_from_other_jobs(deliver, warehouse):
    store_rows(warehouse, [("a", "old", 1), ("a", "new", 1)])
    deliver("new", make_report(a=2), keep_history=True)
    assert read_quality_rows(warehouse) == to_multiset(
        [("a", "old", 1), ("a", "new", 2)]
    )


def test_taxonomy_importer_uses_its_own_format_and_merge_mode(
    spark, tmp_path, warehouse
):
    options = {
        "importer": TAXONOMY,
        "store": FolderStore(str(tmp_path)),
        "warehouse": warehouse,
    }
    for job_id in ("first", "second"):
        lines = [TAXONOMY_HEADER, f'a,P,{job_id},99.5,"x, ""y"""']
        event = make_job_event(
            job_id, write_file(tmp_path, f"bucket/{job_id}/{TAXONOMY.suffix}", lines)
        )
        table_name = run_import(
            lambda: spark, event, {"deltatable": "lab.calls"}, **options
        )
    assert to_multiset(warehouse.table(table_name)) == to_multiset(
        [("a", "first", "P", "first", 99.5, 'x, "y"')]
    )


@pytest.mark.parametrize(
    "event, metadata, fault",
    [
        (make_job_event("job", f"b/{QUALITY.suffix}.gz", None), METADATA, "no_files"),
        ({"id": "job", "outputs": None}, None, "no_files"),
        (make_job_event("job", f"b/old_{QUALITY.suffix}"), None, "no_table"),
        (make_job_event("job", f"b/{QUALITY.suffix}"), {"deltatable": ""}, "no_table"),
        (
            make_job_event("job", f"b/{QUALITY.suffix}", prefix=""),
            METADATA,
            "bad_target",
        ),
        (
            make_job_event("job", f"b/{QUALITY.suffix}", prefix="U-1."),
            METADATA,
            "bad_target",
        ),
    ],
)
def test_invalid_event_fails_before_spark_session_is_requested(event, metadata, fault):
    with pytest.raises(DeliveryError) as exc_info:
        run_import(lambda: pytest.fail("A session was asked for"), event, metadata)
    assert exc_info.value.fault == fault


@pytest.mark.parametrize(
    "reports, also, fault, message",
    [
        (
            [make_report(a=2)],
            [f"bucket/gone/{QUALITY.suffix}"],
            "missing_file",
            "not in the store",
        ),
        (
            [make_report(a=2), [f"{HEADER}\tExtra"]],
            [],
            "mixed_headers",
            "different headers",
        ),
        (
            [[HEADER.replace("Name", "name"), line("a")]],
            [],
            "missing_columns",
            "columns Name$",
        ),
        ([make_report(a=2), make_report(a=3)], [], "bad_names", "comes twice"),
    ],
)
def test_invalid_files_leave_table_unchanged(
    deliver, warehouse, reports, also, fault, message
):
    store_rows(warehouse, [("a", "old", 1)])
    with pytest.raises(DeliveryError, match=message) as exc_info:
        deliver("new", *reports, also=also)
    assert exc_info.value.fault == fault
    assert read_quality_rows(warehouse) == to_multiset([("a", "old", 1)])
