"""Tests for the audit reports, using a delivery history small enough to verify by hand."""

from datetime import timedelta

import pytest

from quayside import QUALITY, schemas
from quayside.reports import history, overlaps
from quayside.sources.frames import create_local_df
from quayside.sources.scratch import materialize
from tests.samples import (
    HEADER,
    POND_TABLE,
    START,
    Scenario,
    make_report,
    make_table_row,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def intake(spark):
    """Hourly deliveries: a job, its redelivery, a newer job, the first again, two empty jobs."""
    scenario = Scenario(spark)
    older_event = scenario.send(
        "older", make_report(a=100, b=100), completion_time="2025-01-01T00:00Z"
    )
    scenario.resend(older_event)
    scenario.send(
        "newer", make_report(b=200, c=200), completion_time="2025-01-02T00:00Z"
    )
    scenario.resend(older_event)
    scenario.resend(scenario.send("empty", [HEADER]), job_id="empty too")
    return scenario.intake()


def test_merge_counts_track_table_changes_per_delivery(spark, intake):
    rows = [
        {"target_table": POND_TABLE, **make_table_row(name, None)}
        for name in ("a", "a", None)
    ]
    existing_df = create_local_df(
        spark, rows, schemas.prepend_table_field(QUALITY.table_schema)
    )
    counts_df = history.merge_counts(intake, existing_df).orderBy("delivery_id")
    counts_df = counts_df.select(
        "inserted_rows", "replaced_rows", "taken_over_rows", "table_rows"
    )
    expected = [
        (1, 2, 2, 4),
        (0, 3, 0, 4),
        (1, 1, 1, 5),
        (0, 3, 1, 5),
        (0, 0, 0, 5),
        (0, 0, 0, 5),
    ]
    assert counts_df.collect() == expected


def test_row_history_supports_point_in_time_queries(intake):
    versions_df = materialize(history.build_row_history(intake), "versions")

    def get_snapshot(hours):
        snapshot_df = history.get_rows_as_of(
            versions_df, START + timedelta(hours=hours)
        )
        return to_multiset(snapshot_df.select("name", "job_id", "version"))

    assert get_snapshot(-1) == to_multiset([])
    assert get_snapshot(1.5) == to_multiset([("a", "older", 1), ("b", "older", 1)])
    assert get_snapshot(2) == to_multiset(
        [("a", "older", 1), ("b", "newer", 2), ("c", "newer", 1)]
    )
    assert get_snapshot(99) == to_multiset(
        [("a", "older", 1), ("b", "older", 3), ("c", "newer", 1)]
    )


def test_detects_newer_result_overwritten_by_redelivery(intake):
    stale_df = overlaps.find_stale_rows(intake).select(
        "name", "holder_job_id", "newest_job_id", "cause"
    )
    assert to_multiset(stale_df) == to_multiset([("b", "older", "newer", "redelivery")])


def test_detects_name_reused_by_different_genomes(intake):
    assert to_multiset(overlaps.find_reused_names(intake)) == to_multiset(
        [(POND_TABLE, "b", 2, 2, 100, 200)]
    )


def test_groups_jobs_by_shared_rows_and_ignores_shared_empty_files(intake):
    assert to_multiset(overlaps.group_overlapping_jobs(intake)) == to_multiset(
        [
            ("older", "newer", 2),
            ("newer", "newer", 2),
            ("empty", "empty", 1),
            ("empty too", "empty too", 1),
        ]
    )
