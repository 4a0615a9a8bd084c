"""Streaming tests for out-of-order micro-batches and crashes just before a batch commits."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from quayside import QUALITY, schemas
from quayside.plans.records import (
    AWAITED_FILES,
    DAILY_THROUGHPUT,
    FIRST_DELIVERIES,
    WRITTEN_FILES,
)
from quayside.sources.frames import create_local_df
from quayside.streaming import imports, job_tables, readiness
from quayside.streaming.running import Inbox, Schedule
from tests.samples import START, read_quality_rows, make_report, get_import_statuses
from tests.support import to_multiset


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "events"), schemas.JOB_EVENTS).created()


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "checkpoint"))


@pytest.fixture
def play(scenario, inbox, schedule):
    """Run the query once per event batch, then delete the last commit to force a replay."""

    def run_and_replay(start_query, *batches):
        for batch in batches:
            inbox.put(scenario.frame_of(*batch))
            start_query().awaitTermination()
        commits_dir = Path(schedule.checkpoint) / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in commits_dir.glob(f"*{last_batch_id}*"):
            file.unlink()
        replay_query = start_query()
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0].batchId == last_batch_id

    return run_and_replay


def test_out_of_order_imports_match_delivery_order_result(
    scenario, warehouse, inbox, schedule, play
):
    early_event = scenario.send("early", make_report(a=1, b=1))
    late_event = scenario.send("late", make_report(a=2))
    missing_file_event = scenario.send("broken", None)
    inputs = inbox.stream(), scenario.specs, scenario.store, QUALITY
    play(
        lambda: imports.start_imports(*inputs, warehouse, schedule),
        [late_event],
        [early_event, missing_file_event],
    )
    assert read_quality_rows(warehouse) == to_multiset(
        [("a", "late", 2), ("b", "early", 1)]
    )
    assert get_import_statuses(warehouse) == ["sound", "sound", "missing_file"]


def test_each_event_is_routed_to_one_queue_with_all_columns(
    spark, scenario, inbox, schedule, play, tmp_path
):
    routed_event = scenario.send("good", None)
    unrouted_event = scenario.send("stray", None, image="unknown")
    queued_df = imports.with_queues(inbox.stream(), scenario.specs)
    queues_dir = tmp_path / "queues"
    play(
        lambda: imports.start_queues(queued_df, str(queues_dir), schedule),
        [routed_event],
        [unrouted_event],
    )
    stored_df = spark.read.parquet(str(queues_dir))
    assert set(schemas.JOB_EVENTS.names) < set(stored_df.columns)
    assert to_multiset(stored_df.select("job_id", "queue", "reason")) == to_multiset(
        [("good", QUALITY.module, None), ("stray", "dead_letter", "unrouted")]
    )
    assert (queues_dir / "queue=dead_letter").is_dir()


def test_late_arriving_first_delivery_replaces_stored_delivery(
    scenario, warehouse, inbox, schedule, play
):
    first_delivery = scenario.send("job")
    redelivery = scenario.resend(
        first_delivery, delivered_at=START + timedelta(days=400)
    )
    events_df = inbox.stream()
    play(
        lambda: job_tables.start_first_deliveries(events_df, warehouse, schedule),
        [redelivery],
        [first_delivery],
    )
    jobs_df = job_tables.first_deliveries(warehouse).select(
        "job_id", "delivery_id", "repeats"
    )
    assert to_multiset(jobs_df) == to_multiset([("job", 0, 1)])


def test_late_delivery_can_change_job_completion_day(
    scenario, warehouse, inbox, schedule, play
):
    first_delivery = scenario.send(
        "job", completion_time="2025-01-09T23:00Z", input_file_count=4
    )
    redelivery = scenario.resend(first_delivery, completion_time="2025-01-01T00:00Z")
    other_event = scenario.send(
        "other", completion_time="2025-01-10T01:00+02:00", input_file_count=-1
    )
    date_only_event = scenario.send("untimed", completion_time="2025-01-09")
    events_df = inbox.stream()
    batches = ([redelivery, other_event, date_only_event], [first_delivery])
    play(lambda: job_tables.start_throughput(events_df, warehouse, schedule), *batches)
    assert to_multiset(warehouse.table(DAILY_THROUGHPUT)) == to_multiset(
        [(date(2025, 1, 9), "assess", 2, 4, 1)]
    )


def test_redelivery_does_not_rewrite_first_deliveries_files(
    scenario, warehouse, inbox, schedule
):
    files_per_run = []
    for event in (
        first_delivery := scenario.send("job"),
        scenario.resend(first_delivery),
    ):
        inbox.put(scenario.frame_of(event))
        job_tables.start_first_deliveries(
            inbox.stream(), warehouse, schedule
        ).awaitTermination()
        files_per_run.append(warehouse.table(FIRST_DELIVERIES).inputFiles())
    assert files_per_run[0] == files_per_run[1]


def test_very_late_event_reaggregates_only_its_own_day(
    scenario, warehouse, inbox, schedule, play, monkeypatch
):
    def daily_throughput_spy(jobs_df, original_fn=job_tables.daily_throughput):
        if not jobs_df.isStreaming:
            aggregated_job_ids.append({row.job_id for row in jobs_df.collect()})
        return original_fn(jobs_df)

    aggregated_job_ids = []
    late_delivery_time = START + timedelta(days=200)
    monkeypatch.setattr(job_tables, "daily_throughput", daily_throughput_spy)
    on_time_events = [
        scenario.send(f"day {n}", completion_time=f"2025-01-0{n}T12:00Z")
        for n in (1, 2)
    ]
    late_event = scenario.send(
        "late", completion_time="2025-01-01T13:00Z", delivered_at=late_delivery_time
    )
    play(
        lambda: job_tables.start_throughput(inbox.stream(), warehouse, schedule),
        on_time_events,
        [late_event],
    )
    assert aggregated_job_ids == [{"day 1", "day 2"}, {"day 1", "late"}]
    totals_df = warehouse.table(DAILY_THROUGHPUT).select("completion_day", "jobs")
    assert to_multiset(totals_df) == to_multiset(
        [(date(2025, 1, 1), 2), (date(2025, 1, 2), 1)]
    )


def test_readiness_tracks_files_arriving_before_or_after_event(
    spark, scenario, warehouse, inbox, schedule, tmp_path
):
    hour = timedelta(hours=1)
    delays = {
        "old": -9000 * hour,
        "just in time": hour,
        "late": hour + timedelta(microseconds=1),
    }
    written_files = []
    for job_id, delay in delays.items():
        event = scenario.send(job_id, None, delivered_at=START)
        written_files.append(
            {"file": event["outputs"][0]["file"], "modified_at": START + delay}
        )
    scenario.send("never", None)

    files_inbox = Inbox(spark, str(tmp_path / "files"), schemas.STORED_FILES).created()
    streams = (inbox.stream(), files_inbox.stream())
    pending_job_ids = []
    for target_inbox, batch_df in [
        (files_inbox, create_local_df(spark, written_files[:1], schemas.STORED_FILES)),
        (inbox, scenario.events),
        (files_inbox, create_local_df(spark, written_files[1:], schemas.STORED_FILES)),
    ]:
        target_inbox.put(batch_df)
        readiness.start_watching(
            *streams, QUALITY.suffix, warehouse, schedule
        ).awaitTermination()
        pending_job_ids.append(
            {row.job_id for row in warehouse.table(AWAITED_FILES).collect()}
        )
    assert pending_job_ids == [set(), {"just in time", "late", "never"}, {"never"}]
    assert warehouse.table(WRITTEN_FILES).count() == len(written_files)
    readiness_df = readiness.get_delivery_readiness(warehouse)
    assert to_multiset(
        readiness_df.select("job_id", "status", "ready_at")
    ) == to_multiset(
        [
            ("old", "ready", START),
            ("just in time", "waited", START + hour),
            ("late", "timed_out", None),
            ("never", "timed_out", None),
        ]
    )
