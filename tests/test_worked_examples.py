"""Test jobs on a small synthetic event history against hand-computed expected rows.

Events arrive one hour apart: job one; its redelivery with a lower input count; job two, from an
older image version; job three, first with a missing file and then with an empty report; taxonomy
calls; and an event whose image matches two importer specs.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest

from quayside import QUALITY, TAXONOMY
from quayside.jobs import JOBS
from tests.dirty_data import write_tables
from tests.samples import (
    TAXONOMY_HEADER,
    HEADER,
    POND_TABLE,
    SPECS,
    START,
    TENANT,
    line,
    make_spec,
    make_table_row,
)
from tests.support import to_multiset

ONE, TWO, EMPTY, GONE, STRAY = (f"b/{name}_{QUALITY.suffix}" for name in "12egs")
CALLS, LOG = f"b/{TAXONOMY.suffix}", "b/run.log"
FINISHED_AT = datetime(2025, 1, 9, 22, tzinfo=UTC)

FILES = {
    ONE: [HEADER, line("a", 100), line("b", " big", Completeness=99, Contamination=3)],
    TWO: [f"{HEADER}\tExtra", line("a", 100, Completeness=90.5)],
    EMPTY: [HEADER],
    STRAY: [HEADER.replace("Name", "name"), line("x"), " ", line("x")],
    CALLS: [TAXONOMY_HEADER, "a,P,alga,99,", "b,P,alga,98,", "c,P,reed,97,"],
    LOG: [],
}


def hours_after_start(hours: int) -> datetime:
    return START + timedelta(hours=hours)


def make_job_event(job_id, *outputs, image="assess", **fields) -> dict:
    manifest = [{"file": path, "crc64nvme": checksum} for path, checksum in outputs]
    return {
        "job_id": job_id,
        "outputs": manifest,
        "namespace_prefix": TENANT,
        "image": image,
    } | fields


def with_pond_target(*rows) -> list[dict]:
    return [{"target_table": POND_TABLE, **row} for row in rows]


def build_input_tables() -> dict[str, list[dict]]:
    job_one_event = make_job_event(
        "one", (ONE, "ok"), (ONE, None), image_digest="new", input_file_count=3
    )
    job_one_event["completion_time"] = "2025-01-10T00:00+02:00"
    events = [
        job_one_event,
        job_one_event | {"input_file_count": 1},
        make_job_event("two", (TWO, "wrong"), image_digest="old", input_file_count=4),
        make_job_event("three", (GONE, "ok")),
        make_job_event("three", (EMPTY, None)),
        make_job_event("calls", (CALLS, "ok"), image="call"),
        make_job_event("lost", image="shared", namespace_prefix=None),
    ]
    input_paths = ["in/a.fna", "in/again/a.fa.gz", "in/bin.3.fa.gz", "in/bin.3.fa.gz"]
    return {
        "job_events": [
            event | {"delivery_id": i, "delivered_at": hours_after_start(i)}
            for i, event in enumerate(events)
        ],
        "stored_files": [
            {
                "file": path,
                "size_bytes": 7,
                "crc64nvme": "ok",
                "modified_at": hours_after_start(1),
            }
            for path in FILES
        ],
        "file_lines": [
            {"file": path, "line_no": line_no, "line": text}
            for path, lines in FILES.items()
            for line_no, text in enumerate(lines, 1)
        ],
        "job_inputs": [{"job_id": "one", "input_file": path} for path in input_paths],
        "importer_specs": [
            *SPECS,
            make_spec("shared", " ", "Bad", "x.yaml"),
            make_spec("shared", "m", ""),
        ],
        "image_versions": [
            {"image_digest": "new", "version_label": "2", "withdrawn": True},
            {
                "image_digest": "old",
                "version_label": "1",
                "absent_columns": ["Name", "GC_Content"],
            },
        ],
        "genome_quality": with_pond_target(
            make_table_row("a", "one", 10),
            make_table_row("a ", "unheard of", 10, Completeness=90),
            make_table_row("b", None, 20, Completeness=50),
            make_table_row("c", "two", None, Completeness=math.nan),
        ),
        "quality_updates": with_pond_target(
            make_table_row("a", "other", 10),
            make_table_row("c", "two", None, Completeness=math.nan),
            *(
                make_table_row(name, job_id)
                for name, job_id in ["b1", "b2", "n1", "n1", (None, None)]
            ),
        ),
        "quality_replica": [],
    }


EXPECTED = {
    "select_outputs": (
        "delivery_id file times_listed status",
        *((n, ONE, 2, "selected") for n in (0, 1)),
        *((n, path, 1, "selected") for n, path in [(2, TWO), (3, GONE), (4, EMPTY)]),
        *((n, None, 0, "no_files") for n in (5, 6)),
    ),
    "route_events": (
        "status spec_file target_table version_label",
        *(
            ("routed", "assess.yaml", POND_TABLE, label)
            for label in ("2", "2", "1", None, None)
        ),
        ("routed", "call.yaml", "u_pond__lab.calls", None),
        ("ambiguous", None, None, None),
    ),
    "tenant_tables": (
        "database_name table_name deliveries row_count jobs",
        ("u_pond__lab", "quality", 4, 2, 2),
    ),
    "stamp_lineage": (
        "file line_no name job_id genome_size",
        (ONE, 2, "a", "one", "100"),
        (ONE, 3, "b", "one", " big"),
        (TWO, 2, "a", "two", "100"),
    ),
    "require_columns": (
        "file missing_columns extra_count passes",
        (ONE, "", 0, True),
        (TWO, "", 1, True),
        (EMPTY, "", 0, True),
        (STRAY, "Name", 1, False),
    ),
    "import_by_image_version": (
        "name job_id gc_content version_label",
        ("a", "two", None, "1"),
        ("b", "one", 0.5, "2"),
    ),
    "cast_losses": (
        "job_id column_name filled_cells lost_cells first_lost",
        ("one", "genome_size", 2, 1, " big"),
    ),
    "header_drift": (
        "image_digest layout files jobs first_seen last_seen",
        ("new", "standard", 1, 1, hours_after_start(0), hours_after_start(1)),
        ("old", "extended", 1, 1, hours_after_start(2), hours_after_start(2)),
        (None, "standard", 1, 1, hours_after_start(4), hours_after_start(4)),
    ),
    "verify_manifests": (
        "job_id file status modified_after_event",
        ("one", ONE, "ok", True),
        ("two", TWO, "mismatch", False),
        ("three", GONE, "missing", None),
        ("three", EMPTY, "unverified", False),
        ("calls", CALLS, "ok", False),
    ),
    "orphan_files": ("file kind data_rows", (STRAY, "report", 2), (LOG, "other", None)),
    "failed_job_backlog": (
        "job_id failed_deliveries last_delivery_id last_fault recovered",
        ("three", 1, 3, "missing_file", True),
    ),
    "skipped_input_counts": (
        "job_id result_rows shortfall verdict",
        ("one", 2, -1, "surplus"),
        ("two", 1, 3, "skipped"),
        ("three", 0, None, "unknown"),
    ),
    "link_results_to_inputs": (
        "job_id name input_count input_file status",
        ("one", "a", 2, "in/a.fna", "ambiguous"),
        ("one", "b", 0, None, "no_input"),
        ("one", "bin.3", 1, "in/bin.3.fa.gz", "skipped"),
        ("two", "a", 0, None, "no_input"),
    ),
    "trace_row_lineage": (
        "name status completed_at version_label withdrawn",
        ("a", "traced", FINISHED_AT, "2", True),
        ("a ", "unknown_job", None, None, None),
        ("b", "no_job", None, None, None),
        ("c", "traced", None, "1", None),
    ),
    "redelivery_summary": (
        "namespace_prefix jobs deliveries resent_jobs changed_jobs longest_span_seconds",
        (TENANT, 4, 6, 2, 2, 3600),
        (None, 1, 1, 0, 0, 0),
    ),
    "version_drift": (
        "digest_a digest_b genomes completeness_a completeness_b moved",
        ("new", "old", 1, 96.5, 90.5, 1),
    ),
    "quality_tiers": (
        "tier genomes share mean_completeness",
        ("high", 1, 0.25, 96.5),
        ("medium", 2, 0.5, 70),
        ("unknown", 1, 0.25, None),
    ),
    "best_genome_per_species": (
        "species name job_id score candidates",
        ("alga", "a", "two", 84.25, 2),
    ),
    "profile_tables": (
        "null_count nonfinite_count distinct_count min_value max_value",
        (0, 1, 3, 50, 96.5),
        (1, 0, 2, 10, 20),
        *(
            (0, 0, 1, x, x)
            for x in (1.25, 11, 0.875, 52_000, 310.5, 0.5, 3006, 120, 210_000)
        ),
    ),
    "same_genome_other_name": (
        "name first_name name_count",
        ("a", "a", 2),
        ("a ", "a", 2),
    ),
    "merge_conflicts": (
        "name source_rows source_jobs target_rows problem",
        ("b", 2, 2, 1, "blocks_merge"),
        ("n", 2, 1, 0, "inserts_duplicates"),
        (None, 1, 0, 0, "null_name"),
    ),
    "merge_dry_run": (
        "to_insert unmatched conflicting identical restamped changed would_succeed",
        (3, 1, 1, 1, 1, 0, False),
    ),
    "validate_importer_specs": (
        "spec_file problems deliveries jobs",
        ("assess.yaml", "", 5, 3),
        ("call.yaml", "", 1, 1),
        ("x.yaml", "blank_module,shared_image,bad_table", 1, 1),
        ("shared.yaml", "shared_image,no_table", 1, 1),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = write_tables(build_input_tables(), tmp_path_factory.mktemp("history"))

    def run_job(job):
        return to_multiset(
            JOBS[job](spark, input_dir).select(*EXPECTED[job][0].split())
        )

    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_job, job) for job in EXPECTED}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == to_multiset(EXPECTED[job][1:])
