"""Tests for batch imports of deliveries: merge policies, validation and audit tables."""

from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from quayside import (
    ANY_IMPORT_ORDER,
    KEEP_HISTORY,
    LATEST_JOB,
    QUALITY,
    FolderStore,
    Importer,
    import_deliveries,
    run_import,
    schemas,
    screen_events,
)
from quayside.importers.versioned_quality import build_versioned_importer
from quayside.jobs import imports
from quayside.jobs.setup import read_all_rows, loaded_warehouse
from quayside.plans import guarded, records, repairs
from quayside.plans.unchecked import import_unchecked
from quayside.sources import scratch
from quayside.sources.dataset import Dataset
from quayside.sources.frames import create_local_df
from quayside.streaming.imports import start_imports
from quayside.streaming.running import Inbox, Schedule
from tests import one_by_one
from tests.dirty_data import generate_dirty_tables, write_tables
from tests.samples import (
    HEADER,
    POND_TABLE,
    read_quality_rows,
    line,
    make_report,
    make_spec,
    get_import_statuses,
    store_rows,
    write_file,
)
from tests.support import to_multiset


def test_batch_import_from_disk_matches_sequential_merges(spark, dirty_dir, tmp_path):
    tables = generate_dirty_tables(seed=1)
    dataset = Dataset(spark, dirty_dir)
    for path in (row["file"] for row in tables["stored_files"]):
        write_file(
            tmp_path,
            path,
            [r["line"] for r in tables["file_lines"] if r["file"] == path],
        )
    warehouse = loaded_warehouse(dataset)
    intake = screen_events(
        dataset.events, dataset.specs, FolderStore(str(tmp_path)), QUALITY
    )
    import_deliveries(intake, warehouse)
    assert to_multiset(read_all_rows(warehouse)) == to_multiset(
        one_by_one.import_all(tables, check_names=True)[0]
    )


@pytest.mark.parametrize("seed, stored_rows", [(1, 140), (2, 10), (3, 0)])
def test_unchecked_import_matches_sequential_merges(spark, tmp_path, seed, stored_rows):
    tables = generate_dirty_tables(seed)
    del tables["genome_quality"][stored_rows:]
    expected, rejected = one_by_one.import_all(tables, check_names=False)
    assert rejected
    result_df = imports.import_unchecked_names(spark, write_tables(tables, tmp_path))
    assert to_multiset(result_df) == to_multiset(expected)


def test_unchecked_import_matches_sequential_merges_on_sample_data(spark, sample_dir):
    expected, _ = one_by_one.import_all(
        one_by_one.read_tables(sample_dir), check_names=False
    )
    assert to_multiset(
        imports.import_unchecked_names(spark, sample_dir)
    ) == to_multiset(expected)


def test_rejected_delivery_does_not_affect_later_deliveries(scenario, warehouse):
    first_event = scenario.send(
        "j1", [HEADER, line("a", 1), line("a", 1), line(None, 1)]
    )
    scenario.send("j2", [HEADER, line("a", 2), line("a", 2), line("b", 2)])
    scenario.send("j3", [HEADER, line("b", 3), line("b", 3), line("c", 3)])
    scenario.send("j4", [HEADER, line("c", 4), line("c", 4)])
    scenario.resend(first_event, job_id="j1 again")
    scenario.resend(scenario.send("j5", [HEADER, line("b", 5), line(None, 5)]))
    import_unchecked(scenario.intake(), warehouse)
    ok, rejected = "sound", "ambiguous_match"
    assert get_import_statuses(warehouse) == [
        ok,
        rejected,
        ok,
        rejected,
        rejected,
        ok,
        ok,
    ]
    assert read_quality_rows(warehouse) == to_multiset(
        [("a", "j1", 1), ("b", "j5", 5), (None, "j5", 5)] * 2
        + [(None, "j1", 1), ("c", "j3", 3)]
    )


def test_long_chain_of_conflicting_deliveries_resolves_in_few_iterations(
    scenario, warehouse
):
    for i in range(200):
        scenario.send(
            f"j{i}", [HEADER, *(line(f"n{i + offset}") for offset in (0, 0, 1))]
        )
    with scratch.scratch_scope() as scope:
        import_unchecked(scenario.intake(), warehouse)
    assert get_import_statuses(warehouse) == ["sound", "ambiguous_match"] * 100
    assert (
        sum(folder.name.startswith(("claims", "edges")) for folder in scope.folders)
        <= 10
    )


def test_overlong_table_name_fails_only_its_own_delivery(scenario, warehouse):
    scenario.send("long", make_report(a=1), namespace_prefix="u" * 264)
    scenario.send("pond", make_report(a=2))
    import_deliveries(scenario.intake(), warehouse)
    assert get_import_statuses(warehouse) == ["unusable_target", "sound"]
    assert read_quality_rows(warehouse) == to_multiset([("a", "pond", 2)])


def test_import_into_tenant_table_preserves_schema_and_skips_missing_tables(
    spark, scenario, warehouse
):
    tenant_schema = StructType([*reversed(QUALITY.columns.fields)]).add(
        "Source_Job", "string"
    )
    warehouse.ensure([POND_TABLE], tenant_schema)
    scenario.send("pond", [f"{HEADER}\tsource_job", f"{line('a', 2)}\tforged"])
    scenario.send("lake", make_report(a=1), namespace_prefix="u_lake__")
    importer = replace(QUALITY, lineage_column="source_job", creates_tables=False)
    import_deliveries(screen_events(*scenario.inputs[:3], importer), warehouse)

    table_df = warehouse.table(POND_TABLE)
    assert table_df.schema == tenant_schema
    assert (
        spark.read.parquet(*table_df.inputFiles()).columns[:15] == tenant_schema.names
    )
    assert table_df.select("Name", "Source_Job", "Genome_Size").collect() == [
        ("a", "pond", 2)
    ]
    assert get_import_statuses(warehouse) == ["sound", "no_such_table"]
    assert warehouse.catalog.table_names() == [records.IMPORT_LOG, POND_TABLE]


def test_custom_transform_applies_to_batch_streaming_and_single_job_imports(
    spark, scenario, warehouse, tmp_path
):
    version_rows = [
        {"image_digest": label, "version_label": label} for label in ("1.0.0", "1.2.0")
    ]
    importer = build_versioned_importer(
        create_local_df(spark, version_rows, schemas.IMAGE_VERSIONS)
    )
    legacy_report = [HEADER.replace("Name", "name"), line("a", Contamination=17)]
    event = scenario.send("scaled", legacy_report, image_digest="1.2.0")
    scenario.resend(
        event, job_id="plain", image_digest="1.0.0", namespace_prefix="u_lake__"
    )
    scenario.resend(event, job_id="unknown", image_digest="other")

    def read_results(table_name):
        return to_multiset(
            warehouse.table(table_name)[
                ["job_id", "contamination", "version_label", "team"]
            ]
        )

    import_deliveries(screen_events(*scenario.inputs[:3], importer), warehouse)
    assert get_import_statuses(warehouse) == ["sound", "sound", "missing_columns"]
    assert read_results(POND_TABLE) == to_multiset([("scaled", 10, "1.2.0", None)])
    assert read_results("u_lake__lab.quality") == to_multiset(
        [("plain", 17, "1.0.0", None)]
    )

    inbox = Inbox(spark, str(tmp_path / "events"), schemas.JOB_EVENTS)
    inbox.put(scenario.frame_of(scenario.resend(event, job_id="streamed")))
    inputs = inbox.stream(), scenario.specs, scenario.store, importer
    start_imports(
        *inputs, warehouse, Schedule(str(tmp_path / "progress"))
    ).awaitTermination()
    assert read_results(POND_TABLE) == to_multiset([("streamed", 10, "1.2.0", None)])

    options = {"importer": importer, "store": scenario.store, "warehouse": warehouse}
    run_import(
        lambda: spark, event, {"deltatable": "lab.quality", "team": "algae"}, **options
    )
    assert read_results(POND_TABLE) == to_multiset([("scaled", 10, "1.2.0", "algae")])


def test_invalid_deliveries_are_logged_without_failing_the_batch(scenario, warehouse):
    scenario.send("no files")
    scenario.send("bad target", make_report(a=1), namespace_prefix="U!")
    scenario.send("missing file", make_report(a=1), None)
    scenario.send("mixed headers", make_report(a=1), [f"{HEADER}\tExtra"])
    scenario.send("no header", [" "])
    scenario.send("bad names", make_report(a=1), make_report(a=1))
    scenario.send("only a header", [HEADER], [], namespace_prefix="u_lake__")
    scenario.send("sound", make_report(b=1))
    result = import_deliveries(scenario.intake(), warehouse)
    error_statuses = [
        "no_files",
        "bad_target",
        "missing_file",
        "mixed_headers",
        "missing_columns",
    ]
    assert get_import_statuses(warehouse) == [
        *error_statuses,
        "bad_names",
        "sound",
        "sound",
    ]
    assert result.merged == ["u_lake__lab.quality", POND_TABLE]
    assert read_quality_rows(warehouse, "u_lake__lab.quality") == to_multiset([])
    assert read_quality_rows(warehouse) == to_multiset([("b", "sound", 1)])


def test_target_schema_mismatch_fails_only_deliveries_to_that_table(
    scenario, warehouse
):
    warehouse.ensure(["u_lake__lab.quality"], StructType.fromDDL("name string"))
    scenario.send("lake", make_report(a=1), namespace_prefix="u_lake__")
    scenario.send("pond", make_report(a=2))
    import_deliveries(scenario.intake(), warehouse)
    assert get_import_statuses(warehouse) == ["unfit_table", "sound"]
    assert read_quality_rows(warehouse) == to_multiset([("a", "pond", 2)])


def test_null_delivery_id_raises(scenario):
    scenario.send("job", make_report(a=1), delivery_id=None)
    with pytest.raises(Exception, match="no delivery_id"):
        scenario.intake()


def test_redelivered_events_do_not_duplicate_source_rows(scenario):
    event = scenario.send("job", make_report(a=1, b=1))
    for i in range(50):
        scenario.resend(event, job_id=f"copy {i}")
    assert to_multiset(scenario.intake().sound_rows().select("job_id")) == {
        ("copy 49",): 2
    }


@pytest.mark.parametrize(
    "policy, expected",
    [
        (ANY_IMPORT_ORDER, [("a", "late", 2)]),
        (LATEST_JOB, [("a", "newest", 1)]),
        (KEEP_HISTORY, [("a", "newest", 1), ("a", "late", 2)]),
    ],
)
@pytest.mark.parametrize("order", [1, -1])
def test_order_independent_policies_give_same_result_in_either_order(
    scenario, warehouse, policy, expected, order
):
    scenario.send("newest", make_report(a=1), completion_time="2025-01-02T00:00-08:00")
    scenario.send("late", make_report(a=2), completion_time="2025-01-02T09:00+02:00")
    for event in scenario.log[::order]:
        import_deliveries(scenario.intake(event, policy=policy), warehouse)
    assert read_quality_rows(warehouse) == to_multiset(expected)


@pytest.mark.parametrize(
    "columns", ["Key int, File string", "Key int, KEY int", "Other int"]
)
def test_importer_rejects_invalid_column_names_or_missing_key(spark, columns):
    with pytest.raises(ValueError, match="Reserved or repeated|not one of"):
        Importer(
            "plates", "plates.txt", "|", StructType.fromDDL(columns), key_column="Key"
        )


def test_declarative_importer_works_without_custom_code(spark, scenario, warehouse):
    schema = StructType.fromDDL("`Plate No.` long, Count date, OK boolean")
    importer = Importer(
        "plates", "plates.txt", "|", schema, key_column="Plate No.", update=True
    )
    specs_df = create_local_df(
        spark, [make_spec("assess", "plates", "lab.plates")], schemas.IMPORTER_SPECS
    )
    scenario.send(
        "j1", ["OK|Plate No.|Count", "no|1|soon", "yes|2|"], suffix="plates.txt"
    )
    scenario.send("j2", ["Plate No.|Count|OK", "01||maybe"], suffix="plates.txt")
    for _ in range(2):
        import_deliveries(
            screen_events(scenario.events, specs_df, scenario.store, importer),
            warehouse,
        )
    assert to_multiset(warehouse.table("u_pond__lab.plates")) == to_multiset(
        [(1, "j2", None, None), (2, "j1", None, True)]
    )


def test_strict_import_records_cast_failure_location_per_rejected_delivery(
    scenario, warehouse
):
    malformed_report = [
        HEADER,
        line("a", "7.9"),
        line("b", " big "),
        line("c", 1, Completeness="?"),
    ]
    event = scenario.resend(scenario.send("sloppy", malformed_report))
    scenario.send("tidy", [HEADER, line("d", None, Completeness="NaN")])
    guarded.import_strictly(*scenario.inputs, warehouse)
    assert get_import_statuses(warehouse) == ["lost_cell", "lost_cell", "sound"]
    assert read_quality_rows(warehouse) == to_multiset([("d", "tidy", None)])
    assert to_multiset(warehouse.table(records.LOST_CELLS)) == to_multiset(
        (delivery_id, "sloppy", event["outputs"][0]["file"], 3, "genome_size", " big ")
        for delivery_id in (0, 1)
    )


def test_invalid_lines_are_quarantined_once_and_existing_rows_are_preserved(
    scenario, warehouse
):
    store_rows(warehouse, [("twice", "old", 1), ("lost", "old", 1)])
    invalid_lines = [
        line(None, "?"),
        line("twice", 2),
        line("twice", "?"),
        line("lost", "?"),
    ]
    scenario.resend(scenario.send("new", [HEADER, *invalid_lines, line("good", 2)]))
    for _ in range(2):
        guarded.import_good_rows(*scenario.inputs, warehouse)
    reasons = ["null_name", "repeated_name", "repeated_name", "lost_cell"]
    assert read_quality_rows(warehouse) == to_multiset(
        [("twice", "old", 1), ("lost", "old", 1), ("good", "new", 2)]
    )
    assert to_multiset(
        warehouse.table(records.QUARANTINED_LINES).drop("file")
    ) == to_multiset(
        ("new", *entry) for entry in zip(range(2, 6), invalid_lines, reasons)
    )


def test_restore_unique_keys_archives_removed_rows_and_is_idempotent(
    scenario, warehouse
):
    scenario.send("early")
    scenario.send("late")
    rows_to_remove = [
        ("a", "late", 2),
        ("a", "late", 1),
        ("a", "early", 9),
        (None, "late", 1),
    ]
    store_rows(warehouse, [*rows_to_remove, ("a", "late", 2), ("b", None, 1)])
    for _ in range(2):
        repairs.restore_unique_keys(warehouse, [POND_TABLE], QUALITY, scenario.events)
        assert read_quality_rows(warehouse) == to_multiset(
            [("a", "late", 2), ("b", None, 1)]
        )
        assert read_quality_rows(warehouse, records.SURPLUS_ROWS) == to_multiset(
            rows_to_remove
        )


def test_purge_withdrawn_archives_removed_rows_and_restores_trusted_rows(
    spark, scenario, warehouse
):
    scenario.send("trusted", make_report(a=1))
    scenario.send("withdrawn", make_report(a=2, b=2), image_digest="bad")
    store_rows(
        warehouse, [("a", "withdrawn", 2), ("b", "withdrawn", 2), ("c", None, 3)]
    )
    withdrawn_version = {"image_digest": "bad", "withdrawn": True}
    versions_df = create_local_df(spark, [withdrawn_version], schemas.IMAGE_VERSIONS)
    repairs.purge_withdrawn(*scenario.inputs, warehouse, [POND_TABLE], versions_df)
    assert read_quality_rows(warehouse) == to_multiset(
        [("a", "trusted", 1), ("c", None, 3)]
    )
    assert read_quality_rows(warehouse, records.WITHDRAWN_ROWS) == to_multiset(
        (name, "withdrawn", 2) for name in "ab"
    )
