"""Tests for scheduled imports: interrupted runs, retries and importer failures."""

import pytest

from quayside import (
    ANY_IMPORT_ORDER,
    QUALITY,
    TAXONOMY,
    Warehouse,
    import_pending,
    run_import,
    run_importers,
    schemas,
)
from quayside.plans.records import UNCLAIMED_EVENTS
from quayside.plans.scheduled import build_import_steps
from quayside.streaming.imports import start_imports
from quayside.streaming.running import Inbox, Schedule
from tests.samples import (
    TAXONOMY_HEADER,
    POND_TABLE,
    read_quality_rows,
    make_report,
    get_import_statuses,
    store_rows,
)
from tests.support import to_multiset

LAKE_TABLE = "u_lake__lab.quality"


@pytest.mark.parametrize("steps_done", [1, 2, 3])
def test_next_run_recovers_from_interruption_at_any_step(
    spark, scenario, warehouse, steps_done
):
    scenario.send("j1", make_report(a=1, b=1))
    scenario.send("j2", make_report(a=2), namespace_prefix="u_lake__")
    steps = build_import_steps(
        scenario.intake(policy=ANY_IMPORT_ORDER), warehouse, parts=2
    )
    for step in steps[:steps_done]:
        step()

    scenario.send("j3", make_report(a=3))
    import_pending(
        *scenario.inputs, Warehouse(spark, warehouse.root, warehouse.database_prefix)
    )
    assert read_quality_rows(warehouse) == to_multiset([("a", "j3", 3), ("b", "j1", 1)])
    assert read_quality_rows(warehouse, LAKE_TABLE) == to_multiset([("a", "j2", 2)])
    assert get_import_statuses(warehouse) == ["sound"] * 3


def test_skips_logged_deliveries_unless_fault_is_in_retry_list(scenario, warehouse):
    early_event = scenario.send("early", None)
    scenario.send("late", make_report(a=2))
    import_pending(*scenario.inputs, warehouse)
    scenario.files[early_event["outputs"][0]["file"]] = make_report(a=1, b=1)

    states_before = warehouse.catalog.describe([POND_TABLE])
    import_pending(*scenario.inputs, warehouse)
    assert warehouse.catalog.describe([POND_TABLE]) == states_before

    import_pending(*scenario.inputs, warehouse, retry=["missing_file"])
    assert read_quality_rows(warehouse) == to_multiset(
        [("a", "late", 2), ("b", "early", 1)]
    )
    assert get_import_statuses(warehouse) == ["missing_file", "sound", "sound"]


def test_all_entry_points_can_write_to_same_table(spark, scenario, warehouse, tmp_path):
    store_rows(warehouse, [("a", "old", 0), ("d", "old", 0)])
    early_event = scenario.send("early", make_report(a=1, b=1))
    late_event = scenario.send("late", make_report(a=2))
    direct_event = scenario.send("direct", make_report(d=3))
    _, *other_inputs = scenario.inputs
    import_pending(scenario.frame_of(late_event), *other_inputs, warehouse)
    metadata = {"deltatable": "lab.quality"}
    run_import(
        lambda: spark, direct_event, metadata, store=scenario.store, warehouse=warehouse
    )
    warehouse.compact(POND_TABLE)
    inbox = Inbox(spark, str(tmp_path / "events"), schemas.JOB_EVENTS)
    inbox.put(scenario.frame_of(early_event))
    schedule = Schedule(str(tmp_path / "progress"))
    start_imports(inbox.stream(), *other_inputs, warehouse, schedule).awaitTermination()
    assert read_quality_rows(warehouse) == to_multiset(
        [("a", "late", 2), ("b", "early", 1), ("d", "direct", 3)]
    )
    assert warehouse.table(POND_TABLE).schema == QUALITY.table_schema


def test_delivery_is_retried_after_incompatible_table_is_dropped(
    spark, scenario, warehouse
):
    warehouse.ensure([POND_TABLE], TAXONOMY.table_schema)
    scenario.send("new", make_report(a=2))
    import_pending(*scenario.inputs, warehouse)
    spark.sql(f"DROP TABLE {warehouse.catalog.sql_name(POND_TABLE)}")
    import_pending(*scenario.inputs, warehouse)
    assert get_import_statuses(warehouse) == ["sound", "unfit_table"]
    assert read_quality_rows(warehouse) == to_multiset([("a", "new", 2)])


def test_importer_failure_does_not_stop_other_importers(scenario, warehouse):
    class FailingTaxonomyStore:
        def open(self, paths_df, suffix):
            if suffix == TAXONOMY.suffix:
                raise PermissionError(suffix)
            return scenario.store.open(paths_df, suffix)

    scenario.send(
        "calls", [TAXONOMY_HEADER, "a,P,S,99,"], suffix=TAXONOMY.suffix, image="call"
    )
    scenario.send("quality", make_report(a=1))
    scenario.send("stray", make_report(a=2), image="unknown")
    warehouses = dict.fromkeys([TAXONOMY, QUALITY], warehouse)
    with pytest.raises(ExceptionGroup) as exc_info:
        run_importers(
            scenario.events,
            scenario.specs,
            FailingTaxonomyStore(),
            warehouses,
            warehouse,
        )
    assert [type(error) for error in exc_info.value.exceptions] == [PermissionError]
    assert read_quality_rows(warehouse) == to_multiset([("a", "quality", 1)])
    unclaimed_df = warehouse.table(UNCLAIMED_EVENTS).select("job_id", "fault")
    assert to_multiset(unclaimed_df) == to_multiset([("stray", "unrouted")])
