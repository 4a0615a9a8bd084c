"""Tests for quarantining invalid events and stored rows."""

import math

from quayside import QUALITY, schemas
from quayside.plans import records, validation
from quayside.sources.frames import create_local_df
from tests.samples import POND_TABLE, make_table_row
from tests.support import to_multiset


def test_stores_valid_events_unchanged_and_quarantines_invalid_events(
    scenario, warehouse
):
    file_counts = {"input_file_count": 1, "output_file_count": 1}
    valid_event = scenario.send(
        "job", None, completion_time="2025-01-01T00:00Z", **file_counts
    )
    scenario.resend(valid_event, image="\t", output_file_count=2)
    validation.validate_and_store_events(scenario.events, warehouse)
    assert (
        warehouse.table(records.VALID_EVENTS).collect()
        == scenario.frame_of(valid_event).collect()
    )
    quarantined_df = warehouse.table(records.QUARANTINED_EVENTS).select(
        "delivery_id", "problems"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [(1, "blank_image,control_char,output_count")]
    )


def test_quarantines_invalid_rows_with_target_table_and_violated_rules(
    spark, warehouse
):
    valid_row = make_table_row(
        "fine", "job", Completeness=math.nan, Additional_Notes="two\nlines"
    )
    invalid_rows = [
        make_table_row(" ", "job", 0),
        make_table_row("a", "job", None, Additional_Notes="\r"),
    ]
    rows = [{"target_table": POND_TABLE, **row} for row in (valid_row, *invalid_rows)]
    schema = schemas.prepend_table_field(QUALITY.table_schema)
    validation.quarantine_rows(create_local_df(spark, rows, schema), warehouse)
    quarantined_df = records.read_records(warehouse, records.QUARANTINED_ROWS)
    assert to_multiset(
        quarantined_df.select("target_table", "name", "problems")
    ) == to_multiset(
        [
            (POND_TABLE, " ", "blank_name,below_minimum"),
            (POND_TABLE, "a", "control_char,missing_measure"),
        ]
    )
