"""End-to-end CLI tests, from YAML specs, JSON events and files on disk to output tables."""

import json
import uuid
from pathlib import Path

import pytest

from quayside import TAXONOMY
from quayside.cli import main
from quayside.jobs import JOBS
from quayside.plans.records import UNCLAIMED_EVENTS
from tests.samples import (
    TAXONOMY_HEADER,
    read_quality_rows,
    make_report,
    get_import_statuses,
    write_file,
)
from tests.support import to_multiset

SPECS_DIR = Path(__file__).parent.parent / "examples" / "specs"


@pytest.mark.parametrize("command", ["import", "stream"])
def test_each_run_imports_only_new_events(
    spark, scenario, warehouse, tmp_path, command
):
    def run_cli(*events):
        for path, lines in scenario.files.items():
            write_file(tmp_path, path, lines)
        json_lines = [json.dumps(event, default=str) for event in events]
        write_file(tmp_path, f"events/{uuid.uuid4()}.json", json_lines)
        options = {
            "events": tmp_path / "events",
            "specs": SPECS_DIR,
            "base-uri": tmp_path,
            "warehouse": warehouse.root,
            "database-prefix": warehouse.database_prefix,
            **({"checkpoint": tmp_path / "checkpoint"} if command == "stream" else {}),
        }
        main(
            [command, *(f"--{name}={value}" for name, value in options.items())], spark
        )

    quality_image = "registry.example/genome-quality"
    taxonomy_image = "registry.example/taxon-caller"
    run_cli(
        scenario.send("j1", make_report(a=1, b=1), image=quality_image),
        scenario.send(
            "j2",
            [TAXONOMY_HEADER, "a,P,S,99,"],
            suffix=TAXONOMY.suffix,
            image=taxonomy_image,
        ),
    )
    event = scenario.send("j3", make_report(a=3), image=quality_image)
    run_cli(
        {
            "id": "j3",
            **{
                field: event[field]
                for field in ("outputs", "namespace_prefix", "image")
            },
        }
    )
    # Simulate an event truncated by a partial write.
    write_file(tmp_path, "events/broken.json", ['{"id": "j4", "outp'])
    run_cli()
    rows = read_quality_rows(warehouse, "u_pond__imports.genome_quality")
    assert rows == to_multiset([("a", "j3", 3), ("b", "j1", 1)])
    assert warehouse.table("u_pond__imports.taxonomy_calls").count() == 1
    assert get_import_statuses(warehouse) == ["sound"] * 3
    assert warehouse.table(UNCLAIMED_EVENTS).first().unparsed == '{"id": "j4", "outp'


def test_run_command_writes_job_output(spark, dirty_dir, tmp_path):
    main(
        ["run", "route_events", dirty_dir, "--output", str(tmp_path / "result")], spark
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert to_multiset(result_df) == to_multiset(JOBS["route_events"](spark, dirty_dir))


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS) and all(descriptions.values())


@pytest.mark.parametrize(
    "name", ["quayside:Warehouse", "quayside:NOTHING", "no_such:NAME"]
)
def test_invalid_importer_exits_with_usage_error(name, capsys):
    with pytest.raises(SystemExit):
        main(["import", "--events=e", "--specs=s", f"--importer={name}"])
    assert name in capsys.readouterr().err
