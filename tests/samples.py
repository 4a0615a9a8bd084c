"""Builders for synthetic test events, reports and table rows."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

from quayside import (
    ARRIVAL_ORDER,
    QUALITY,
    TAXONOMY,
    TableStore,
    schemas,
    screen_events,
)
from quayside.plans.records import IMPORT_LOG
from quayside.sources.frames import create_local_df
from tests.support import to_multiset, records

START = datetime(2025, 1, 10, tzinfo=UTC)
TENANT = "u_pond__"
POND_TABLE = "u_pond__lab.quality"
HEADER = "\t".join(QUALITY.columns.names)
TAXONOMY_HEADER = ",".join(TAXONOMY.columns.names)

DEFAULT_CELLS = {
    "Completeness": 96.5,
    "Contamination": 1.25,
    "Completeness_Model_Used": "general",
    "Translation_Table_Used": 11,
    "Coding_Density": 0.875,
    "Contig_N50": 52_000,
    "Average_Gene_Length": 310.5,
    "Genome_Size": 3_200_000,
    "GC_Content": 0.5,
    "Total_Coding_Sequences": 3_006,
    "Total_Contigs": 120,
    "Max_Contig_Length": 210_000,
    "Additional_Notes": None,
}


def make_spec(image, module, table_name, spec_file=None) -> dict:
    metadata = [{"key": "deltatable", "value": table_name}]
    file = spec_file or f"{image}.yaml"
    return {
        "spec_file": file,
        "py_module": module,
        "image": image,
        "importer_meta": metadata,
    }


SPECS = [
    make_spec("assess", QUALITY.module, "lab.quality"),
    make_spec("call", TAXONOMY.module, "lab.calls"),
]


def line(name, size=3_200_000, **overrides) -> str:
    """Build a tab-separated report line. Most tests distinguish results by genome ``size``."""
    row = {"Name": name, **DEFAULT_CELLS, "Genome_Size": size, **overrides}
    return "\t".join("" if cell is None else str(cell) for cell in row.values())


def make_report(**sizes) -> list[str]:
    """Build the lines of a report: a header followed by one row per genome name."""
    return [HEADER, *(line(name, size) for name, size in sizes.items())]


def make_table_row(name, job, size=3_200_000, **overrides) -> dict:
    """Build the typed table row that corresponds to the output of :func:`line`."""
    row = {
        "Name": name,
        "job_id": job,
        **DEFAULT_CELLS,
        "Genome_Size": size,
        **overrides,
    }
    return {column.lower(): cell for column, cell in row.items()}


def store_rows(warehouse, rows, table=POND_TABLE, policy=ARRIVAL_ORDER) -> None:
    """Create a quality table from ``(name, job, size)`` tuples."""
    table_rows = ({"target_table": table, **make_table_row(*row)} for row in rows)
    schema = schemas.prepend_table_field(policy.table_schema(QUALITY))
    warehouse.overwrite(create_local_df(warehouse.spark, table_rows, schema), [table])


def read_quality_rows(warehouse, table=POND_TABLE):
    """Read a quality table as a multiset of ``(name, job, size)`` tuples."""
    return to_multiset(warehouse.table(table).select("name", "job_id", "genome_size"))


def get_import_statuses(warehouse) -> list[str]:
    """Return the statuses in the import log, ordered by delivery ID."""
    log_rows = records(warehouse.table(IMPORT_LOG))
    return [
        status
        for _, status in sorted((row["delivery_id"], row["status"]) for row in log_rows)
    ]


def write_file(base_dir: Path, path: str, lines, line_end="\n") -> str:
    file = base_dir / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes("".join(text + line_end for text in lines).encode())
    return path


class Scenario:
    """An in-memory event log and object store that a test populates incrementally."""

    def __init__(self, spark):
        self.spark = spark
        self.files: dict[str, list[str]] = {}
        self.log: list[dict] = []
        self.specs = create_local_df(spark, SPECS, schemas.IMPORTER_SPECS)

    def send(self, job, *files, suffix=QUALITY.suffix, **overrides) -> dict:
        """Store the files and log an event listing them. A None file is listed but not stored."""
        paths = [f"out/{len(self.log)}/{index}/{suffix}" for index in range(len(files))]
        self.files |= {
            path: lines for path, lines in zip(paths, files) if lines is not None
        }
        outputs = [{"file": path} for path in paths]
        event = {
            "job_id": job,
            "outputs": outputs,
            "namespace_prefix": TENANT,
            "image": "assess",
        }
        return self.resend(event, **overrides)

    def resend(self, event, **overrides) -> dict:
        delivery_id = len(self.log)
        arrival = {
            "delivery_id": delivery_id,
            "delivered_at": START + timedelta(hours=delivery_id),
        }
        self.log.append(event | arrival | overrides)
        return self.log[-1]

    def frame_of(self, *events):
        return create_local_df(self.spark, events, schemas.JOB_EVENTS)

    @property
    def events(self):
        return self.frame_of(*self.log)

    @property
    def store(self) -> TableStore:
        listing = ({"file": path} for path in self.files)
        line_rows = (
            {"file": path, "line_no": line_no, "line": text}
            for path, lines in self.files.items()
            for line_no, text in enumerate(lines, 1)
        )
        return TableStore(
            create_local_df(self.spark, listing, schemas.STORED_FILES),
            create_local_df(self.spark, line_rows, schemas.FILE_LINES),
        )

    @property
    def inputs(self) -> tuple:
        """The leading positional arguments shared by all import plans."""
        return self.events, self.specs, self.store, QUALITY

    def intake(self, *events, **options):
        """Screen ``events`` for quality deliveries, defaulting to the full event log."""
        events_df = self.frame_of(*events or self.log)
        return screen_events(events_df, self.specs, self.store, QUALITY, **options)
