"""Generate synthetic, deliberately corrupted input tables for tests.

Names, jobs, files and timestamps are sampled from very small pools, so that key collisions, ties
and shared files are common.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import FloatType, IntegerType

from quayside import QUALITY, TAXONOMY
from quayside.sources.dataset import TABLES
from tests.samples import SPECS, START, make_spec

NAMES = [*(f"bin.{n}" for n in range(24)), "Bin.1", " bin.1"]
NAMES += ["\u00e9", "e\u0301", "\U0001f9a0", "\uff5e"]
JOBS = [*(f"job{n}" for n in range(60)), "", " ", "job\x07"]
PREFIXES = (
    ["u_a__"] * 12 + ["u_b__"] * 8 + ["u_new__", None, "", "U_A__", "u a", "u_a__\n"]
)
IMAGES = (
    ["assess"] * 14
    + ["trial", "call"] * 4
    + ["twice", "tableless", "other", "x", None, ""]
)
DIGESTS = ["old", "new", "new", "newer", "newer", "bad", "unknown", None]
TARGETS = [
    "u_a__lab.quality",
    "u_b__lab.quality",
    "u_a__trial.quality",
    "u_gone__lab.quality",
]
TIMES = [
    *(
        "2025-01-09T23:30Z",
        "2025-01-10 01:30:00+02",
        "2025-01-09T23:30:00.0000009-0000",
    ),
    *(
        "2025-03-09T02:30:00-08:00",
        "2025-02-01T00:00:00.5+18:00",
        "2025-01-20T12:00+0545",
    ),
    *("2025-01-10T00:00:00", "2025-01-10", "2025-02-30T00:00Z", "2025-01-10T24:00Z"),
    *("2025-01-10T00:00+18:01", " 2025-01-10T00:00Z", "2025-01-10T00:00Z\n", "", None),
]
EDGE_CASE_NUMBERS = [
    "",
    '""',
    " ",
    "7.9",
    "-.5",
    ".",
    " +7 ",
    "1e3",
    "1,000",
    "0x10",
    "2147483648",
]
EDGE_CASE_NUMBERS += ["NaN", "-inf", "1e50", "1.5f", "None", "88.1%", '"12"', "-", "0"]
EDGE_CASE_TEXTS = [
    "",
    "None",
    " padded ",
    'say "hi"',
    "back\\slash",
    '"a{0}b"',
    '"""quoted"""',
    "\x01",
]
STORED_TEXTS = [
    None,
    "",
    " ",
    "\u00a0x\u2003",
    "a\tb\nc",
    "a\r\nb",
    '"',
    "\\",
    "\U0001f9a0\x01",
]


def generate_dirty_tables(
    seed: int, num_deliveries: int = 260
) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    quality_files = {
        f"b/{n}/{QUALITY.suffix}": _random_file_lines(rng, QUALITY) for n in range(70)
    }
    taxonomy_files = {
        f"b/{n}/{TAXONOMY.suffix}": _random_file_lines(rng, TAXONOMY) for n in range(14)
    }
    lines_by_path = (
        quality_files
        | taxonomy_files
        | {f"b/0/{QUALITY.suffix}.gz": ["x"], "b/0/run.log": ["x"]}
    )
    return {
        "job_events": _random_events(
            rng, num_deliveries, list(quality_files)[2:], list(taxonomy_files)[1:]
        ),
        "stored_files": [
            _random_stored_file(rng, path)
            for path in lines_by_path
            if rng.random() > 0.05
        ],
        "file_lines": [
            {"file": path, "line_no": line_no, "line": line}
            for path, lines in lines_by_path.items()
            for line_no, line in zip(
                sorted(rng.sample(range(-5, 50_000), len(lines))), lines
            )
        ],
        "job_inputs": [
            {
                "job_id": rng.choice(JOBS),
                "input_file": f"in.d/{rng.choice(NAMES)}{extension}",
            }
            for extension in [".fna", ".fa.gz", ".gz", ""] * 150
        ],
        "genome_quality": (
            quality_rows := [_random_typed_row(rng) for _ in range(140)]
            + _random_small_tables(rng)
        ),
        "quality_updates": [_random_typed_row(rng) for _ in range(40)]
        + _random_small_tables(rng)
        + quality_rows[-9:],
        "quality_replica": [
            _perturb_row(rng, row) for row in quality_rows[5:-3] + quality_rows[10:15]
        ],
        "importer_specs": [
            *SPECS,
            make_spec("trial", QUALITY.module, "trial.quality"),
            make_spec("twice", QUALITY.module, "lab.quality", "one.yaml"),
            make_spec("twice", QUALITY.module, "no-table", "two.yaml"),
            make_spec("tableless", QUALITY.module, ""),
            make_spec("other", "importers.other", "lab.other"),
            {"spec_file": "empty.yaml"},
        ],
        "image_versions": [
            _make_version("old", ["Name", "Total_Contigs", "Unknown", None], None),
            _make_version("new", None, False),
            _make_version("newer", [], False),
            _make_version("bad", [], True),
        ],
    }


def write_tables(tables: dict[str, list[dict]], output_dir: Path) -> str:
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_version(digest, absent_columns, withdrawn) -> dict:
    labels = {"image_digest": digest, "image": "assess", "version_label": f"v-{digest}"}
    return labels | {"absent_columns": absent_columns, "withdrawn": withdrawn}


def _random_timestamp(rng):
    return START + timedelta(
        days=rng.choice([0, 21, 36, 60]), minutes=30 * rng.randrange(5)
    )


def _random_stored_file(rng, path) -> dict:
    checksum = rng.choice(["a", "a", "b", None])
    return {
        "file": path,
        "size_bytes": 1,
        "crc64nvme": checksum,
        "modified_at": _random_timestamp(rng),
    }


def _random_events(rng, count, quality_paths, taxonomy_paths) -> list[dict]:
    events = []
    for delivery_id in rng.sample(range(-10, 1000), count):
        paths = rng.choices(quality_paths, k=rng.choice([0, 1, 1, 1, 1, 1, 2, 2, 3]))
        paths += rng.choices(
            [*taxonomy_paths, "b/0/run.log", None], k=rng.choice([1, 1, 2])
        )
        outputs = [
            {"file": path, "crc64nvme": rng.choice(["a", "a", None])} for path in paths
        ]
        payload = {
            "job_id": rng.choice(JOBS),
            "outputs": rng.choice(
                [outputs] * 20 + [[None, *outputs, *outputs], [None], [], None]
            ),
            "namespace_prefix": rng.choice(PREFIXES),
            "image": rng.choice(IMAGES),
            "image_digest": rng.choice(DIGESTS),
            "input_file_count": rng.choice([None, -1, 0, 1, 2, 3, 4]),
            "output_file_count": rng.choice([None, 0, len(outputs), len(outputs)]),
            "completion_time": rng.choice(TIMES),
        }
        if events and rng.random() < 0.35:
            changed_fields = rng.sample(sorted(payload), rng.choice([0, 0, 1, 2]))
            payload = rng.choice(events) | {
                field: payload[field] for field in changed_fields
            }
        events.append(
            payload
            | {"delivery_id": delivery_id, "delivered_at": _random_timestamp(rng)}
        )
    return events


def _random_file_lines(rng, importer) -> list[str]:
    names = importer.columns.names
    separator = importer.separator
    edge_case_headers = [
        rng.sample(names, len(names)),
        ["job_id", *names, ""],
        [name for name in names if name != "Total_Contigs"],
        [*names, names[1]],
        ["name", *names[1:]],
    ]
    header = rng.choice([names] * 12 + edge_case_headers)
    rows = [[rng.choice([name] * 30 + [f'"{name}"']) for name in header]]
    for _ in range(rng.choice([0, 1, 2, 3, 3, 4, 7])):
        cells = [_cell(rng, importer, name) for name in header]
        rows.append(rng.choice([cells] * 20 + [cells[:3], [*cells, "surplus"], header]))
    lines = [separator.join(row) for row in rows]
    lines.insert(rng.randrange(len(lines)), rng.choice(["", " \t ", "\x1f"]))
    return rng.choice([lines] * 20 + [[], [" "]])


def _cell(rng, importer, column) -> str:
    if column == "Name":
        return rng.choice([*NAMES, ""])
    if column == "Species":
        return rng.choice(["one", "two", "One", ""])
    if column.lower() not in [field.name for field in importer.measures]:
        return rng.choice(EDGE_CASE_TEXTS).format(importer.separator)
    return rng.choice(
        EDGE_CASE_NUMBERS if rng.random() < 0.05 else ["100", "100", "101", "102", "90"]
    )


def _random_typed_row(
    rng, table=None, names=(*NAMES, None, None, "", " ", "a\u200b")
) -> dict:
    row = {
        "target_table": table or rng.choice(TARGETS),
        "name": rng.choice(names),
        "job_id": rng.choice([None, "older", *(JOBS[:1] if table else JOBS[:12])]),
    }
    for field in QUALITY.table_schema[2:]:
        if field.dataType == FloatType():
            edge_cases = [None, math.nan, math.inf, -math.inf, -1.0, 0.0]
            row[field.name] = rng.choice([1.5, 5.0, 50.0, 90.0, 95.0] * 8 + edge_cases)
        elif field.dataType == IntegerType():
            edge_cases = [None, 0, -(2**31), 2**31 - 1]
            row[field.name] = rng.choice([100] * 20 + [101, 102] * 4 + edge_cases)
        else:
            row[field.name] = rng.choice(STORED_TEXTS)
    return row


def _random_small_tables(rng) -> list[dict]:
    """Generate tables of up to four rows, many of which can be merged unambiguously."""
    return [
        _random_typed_row(rng, f"u_small__lab.t{table_index}", ["a", "b", "c", None])
        for table_index in range(14)
        for _ in range(rng.randrange(5))
    ]


def _perturb_row(rng, row) -> dict:
    close_value, distant_value = (
        (row["completeness"] or 0) * factor for factor in (1 + 4e-7, 1 + 4e-6)
    )
    overrides = [
        {"completeness": close_value},
        {"completeness": distant_value},
        {"job_id": "x", "contig_n50": None},
    ]
    return row | rng.choice([{}] * 8 + overrides)
