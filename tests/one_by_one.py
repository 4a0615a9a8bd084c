"""A slow, pure-Python reference implementation that imports deliveries sequentially."""

import csv
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.types import FloatType, IntegerType

from quayside import QUALITY
from quayside.sources.dataset import TABLES

_PADDING = "".join(map(chr, range(0x21)))


def parse_cell(text, data_type):
    if text is None or data_type not in (IntegerType(), FloatType()):
        return text
    text = text.strip(_PADDING).lower()
    if data_type == IntegerType():
        match = re.fullmatch(r"([+-]?)(?=.)([0-9]*)(\.[0-9]*)?", text)
        number = match and int(f"{match[1]}0{match[2]}")
        return number if match and -(2**31) <= number < 2**31 else None
    if re.fullmatch(r"nan|[+-]?inf(inity)?", text):
        return float(text)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[fd]?", text):
        with np.errstate(over="ignore"):
            return float(np.float32(text.rstrip("fd")))
    return None


def read_tables(input_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()
        for name in TABLES
    }


def read_reports(file_lines) -> dict[str, list[list[str]]]:
    """Parse each report into rows of cells, header first, keyed by file path."""
    reports = defaultdict(list)
    for row in sorted(file_lines, key=lambda row: row["line_no"]):
        if row["file"].endswith(QUALITY.suffix) and row["line"].strip(_PADDING):
            reports[row["file"]].append(next(csv.reader([row["line"]], delimiter="\t")))
    return reports


def deliveries(tables):
    """Yield ``(event, table, rows)`` for each readable quality delivery, in arrival order."""
    reports = read_reports(tables["file_lines"])
    stored_paths = {row["file"] for row in tables["stored_files"]}
    for event in sorted(
        tables["job_events"], key=lambda e: (e["delivered_at"], e["delivery_id"])
    ):
        table = _target(event, tables["importer_specs"])
        output_paths = {
            entry["file"] for entry in event["outputs"] or [] if entry and entry["file"]
        }
        paths = {path for path in output_paths if path.endswith(QUALITY.suffix)}
        headers = {tuple(reports[path][0]) for path in paths if reports[path]}
        if table and paths <= stored_paths and len(headers) == 1:
            (header,) = headers
            if all(header.count(name) == 1 for name in QUALITY.columns.names):
                raw_rows = (
                    dict(zip(header, cells))
                    for path in paths
                    for cells in reports[path][1:]
                )
                yield event, table, [
                    _parse_row(raw_row, event["job_id"]) for raw_row in raw_rows
                ]


def import_all(tables, check_names: bool) -> tuple[list[tuple], set[int]]:
    """Return the final rows, prefixed by table, and IDs of deliveries rejected for invalid names."""
    warehouse, rejected_ids = defaultdict(list), set()
    for row in tables["genome_quality"]:
        warehouse[row["target_table"]].append(
            tuple(row[n] for n in QUALITY.table_schema.names)
        )
    for event, table, rows in deliveries(tables):
        existing_names = {row[0] for row in warehouse[table]} - {None}
        name_counts = Counter(row[0] for row in rows)
        duplicates = {name for name, count in name_counts.items() if count > 1}
        if duplicates & existing_names or (
            check_names and (duplicates or None in name_counts)
        ):
            rejected_ids.add(event["delivery_id"])
            continue
        updates = {row[0]: row for row in rows if row[0] in existing_names}
        warehouse[table] = [updates.get(row[0], row) for row in warehouse[table]]
        warehouse[table] += [row for row in rows if row[0] not in existing_names]
    return [
        (table, *row) for table, rows in warehouse.items() for row in rows
    ], rejected_ids


def _target(event, specs):
    matching = [
        s
        for s in specs
        if event["image"] is not None and s.get("image") == event["image"]
    ]
    if len(matching) != 1 or matching[0]["py_module"] != QUALITY.module:
        return None
    table_names = [
        e["value"]
        for e in matching[0]["importer_meta"] or []
        if e["key"] == "deltatable"
    ]
    if not (table_names and table_names[0] and event["namespace_prefix"]):
        return None
    table = event["namespace_prefix"] + table_names[0]
    return table if re.fullmatch(r"[a-z0-9_]+\.[a-z0-9_]+", table) else None


def _parse_row(raw_row, job_id) -> tuple:
    name, *values = (
        parse_cell(raw_row.get(f.name) or None, f.dataType) for f in QUALITY.columns
    )
    return name, job_id, *values
