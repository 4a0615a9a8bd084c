"""Tests for reading and writing files on disk."""

import csv
import gzip
import math

import pytest

from quayside import (
    QUALITY,
    FolderStore,
    read_delimited_files,
    read_specs,
    screen_events,
)
from quayside.sources.export import read_export, write_export
from quayside.sources.folders import Folder
from tests.samples import make_report, write_file
from tests.support import to_multiset, configured, create_df, records


@pytest.fixture
def read(spark, tmp_path):
    def read_files(*paths, separator=","):
        df = read_delimited_files(spark, paths, str(tmp_path), ["A", "B"], separator)
        return df.select("file", "line_no", "a", "b")

    return read_files


def test_resolves_columns_from_each_file_header(tmp_path, read):
    files = {
        "b/plain": ["A,B", "1,2", "A,B"],
        "b/turned": ["", " ", "B,extra,A", '"x,y",z, 1 ', "short", '"",2,3,4'],
        "c/doubled": ["A,B,A", "1,2,3"],
        "c/header only": ["A,B"],
        "empty": [],
    }
    assert to_multiset(
        read(*(write_file(tmp_path, *file) for file in files.items()))
    ) == to_multiset(
        [
            ("b/plain", 2, "1", "2"),
            ("b/plain", 3, "A", "B"),
            ("b/turned", 4, " 1 ", "x,y"),
            ("b/turned", 5, None, "short"),
            ("b/turned", 6, "3", None),
            ("c/doubled", 2, None, "2"),
        ]
    )


def test_paths_are_treated_literally_and_deduplicated(tmp_path, read):
    paths = [
        "b/run[1]/f",
        "b/a b+c/100%20/f",
        "b/*/f",
        "b/{x,y}",
        "b/_tmp/f",
        "b/k=1/f",
        "b/j=2/f",
    ]
    for path in [*paths, "b/run1/f", "b/x"]:
        write_file(tmp_path, path, ["A\tB", f"{path}\t"])
    assert to_multiset(read(*paths, *paths, separator="\t")) == to_multiset(
        (p, 2, p, None) for p in paths
    )


def test_supports_crlf_bom_and_gzip(tmp_path, read):
    write_file(tmp_path, "b/windows", ["\ufeffA,B", "1,2"], line_end="\r\n")
    (tmp_path / "b/packed.gz").write_bytes(gzip.compress(b"A,B\n1,2"))
    assert to_multiset(read("b/windows", "b/packed.gz").drop("file")) == {
        (2, "1", "2"): 2
    }


def test_preserves_line_numbers_across_input_splits(spark, tmp_path, read):
    line_numbers = range(2, 25_000)
    write_file(
        tmp_path, "b/large", ["B,A", *(f"x,{line_no}" for line_no in line_numbers)]
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert to_multiset(read("b/large")) == to_multiset(
            ("b/large", n, str(n), "x") for n in line_numbers
        )


def test_small_files_on_mounted_filesystem_are_looked_up_on_executors(
    tmp_path, read, monkeypatch
):
    monkeypatch.setattr(
        Folder, "has_file", lambda *_: pytest.fail("Looked up outside a task")
    )
    paths = [
        write_file(tmp_path, f"b/{index}/f", ["A,B", "1,2"]) for index in range(50)
    ]
    assert to_multiset(read(*paths)) == to_multiset(
        (path, 2, "1", "2") for path in paths
    )


def test_direct_task_reads_match_spark_reader(spark, tmp_path, monkeypatch):
    def read_store(store):
        listing_df, lines_df = store.open(paths_df, "")
        return to_multiset(listing_df), to_multiset(
            lines_df.withColumn("line", lines_df.line.cast("binary"))
        )

    # Synthetic file contents, one of which is deliberately invalid UTF-8.
    contents = {
        "empty": b"",
        "blank": b"\n\n",
        "open é": b"a\r\n\rb",
        "broken": b"\xff\n\0\n",
    }
    contents |= {"marked": b"\xef\xbb\xbfa\n", "_hidden": b"a\n"}
    contents["split"] = b"".join(b"%d\n" % number for number in range(10_000))
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    paths_df = create_df(spark, "file string", zip([*contents, "gone", "./blank"]))
    direct_result = read_store(FolderStore(f"file://{tmp_path}"))
    assert [rows.total() for rows in direct_result] == [7, 10_007]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert (
            read_store(FolderStore(str(tmp_path), small_file_bytes=100))
            == direct_result
        )
    monkeypatch.setattr(FolderStore, "_mount_point", lambda *_: None)
    assert read_store(FolderStore(str(tmp_path), paths_per_scan=5)) == direct_result


def test_missing_file_raises_error_with_path(tmp_path, read):
    with pytest.raises(FileNotFoundError, match="b/gone$"):
        read(write_file(tmp_path, "b/there", ["A,B"]), "b/gone")


def test_lists_only_regular_files_under_base_directory(spark, tmp_path):
    for path in [
        "outside",
        "base/b/fine",
        "base/b/_hidden",
        "base/b/a:b",
        "base/b/folder/f",
    ]:
        write_file(tmp_path, path, ["A"])
    requested_paths = [
        "b/fine",
        "b/_hidden",
        "b/a:b",
        "b/folder",
        "b/../../outside",
        "/b/fine",
    ]
    requested_paths += ["../outside"]
    store = FolderStore(str(tmp_path / "base"), paths_per_scan=3)
    listing_df = store.open(
        create_df(spark, "file string", zip(requested_paths)), ""
    ).listing
    assert dict(listing_df.collect()) == {
        "b/fine": True,
        "b/_hidden": False,
        "b/a:b": False,
    }


def test_reports_unreadable_file_fault_when_spark_cannot_read_path(scenario, tmp_path):
    for prefix in ("10:30_", "_", ""):
        event = scenario.send("job", None, suffix=prefix + QUALITY.suffix)
        write_file(tmp_path, event["outputs"][0]["file"], make_report(a=1))
    intake = screen_events(
        scenario.events, scenario.specs, FolderStore(str(tmp_path)), QUALITY
    )
    assert to_multiset(intake.deliveries.select("fault")) == {
        ("unreadable_file",): 2,
        (None,): 1,
    }


def test_preserves_carriage_return_within_field(tmp_path, read):
    path = write_file(tmp_path, "b/f", ["A,B", "1,x\ry"], line_end="\r\n")
    assert to_multiset(read(path)) == to_multiset([(path, 2, "1", "x\ry")])


# Synthetic strings that delimited formats commonly corrupt.
EDGE_CASE_STRINGS = [
    " pad ",
    "a\tb",
    'say "hi"',
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r",
    " ",
    "\\",
]
EDGE_CASE_STRINGS += [
    '\\"',
    "#comment",
    "\x00",
    "a\x00\x01",
    "\ufeffx",
    "\U0001f9a0",
    "null",
    "x" * 100_000,
]


def test_export_round_trips_through_spark_and_python_csv_readers(spark, tmp_path):
    schema = "target_table string, name string, x float, note string"
    rows = [("db.a", text, 0.5, text) for text in [*EDGE_CASE_STRINGS, "name"]]
    rows += [
        ("db.b", None, x, None) for x in (None, None, math.nan, math.inf, -math.inf)
    ]
    df = create_df(spark, schema, [*rows, ("db.b", "", 1.0, "")])
    export_dir = tmp_path / "export"
    write_export(df, str(export_dir))

    assert to_multiset(read_export(spark, str(export_dir), df.schema)) == to_multiset(
        [*rows, ("db.b", None, 1.0, None)]
    )
    (csv_path,) = export_dir.glob("target_table=db.a/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        header, *csv_rows = csv.reader(csv_file, delimiter="\t")
    assert header == ["name", "x", "note"]
    assert to_multiset(csv_rows) == to_multiset(
        (text, "0.5", text) for text in [*EDGE_CASE_STRINGS, "name"]
    )


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_export(create_df(spark, "n int", [(1,)]), str(tmp_path))


def test_reads_specs_without_type_coercion(spark, tmp_path):
    lines = [
        "name: no",
        "py_module: m",
        "image: i",
        "importer_meta:",
        "  deltatable: 1.10",
    ]
    write_file(tmp_path, "full.yaml", lines)
    write_file(tmp_path, "bare.yml", ["image: j", "py_module:"])
    write_file(tmp_path, "notes.txt", ["not a spec"])
    assert [
        tuple(row.values()) for row in records(read_specs(spark, str(tmp_path)))
    ] == [
        ("bare.yml", None, None, "j", []),
        ("full.yaml", "no", "m", "i", [{"key": "deltatable", "value": "1.10"}]),
    ]


@pytest.mark.parametrize(
    "text", ["- a list", "image: [", "image: [a, b]", "importer_meta: x"]
)
def test_malformed_spec_raises_error_with_filename(spark, tmp_path, text):
    write_file(tmp_path, "broken.yaml", [text])
    with pytest.raises(ValueError, match="broken.yaml"):
        read_specs(spark, str(tmp_path))
