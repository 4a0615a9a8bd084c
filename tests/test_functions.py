"""Tests for column functions, using explicit cases and the standard library as a reference."""

import csv
import io
import itertools
import math
import sys
import unicodedata
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, FloatType, IntegerType, StructField

from quayside.functions import cells, checks, numbers, text, times
from tests.one_by_one import parse_cell
from tests.support import comparable, configured, evaluate_expression, create_df

# Each example is a whole column, since a Spark job per value would take too long.
column_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def column_strategy(elements):
    return st.lists(elements, min_size=60, max_size=200)


@pytest.fixture(scope="module")
def value(spark):
    return col("value")


def make_value_field(data_type: str) -> StructField:
    return StructField("value", DataType.fromDDL(data_type))


def assert_expression_results(spark, expression, cases: dict, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_split_cells_unquotes_only_fully_quoted_cells(spark, value):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '5" nail, "x" ,back\\,slash': ['5" nail', ' "x" ', "back\\", "slash"],
        '""""': ['"'],
    }
    assert_expression_results(spark, cells.split_cells(value, ","), cases)


@pytest.mark.parametrize("separator", ["\t", ",", "|"])
@column_test_settings
@given(
    rows=column_strategy(
        st.lists(st.text('ab \t,|"\\', max_size=5), min_size=2, max_size=5)
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, value, separator, rows):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(rows)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate_expression(spark, cells.split_cells(value, separator), lines) == rows
    )


def test_split_cells_handles_very_long_quoted_cell(spark, value):
    line = '"' + 'ab"",' * 100_000 + '",end'
    assert evaluate_expression(spark, cells.split_cells(value, ","), [line]) == [
        ['ab",' * 100_000, "end"]
    ]


@pytest.mark.parametrize("separator", ["", "::", '"'])
def test_split_cells_rejects_invalid_separators(value, separator):
    with pytest.raises(ValueError, match="separator"):
        cells.split_cells(value, separator)


def test_header_must_contain_each_column_exactly_once(spark, value):
    headers = [["A", "B"], ["x", "B", "A"], ["A", "B", "A"], ["a", "B"], [], None]
    positions = evaluate_expression(
        spark, cells.column_positions(value, "AB"), headers, "array<string>"
    )
    missing = evaluate_expression(
        spark, cells.missing_columns(value, "AB"), headers, "array<string>"
    )
    assert positions == [
        [0, 1],
        [2, 1],
        [None, 1],
        [None, 1],
        [None, None],
        [None, None],
    ]
    assert missing == [[], [], ["A"], ["A"], ["A", "B"], ["A", "B"]]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_cast_truncates_fractions_and_nulls_invalid_values(spark, value, ansi):
    valid_cases = {
        " +7\t": 7,
        "-7.9": -7,
        "11.": 11,
        ".5": 0,
        ".": 0,
        "-2147483648.9": -(2**31),
    }
    invalid_inputs = [
        "-",
        "1e3",
        "1,000",
        "0x10",
        "2147483648",
        " ",
        "1.2.3",
        "7\x7f",
        "\u0667",
        None,
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            spark,
            numbers.try_cast_cell(value, IntegerType()),
            valid_cases | dict.fromkeys(invalid_inputs),
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_float_cast_accepts_decimals_and_infinities(spark, value, ansi):
    valid_cases = {
        "1.5F": 1.5,
        " .5e1d ": 5.0,
        "2.": 2.0,
        "1e50": math.inf,
        "-INF": -math.inf,
    }
    invalid_inputs = ["97,3", "88.1%", "None", ".", "0x1p3", "-nan", "1e", None]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            spark,
            numbers.try_cast_cell(value, FloatType()),
            valid_cases | dict.fromkeys(invalid_inputs),
        )


@pytest.mark.parametrize("data_type", [IntegerType(), FloatType()])
def test_try_cast_cell_matches_python_reference_and_non_ansi_cast(
    spark, value, data_type
):
    tokens = ["", " ", "-", "+", "0", "37", ".", "e", "f", "nan", "Infinity"]
    inputs = sorted({"".join(parts) for parts in itertools.product(tokens, repeat=4)})
    actual = evaluate_expression(spark, numbers.try_cast_cell(value, data_type), inputs)
    assert [*map(comparable, actual)] == [
        comparable(parse_cell(s, data_type)) for s in inputs
    ]
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        non_ansi_results = evaluate_expression(spark, value.cast(data_type), inputs)
    assert [*map(comparable, actual)] == [*map(comparable, non_ansi_results)]


def test_is_close_matches_math_isclose(spark):
    values = [
        0.0,
        1e-13,
        1.0,
        1.0000005,
        1.00001,
        -1.0,
        1.7e308,
        -1.7e308,
        math.nan,
        None,
    ]
    pairs = list(itertools.product([*values, math.inf, -math.inf], repeat=2))
    is_close = numbers.is_close(col("a"), col("b"), 1e-6, 1e-12)
    for a, b, actual in (
        create_df(spark, "a double, b double", pairs).select("*", is_close).collect()
    ):
        if None in (a, b):
            assert actual is (a is b)
        else:
            assert actual is math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-12)


def test_whitespace_handling_matches_str_strip(spark, value):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    inputs = [
        s
        for pad in [*whitespace, "\u200b", "\ufeff", ""]
        for s in (pad, f"{pad}a{pad}b{pad}\n")
    ]
    assert evaluate_expression(spark, text.strip_to_null(value), inputs) == [
        s.strip() or None for s in inputs
    ]
    assert evaluate_expression(spark, text.is_blank(value), inputs) == [
        not s.strip() for s in inputs
    ]


@column_test_settings
@given(
    texts=column_strategy(
        st.text("a \t\n\x00\x7f\u200b\ue000\u0378\U0001f9a0", max_size=6)
    )
)
def test_control_char_position_detects_unicode_category_c(spark, value, texts):
    def find_first_control_char(sample):
        is_control = (unicodedata.category(c)[0] == "C" and c != "\t" for c in sample)
        return next(itertools.compress(itertools.count(), is_control), -1)

    actual = evaluate_expression(
        spark, text.control_char_position(value, allowed="\t"), [*texts, None]
    )
    assert actual == [*map(find_first_control_char, texts), None]


def test_spark_and_python_table_name_validation_agree(spark, value):
    invalid_names = [
        "a",
        "a.",
        "a.b.c",
        "A.b",
        "a.b\n",
        "a b.c",
        "a.b; drop",
        "a`.b",
        "",
        None,
    ]
    cases = {"u_1__a.b": True} | dict.fromkeys(invalid_names, False)
    assert_expression_results(spark, text.is_table_name(value), cases)
    assert text.check_table_name("u_1__a.b") == "u_1__a.b"
    for name in invalid_names:
        with pytest.raises(ValueError, match="not a valid table name"):
            text.check_table_name(name)


def test_string_array_preserves_sql_special_characters(spark):
    literals = ["it's", "back\\slash\\", '"', "%_", "${spark.app.name}", "\t"]
    assert evaluate_expression(spark, text.string_array(literals), ["any"]) == [
        literals
    ]


def test_file_stem_strips_directory_gz_suffix_and_one_extension(spark, value):
    cases = {
        "a/bin.3.fa.gz": "bin.3",
        "a.b/plain": "plain",
        "x.gz.gz": "x",
        "x.fa.GZ": "x.fa",
    }
    assert_expression_results(spark, text.file_stem(value), cases)


def test_timestamp_and_offset_parsing_matches_fromisoformat(spark, value):
    time_parts = ["T23:59", " 02:30:00", "T00:00:01.5", "T00:00:01.123456789"]
    offsets = ["Z", "+05", "-0330", "+05:45", "-18:00", "-00:00"]
    date_parts = ["2024-02-29", "2025-03-09", "1500-01-01"]
    inputs = [
        "".join(parts) for parts in itertools.product(date_parts, time_parts, offsets)
    ]
    expected_timestamps = [datetime.fromisoformat(sample) for sample in inputs]
    assert (
        evaluate_expression(spark, times.parse_instant(value), inputs)
        == expected_timestamps
    )
    expected_offsets = [
        timestamp.utcoffset().total_seconds() / 60 for timestamp in expected_timestamps
    ]
    assert (
        evaluate_expression(spark, times.offset_minutes(value), inputs)
        == expected_offsets
    )


def test_timezone_status_distinguishes_naive_from_invalid_timestamps(spark):
    cases = {"2025-01-01T00:00Z": "ok", "": "missing", None: "missing"}
    cases |= dict.fromkeys(["2025-01-01", "2025-01-01 10:00:00.5"], "naive")
    cases |= dict.fromkeys(
        ["2025-02-30", "2025-02-30T00:00Z", "2025-01-01T24:00Z", " "], "invalid"
    )
    cases |= dict.fromkeys(["2025-01-01T00:00+18:01", "2025-01-01T00:00Z\n"], "invalid")
    assert_expression_results(
        spark, checks.timezone_status(make_value_field("string")), cases
    )


@pytest.mark.parametrize(
    "data_type, status", [("timestamp", "ok"), ("timestamp_ntz", "naive")]
)
def test_timezone_status_of_timestamp_column_depends_on_data_type(
    spark, data_type, status
):
    cases = {datetime(2025, 1, 1): status, None: "missing"}
    assert_expression_results(
        spark, checks.timezone_status(make_value_field(data_type)), cases, data_type
    )


def test_utc_date_uses_utc_day_boundaries(spark, value):
    cases = {
        datetime(2025, 1, 2, 0, 30, tzinfo=UTC): date(2025, 1, 2),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC): date(1969, 12, 31),
    }
    assert_expression_results(spark, times.utc_date("value"), cases, "timestamp")


@pytest.mark.parametrize(
    "data_type, values",
    [
        ("string", [None, "", " ", "x"]),
        ("double", [None, 0.0, -1.0, math.nan]),
        ("boolean", [None, False, True]),
        ("array<int>", [None, [], [None]]),
        ("map<string,int>", [None, {}, {"a": 0}]),
    ],
)
def test_require_present_treats_falsy_values_as_missing(spark, data_type, values):
    messages = evaluate_expression(
        spark, checks.require_present(make_value_field(data_type)), values, data_type
    )
    assert messages == [None if sample else "value is required" for sample in values]


def test_require_at_least_is_inclusive_and_allows_nan(spark):
    values = [None, 0.5, -math.inf, 1.0, math.nan]
    assert evaluate_expression(
        spark, checks.require_at_least("value"), values, "double"
    ) == [
        "value is required",
        "value must be >= 1",
        "value must be >= 1",
        None,
        None,
    ]
