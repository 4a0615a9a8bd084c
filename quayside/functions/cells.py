"""Split lines of delimited text into cells, and look up columns in a header."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    concat,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from quayside.functions.text import regex_literal, string_array


def has_content(line: Column) -> Column:
    """Return true if the line has a character above U+0020. Other lines are skipped on read."""
    # Fast path: the comparison short-circuits on the first byte for nearly every line.
    return (line >= "!") | line.rlike(r"[^\x00-\x20]")


def split_cells(line: Column, separator: str, limit: Column | int = -1) -> Column:
    """Split a line into untrimmed cells, returning empty cells as empty strings.

    A double-quoted cell may contain separators and quotes escaped by doubling. Backslashes, and
    quotes inside an unquoted cell, are literal. If ``limit`` is positive, the element at that
    1-based position may contain the unsplit remainder of the line.
    """
    if len(separator) != 1 or separator == '"':
        raise ValueError(
            f"The separator must be one character other than a quote: {separator!r}"
        )
    # Java's split bypasses the regex engine for a single literal or escaped character.
    simple_split = split(
        line, separator if separator.isalnum() else "\\" + separator, limit
    )
    sep_regex = regex_literal(separator)
    cell_pattern = rf'("[^"]*+(?:""[^"]*+)*+"|[^{sep_regex}]*+){sep_regex}'
    raw_cells = regexp_extract_all(concat(line, lit(separator)), lit(cell_pattern), 1)
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        simple_split
    )


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, r'\A"|"(")|"\z', "$1")
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def column_positions(header: Column, columns: Sequence[str]) -> Column:
    """Return each column's 0-based index in ``header``, or null if it is missing or duplicated."""
    names = string_array(columns)
    positions = transform(
        names,
        lambda name: when(_occurs_once(header, name), array_position(header, name) - 1),
    )
    index_range = expr(f"sequence(0, {len(columns) - 1})")
    return when(header == names, index_range).otherwise(positions.cast("array<int>"))


def missing_columns(header: Column, columns: Sequence[str]) -> Column:
    """Return the ``columns`` missing or duplicated in ``header``, or all of them if it is null."""
    names = string_array(columns)
    missing = F.filter(
        names, lambda name: header.isNull() | ~_occurs_once(header, name)
    )
    return when(header == names, array()).otherwise(missing)


def _occurs_once(header: Column, name: Column) -> Column:
    from_start = array_position(header, name)
    from_end = array_position(reverse(header), name)
    return from_start + from_end == array_size(header) + 1
