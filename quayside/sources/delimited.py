"""Read delimited text, resolving each file's columns from its own header.

Spark's CSV reader uses one header per scan and maps the other files by position, so it cannot
read mixed layouts together or identify the malformed files. Here the input is a DataFrame of
``file, line_no, line`` rows. It is never sorted and is scanned twice: for each file's header line
number, then for the data rows. In between, only lines up to the maximum header line number are read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from quayside.functions.cells import column_positions, has_content, split_cells
from quayside.functions.text import quoted
from quayside.operators.joins import attach
from quayside.sources.scratch import materialize

# Salt the header join by slices of consecutive lines, so that a large file is parsed by many
# tasks while a small file needs only one copy of its header.
_LINES_PER_SLICE = 10_000
_MAX_SLICES = 65_536


def _content(lines: DataFrame) -> DataFrame:
    return lines.where(has_content(col("line"))).selectExpr(
        "*", f"int(pmod(line_no div {_LINES_PER_SLICE}, {_MAX_SLICES})) AS slice"
    )


def read_file_headers(lines: DataFrame, separator: str) -> DataFrame:
    """Return one row per non-empty file, with its ``header`` fields and ``data_rows`` count."""
    # Aggregating only numbers allows hash aggregation; a string buffer would force a sort.
    slice_stats = (
        _content(lines).groupBy("file", "slice").agg(F.min("line_no"), count("*"))
    )
    slices_by_file = slice_stats.toDF("file", "slice", "first", "lines").groupBy("file")
    file_stats = slices_by_file.agg(
        expr("min(first) AS header_line_no"),
        expr("sum(lines) - 1 AS data_rows"),
        expr("collect_list(slice) AS slices"),
    )
    file_stats = materialize(file_stats, "outlines")
    max_header_line_no = file_stats.agg(F.max("header_line_no")).scalar()
    candidates = lines.where(col("line_no") <= max_header_line_no).withColumnRenamed(
        "line_no", "header_line_no"
    )
    return file_stats.join(candidates, ["file", "header_line_no"]).select(
        *file_stats.columns, split_cells(col("line"), separator).alias("header")
    )


class DelimitedFiles:
    """A reader for delimited files that loads their ``headers`` with :func:`read_file_headers`.

    If ``selection`` is given, only the files in its ``file`` column are read, and ``headers`` has
    one row per selection row, with a null header for files without content. ``transform_headers``
    can modify the headers and add columns to pass through to the data rows.
    """

    def __init__(
        self,
        lines: DataFrame,
        separator: str,
        selection: DataFrame | None = None,
        transform_headers: Callable[[DataFrame], DataFrame] = lambda headers: headers,
    ):
        self._lines = lines
        self._separator = separator
        raw_headers = read_file_headers(lines, separator)
        headers = transform_headers(
            raw_headers
            if selection is None
            else attach(selection, raw_headers, ["file"])
        )
        self._carried = [
            "file",
            *(name for name in headers.columns if name not in raw_headers.columns),
        ]
        # Materializing gives the planner size statistics, so it broadcasts the headers when they
        # are small enough and only shuffles the lines otherwise.
        self.headers = materialize(headers, "headers")

    def rows(
        self,
        columns: Sequence[str],
        where: Column | None = None,
        count_cells: bool = False,
    ) -> DataFrame:
        """Return data rows once per selection row, with its columns, ``line_no``, ``line`` and fields.

        Each of ``columns`` gets a lowercase name and contains unquoted, untrimmed text. It is null
        if the field is empty, the row is too short, or the header omits or duplicates the column.

        Args:
            columns: Header names of the columns to read.
            where: A filter on ``headers``. Files that do not match are not parsed.
            count_cells: Whether to add each line's field count as ``cell_count``.
        """
        headers = self.headers if where is None else self.headers.where(where)
        layouts = headers.withColumn(
            "positions", column_positions(col("header"), columns)
        )
        passthrough_cols = [quoted(name) for name in self._carried]
        layouts = layouts.selectExpr(
            *passthrough_cols,
            "header_line_no",
            "positions",
            f"{'-1' if count_cells else 'coalesce(array_max(positions), 0) + 2'} AS most_pieces",
            "explode(slices) AS slice",
        )
        fields = split_cells(col("line"), self._separator, col("most_pieces"))
        # Projecting the fields as a single array keeps the generated code small enough for
        # the JVM to compile, even after the columns are cast.
        projection_expr = "transform(positions, position -> nullif(get(cells, position), '')) AS picked"
        return (
            _content(self._lines)
            .join(layouts, ["file", "slice"])
            .where("line_no > header_line_no")
            .withColumn("cells", fields)
            .selectExpr("*", projection_expr, "size(cells) AS cell_count")
            .selectExpr(
                *passthrough_cols,
                "line_no",
                "line",
                *(
                    f"get(picked, {i}) AS {quoted(name.lower())}"
                    for i, name in enumerate(columns)
                ),
                *(["cell_count"] if count_cells else []),
            )
        )
