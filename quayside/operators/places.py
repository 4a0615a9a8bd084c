"""Filter stored rows by file position, so that selecting rows does not shuffle their data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from quayside.operators.joins import attach
from quayside.operators.sizes import broadcast_if_small
from quayside.sources.scratch import materialize

ROW_POSITION_COLS = ("_place_file", "_place_row")
"""Columns that locate a row: a 64-bit hash of its file path, and its row index in that file."""

_FILE, _ROW = ROW_POSITION_COLS
_BITMAP_WORD_EXPR = f"shiftright({_ROW}, 6) AS _place_word"
_BITMAP_BIT_EXPR = f"int({_ROW} & 63)"


def with_row_positions(scan_df: DataFrame) -> DataFrame:
    """Add :data:`ROW_POSITION_COLS` to a Parquet scan. Positions are stable across reads."""
    metadata = scan_df.metadataColumn("_metadata")
    return scan_df.withColumns(
        {_FILE: xxhash64(metadata["file_path"]), _ROW: metadata["row_index"]}
    )


def filter_by_positions(df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Keep the rows listed in ``positions_df`` and drop the position columns."""
    return _filter_by_bitmap(df, positions_df, 1)


def exclude_by_positions(df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Remove the rows listed in ``positions_df`` and drop the position columns."""
    return _filter_by_bitmap(df, positions_df, 0)


def _filter_by_bitmap(
    df: DataFrame, positions_df: DataFrame, expected_bit: int
) -> DataFrame:
    """Filter by a position bitmap. Shuffles ``df`` only if the bitmap cannot be broadcast."""
    bits = expr(f"bit_or(shiftleft(1L, {_BITMAP_BIT_EXPR})) AS _place_bits")
    bitmap_df = materialize(
        positions_df.groupBy(_FILE, expr(_BITMAP_WORD_EXPR)).agg(bits), "places"
    )
    joined_df = attach(
        df.selectExpr("*", _BITMAP_WORD_EXPR),
        broadcast_if_small(bitmap_df),
        [_FILE, "_place_word"],
    )
    filtered_df = joined_df.where(
        f"coalesce(bit_get(_place_bits, {_BITMAP_BIT_EXPR}), 0) = {expected_bit}"
    )
    return filtered_df.drop(*ROW_POSITION_COLS, "_place_word", "_place_bits")
