"""Turn text cells into typed values, and compare floating-point numbers."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnan, least, lit, substring_index, when
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StringType

FLOAT_TYPES = (FloatType, DoubleType)


def _anchor_pattern(pattern: str) -> str:
    return rf"\A[\x00-\x20]*+(?:{pattern})[\x00-\x20]*+\z"


_INTEGER = _anchor_pattern(r"[+-]?[0-9]++(?:\.[0-9]*+)?")
_FRACTION_ONLY = _anchor_pattern(r"[+-]?\.[0-9]*+")
_FLOAT = _anchor_pattern(
    r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[fFdD]?|(?i:nan|[+-]?inf(?:inity)?)"
)


def try_cast_cell(cell: Column, data_type: DataType) -> Column:
    """Read a text cell as ``data_type``, giving null where it does not fit.

    Integers drop a fraction (``7.9`` is 7). Floats are decimal numbers, NaN or infinities. The
    patterns keep out what only Java would read as a number, such as ``0x1p3``.
    """
    if isinstance(data_type, StringType):
        return cell
    if isinstance(data_type, IntegralType):
        whole_part = substring_index(cell, ".", 1).try_cast(data_type.simpleString())
        zero = lit(0).cast(data_type.simpleString())
        return when(cell.rlike(_INTEGER), whole_part).when(
            cell.rlike(_FRACTION_ONLY), zero
        )
    if isinstance(data_type, FLOAT_TYPES):
        return when(cell.rlike(_FLOAT), cell.cast(data_type.simpleString()))
    return cell.try_cast(data_type)


def is_cast_failure(cell: Column, data_type: DataType) -> Column:
    """True for a filled cell that :func:`typed` turns into null."""
    return cell.isNotNull() & try_cast_cell(cell, data_type).isNull()


def is_finite(number: Column) -> Column:
    """False for null, NaN and the infinities."""
    return number.isNotNull() & (F.abs(number.cast("double")) < float("inf"))


def is_close(left: Column, right: Column, rel_tol: float, abs_tol: float) -> Column:
    """``math.isclose`` for columns, with two nulls close to each other and to nothing else."""
    a, b = left.cast("double"), right.cast("double")
    allowed = greatest(greatest(F.abs(a), F.abs(b)) * rel_tol, lit(abs_tol))
    # NaN sorts above infinity, so a finite bound on the distance rules out both.
    near = F.abs(a - b) <= least(allowed, lit(sys.float_info.max))
    return when(left.eqNullSafe(right), ~isnan(left)).otherwise(near.eqNullSafe(True))
