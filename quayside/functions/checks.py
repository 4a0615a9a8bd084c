"""Field validation. Each check returns an error message on failure and null on success."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, octet_length, size, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.text import is_blank
from quayside.functions.times import parse_instant, is_naive


def is_absent(value: Column, data_type: DataType) -> Column:
    """Return true for null, false, zero or empty values. NaN and whitespace count as present."""
    if isinstance(data_type, BooleanType):
        return value.isNull() | ~value
    if isinstance(data_type, NumericType):
        return value.isNull() | (value == 0)
    if isinstance(data_type, (StringType, BinaryType)):
        return value.isNull() | (octet_length(value) == 0)
    if isinstance(data_type, (ArrayType, MapType)):
        return value.isNull() | (size(value) == 0)
    return value.isNull()


def require_present(field: StructField) -> Column:
    """Return an error message if the value is missing according to :func:`is_absent`."""
    return when(
        is_absent(col(field.name), field.dataType), _required_message(field.name)
    )


def require_nonblank(col_name: str) -> Column:
    """Return an error message if the string is null, empty or only whitespace."""
    return when(is_blank(col(col_name)), _required_message(col_name))


def require_at_least(col_name: str, minimum: float = 1) -> Column:
    """Return an error message if the value is null or below ``minimum``. NaN passes."""
    value = col(col_name)
    return when(value.isNull(), _required_message(col_name)).when(
        value < minimum, f"{col_name} must be >= {minimum}"
    )


def timezone_status(field: StructField) -> Column:
    """Classify a string, date or timestamp as ``ok``, ``missing``, ``naive`` or ``invalid``."""
    value = col(field.name)
    status = when(is_absent(value, field.dataType), "missing")
    if isinstance(field.dataType, StringType):
        is_tz_aware = parse_instant(value).isNotNull()
        return (
            status.when(is_tz_aware, "ok")
            .when(is_naive(value), "naive")
            .otherwise("invalid")
        )
    if isinstance(field.dataType, TimestampType):
        return status.otherwise("ok")
    is_naive_type = isinstance(field.dataType, (TimestampNTZType, DateType))
    return status.otherwise("naive" if is_naive_type else "invalid")


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of rules whose condition is true, or an empty string."""
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )


def _required_message(col_name: str) -> str:
    return f"{col_name} is required"
