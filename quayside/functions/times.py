"""Strict ISO 8601 parsing. Spark's own parser accepts timezone-naive and padded strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    substring,
    unix_micros,
    when,
)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]++)?)?"
_ZONE = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7])(?::?[0-5][0-9])?|18(?::?00)?))"

MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_instant(text: Column) -> Column:
    """Parse a timezone-aware timestamp, truncated to microseconds. Other input yields null."""
    with_seconds = regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    return when(
        text.rlike(rf"\A{_DATE}{_TIME}{_ZONE}\z"), with_seconds.try_cast("timestamp")
    )


def is_naive(text: Column) -> Column:
    """Return true for a valid date or datetime string without a time zone."""
    is_valid_date = substring(text, 1, 10).try_cast("date").isNotNull()
    return is_valid_date & text.rlike(rf"\A{_DATE}(?:{_TIME})?\z")


def offset_minutes(text: Column) -> Column:
    """Return the signed UTC offset in minutes, or null if :func:`parse_instant` fails."""
    sign, hours, minutes = (
        regexp_extract(text, r"([+-])([0-9]{2}):?([0-9]{2})?\z", group)
        for group in (1, 2, 3)
    )
    offset = lpad(hours, 2, "0").try_cast("int") * 60 + lpad(minutes, 2, "0").try_cast(
        "int"
    )
    return when(
        parse_instant(text).isNotNull(), when(sign == "-", -offset).otherwise(offset)
    )


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds between two timestamp columns, unaffected by daylight saving."""
    return unix_micros(end_col) - unix_micros(start_col)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    micros = unix_micros(timestamp_col)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))
