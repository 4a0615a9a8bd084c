"""Unicode-aware string checks, and naming rules for tables, columns and genomes."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    length,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
    when,
)

# Whitespace: Unicode separators plus the control characters that act as separators.
_SPACE = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
_TABLE_NAME = r"[a-z0-9_]+\.[a-z0-9_]+"


def regex_literal(characters: str) -> str:
    """Escape ``characters`` for a Java regex, for use inside or outside a character class."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in characters)


def quoted(identifier: str) -> str:
    """Quote a column, alias or table identifier for use in SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    # Escape "{" because Spark substitutes ${name} with a config value, even inside quotes.
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def string_array(values: Iterable[str]) -> Column:
    """Build a string array literal with a single JVM call instead of several per element."""
    return expr(f"CAST(array({', '.join(map(literal, values))}) AS array<string>)")


def hash_columns(columns: Iterable[str]) -> Column:
    """Hash the columns with SHA-256 to compare or group large values without shuffling them."""
    return unhex(sha2(to_json(struct(*map(quoted, columns))), 256))


def is_blank(text: Column) -> Column:
    """Return true if ``text`` is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(f"[^{_SPACE}]")


def strip_to_null(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    # The lookbehind tries each run of inner whitespace only once, keeping the search linear.
    trim_pattern = rf"\A[{_SPACE}]++|(?<![{_SPACE}])[{_SPACE}]++\z"
    return when(~is_blank(text), regexp_replace(text, trim_pattern, ""))


def has_control_char(text: Column, allowed: str = "") -> Column:
    """Return true if ``text`` contains a Unicode category C character not in ``allowed``."""
    return text.isNotNull() & text.rlike(rf"[^\P{{C}}{regex_literal(allowed)}]")


def control_char_position(text: Column, allowed: str = "") -> Column:
    """Return the 0-based code point index of the first control character not in ``allowed``.

    The result is -1 if there is none, and null if ``text`` is null.
    """
    prefix = regexp_extract(text, rf"\A[\P{{C}}{regex_literal(allowed)}]*+", 0)
    return when(has_control_char(text, allowed), length(prefix)).when(
        text.isNotNull(), -1
    )


def is_table_name(text: Column) -> Column:
    """Return true for a ``database.table`` name of lowercase letters, digits and underscores."""
    return text.isNotNull() & text.rlike(rf"\A{_TABLE_NAME}\z")


def check_table_name(name: str) -> str:
    """Return ``name`` if :func:`is_table_name` would accept it, else raise ``ValueError``."""
    if not re.fullmatch(_TABLE_NAME, name or ""):
        raise ValueError(
            f"{name!r} is not a valid table name: expected database.table in a-z0-9_"
        )
    return name


def file_stem(path: Column) -> Column:
    """The name that tools give a genome file: ``a/bin.3.fa.gz`` becomes ``bin.3``."""
    basename = regexp_replace(substring_index(path, "/", -1), r"\.gz\z", "")
    return regexp_replace(basename, r"\.[^.]*+\z", "")
