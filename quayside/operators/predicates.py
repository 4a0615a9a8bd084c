"""Detect predicates in a merge condition that allow a cheaper join, using Spark's SQL parser."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

_EQUALITY_OPERATORS = ("EqualTo", "EqualNullSafe")
_EXACT_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "decimal")


@dataclass(frozen=True)
class JoinConstraints:
    """The constraints that can be safely inferred from a join condition.

    Attributes:
        equal: Columns that must be equal on both sides.
        null_safe: Columns that must be equal or null on both sides.
        band: The band join column, if the only residual predicate bounds the distance in it.
            Two matching values still match if either is moved towards the other.
        only_equalities: Whether the condition has no residual (non-equi-join) predicates.
    """

    equal: list[str]
    null_safe: list[str]
    band: str | None
    only_equalities: bool


def extract_join_constraints(
    sql: str, aliases: tuple[str, str], df: DataFrame
) -> JoinConstraints:
    """Extract the constraints of a join condition, given both sides have the schema of ``df``."""
    spark = df.sparkSession
    tree = _to_expression_tree(
        spark._jsparkSession.sessionState().sqlParser().parseExpression(sql)
    )
    sides = {alias.lower() for alias in aliases}
    fields = {field.name.lower(): field for field in df.schema}
    keys: dict[str, list[str]] = {op: [] for op in _EQUALITY_OPERATORS}
    residuals = []
    for conjunct in _split_conjuncts(tree):
        if (
            conjunct[0] in _EQUALITY_OPERATORS
            and (name := _get_shared_column(*conjunct[1:], sides)) in fields
        ):
            keys[conjunct[0]].append(fields[name].name)
        else:
            residuals.append(conjunct)
    band_field = (
        fields.get(_get_band_join_column(residuals[0], sides))
        if len(residuals) == 1
        else None
    )
    # Rounding, NaN and silent overflow would each break the monotonicity a band join relies on.
    is_integral = band_field and isinstance(band_field.dataType, IntegralType)
    band_col = (
        band_field.name
        if is_integral and spark.conf.get("spark.sql.ansi.enabled") == "true"
        else None
    )
    return JoinConstraints(
        *(list(dict.fromkeys(names)) for names in keys.values()),
        band_col,
        not residuals,
    )


def _to_expression_tree(node: Any) -> tuple:
    """Convert an unresolved Catalyst expression to nested ``(node_type, *operands)`` tuples."""
    node_type = node.nodeName()
    if node_type == "UnresolvedAttribute":
        return ("column", *(part.lower() for part in _seq_to_list(node.nameParts())))
    if (
        node_type == "Literal"
        and node.dataType().simpleString().partition("(")[0] in _EXACT_NUMERIC_TYPES
    ):
        return ("number", Decimal(node.toString()))
    if node_type == "UnresolvedFunction":
        node_type = ".".join(_seq_to_list(node.nameParts())).lower()
    elif node_type == "Cast":
        node_type = node.dataType().simpleString()
    return (node_type, *map(_to_expression_tree, _seq_to_list(node.children())))


def _seq_to_list(scala_seq: Any) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def _split_conjuncts(tree: tuple) -> Iterator[tuple]:
    if tree[0] == "And":
        for operand in tree[1:]:
            yield from _split_conjuncts(operand)
    else:
        yield tree


def _get_shared_column(left: tuple, right: tuple, sides: set[str]) -> str | None:
    match left, right:
        case ("column", a, name), ("column", b, other_name) if {
            a,
            b,
        } == sides and name == other_name:
            return name
    return None


def _get_band_join_column(tree: tuple, sides: set[str]) -> str | None:
    """Return ``x`` for ``k * abs(a.x - b.x) <= limit``, where the limit is a number or ``m * a.x``."""
    match tree:
        case ("GreaterThan" | "GreaterThanOrEqual", limit, distance):
            return _get_band_join_column(("LessThan", distance, limit), sides)
        case ("LessThan" | "LessThanOrEqual", distance, limit):
            (k, distance), (m, limit_term) = _split_coefficient(
                distance
            ), _split_coefficient(limit)
            match distance:
                case ("abs", ("Subtract", *operands)) if k > 0:
                    values = [_strip_bigint_cast(operand) for operand in operands]
                    if limit_term[0] == "number" or (
                        _strip_bigint_cast(limit_term) in values and 0 <= m <= k
                    ):
                        return _get_shared_column(*values, sides)
    return None


def _split_coefficient(tree: tuple) -> tuple[Decimal, tuple]:
    match tree:
        case ("Multiply", ("number", factor), term) | (
            "Multiply",
            term,
            ("number", factor),
        ):
            return factor, term
    return Decimal(1), tree


def _strip_bigint_cast(tree: tuple) -> tuple:
    return tree[1] if tree[0] == "bigint" else tree
