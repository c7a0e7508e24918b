"""Expressions over feature vectors.

Arithmetic that is unrolled per coordinate is built as SQL text: it compiles into one generated
loop body, and parsing one string is much cheaper than making hundreds of ``Column`` calls.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_UNROLLED_DIMENSION = 8


def is_finite(value: Column) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return (value > -math.inf) & (value < math.inf)


def is_finite_vector(vector: Column, dimension: int) -> Column:
    """Return true for an array of exactly ``dimension`` finite numbers, otherwise false or null."""
    # With no match, array_contains returns null rather than false if the array has a null element.
    has_no_missing = ~F.array_contains(vector, math.nan)
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return (F.size(vector) == dimension) & has_no_missing & is_bounded


def squared_norm(vector: str, dimension: int) -> Column:
    """Return the sum of squares of the array column named ``vector``."""
    if dimension > MAX_UNROLLED_DIMENSION:
        return F.expr(f"aggregate({vector}, 0D, (total, x) -> total + x * x)")
    return F.expr(
        " + ".join(f"{vector}[{axis}] * {vector}[{axis}]" for axis in range(dimension))
    )


def squared_distance(left: str, right: str, dimension: int) -> Column:
    """Return the squared Euclidean distance between two array columns."""
    if dimension > MAX_UNROLLED_DIMENSION:
        return F.expr(array_distance_sql(left, right))
    coordinates = (
        [f"{name}[{axis}]" for axis in range(dimension)] for name in (left, right)
    )
    return F.expr(squared_distance_sql(*coordinates))


def unpack_vector(vector: str, names: Sequence[str]) -> list[Column]:
    """Return one named column for each coordinate of the array column ``vector``."""
    return [F.col(vector)[axis].alias(name) for axis, name in enumerate(names)]


def doubles_sql(values: Iterable[float]) -> str:
    """Format doubles as comma-separated SQL literals that round-trip exactly."""
    return ", ".join(f"{float(value)!r}D" for value in values)


def squared_distance_sql(left: Sequence[str], right: Sequence[str]) -> str:
    """Build SQL for the squared Euclidean distance between two lists of coordinate expressions.

    Subtracting before squaring keeps the result non-negative and accurate far from the origin.
    """
    return " + ".join(
        f"({a} - {b}) * ({a} - {b})" for a, b in zip(left, right, strict=True)
    )


def array_distance_sql(left: str, right: str) -> str:
    """Build SQL for the squared Euclidean distance between two array expressions of any length."""
    squares = f"zip_with({left}, {right}, (a, b) -> (a - b) * (a - b))"
    return f"aggregate({squares}, 0D, (total, square) -> total + square)"
