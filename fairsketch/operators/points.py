"""Labelled points: rows with ``features array<double>`` and a label ``grp string``."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.guards import fail_on_invalid_rows
from fairsketch.functions.vectors import is_finite, is_finite_vector, squared_norm
from fairsketch.validation import require_at_least


@dataclass(frozen=True)
class GroupPair:
    """The labels that define groups A and B. If ``b`` is None, B is every point not in A."""

    a: str = "A"
    b: str | None = None

    @property
    def is_a(self) -> Column:
        """Whether a point is in group A; never null."""
        return F.col("grp").eqNullSafe(self.a)

    @property
    def is_b(self) -> Column:
        """Whether a point is in group B; never null."""
        return ~self.is_a if self.b is None else F.col("grp").eqNullSafe(self.b)

    @property
    def letter(self) -> Column:
        """The point's group, 'A' or 'B', or null if it is in neither."""
        return F.when(self.is_a, "A").when(self.is_b, "B")


A_AND_REST = GroupPair("A")
A_AND_B = GroupPair("A", "B")


def as_points(
    df: DataFrame,
    features: str | Sequence[str | Column],
    label: str | Column,
    dimension: int | None = None,
    on_invalid: str = "drop",
) -> DataFrame:
    """Add ``features``, ``grp`` and ``sq_norm`` columns to a batch or streaming DataFrame.

    Other columns are preserved. ``features`` is a list of numeric columns, or the name of an array
    column of length ``dimension``. A row is invalid if a coordinate is null, NaN or infinite, or if
    its array has the wrong length. ``on_invalid`` controls how invalid rows are handled: ``"drop"``
    the row, ``"fail"`` the query, or ``"keep"`` the row with null features.
    """
    if isinstance(features, str):
        require_at_least(1, dimension=dimension)
        vector = F.col(features).cast("array<double>")
        is_valid = is_finite_vector(F.col(features), dimension)
    else:
        dimension = len(features)
        require_at_least(1, number_of_features=dimension)
        coordinates = [_to_column(feature).try_cast("double") for feature in features]
        vector = F.array(*coordinates)
        is_valid = reduce(operator.and_, map(is_finite, coordinates))

    if on_invalid == "drop":
        df = df.filter(is_valid)
    elif on_invalid == "fail":
        message = F.concat_ws(" ", F.lit("invalid point:"), vector.cast("string"))
        df = fail_on_invalid_rows(df, ~is_valid.eqNullSafe(True), message)
    elif on_invalid == "keep":
        vector = F.when(is_valid, vector)
    else:
        raise ValueError(
            f"on_invalid must be 'drop', 'fail' or 'keep', got {on_invalid!r}"
        )
    points = df.withColumns(
        {"features": vector, "grp": _to_column(label).cast("string")}
    )
    return points.withColumn("sq_norm", squared_norm("features", dimension))


def select_group(points: DataFrame, label: str | None, rest: bool = False) -> DataFrame:
    """Return the points matching ``label`` (null-safe), or all other points if ``rest`` is set."""
    has_label = F.col("grp").eqNullSafe(label)
    return points.filter(~has_label if rest else has_label)


def group_counts(
    points: DataFrame, by: Sequence[str] = (), groups: GroupPair = A_AND_REST
) -> DataFrame:
    """Count all points (``n``), each group (``n_a``, ``n_b``) and rows with null features."""
    has_features = F.col("features").isNotNull()
    return points.groupBy(*by).agg(
        F.count_if(has_features).alias("n"),
        F.count_if(has_features & groups.is_a).alias("n_a"),
        F.count_if(has_features & groups.is_b).alias("n_b"),
        F.count_if(~has_features).alias("n_skipped"),
    )


def _to_column(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column
