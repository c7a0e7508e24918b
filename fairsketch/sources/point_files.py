"""Headerless text files with one point per line: comma-separated numbers, then a label."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from fnmatch import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.functions.guards import add_pushdown_barrier
from fairsketch.functions.parsing import (
    parse_leading_doubles,
    starts_with_numbers,
    trim_padding,
)
from fairsketch.functions.vectors import is_finite_vector, squared_norm
from fairsketch.plans.reuse import cached, materialize
from fairsketch.plans.storage import list_names, new_folder, replacing
from fairsketch.validation import NoPointsError, require_at_least

OK = "ok"
BLANK = "blank"
RAGGED = "ragged"
BAD_NUMBER = "bad_number"
OTHER_LABEL = "other_label"


def parse_point_lines(lines: DataFrame, dimension: int) -> DataFrame:
    """Parse each ``line`` into ``features``, ``grp`` and ``status``.

    Lines are trimmed of spaces and tabs, then classified as ``blank``, ``ragged`` (wrong field
    count), ``bad_number`` (a coordinate is not a finite decimal) or ``ok``. ``features`` and
    ``grp`` are only valid for ``ok`` rows. The label is the last field, verbatim.
    """
    require_at_least(1, dimension=dimension)
    text, fields = F.col("_text"), F.col("_fields")
    is_numeric = starts_with_numbers(text, dimension)
    status = (
        F.when(text.isNull() | (text == ""), BLANK)
        .when(F.size(fields) != dimension + 1, RAGGED)
        .when(is_numeric & is_finite_vector(F.col("features"), dimension), OK)
        .otherwise(BAD_NUMBER)
    )
    features = F.when(
        F.size(fields) == dimension + 1, parse_leading_doubles(fields, dimension)
    )
    return (
        lines.withColumn("_text", trim_padding(F.col("line")))
        .withColumn("_fields", F.split(text, ",", dimension + 2))
        .withColumns({"features": features, "grp": F.get(fields, dimension)})
        .withColumn("status", add_pushdown_barrier(status))
        .drop("_text", "_fields")
    )


def points_from_lines(
    lines: DataFrame, dimension: int, strict: bool = False
) -> DataFrame:
    """Return the valid points. With ``strict``, an invalid non-blank line fails the query."""
    return _filter_valid_points(parse_point_lines(lines, dimension), dimension, strict)


def read_lines(spark: SparkSession, path: str, min_partitions: int = 1) -> DataFrame:
    """Read a text file or folder into ``file_name`` and ``line`` columns."""
    require_at_least(1, min_partitions=min_partitions)
    lines = spark.read.text(path).select(
        "_metadata.file_name", F.col("value").alias("line")
    )
    if min_partitions > 1 and lines.rdd.getNumPartitions() < min_partitions:
        return lines.repartition(min_partitions)
    return lines


def infer_dimension(lines: DataFrame) -> int:
    """Return the most common number of coordinates among the lines that start with a number."""
    numeric_lines = lines.filter(starts_with_numbers(F.col("line"), 1))
    dimension = numeric_lines.agg(
        F.mode(F.regexp_count("line", F.lit(",")), True)
    ).first()[0]
    if dimension is None:
        raise NoPointsError("the input holds no points")
    return dimension


def read_points(
    spark: SparkSession,
    path: str,
    dimension: int | None = None,
    min_partitions: int = 1,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read point files as ``features``, ``grp`` and ``sq_norm``.

    Blank lines are skipped. Other invalid lines fail the read if ``strict``, and are otherwise
    dropped. If a ``quarantine`` path is given, they are written there with their file name and
    reason, and the parsed lines are materialized in the shared folder to avoid parsing twice.
    Omitting ``dimension`` costs an extra pass to infer it.
    """
    lines = read_lines(spark, path, min_partitions)
    if dimension is None:
        dimension = infer_dimension(lines)
    parsed = parse_point_lines(lines, dimension)
    if quarantine:
        parsed = materialize(
            _drop_valid_line_text(parsed), f"{new_folder(spark, 'parsed-lines')}/table"
        )
        _write_quarantine(parsed, quarantine)
    return _filter_valid_points(parsed, dimension, strict)


@contextmanager
def cached_points(
    spark: SparkSession,
    path: str,
    quarantine: str,
    dimension: int | None = None,
    min_partitions: int = 1,
) -> Iterator[DataFrame]:
    """Like ``read_points``, but cache the parsed lines so multi-pass jobs parse them only once."""
    lines = read_lines(spark, path, min_partitions)
    parsed = parse_point_lines(
        lines, infer_dimension(lines) if dimension is None else dimension
    )
    with cached(_drop_valid_line_text(parsed)) as cached_df:
        _write_quarantine(cached_df, quarantine)
        yield cached_df.filter(F.col("status") == OK).select("features", "grp")


def write_points(
    points: DataFrame, path: str, dimension: int, decimals: int = 4
) -> None:
    """Write points as locale-independent text files that ``read_points`` can read.

    A rerun replaces the folder and keeps the previous one next to it as a backup. Raises
    ``FileExistsError`` if the folder contains anything other than previously written point files.
    A null label is written as an empty string, and a label with a comma or line break fails the
    write.
    """
    require_at_least(1, dimension=dimension)
    require_at_least(0, decimals=decimals)
    for name in list_names(points.sparkSession, path):
        if not name.startswith("_") and not fnmatch(name, "part-*.txt*"):
            raise FileExistsError(
                f"will not replace {path}: {name} is no written point file"
            )
    label = F.coalesce("grp", F.lit(""))
    coordinates = [F.col("features")[axis] for axis in range(dimension)]
    line = (
        F.when(
            label.rlike("[,\r\n]"),
            F.raise_error("a label holds a comma or a line break"),
        )
        .when(
            F.size("features") != dimension,
            F.raise_error(f"expected dimension {dimension}"),
        )
        .otherwise(
            F.format_string(f"%.{decimals}f," * dimension + "%s", *coordinates, label)
        )
    )
    with replacing(points.sparkSession, path) as target:
        points.select(line.alias("value")).write.mode("append").text(target)


def point_file_quality(
    lines: DataFrame, dimension: int, labels: Sequence[str] = ("A", "B")
) -> DataFrame:
    """Count lines by file and status, reporting labels outside ``labels`` as ``other_label``.

    If the input has a ``line_id``, each group also gets its lowest one to help locate bad lines.
    """
    has_unknown_label = (F.col("status") == OK) & ~F.col("grp").isin(*labels)
    status = (
        F.when(has_unknown_label, OTHER_LABEL)
        .otherwise(F.col("status"))
        .alias("status")
    )
    aggregates = [F.count("*").alias("n_lines")]
    if "line_id" in lines.columns:
        aggregates.append(F.min("line_id").alias("first_line_id"))
    return (
        parse_point_lines(lines, dimension)
        .groupBy("file_name", status)
        .agg(*aggregates)
    )


def _is_invalid() -> Column:
    return ~F.col("status").isin(OK, BLANK)


def _filter_valid_points(parsed: DataFrame, dimension: int, strict: bool) -> DataFrame:
    is_valid = F.col("status") == OK
    if strict:
        error = F.raise_error(
            F.format_string("invalid point line (%s): %s", "status", "line")
        )
        is_valid = F.when(_is_invalid(), error).otherwise(is_valid)
    points = parsed.filter(is_valid).select("features", "grp")
    return points.withColumn("sq_norm", squared_norm("features", dimension))


def _drop_valid_line_text(parsed: DataFrame) -> DataFrame:
    debug_cols = [
        F.when(_is_invalid(), F.col(name)).alias(name) for name in ("file_name", "line")
    ]
    return parsed.select("features", "grp", "status", *debug_cols)


def _write_quarantine(parsed: DataFrame, path: str) -> None:
    invalid = parsed.filter(_is_invalid())
    invalid.select("file_name", "line", F.col("status").alias("reason")).write.parquet(
        path
    )
