"""Queries that read, validate, filter and export labelled points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators import points
from fairsketch.plans.storage import new_folder
from fairsketch.queries.tables import (
    CITY_AXES,
    FILE_AXES,
    PLANE_AXES,
    Tables,
    expand_axes,
)
from fairsketch.sources import point_files


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the point files into typed rows, quarantining invalid lines with a rejection reason."""
    folder = new_folder(spark, "read-points")
    path = Tables(spark, data_dir).export_point_files(f"{folder}/files")
    df = point_files.read_points(
        spark, path, len(FILE_AXES), quarantine=f"{folder}/quarantine"
    )
    return expand_axes(df, FILE_AXES, "features")


def point_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by point file and validation status as a data quality check before training."""
    lines = Tables(spark, data_dir).read("point_lines")
    return point_files.point_file_quality(lines, len(FILE_AXES))


def write_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pickups as point files labelled A or B, and count each distinct output line."""
    folder = f"{new_folder(spark, 'write-points')}/files"
    labelled_df = (
        Tables(spark, data_dir).pickups().withColumn("grp", points.A_AND_REST.letter)
    )
    point_files.write_points(labelled_df, folder, len(CITY_AXES))
    return (
        point_files.read_lines(spark, folder)
        .groupBy("line")
        .agg(F.count("*").alias("n_lines"))
    )


def as_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert line items to (quantity, price in thousands) points, labelled by return flag."""
    features = ["l_quantity", F.col("l_extendedprice") / 1000]
    points_df = points.as_points(
        Tables(spark, data_dir).read("lineitem"), features, "l_returnflag"
    )
    points_df = points_df.select("l_orderkey", "features", "sq_norm", "grp")
    return expand_axes(points_df, PLANE_AXES, "features")


def select_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union pickups labelled B with those not labelled A (including unexpected and null labels)."""
    pickups = Tables(spark, data_dir).pickups().select("pickup_id", *CITY_AXES, "grp")
    only_b = points.select_group(pickups, "B").selectExpr("'only_b' AS selection", "*")
    not_a = points.select_group(pickups, "A", rest=True).selectExpr(
        "'not_a' AS selection", "*"
    )
    return only_b.unionByName(not_a)


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fleet's valid points, points per group, and rows with invalid coordinates."""
    return points.group_counts(
        Tables(spark, data_dir).pickups(on_invalid="keep"), ["fleet"]
    )
