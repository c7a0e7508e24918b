"""Schemas and readers for the Parquet tables used by the built-in queries."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.functions.hashing import HashFamily, Sketch, sketch_pair
from fairsketch.functions.parsing import escape_leading_bom
from fairsketch.functions.vectors import unpack_vector
from fairsketch.operators.frequencies import item_frequencies
from fairsketch.operators.points import as_points
from fairsketch.plans.frames import collect_bounded
from fairsketch.sources.center_sets import (
    CENTER_SET_SCHEMA,
    collect_center_sets,
    load_centers,
)
from fairsketch.sources.hash_families import HASH_PAIR_SCHEMA, collect_hash_families
from fairsketch.sources.item_lines import valid_items
from fairsketch.sources.point_files import points_from_lines

SCHEMAS = {
    # Raw lines from integer feeds (one feed per port), tagged with their arrival batch.
    "item_lines": "line_id bigint, port int, batch_no int, sent_at timestamp_ntz, line string",
    # Weighted item updates; a negative weight is a retraction.
    "item_updates": "update_id bigint, batch_no int, item bigint, weight int",
    # Point queries for an item's frequency, each issued at the end of a batch.
    "item_probes": "probe_id bigint, batch_no int, item bigint",
    # Raw lines from point files, in the format x,y,z,label.
    "point_lines": "line_id bigint, file_name string, line string",
    # Labelled locations in one city; latitude and longitude are treated as planar coordinates.
    "pickups": (
        "pickup_id bigint, fleet string, batch_no int, picked_at timestamp_ntz, "
        "lat double, lon double, grp string"
    ),
    # Labelled high-dimensional feature vectors.
    "rider_vectors": "rider_id bigint, features array<float>, grp string",
    # User-supplied centers and the point table they apply to.
    "center_sets": f"{CENTER_SET_SCHEMA}, point_table string",
    # Hash coefficients: family "base" uses the prime 8191, and "wide" uses 2 ** 31 - 1.
    "hash_pairs": HASH_PAIR_SCHEMA,
}

CITY_AXES = ("lat", "lon")
FILE_AXES = ("x", "y", "z")
PLANE_AXES = ("x", "y")
RIDER_DIMENSION = 32

SKETCH_DEPTH = 5
SKETCH_WIDTH = 512
WIDE_SKETCH_WIDTH = 4096
MAX_PORTS = 65_536


class Tables:
    """Typed access to ``<folder>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        """Read a table, applying its declared schema if it has one."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def pickups(self, on_invalid: str = "drop") -> DataFrame:
        """Read the pickups as points."""
        return pickup_points(self.read("pickups"), on_invalid)

    def riders(self, on_invalid: str = "drop") -> DataFrame:
        """Read the rider vectors as points."""
        return as_points(
            self.read("rider_vectors"), "features", "grp", RIDER_DIMENSION, on_invalid
        )

    def file_points(self) -> DataFrame:
        """Parse ``point_lines`` and return the valid points."""
        return points_from_lines(self.read("point_lines"), len(FILE_AXES))

    def export_point_files(self, path: str) -> str:
        """Write ``point_lines`` as text files under ``path`` and return the path."""
        self.read("point_lines").select(escape_leading_bom(F.col("line"))).write.text(
            path
        )
        return path

    def centers(self, set_name: str) -> np.ndarray:
        """Load a center set by name."""
        return load_centers(self.spark, f"{self.folder}/center_sets.parquet", set_name)

    def center_sets(self, condition: Column) -> dict[str, np.ndarray]:
        """Collect the center sets whose rows satisfy ``condition``."""
        return collect_center_sets(self.read("center_sets").filter(condition))

    def items(self) -> DataFrame:
        """Parse ``item_lines`` and return the valid items."""
        return valid_items(self.read("item_lines"))

    def frequencies(self, *group_cols: str) -> DataFrame:
        """Return the exact count of each item, optionally grouped by ``group_cols``."""
        return item_frequencies(self.items(), group_cols)

    def lines_per_port(self) -> dict[int, int]:
        """Return the line count for each port, including invalid lines."""
        counts = self.read("item_lines").groupBy("port").count()
        return dict(collect_bounded(counts, MAX_PORTS, "ports"))

    def families(self) -> dict[str, HashFamily]:
        """Return all hash families, keyed by name."""
        return collect_hash_families(self.read("hash_pairs"))

    def sketches(
        self, depth: int = SKETCH_DEPTH, width: int = SKETCH_WIDTH, family: str = "base"
    ) -> dict[str, Sketch]:
        """Create a Count-Min sketch and a Count Sketch using a stored hash family."""
        return sketch_pair(depth, width, self.families()[family])

    def count_min(self, **kwargs) -> Sketch:
        """Create a Count-Min sketch, forwarding ``kwargs`` to ``sketches``."""
        return self.sketches(**kwargs)["cm_estimate"]

    def count_sketch(self, **kwargs) -> Sketch:
        """Create a Count Sketch, forwarding ``kwargs`` to ``sketches``."""
        return self.sketches(**kwargs)["cs_estimate"]


def pickup_points(pickups: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """Convert a batch or streaming DataFrame of pickups to points."""
    return as_points(pickups, CITY_AXES, "grp", on_invalid=on_invalid)


def expand_axes(
    df: DataFrame, axes: tuple[str, ...], vector_col: str = "center"
) -> DataFrame:
    """Replace an array column with one column per axis, preserving column order."""
    col_index = df.columns.index(vector_col)
    cols_before = df.columns[:col_index]
    cols_after = df.columns[col_index + 1 :]
    return df.select(*cols_before, *unpack_vector(vector_col, axes), *cols_after)
