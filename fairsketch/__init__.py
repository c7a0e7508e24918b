"""Group-fair k-means and stream frequency analytics on Apache Spark.

The most common entry points are re-exported here; see the subpackages for the full API.
"""

from fairsketch.functions.hashing import (
    COUNT_MIN,
    COUNT_SKETCH,
    HashFamily,
    Sketch,
    sketch_pair,
)
from fairsketch.operators.assignment import assign_clusters
from fairsketch.operators.audit import clustering_audit, objectives
from fairsketch.operators.balanced import balanced_kmeans
from fairsketch.operators.center_tables import (
    assign_from_table,
    grid_centers,
    train_center_table,
)
from fairsketch.operators.clustering import fair_kmeans, kmeans
from fairsketch.operators.frequencies import heavy_hitters, item_frequencies
from fairsketch.operators.points import GroupPair, as_points
from fairsketch.operators.ranges import RangeSketch
from fairsketch.operators.reconciliation import reconcile
from fairsketch.operators.recovery import RecoverableSketch
from fairsketch.operators.sketch_accuracy import heavy_hitter_report
from fairsketch.operators.sketches import build_sketch, estimate
from fairsketch.operators.spatial_join import nearest_join
from fairsketch.sources.item_lines import read_item_stream, valid_items
from fairsketch.sources.point_files import read_points, write_points
from fairsketch.sources.synthetic import generate_points

__version__ = "0.1.0"

__all__ = [
    "COUNT_MIN",
    "COUNT_SKETCH",
    "GroupPair",
    "HashFamily",
    "RangeSketch",
    "RecoverableSketch",
    "Sketch",
    "as_points",
    "assign_clusters",
    "assign_from_table",
    "balanced_kmeans",
    "build_sketch",
    "clustering_audit",
    "estimate",
    "fair_kmeans",
    "generate_points",
    "grid_centers",
    "heavy_hitter_report",
    "heavy_hitters",
    "item_frequencies",
    "kmeans",
    "nearest_join",
    "objectives",
    "read_item_stream",
    "read_points",
    "reconcile",
    "sketch_pair",
    "train_center_table",
    "valid_items",
    "write_points",
]
