"""Fairness audits of stored center sets. Unless noted, group B is every point not in group A."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators import (
    assignment,
    audit,
    gaps,
    moments,
    separation,
    spatial_join,
    what_if,
)
from fairsketch.operators.points import A_AND_B, as_points
from fairsketch.plans.frames import local_frame
from fairsketch.plans.reuse import materialize
from fairsketch.plans.storage import new_folder
from fairsketch.queries.tables import (
    CITY_AXES,
    FILE_AXES,
    PLANE_AXES,
    Tables,
    expand_axes,
)

DEPLOYED = "hubs_now"
OFFERS = [f"offer_{number:02d}" for number in range(1, 13)]
SEGMENTATION_SCHEMA = "cluster_no int, x double, y double, n_a bigint, n_b bigint, delta double, phi double"


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup to its nearest deployed hub and materialize the assignments and costs."""
    tables = Tables(spark, data_dir)
    assigned = assignment.assign_clusters(tables.pickups(), tables.centers(DEPLOYED))
    path = f"{new_folder(spark, 'assign-clusters')}/assignments"
    return materialize(
        assigned.select("pickup_id", "grp", "cluster_no", "sq_dist"), path
    )


def assign_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rider to the nearest of 128 centers, returning nulls for invalid vectors."""
    tables = Tables(spark, data_dir)
    riders = tables.riders(on_invalid="keep")
    assigned = assignment.assign_clusters(riders, tables.centers("riders_128"))
    return assigned.select("rider_id", "cluster_no", "sq_dist")


def assign_many_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickup counts and mean costs by group for each of thousands of stops."""
    tables = Tables(spark, data_dir)
    composition = audit.cluster_composition(tables.pickups(), tables.centers("stops"))
    return composition.drop("center", "n_other")


def standard_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rider cost for each rider center set."""
    tables = Tables(spark, data_dir)
    center_sets = tables.center_sets(F.col("point_table") == "rider_vectors")
    return audit.standard_objective(tables.riders(), center_sets)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score by group for each rider center set."""
    tables = Tables(spark, data_dir)
    center_sets = tables.center_sets(F.col("point_table") == "rider_vectors")
    return separation.cluster_silhouette(tables.riders(), center_sets)


def group_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rider costs for ten centers by label, including unexpected and null labels."""
    tables = Tables(spark, data_dir)
    return audit.group_costs(tables.riders(), tables.centers("riders_10"))


def fair_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score twelve candidate center sets by their maximum group cost and flag the fairest."""
    tables = Tables(spark, data_dir)
    center_sets = tables.center_sets(F.col("set_name").isin(OFFERS))
    return audit.fair_objective(tables.pickups(), center_sets)


def cluster_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups at each deployed hub by label: A, B or other."""
    tables = Tables(spark, data_dir)
    composition = audit.cluster_composition(
        tables.pickups(), tables.centers(DEPLOYED), A_AND_B
    )
    return expand_axes(composition.drop("cost_a", "cost_b"), CITY_AXES)


def cluster_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rider counts, sums and scatter by cluster and group, with one row per dimension."""
    tables = Tables(spark, data_dir)
    return (
        moments.cluster_moments(tables.riders(), tables.centers("riders_10"))
        .select("*", F.posexplode("sums").alias("dim_no", "coord_sum"))
        .withColumn("coord_mean", F.col("coord_sum") / F.col("n"))
        .select(
            "cluster_no",
            "grp",
            "dim_no",
            "n",
            "coord_sum",
            "coord_mean",
            "sq_sum",
            "scatter",
        )
    )


def clustering_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report group sizes, objectives and cluster composition for points parsed from raw lines."""
    tables = Tables(spark, data_dir)
    report = audit.clustering_audit(tables.file_points(), tables.centers("file_4"))
    return expand_axes(report, FILE_AXES)


def customer_segmentation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a four-cluster customer segmentation for bias against the BUILDING segment (group B).

    The features are account balance in thousands and nation key, and the first four customers by
    key are the centers. Customers with a null market segment also count as group B.
    """
    features = [F.col("c_acctbal") / 1000, "c_nationkey"]
    label = F.when(F.col("c_mktsegment") != "BUILDING", "A").otherwise("B")
    customers = as_points(Tables(spark, data_dir).read("customer"), features, label)
    centers = [
        row.features
        for row in customers.orderBy("c_custkey").select("features").take(4)
    ]
    if not centers:
        return local_frame(spark, [], SEGMENTATION_SCHEMA)
    report = audit.clustering_audit(customers, centers).drop(
        "total_n", "total_a", "total_b"
    )
    return expand_axes(report, PLANE_AXES)


def fleet_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed hubs' objectives per fleet, since overall metrics can mask a gap."""
    tables = Tables(spark, data_dir)
    return audit.objectives(tables.pickups(), tables.centers(DEPLOYED), ["fleet"]).drop(
        "n"
    )


def fleet_gap_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the cost gap between groups is statistically significant in each fleet."""
    tables = Tables(spark, data_dir)
    return gaps.gap_confidence(tables.pickups(), tables.centers(DEPLOYED), ["fleet"])


def cost_gap_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the group cost gap by deployed hub into service (cost) and usage (share) terms."""
    tables = Tables(spark, data_dir)
    return gaps.cost_gap_breakdown(tables.pickups(), tables.centers(DEPLOYED))


def daily_fairness_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily drift in the deployed hubs' fair objective to detect when to retrain."""
    tables = Tables(spark, data_dir)
    drift = audit.daily_fairness_drift(
        tables.pickups(), tables.centers(DEPLOYED), "picked_at"
    )
    return drift.drop("n", "delta").withColumnRenamed("day", "picked_day")


def fairness_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of group costs over fleet, day and deployed hub, including subtotals."""
    tables = Tables(spark, data_dir)
    points = tables.pickups().withColumn("picked_day", F.col("picked_at").cast("date"))
    grouping_flags = {
        "fleet": "by_fleet",
        "picked_day": "by_day",
        "cluster_no": "by_cluster",
    }
    return audit.fairness_cube(points, tables.centers(DEPLOYED), grouping_flags).drop(
        "n"
    )


def nearest_other_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pickup's nearest neighbor in the other group to measure group separation."""
    points = Tables(spark, data_dir).pickups()
    return spatial_join.nearest_other_group(points, "pickup_id", len(CITY_AXES))


def group_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail cost quantiles by deployed hub and group."""
    tables = Tables(spark, data_dir)
    return audit.group_cost_quantiles(tables.pickups(), tables.centers(DEPLOYED))


def worst_served_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five pickups farthest from their assigned hub, per deployed hub and group."""
    tables = Tables(spark, data_dir)
    return audit.worst_served_points(
        tables.pickups(), tables.centers(DEPLOYED), "pickup_id", 5
    )


def center_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reassignments and cost changes if the planned hubs replace the deployed hubs."""
    tables = Tables(spark, data_dir)
    hubs = tables.center_sets(F.col("set_name").isin(DEPLOYED, "hubs_plan"))
    return what_if.center_change_impact(
        tables.pickups(), hubs[DEPLOYED], hubs["hubs_plan"]
    )


def center_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact on group costs of removing each deployed hub."""
    tables = Tables(spark, data_dir)
    return what_if.center_removal_impact(tables.pickups(), tables.centers(DEPLOYED))


def center_addition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact on group costs of adding a hub at each candidate site."""
    tables = Tables(spark, data_dir)
    centers = tables.center_sets(F.col("set_name").isin(DEPLOYED, "sites"))
    return what_if.center_addition_impact(
        tables.pickups(), centers[DEPLOYED], centers["sites"]
    )


def fairness_tradeoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group costs while interpolating eight centers from B to A centroids in ten steps."""
    tables = Tables(spark, data_dir)
    return what_if.fairness_tradeoff_curve(
        tables.pickups(), tables.centers("start_8"), steps=10
    )
