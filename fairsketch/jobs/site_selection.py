"""Job that selects from candidate sites to minimize the higher of the two groups' mean costs."""

from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from fairsketch.jobs.runs import record_run
from fairsketch.operators.centers import as_centers
from fairsketch.operators.moments import training_set
from fairsketch.operators.site_selection import select_sites
from fairsketch.plans.frames import local_frame
from fairsketch.plans.reuse import materialize
from fairsketch.sources.center_sets import load_centers, save_center_sets
from fairsketch.sources.point_files import cached_points

PLAN_SCHEMA = (
    "site_no int, center array<double>, n_a bigint, n_b bigint, "
    "n bigint, cost_a double, cost_b double, phi double"
)


def run_site_selection(
    points: DataFrame, sites: ArrayLike, k: int, output: str
) -> DataFrame:
    """Select ``k`` of ``sites``, balancing label A against all other labels, and write the plan.

    Writes ``centers`` (as the center set ``chosen``) and ``report``. Returns the report, which has
    one row per selected site with its index in ``sites`` and its point count per group. The groups'
    mean costs are repeated on every row.
    """
    spark = points.sparkSession
    sites = as_centers(sites)
    with training_set(points) as data:
        site_indices = select_sites(data, sites, k)
        (moments,) = data.measure([sites[site_indices]])
    centers = sites[site_indices].tolist()
    costs = moments.group_costs(sites[site_indices]).tolist()
    n, phi = int(moments.counts.sum()), max(costs)
    site_stats = zip(site_indices, centers, moments.counts.astype(int).tolist())
    rows = [
        (site_no, center, *counts, n, *costs, phi)
        for site_no, center, counts in site_stats
    ]
    report = materialize(
        local_frame(spark, rows, PLAN_SCHEMA).coalesce(1), f"{output}/report"
    )
    save_center_sets(spark, {"chosen": centers}, f"{output}/centers")
    run_results = {"k": k, "n": n, "centers": centers, "phi": phi}
    record_run(spark, output, job_name="fair_site_selection_job", **run_results)
    return report


def select_sites_for_files(
    spark: SparkSession, path: str, center_sets: str, set_name: str, k: int, output: str
) -> DataFrame:
    """Run fair site selection on point files, using a stored center set as the candidate sites.

    Writes the same outputs as ``run_site_selection``, plus ``quarantine`` (invalid lines).
    """
    sites = load_centers(spark, center_sets, set_name)
    with cached_points(spark, path, f"{output}/quarantine", sites.shape[1]) as points:
        return run_site_selection(points, sites, k, output)
