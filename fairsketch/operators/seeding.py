"""Center initialization: oversample weighted candidates in Spark, then run k-means++ on them."""

import numpy as np
from pyspark.sql import functions as F

from fairsketch.operators.moments import PointSet
from fairsketch.operators.summaries import Summary, sampled_summary
from fairsketch.operators.training import Model, score_center_sets, train_models
from fairsketch.validation import require_at_least

OVERSAMPLING = 2
SEEDING_TRIALS = 8


def init_centers(data: PointSet, k: int, seed: int = 0) -> np.ndarray:
    """Return ``k`` distinct, well-spread centers, or fewer if there are too few distinct points.

    The result is deterministic for a given seed and partitioning.
    """
    return best_kmeans_plus_plus(sample_candidates(data, k, seed), k, seed)


def sample_candidates(data: PointSet, k: int, seed: int = 0) -> Summary:
    """Sample weighted candidates, ignoring labels. Reusable for initializing up to ``k`` centers."""
    require_at_least(1, k=k)
    require_at_least(0, seed=seed)
    unlabelled = PointSet(data.frame.withColumn("group_no", F.lit(0)), group_count=1)
    return sampled_summary(
        unlabelled, OVERSAMPLING * k, seed, min_cells=OVERSAMPLING * k
    )


def kmeans_plus_plus(
    candidates: Summary, k: int, seed: int | tuple[int, ...]
) -> np.ndarray:
    """Run k-means++ once, sampling by weight times squared distance to the nearest center."""
    rng = np.random.default_rng(seed)
    centers = []
    sampling_weights = candidates.weights
    distances = np.inf
    while len(centers) < k and sampling_weights.any():
        centers.append(
            rng.choice(
                candidates.positions, p=sampling_weights / sampling_weights.sum()
            )
        )
        distances = np.minimum(
            distances, np.square(candidates.positions - centers[-1]).sum(axis=1)
        )
        sampling_weights = candidates.weights * distances
    return np.array(centers)


def best_kmeans_plus_plus(candidates: Summary, k: int, seed: int) -> np.ndarray:
    """Train several k-means++ initializations on the candidates and return the lowest-cost one."""
    center_sets = [
        kmeans_plus_plus(candidates, k, (seed, trial))
        for trial in range(SEEDING_TRIALS)
    ]
    models = train_models(
        candidates, [Model.start("standard", centers) for centers in center_sets]
    )
    scores = score_center_sets(candidates, [model.centers for model in models])
    return models[np.argmin([score.delta for score in scores])].centers
