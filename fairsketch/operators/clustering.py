"""High-level k-means API: cache a DataFrame of points, initialize the centers and train."""

from collections.abc import Sequence

from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from fairsketch.operators.moments import training_set
from fairsketch.operators.seeding import init_centers
from fairsketch.operators.training import Model, Score, score, train


def kmeans(
    points: DataFrame,
    k: int | None = None,
    max_iter: int = 20,
    seed: int = 0,
    start: ArrayLike | None = None,
) -> tuple[Model, Score]:
    """Fit standard k-means, ignoring labels, from ``k`` sampled centers or from ``start``."""
    return _fit(points, "standard", (), k, max_iter, seed, start)


def fair_kmeans(
    points: DataFrame,
    k: int | None = None,
    max_iter: int = 20,
    seed: int = 0,
    start: ArrayLike | None = None,
    method: str = "fair",
    labels: Sequence[str] = ("A",),
) -> tuple[Model, Score]:
    """Fit fair k-means from ``k`` sampled centers or from the initial centers in ``start``.

    Each of ``labels`` defines a group, and the remaining points form one additional group. See
    ``training`` for the available methods; only ``minimax`` supports more than two groups.
    """
    return _fit(points, method, labels, k, max_iter, seed, start)


def _fit(
    points: DataFrame,
    method: str,
    labels: Sequence[str],
    k: int | None,
    max_iter: int,
    seed: int,
    start: ArrayLike | None,
) -> tuple[Model, Score]:
    if (k is None) == (start is None):
        raise ValueError("give either the number of centers k or the starting centers")
    with training_set(points, labels) as data:
        if start is None:
            start = init_centers(data, k, seed)
        model = train(data, method, start, max_iter)
        return model, score(data, model.centers)
