"""Lloyd-style training: Spark aggregates the moments, and an update rule computes new centers.

The supported methods are the keys of ``UPDATE_RULES``:

- ``standard``: plain k-means, which ignores the groups.
- ``fair``: balances two groups within each cluster. Its ``phi`` can exceed that of plain k-means.
- ``fair_thorough``: like ``fair``, but also requires single-group clusters to converge.
- ``joint``: balances the two groups' overall costs (Ghadiri, Samadi and Vempala, 2021).
- ``minimax``: minimizes the maximum cost across any number of groups.

Each iteration builds a new query plan from the same points, so lineage does not accumulate.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
from numpy.typing import ArrayLike

from fairsketch.functions.center_updates import UPDATE_RULES, Moments, CenterUpdate
from fairsketch.operators.centers import as_centers
from fairsketch.validation import require_at_least


class Measurable(Protocol):
    """Interface for training data: a distributed ``PointSet`` or its ``Summary``."""

    def measure(self, center_sets: Sequence[np.ndarray]) -> list[Moments]:
        """Compute the moments of the points for each center set."""


@dataclass(frozen=True, eq=False)
class Model:
    """Training state: the centers after ``rounds`` iterations and whether they have converged."""

    method: str
    centers: np.ndarray
    rounds: int = 0
    settled: bool = False

    @classmethod
    def start(cls, method: str, centers: ArrayLike) -> "Model":
        """Create an untrained model from the initial centers."""
        if method not in UPDATE_RULES:
            raise ValueError(
                f"method must be one of {sorted(UPDATE_RULES)}, got {method!r}"
            )
        return cls(method, as_centers(centers))

    def is_finished(self, max_iter: int) -> bool:
        """Return whether the model has converged or reached the iteration limit."""
        return self.settled or self.rounds >= max_iter

    def advance(self, moments: Moments) -> "Model":
        """Return the model after one more iteration, given the moments for its current centers."""
        new_centers, converged, _ = UPDATE_RULES[self.method](self.centers, moments)
        return replace(
            self, centers=new_centers, rounds=self.rounds + 1, settled=bool(converged)
        )


@dataclass(frozen=True)
class Score:
    """Evaluation metrics for one center set. ``delta`` is None if there are no points."""

    cluster_sizes: list[int]
    group_sizes: list[int]
    group_costs: list[float]
    delta: float | None

    @classmethod
    def of(cls, centers: np.ndarray, moments: Moments) -> "Score":
        """Build a score from the moments computed for ``centers``."""
        n = moments.counts.sum()
        return cls(
            cluster_sizes=moments.counts.sum(axis=1).astype(int).tolist(),
            group_sizes=moments.group_sizes.astype(int).tolist(),
            group_costs=moments.group_costs(centers).tolist(),
            delta=float(moments.total_costs(centers).sum() / n) if n else None,
        )

    @property
    def n(self) -> int:
        """The number of points."""
        return sum(self.group_sizes)

    @property
    def phi(self) -> float:
        """The highest mean cost of any group."""
        return max(self.group_costs)


def train(data: Measurable, method: str, start: ArrayLike, max_iter: int = 20) -> Model:
    """Train one model from the ``start`` centers until it converges or reaches ``max_iter``."""
    return train_models(data, [Model.start(method, start)], max_iter)[0]


def train_models(
    data: Measurable, models: Sequence[Model], max_iter: int = 20
) -> list[Model]:
    """Train several models with one shared scan per iteration; each stops independently."""
    require_at_least(0, max_iter=max_iter)
    models = list(models)
    while active_indices := [
        i for i, model in enumerate(models) if not model.is_finished(max_iter)
    ]:
        moments_per_model = data.measure([models[i].centers for i in active_indices])
        for i, moments in zip(active_indices, moments_per_model):
            models[i] = models[i].advance(moments)
    return models


def fair_step(
    data: Measurable, centers: ArrayLike, joint: bool = False
) -> tuple[CenterUpdate, Moments]:
    """Compute one fair update of ``centers`` and return it with the moments it was based on."""
    centers = as_centers(centers)
    (moments,) = data.measure([centers])
    return UPDATE_RULES["joint" if joint else "fair"](centers, moments), moments


def score(data: Measurable, centers: ArrayLike) -> Score:
    """Score one center set."""
    return score_center_sets(data, [centers])[0]


def score_center_sets(
    data: Measurable, center_sets: Sequence[ArrayLike]
) -> list[Score]:
    """Score several center sets in one scan."""
    center_sets = [as_centers(centers) for centers in center_sets]
    return [Score.of(*pair) for pair in zip(center_sets, data.measure(center_sets))]
