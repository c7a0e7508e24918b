"""Job that retrains deployed centers, validates them on later data and promotes them if fairer."""

import math

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators.centers import as_centers
from fairsketch.operators.moments import PointSet, training_set
from fairsketch.operators.training import score_center_sets, train
from fairsketch.plans.frames import collect_bounded, local_frame
from fairsketch.plans.journal import Entry, Journal
from fairsketch.validation import require_at_least

MAX_BATCHES_PER_PASS = 100_000
DECISION_FIELDS = ("n", "live_phi", "candidate_phi", "promoted")
HISTORY_SCHEMA = (
    "period_no int, cluster_no int, version_no int, center array<double>, "
    "n bigint, live_phi double, candidate_phi double, promoted boolean"
)


class ModelRefreshJob:
    """Refreshes the ``deployed`` centers once per period of ``period_batches`` batches.

    Each period first evaluates the previous period's candidate on unseen points. The candidate is
    promoted to the next version if its ``phi`` is below ``margin`` times that of the live centers.
    The next candidate is then trained, warm-starting from whichever centers are live.

    Each period's centers, scores and decision are journaled in ``folder``, so a later run resumes
    after the last completed period.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deployed: ArrayLike,
        period_batches: int,
        margin: float = 0.99,
        max_iter: int = 10,
    ):
        require_at_least(1, period_batches=period_batches)
        self._spark = spark
        self._period_batches = period_batches
        self._margin = margin
        self._max_iter = max_iter
        self._first = {"version_no": 0, "live": as_centers(deployed).tolist()}
        settings = {
            "period_batches": period_batches,
            "margin": margin,
            "max_iter": max_iter,
        }
        self._journal = Journal(spark, folder, settings | self._first)
        self._waiting = Journal(spark, f"{folder}/waiting", settings)

    @property
    def live_centers(self) -> np.ndarray:
        """The currently deployed centers."""
        return np.array(self._latest()["live"])

    def advance(self, points: DataFrame, source_ended: bool = False) -> None:
        """Process all complete periods after the last journaled one.

        ``points`` contains the data received so far, with batches arriving in ascending order. A
        period is complete once a later period has points or the source has ended. Until then it is
        pending, and a call that omits some of its points fails rather than evaluate partial data.
        """
        period_size = self._period_batches
        batch_no = F.col("batch_no")
        first_pending_batch = (
            self._latest().get("period_no", -math.inf) + 1
        ) * period_size
        points = points.dropna(subset="features").filter(
            batch_no >= first_pending_batch
        )
        batch_counts = points.groupBy("batch_no").count()
        batch_counts = dict(
            collect_bounded(batch_counts, MAX_BATCHES_PER_PASS, "batches")
        )
        for batch_id, expected_count in self._waiting.last().get("batches", []):
            if (
                batch_id >= first_pending_batch
                and batch_counts.get(batch_id, 0) < expected_count
            ):
                raise ValueError(
                    f"batch {batch_id} had {expected_count} points, which must be passed again"
                )
        self._waiting.append({"batches": sorted(batch_counts.items())})

        periods = sorted({batch_id // period_size for batch_id in batch_counts})
        for period_no in periods if source_ended else periods[:-1]:
            in_period = batch_no.between(
                period_no * period_size, (period_no + 1) * period_size - 1
            )
            with training_set(points.filter(in_period)) as data:
                self._journal.append(
                    {"period_no": period_no} | self._refresh(data, self._latest())
                )

    def history(self) -> DataFrame:
        """Return each completed period's scores and decision, one row per resulting live center."""
        rows = [
            (
                entry["period_no"],
                cluster_no,
                entry["version_no"],
                center,
                *map(entry.get, DECISION_FIELDS),
            )
            for entry in map(self._journal.read, range(len(self._journal)))
            for cluster_no, center in enumerate(entry["live"])
        ]
        return local_frame(self._spark, rows, HISTORY_SCHEMA)

    def _latest(self) -> Entry:
        return self._journal.last() or self._first

    def _refresh(self, data: PointSet, previous: Entry) -> Entry:
        center_sets = [
            previous[name] for name in ("live", "candidate") if name in previous
        ]
        live_score, *candidate_scores = score_center_sets(data, center_sets)
        candidate_phi = candidate_scores[0].phi if candidate_scores else None
        promoted = (
            bool(candidate_scores) and candidate_phi < self._margin * live_score.phi
        )
        live_centers = previous["candidate" if promoted else "live"]
        return {
            "version_no": previous["version_no"] + promoted,
            "live": live_centers,
            "candidate": train(
                data, "fair", live_centers, self._max_iter
            ).centers.tolist(),
            **dict(
                zip(
                    DECISION_FIELDS,
                    (live_score.n, live_score.phi, candidate_phi, promoted),
                )
            ),
        }
