"""Scoring, monitoring and training on a stream of points.

All three jobs take the output of ``as_points`` on a streaming DataFrame.
"""

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.functions.center_updates import Moments, fair_update
from fairsketch.operators.assignment import assign_clusters
from fairsketch.operators.audit import objectives
from fairsketch.operators.centers import as_centers
from fairsketch.operators.moments import PointSet
from fairsketch.operators.points import A_AND_REST, GroupPair
from fairsketch.plans.frames import local_frame
from fairsketch.plans.journal import Entry
from fairsketch.plans.reuse import cached
from fairsketch.streaming.batches import admit_batches, with_batch_no
from fairsketch.streaming.job import StreamJob
from fairsketch.streaming.tables import (
    AppendTable,
    UpsertTable,
    PartitionOverwriteTable,
)


class PointAssignments(StreamJob):
    """Upserts each incoming point's nearest center into a table keyed by the bigint column ``key``.

    Rows with null features (``on_invalid="keep"``) are quarantined as JSON.
    """

    def __init__(self, spark: SparkSession, folder: str, centers: ArrayLike, key: str):
        self._centers = as_centers(centers)
        self._key = key
        super().__init__(spark, folder, centers=self._centers.tolist(), key=key)
        schema = f"{key} bigint, grp string, cluster_no int, sq_dist double"
        self.assignments = UpsertTable(self, "assignments", schema, [key])
        self.quarantine = AppendTable(
            self, "quarantine", f"{key} bigint, record string"
        )

    def process(self, batch: DataFrame, state: Entry) -> None:
        is_valid = F.col("features").isNotNull()
        self.quarantine.write(
            batch.filter(~is_valid).withColumn("record", F.to_json(F.struct("*")))
        )
        assigned = assign_clusters(batch.filter(is_valid), self._centers)
        updates = assigned.select(self._key, "grp", "cluster_no", "sq_dist")
        self.assignments.write(updates.dropDuplicates([self._key]))


class FairnessMonitor(StreamJob):
    """Publishes hourly group costs of deployed centers, by the ``timestamp_ntz`` column ``time``.

    The state is one row per hour and has no watermark, so a late point still updates its hour.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        centers: ArrayLike,
        time: str,
        groups: GroupPair = A_AND_REST,
    ):
        self._centers = as_centers(centers)
        self._time = time
        self._groups = groups
        super().__init__(
            spark, folder, centers=self._centers.tolist(), time=time, **vars(groups)
        )
        schema = (
            "hour_start timestamp_ntz, n_a bigint, n_b bigint, "
            "cost_a double, cost_b double, phi double, worse_grp string"
        )
        self.hours = UpsertTable(self, "hours", schema, ["hour_start"])

    def plan(self, stream: DataFrame) -> DataFrame:
        windowed = stream.withColumn("hour_start", F.window(self._time, "1 hour").start)
        worse_group = F.when(F.col("cost_b") > F.col("cost_a"), "B").otherwise("A")
        hourly_costs = objectives(windowed, self._centers, ["hour_start"], self._groups)
        return hourly_costs.withColumn("worse_grp", worse_group)

    def process(self, batch: DataFrame, state: Entry) -> None:
        self.hours.write(batch)


class StreamingFairKMeans(StreamJob):
    """Updates fair k-means centers incrementally and writes them to ``history`` after each batch.

    Points are assigned using the centers from before their batch and are never reassigned. One
    fair update over all points so far then moves the centers. The state keeps moments per cluster
    and group rather than points, so earlier points are never read again.
    """

    HISTORY_SCHEMA = (
        "batch_no int, cluster_no int, center array<double>, n_a bigint, n_b bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, start: ArrayLike, label_a: str = "A"
    ):
        self._start = as_centers(start)
        self._label_a = label_a
        super().__init__(spark, folder, start=self._start.tolist(), label_a=label_a)
        self.history = PartitionOverwriteTable(
            self, "history", self.HISTORY_SCHEMA, "batch_no"
        )
        schema = "batch_no int, features array<double>, group_no int, reason string"
        self.quarantine = AppendTable(self, "quarantine", schema)

    @property
    def centers(self) -> np.ndarray:
        """The current centers, reflecting all points processed so far."""
        return np.array(self.state.get("centers", self._start))

    def process(self, batch: DataFrame, state: Entry) -> None:
        # Comparing the batch number as a string keeps it out of the generated code, allowing reuse.
        batch_cols = ["batch_no", F.col("batch_no").cast("string").alias("batch_name")]
        point_set = PointSet.of(
            with_batch_no(batch, state), [self._label_a], keep=batch_cols
        )
        open_batch_no = state.get("open_batch_no")
        rows = []
        # Sort before caching so that a scan for one batch can skip the other batches' blocks.
        with cached(point_set.frame.sortWithinPartitions("batch_name")) as points:
            for batch_no in admit_batches(points, state, self.quarantine):
                if batch_no != open_batch_no:
                    state["centers_before"] = self.centers.tolist()
                batch_points = points.filter(F.col("batch_name") == str(batch_no))
                sizes = self._absorb(
                    PointSet(batch_points, point_set.group_count), state
                )
                rows += [
                    (batch_no, i, center, *sizes[i])
                    for i, center in enumerate(self.centers)
                ]
        if rows:
            self.history.write(
                local_frame(self.spark, rows, self.HISTORY_SCHEMA).coalesce(1)
            )

    def _absorb(self, points: PointSet, state: Entry) -> np.ndarray:
        """Merge points of the open batch into the state and return each cluster's group sizes."""
        prev_centers = np.array(state["centers_before"])
        (moments,) = points.measure([prev_centers])
        if "moments" in state:
            moments = Moments(*map(np.array, state["moments"])).merge(moments)
        state["centers"] = fair_update(prev_centers, moments).centers.tolist()
        state["moments"] = [moment.tolist() for moment in moments]
        return moments.counts.astype(int)
