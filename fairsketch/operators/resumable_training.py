"""Training that keeps its history and can be continued by a later application."""

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from fairsketch.functions.center_updates import Moments
from fairsketch.operators.moments import PointSet
from fairsketch.operators.training import Model
from fairsketch.plans.frames import local_frame
from fairsketch.plans.journal import Journal
from fairsketch.validation import require_at_least

HISTORY_SCHEMA = (
    "round_no int, cluster_no int, center array<double>, group_costs array<double>"
)


class TrainingRun:
    """One training run whose finished iterations are journalled in ``folder``.

    Entry r holds the centers after iteration r (0 is the start) and the moments measured under
    them. The moments give that iteration's costs and the next one's centers, so a resumed run
    repeats no scan.
    """

    def __init__(self, data: PointSet, method: str, start: ArrayLike, folder: str):
        self._data = data
        self._start = Model.start(method, start)
        settings = {"method": method, "start": self._start.centers.tolist()}
        self._journal = Journal(data.frame.sparkSession, folder, settings)

    def advance_to(self, max_iter: int) -> Model:
        """Train until the model settles or has run ``max_iter`` iterations in all."""
        require_at_least(0, max_iter=max_iter)
        if len(self._journal) == 0:
            self._record(self._start)
        model, moments = self._load(len(self._journal) - 1)
        while not model.is_finished(max_iter):
            model = model.advance(moments)
            moments = self._record(model)
        return model

    def history(self) -> DataFrame:
        """Every center after every finished iteration, with that iteration's group costs."""
        rows = [
            (model.rounds, cluster_no, center, moments.group_costs(model.centers))
            for model, moments in map(self._load, range(len(self._journal)))
            for cluster_no, center in enumerate(model.centers)
        ]
        return local_frame(self._data.frame.sparkSession, rows, HISTORY_SCHEMA)

    def _record(self, model: Model) -> Moments:
        (moments,) = self._data.measure([model.centers])
        self._journal.append(
            {
                "centers": model.centers.tolist(),
                "settled": model.settled,
                "moments": [part.tolist() for part in moments],
            }
        )
        return moments

    def _load(self, number: int) -> tuple[Model, Moments]:
        entry = self._journal.read(number)
        model = Model(
            self._start.method, np.array(entry["centers"]), number, entry["settled"]
        )
        return model, Moments(*map(np.array, entry["moments"]))
