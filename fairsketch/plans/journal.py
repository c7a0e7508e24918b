"""A durable commit log of completed steps, used to resume an interrupted run."""

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from fairsketch.plans import storage

Entry = dict[str, Any]


class Journal:
    """An append-only log of small JSON entries, indexed from 0 and committed atomically.

    Supports a single writer. An interrupted step leaves at most a temporary file, which is never
    read. ``settings`` are persisted on first use, and reopening the journal with different
    settings fails, so one folder cannot mix the results of two different runs.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Entry):
        self._spark = spark
        self.folder = folder
        self._claim(json.dumps(settings, sort_keys=True))
        # Indices are contiguous, so an exponential search finds the length without listing files.
        upper_bound = 0
        while self._has(upper_bound):
            upper_bound = 2 * upper_bound + 1
        self._length = bisect_left(
            range(upper_bound), True, key=lambda index: not self._has(index)
        )

    def __len__(self) -> int:
        return self._length

    def read(self, index: int) -> Entry:
        """Return the entry for the completed step at ``index``."""
        return json.loads(
            storage.read_text(self._spark, f"{self.folder}/{self._name(index)}")
        )

    def last(self) -> Entry:
        """Return the latest entry, or an empty dict if the journal is empty."""
        return self.read(self._length - 1) if self._length else {}

    def append(self, entry: Entry) -> None:
        """Commit ``entry``, marking the next step as completed."""
        path = f"{self.folder}/{self._name(self._length)}"
        storage.write_text_atomically(self._spark, path, json.dumps(entry))
        self._length += 1

    def _has(self, index: int) -> bool:
        return storage.exists(self._spark, f"{self.folder}/{self._name(index)}")

    def _claim(self, settings_json: str) -> None:
        path = f"{self.folder}/settings.json"
        if not storage.exists(self._spark, path):
            storage.write_text_atomically(self._spark, path, settings_json)
        elif storage.read_text(self._spark, path) != settings_json:
            raise ValueError(
                f"cannot resume a run that was started with other settings: {path}"
            )

    @staticmethod
    def _name(index: int) -> str:
        return f"{index:010d}.json"
