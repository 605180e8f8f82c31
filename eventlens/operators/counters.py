"""Named row counters, collected as observed metrics while a job runs."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class Counters:
    """Row counts by name. ``counters[name]`` blocks until the DataFrame's first action finishes."""

    def __init__(self):
        self._observations: dict[str, Observation] = {}

    def count(self, df: DataFrame, name: str) -> DataFrame:
        """Return ``df`` with a row count observation attached.

        Call this right before the write, where Spark counts each task once even if it is retried.
        """
        if name in self._observations:
            raise ValueError(f"there already is a counter named {name!r}")
        self._observations[name] = Observation()
        return df.observe(self._observations[name], F.count("*").alias("rows"))

    def __getitem__(self, name: str) -> int:
        return self._observations[name].get["rows"]
