"""A sample of a large table, shared by all steps of a run that need its most frequent values.

Sampling reads every row, so sampling separately would cost a full table scan per step.
"""

from collections.abc import Callable, Sequence
from threading import RLock
from typing import TypeVar

from pyspark.sql import DataFrame

from sportello.sources.scratch import materialize

Summary = TypeVar("Summary")


class Sample:
    """A lazily materialized `fraction` of a DataFrame, appended to an `earlier` sample if given.

    It is used only to reduce skew and shuffle size; no result depends on it. It is also valid for
    filtered subsets of the table, since filtering never increases a key's row count.
    """

    def __init__(self, df: DataFrame, fraction: float, earlier: "Sample | None" = None):
        self._table = df
        self._fraction = fraction
        self._earlier = earlier
        self._drawn = None
        self._summaries = {}
        self._lock = RLock()

    def including(self, new_rows: DataFrame) -> "Sample":
        """Return a sample that also covers `new_rows`, without rescanning the original table."""
        return Sample(new_rows.select(self._table.columns), self._fraction, self)

    def summary(
        self,
        summarize: Callable[[DataFrame, Sequence[str]], Summary],
        columns: Sequence[str],
    ) -> Summary:
        """Return ``summarize(self.rows(), columns)``, cached per function and columns."""
        cache_key = (summarize, *columns)
        with self._lock:
            if cache_key not in self._summaries:
                self._summaries[cache_key] = summarize(self.rows(), columns)
            return self._summaries[cache_key]

    def rows(self) -> DataFrame:
        with self._lock:
            if self._drawn is None:
                self._drawn = materialize(self._table.sample(self._fraction, seed=0))
        return self._earlier.rows().union(self._drawn) if self._earlier else self._drawn
