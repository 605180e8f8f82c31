"""Operator state persisted between micro-batches.

Spark's keyed state sends all rows of a key through one task and has no notion of arrival order.
Operators that need that order therefore run as regular DataFrame code inside ``foreachBatch``,
where hot keys can be split, and store their state in Parquet tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame

from eventlens.folders import Folder, materialize
from eventlens.sinks.batch_log import BatchLog
from eventlens.sinks.keyed_table import KeyedTable


class State:
    """No-op state for input processed as a single batch: nothing is loaded or saved."""

    batch_id = 0
    is_last = True

    def __truediv__(self, name: str) -> State:
        """Return a separate state namespace, for operators that need more than one table."""
        return self

    def read(
        self, keys: Sequence[str] = (), keys_of: DataFrame | None = None
    ) -> DataFrame | None:
        """Return state from earlier batches, or None. Filter to keys in ``keys_of`` if given."""
        return None

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        keep: Column | None = None,
        compact: bool = False,
    ) -> None:
        """Upsert one row per changed key.

        Rows that fail ``keep`` are evicted eventually, or immediately if ``compact`` is set.
        """

    def append(self, rows: DataFrame, keep: Column) -> None:
        """Append ``rows`` to the state. Saved rows that fail ``keep`` are evicted eventually."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the saved state with ``rows``."""

    def logged(self) -> DataFrame | None:
        """Return all rows that earlier batches passed to :meth:`log`, or None."""
        return None

    def log(self, rows: DataFrame) -> None:
        """Add ``rows`` to append-only state, which is never rewritten."""

    def pin(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to avoid recomputing them for each Spark action."""
        return materialize(rows)

    def with_saved(self, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the rows that the previous batch passed to :meth:`replace`."""
        saved_df = self.read()
        return rows if saved_df is None else rows.unionByName(saved_df)


FULL_INPUT_STATE = State()


@dataclass(frozen=True, kw_only=True)
class BatchState(State):
    """State scoped to one micro-batch. The last batch skips writes, as no batch would read them."""

    folder: Folder
    batch_id: int
    is_last: bool
    tables: dict[str, KeyedTable]
    pinned: list[DataFrame] = field(default_factory=list)

    def __truediv__(self, name: str) -> State:
        return replace(self, folder=self.folder / name)

    def read(
        self, keys: Sequence[str] = (), keys_of: DataFrame | None = None
    ) -> DataFrame | None:
        return self._table(keys).before(self.batch_id, keys_of)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        keep: Column | None = None,
        compact: bool = False,
    ) -> None:
        if not keys:
            self.replace(rows)
        elif not self.is_last:
            self._table(keys).upsert(rows, self.batch_id, keep=keep, compact=compact)

    def append(self, rows: DataFrame, keep: Column) -> None:
        if not self.is_last:
            self._table(()).upsert(rows, self.batch_id, keep=keep)

    def replace(self, rows: DataFrame) -> None:
        if not self.is_last:
            self._table(()).replace(rows, self.batch_id)

    def logged(self) -> DataFrame | None:
        return BatchLog(self.folder).before(self.batch_id)

    def log(self, rows: DataFrame) -> None:
        if not self.is_last:
            BatchLog(self.folder).append(rows, self.batch_id)

    def pin(self, rows: DataFrame) -> DataFrame:
        if self.is_last:
            # The last batch can be an entire table, so avoid caching it on the executors.
            return materialize(rows)
        self.pinned.append(rows.persist())
        return rows

    def unpin_all(self) -> None:
        while self.pinned:
            self.pinned.pop().unpersist()

    def _table(self, keys: Sequence[str]) -> KeyedTable:
        if self.folder.path not in self.tables:
            self.tables[self.folder.path] = KeyedTable(self.folder, keys)
        return self.tables[self.folder.path]
