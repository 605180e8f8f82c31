"""A Parquet table that supports micro-batch upserts."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from eventlens.folders import SUCCESS_MARKER_OPTIONS, Folder, OwnedFolder

MAX_PARTS = 8
PART_NAME_PATTERN = re.compile(r"(snapshot|changes)-(\d+)-\w+")
BATCH_ID_COLUMN = "_batch_id"

# Parts written by this process, keyed by table path and tracked across job restarts.
_parts_written_by_process: dict[str, list[tuple[int, OwnedFolder]]] = {}


class _Part(NamedTuple):
    batch_id: int
    is_snapshot: bool
    folder: Folder


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a snapshot plus later changes.

    Each batch writes only its changes, which are periodically compacted into a new snapshot. Files
    are immutable, so a retried batch sees the same table state as its first attempt.

    If the table has no keys, upserts simply append. A process deletes its own parts after
    compaction; :meth:`superseded` lists the obsolete parts left by other processes.
    """

    def __init__(self, folder: Folder, keys: Sequence[str]):
        self._folder = folder
        self._keys = list(keys)
        self._written = _parts_written_by_process.setdefault(folder.path, [])
        self._schema: StructType | None = None

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        parts = self._parts()
        if not parts:
            raise FileNotFoundError(
                f"no batch has been written to {self._folder.path} yet"
            )
        return self._merge(parts)

    def before(
        self, batch_id: int, keys_of: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the table state before ``batch_id``, or None if no earlier batch was committed.

        If ``keys_of`` is given, semi-join against it on the key columns it contains. The join is
        null-safe.
        """
        parts = self._parts(before=batch_id)
        return self._merge(parts, keys_of) if parts else None

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int,
        *,
        keep: Column | None = None,
        compact: bool = False,
    ) -> None:
        """Insert or replace ``rows``, which must be unique by key.

        Rows that fail the ``keep`` predicate are deleted when the next snapshot is written. Set
        ``compact`` to write that snapshot immediately.
        """
        parts = self._parts(before=batch_id)
        if parts:
            if len(parts) < MAX_PARTS and not compact:
                self._write("changes", rows, batch_id)
                return
            rows = self._newest(
                self._scan(parts).unionByName(_with_batch_id(rows, batch_id))
            )
        self.replace(rows if keep is None else rows.filter(keep), batch_id)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with a snapshot of ``rows``."""
        self._write("snapshot", rows, batch_id)

    def superseded(self) -> list[str]:
        """Return the paths of parts no longer needed for reads or batch retries."""
        latest_batch_id = max((part.batch_id for part in self._parts()), default=0)
        min_retained_id = self._needed_from(latest_batch_id)
        return [
            part.folder.path
            for part in self._all_parts()
            if part.batch_id < min_retained_id
        ]

    def _write(self, part_type: str, rows: DataFrame, batch_id: int) -> None:
        part_folder = OwnedFolder.inside(self._folder, f"{part_type}-{batch_id}")
        versioned_df = _with_batch_id(rows, batch_id)
        versioned_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(part_folder.path)
        self._written.append((batch_id, part_folder))
        self._schema, min_retained_id = versioned_df.schema, self._needed_from(batch_id)
        while self._written[0][0] < min_retained_id:
            self._written.pop(0)[1].remove()

    def _needed_from(self, batch_id: int) -> int:
        return min((part.batch_id for part in self._parts(before=batch_id)), default=0)

    def _all_parts(self) -> list[_Part]:
        return [
            _Part(int(match[2]), match[1] == "snapshot", self._folder / name)
            for name in self._folder.names()
            if (match := PART_NAME_PATTERN.fullmatch(name))
        ]

    def _parts(self, before: int | None = None) -> list[_Part]:
        """Return the latest committed snapshot and later changes, one per batch, newest first."""
        candidates = [
            part
            for part in self._all_parts()
            if before is None or part.batch_id < before
        ]
        active_parts: dict[int, _Part] = {}
        for part in sorted(candidates, key=lambda p: p.batch_id, reverse=True):
            if part.batch_id not in active_parts and part.folder.is_finished():
                active_parts[part.batch_id] = part
                if part.is_snapshot:
                    break
        return list(active_parts.values())

    def _merge(self, parts: list[_Part], keys_of: DataFrame | None = None) -> DataFrame:
        df = self._scan(parts)
        if keys_of is not None and (
            join_keys := [k for k in self._keys if k in keys_of.columns]
        ):
            keys_df = keys_of.select(
                *(col(key).alias(f"_{key}") for key in join_keys)
            ).distinct()
            join_conditions = [col(key).eqNullSafe(col(f"_{key}")) for key in join_keys]
            df = df.join(keys_df, join_conditions, "left_semi")
        return (df if len(parts) == 1 else self._newest(df)).drop(BATCH_ID_COLUMN)

    def _scan(self, parts: list[_Part]) -> DataFrame:
        spark = self._folder.spark
        paths = [part.folder.path for part in parts]
        # Re-aggregating a stored sum widens its type, so read with the latest part's schema.
        schema = self._schema or spark.read.parquet(paths[0]).schema
        return spark.read.schema(schema).parquet(*paths)

    def _newest(self, rows: DataFrame) -> DataFrame:
        if not self._keys:
            return rows
        value_cols = (name for name in rows.columns if name not in self._keys)
        latest_values = (
            max_by(name, BATCH_ID_COLUMN).alias(name) for name in value_cols
        )
        return rows.groupBy(*self._keys).agg(*latest_values).select(*rows.columns)


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("long"))
