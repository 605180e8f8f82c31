"""A Parquet table that supports overwriting individual partitions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventlens.folders import SUCCESS_MARKER_OPTIONS, Folder
from eventlens.sources.generated import create_dataframe


class PartitionedTable:
    """A table stored under ``load=N/COLUMN=value``. Each partition is read from its latest load.

    Loads are committed atomically, and the rows they replace remain on disk.
    """

    def __init__(self, folder: Folder, schema: str, partition_col: str):
        self._folder = folder
        self._schema = schema
        self._column = partition_col

    def replace_partitions(
        self, df: DataFrame, even_if_empty: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and those listed in ``even_if_empty``."""
        load_ids = (int(name.removeprefix("load=")) for name in self._loads())
        load_folder = self._folder / f"load={max(load_ids, default=0) + 1:09d}"
        for value in even_if_empty:
            (load_folder / f"{self._column}={value}").create()
        writer = df.hint("rebalance", self._column).write.partitionBy(self._column)
        writer.mode("append").options(**SUCCESS_MARKER_OPTIONS).parquet(
            load_folder.path
        )

    def read(self) -> DataFrame:
        committed_loads = [
            load
            for name in self._loads()
            if (load := self._folder / name).is_finished()
        ]
        latest_paths = {
            name: (load / name).path
            for load in committed_loads
            for name in load.names()
            if name.startswith(f"{self._column}=")
        }
        if not latest_paths:
            return create_dataframe(self._folder.spark, [], self._schema)
        reader = self._folder.spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*latest_paths.values()).select(
            *StructType.fromDDL(self._schema).names
        )

    def _loads(self) -> list[str]:
        return [name for name in self._folder.names() if name.startswith("load=")]
