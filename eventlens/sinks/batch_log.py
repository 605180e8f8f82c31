"""An append-only sink with one folder per micro-batch."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventlens.folders import Folder, write_once


class BatchLog:
    """A log of streaming output stored under ``batch=N``. Appends are idempotent per batch id."""

    def __init__(self, folder: Folder, file_format: str = "parquet"):
        self._folder = folder
        self._format = file_format
        self._schema: StructType | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._schema = df.schema
        write_once(df, self._folder / f"batch={batch_id}", self._format)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        df = self.before(math.inf)
        if df is None:
            raise FileNotFoundError(
                f"no batch has been written to {self._folder.path} yet"
            )
        return df

    def before(self, batch_id: float) -> DataFrame | None:
        """Read the batches committed before ``batch_id``, or return None if there are none."""
        batch_ids = sorted(
            int(name.removeprefix("batch=")) for name in self._folder.names()
        )
        batch_folders = [self._folder / f"batch={i}" for i in batch_ids if i < batch_id]
        # Batches are written sequentially, so only the latest can be uncommitted.
        if batch_folders and not batch_folders[-1].is_finished():
            batch_folders.pop()
        paths = [folder.path for folder in batch_folders]
        return (
            self._folder.spark.read.load(paths, self._format, self._schema)
            if paths
            else None
        )
