"""A file-backed test stream, and a helper that forces a job to replay its last micro-batch."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.sources.tables import stream_parquet
from eventlens.streaming.run import Run


class Feed:
    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir(parents=True, exist_ok=True)

    @property
    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, str(self.folder), self.schema)

    def add(self, *rows: tuple) -> None:
        schema = to_arrow_schema(StructType.fromDDL(self.schema))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        self.add_table(pa.Table.from_pylist(records, schema))

    def add_table(self, arrow_table: pa.Table) -> None:
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(arrow_table, self.folder / f"_{file_name}")
        (self.folder / f"_{file_name}").rename(self.folder / file_name)


def delete_last_commit(run: Run) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(run.checkpoint.path, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
