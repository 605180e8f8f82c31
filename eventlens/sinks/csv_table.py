"""A table of headerless CSV files, with columns that are computed on read."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from eventlens.folders import Folder, write_once
from eventlens.operators.rows import conform_to_schema
from eventlens.sinks.rolling import Rolling
from eventlens.sources.generated import create_dataframe
from eventlens.streaming.job import Job
from eventlens.streaming.run import OUTPUT, Run

CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Override nullValue so a quoted "" reads as an empty string. Unquoted empty fields are still null.
READ_OPTIONS = {**CSV_DIALECT, "nullValue": "\0", "recursiveFileLookup": "true"}


@dataclass(frozen=True)
class CsvTable:
    """A CSV table in ``folder`` with stored ``schema`` columns and ``computed`` SQL columns.

    Inserts append and match columns by position. A malformed line fails the read unless
    ``skip_malformed`` is set. Set ``multi_line`` if string values can contain line breaks.
    """

    folder: Folder
    schema: str
    computed: Mapping[str, str] = field(default_factory=dict)
    skip_malformed: bool = False
    multi_line: bool = False
    rolling: Rolling = Rolling()

    def read(self) -> DataFrame:
        return self._scan(self.folder.spark.read)

    def read_stream(self) -> DataFrame:
        return self._scan(self.folder.spark.readStream)

    def insert(self, df: DataFrame) -> None:
        self._write(df, f"insert-{uuid.uuid4().hex}")

    def insert_values(self, values: Iterable[Sequence]) -> None:
        self.insert(create_dataframe(self.folder.spark, values, self.schema))

    def insert_stream(self, stream_df: DataFrame, run: Run) -> Job:
        """Return a job that inserts each row of the stream exactly once."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._write(batch_df, f"stream-{run.name}-{batch_id}")

        writer = stream_df.writeStream.foreachBatch(write_batch)
        return Job(run, writer, {OUTPUT: self.read}, every=self.rolling.every)

    def _write(self, df: DataFrame, subfolder: str) -> None:
        conformed_df = conform_to_schema(df, StructType.fromDDL(self.schema))
        max_records = self.rolling.rows_per_file(conformed_df)
        write_once(
            conformed_df,
            self.folder / subfolder,
            "csv",
            **CSV_DIALECT,
            maxRecordsPerFile=max_records,
        )

    def _scan(self, reader) -> DataFrame:
        mode = "DROPMALFORMED" if self.skip_malformed else "FAILFAST"
        df = (
            reader.schema(self.schema)
            .options(
                **READ_OPTIONS,
                mode=mode,
                multiLine=self.multi_line,
                columnPruning=False,
            )
            .csv(self.folder.create().path)
        )
        return df.withColumns({name: expr(sql) for name, sql in self.computed.items()})
