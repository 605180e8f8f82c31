"""A file sink that partitions a stream by bucket, with a record layout per group of buckets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from eventlens.folders import write_once
from eventlens.functions import ColumnOrName
from eventlens.sinks.rolling import Rolling
from eventlens.sources.generated import create_dataframe
from eventlens.streaming.job import Job
from eventlens.streaming.run import OUTPUT, Run

BATCH = "batch"


@dataclass(frozen=True)
class BucketLayout:
    """The ``fields`` to write for rows matching ``when``, or all remaining rows if it is None."""

    fields: Sequence[ColumnOrName]
    when: Column | None = None


def split_job(
    stream_df: DataFrame,
    run: Run,
    bucket_col: str,
    layouts: Sequence[BucketLayout],
    file_format: str,
    rolling_policy: Rolling = Rolling(),
    gather: bool = False,
) -> Job:
    """Write a stream partitioned by ``bucket_col``, using the first matching layout for each row.

    A text layout must have a single field. The job result contains the rows of all buckets.

    By default, each task writes its own file to each bucket. This avoids a shuffle but produces
    small files when there are many buckets. Set ``gather`` to rebalance by bucket first, so the
    number of tasks writing each bucket depends on its size.
    """
    if layouts[-1].when is not None:
        raise ValueError("the last layout must take all remaining rows")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for index, df in enumerate(_split_by_layout(batch_df, bucket_col, layouts)):
            df = df.hint("rebalance", bucket_col) if gather else df
            write_buckets(
                df, run, bucket_col, f"{batch_id}-{index}", file_format, rolling_policy
            )

    fields = {
        f.name: f
        for df in _split_by_layout(stream_df, bucket_col, layouts)
        for f in df.schema
    }
    schema = StructType(list(fields.values())).toNullable().toDDL()
    outputs = {OUTPUT: lambda: read_buckets(run, schema, file_format)}
    return Job(
        run,
        stream_df.writeStream.foreachBatch(write_batch),
        outputs,
        every=rolling_policy.every,
    )


def write_buckets(
    df: DataFrame,
    run: Run,
    bucket_col: str,
    batch_name: str,
    file_format: str = "parquet",
    rolling_policy: Rolling = Rolling(),
) -> None:
    """Write one micro-batch to ``<bucket_col>=<value>/batch=<batch_name>`` in the run's output.

    Files are staged and moved only when complete, so each bucket can be read independently. A
    retried batch keeps the files from its first successful attempt, so streaming readers process
    them only once.
    """
    staging_folder = run.folder / "staged" / batch_name
    max_records = rolling_policy.rows_per_file(df.drop(bucket_col))
    write_once(
        df,
        staging_folder,
        file_format,
        partitionBy=bucket_col,
        maxRecordsPerFile=max_records,
    )
    for name in staging_folder.names():
        if name.startswith(f"{bucket_col}="):
            (staging_folder / name).move_to(
                run.output() / name / f"{BATCH}={batch_name}"
            )


def read_buckets(run: Run, schema: str, file_format: str = "parquet") -> DataFrame:
    """Read all buckets of a run. Columns missing from a bucket's files are read as null."""
    if not any("=" in name for name in run.output().names()):
        return create_dataframe(run.spark, [], schema)
    reader = run.spark.read.format(file_format).schema(schema)
    return reader.load(run.output().path).select(*StructType.fromDDL(schema).names)


def _split_by_layout(
    df: DataFrame, bucket_col: str, layouts: Sequence[BucketLayout]
) -> list[DataFrame]:
    layout_index = coalesce(
        *(
            lit(i) if layout.when is None else F.when(layout.when, i)
            for i, layout in enumerate(layouts)
        )
    )
    return [
        df.filter(layout_index == i).select(bucket_col, *layout.fields)
        for i, layout in enumerate(layouts)
    ]
