"""Sources that replay stored tables as streams, in their original arrival order."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from eventlens.folders import write_once
from eventlens.operators.rows import multiplex, demultiplex
from eventlens.session import shuffle_partitions
from eventlens.sources.tables import stream_parquet
from eventlens.streaming.run import Run

READY_MARKER = "_READY"


def replay(
    df: DataFrame,
    order_cols: Sequence[str],
    run: Run,
    batches: int = 2,
    name: str = "replay",
) -> DataFrame:
    """Stream ``df`` in roughly ``batches`` micro-batches, range-partitioned by ``order_cols``.

    The data is staged once in the run's folder, so a resumed run uses the same ranges. Spark
    streams files oldest first, so the file system must support setting modification times.
    """
    if run.is_one_pass:
        raise ValueError(
            "a one-pass run takes a single micro-batch, so it cannot be a replay"
        )
    spark = run.spark
    staging_folder = run.folder / name
    if not staging_folder.is_finished():
        partitions_per_batch = max(1, shuffle_partitions(spark) // batches)
        write_once(
            df.repartitionByRange(batches * partitions_per_batch, *order_cols),
            staging_folder,
        )

    part_files = [file for file in staging_folder.names() if file.startswith("part-")]
    if not (staging_folder / READY_MARKER).exists():
        now_ms = int(time.time()) * 1000
        newest_first = sorted(
            part_files, key=lambda file: int(file.split("-")[1]), reverse=True
        )
        for age_seconds, file in enumerate(newest_first):
            staging_folder.set_modified(file, now_ms - age_seconds * 1000)
        staging_folder.write_line(READY_MARKER, "ready")

    files_per_batch = max(1, len(part_files) // batches)
    return stream_parquet(
        spark, staging_folder.path, df.schema, maxFilesPerTrigger=str(files_per_batch)
    )


def replay_aligned(
    dfs: Sequence[DataFrame], order_col: str, run: Run, batches: int = 2
) -> list[DataFrame]:
    """Replay several tables with micro-batch boundaries aligned on their shared ``order_col``."""
    multiplexed_df = multiplex(*dfs)
    sort_key = coalesce(*(f"{source}.{order_col}" for source in multiplexed_df.columns))
    return demultiplex(
        replay(
            multiplexed_df.withColumn(order_col, sort_key), [order_col], run, batches
        ).drop(order_col)
    )
