"""Tick stream sinks: key-partitioned files, hourly archives, tables and fail-fast writes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string

from eventlens.functions.numbers import remainder
from eventlens.functions.records import format_hour, format_tuple
from eventlens.functions.time import Duration, processing_time
from eventlens.operators.rows import fail_on
from eventlens.sinks.buckets import BucketLayout, split_job
from eventlens.sinks.console import Console, PrintTable
from eventlens.sinks.csv_table import CsvTable
from eventlens.sinks.rolling import Rolling
from eventlens.sources.catalog import query_as_view
from eventlens.streaming.job import Job, append_job
from eventlens.streaming.run import Run

TICK_COLUMNS = ["id", "ts_ms"]

# By default a tick's bucket is the last digit of its id, with the id's sign.
NUM_BUCKETS = 10
ODD_BUCKETS = (1, 3, 5, 7, 9)


def split_to_text(
    rate_events: DataFrame,
    run: Run,
    *,
    buckets: int = NUM_BUCKETS,
    narrow_buckets: Sequence[int] = (),
    rolling: Rolling = Rolling(),
    gather: bool = False,
) -> Job:
    """Write ticks as (id,ts_ms) lines partitioned by bucket; ``narrow_buckets`` store only the id.

    The bucket is the id modulo ``buckets``, keeping the id's sign. Each bucket's folder can be
    read independently.
    """
    layouts = [BucketLayout([format_tuple(*TICK_COLUMNS).alias("line")])]
    if narrow_buckets:
        layouts.insert(
            0,
            BucketLayout(
                [col("id").cast("string").alias("line")], _is_in_buckets(narrow_buckets)
            ),
        )
    ticks = _assign_buckets(rate_events, buckets)
    return split_job(ticks, run, "bucket", layouts, "text", rolling, gather)


def split_to_parquet(
    rate_events: DataFrame,
    run: Run,
    *,
    buckets: int = NUM_BUCKETS,
    flagged_buckets: Sequence[int] = (),
    rolling: Rolling = Rolling(),
    gather: bool = False,
) -> Job:
    """Write ticks as Parquet partitioned by bucket; ``flagged_buckets`` also store the id's parity.

    Files in other buckets omit the ``flag`` column, so their readers keep the base schema.
    """
    layouts = [BucketLayout(TICK_COLUMNS)]
    if flagged_buckets:
        layouts.insert(
            0,
            BucketLayout(
                [*TICK_COLUMNS, remainder("id", 2).alias("flag")],
                _is_in_buckets(flagged_buckets),
            ),
        )
    ticks = _assign_buckets(rate_events, buckets)
    return split_job(ticks, run, "bucket", layouts, "parquet", rolling, gather)


def archive_hourly(
    rate_events: DataFrame,
    run: Run,
    *,
    clock: str | None = None,
    rolling: Rolling = Rolling(),
) -> Job:
    """Archive ticks as (id,ts_ms) lines partitioned by UTC hour of processing time.

    ``clock`` names the arrival time column. Wall-clock time is used by default.
    """
    hourly_ticks = rate_events.select(
        *TICK_COLUMNS, format_hour(processing_time(clock)).alias("hour_folder")
    )
    layout = BucketLayout([format_tuple(*TICK_COLUMNS).alias("line")])
    return split_job(
        hourly_ticks, run, "hour_folder", [layout], "text", rolling, gather=True
    )


def insert_into_csv_table(
    rate_events: DataFrame,
    run: Run,
    *,
    view: str = "tick_stream",
    rolling: Rolling = Rolling(),
) -> Job:
    """Stream ticks through a named view into a CSV table with columns ``event`` and ``ts_ms``."""
    records = query_as_view(
        rate_events, view, "SELECT id, ts_ms FROM IDENTIFIER(:view)"
    )
    table = CsvTable(run.output(), "event bigint, ts_ms bigint", rolling=rolling)
    return table.insert_stream(records, run)


def log_ticks(
    rate_events: DataFrame,
    run: Run,
    *,
    identifier: str | None = None,
    console: Console | None = "stdout",
) -> Job:
    """Log one line per tick for monitoring, labelled with ``identifier`` if provided."""
    return PrintTable(identifier, console).insert_stream(
        rate_events.select(*TICK_COLUMNS), run
    )


def store_guarded(
    rate_events: DataFrame,
    run: Run,
    *,
    poison_id: int | None = None,
    checkpoint_every: Duration = "10 seconds",
) -> Job:
    """Write ticks unchanged, failing before commit if a micro-batch contains ``poison_id``.

    Earlier batches stay committed. After fixing the root cause, resume the run without
    ``poison_id``.
    """
    ticks = rate_events.select(*TICK_COLUMNS)
    if poison_id is not None:
        message = format_string("met the poison id %d", "id")
        ticks = fail_on(ticks, col("id") == poison_id, message)
    return append_job(ticks, run).triggered(checkpoint_every)


def _assign_buckets(rate_events: DataFrame, buckets: int) -> DataFrame:
    return rate_events.select(*TICK_COLUMNS, remainder("id", buckets).alias("bucket"))


def _is_in_buckets(buckets: Sequence[int]) -> Column:
    return col("bucket").isin(*buckets)
