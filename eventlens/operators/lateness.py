"""Detection of late rows, which arrive after their window has closed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from eventlens.functions import ColumnOrName, all_not_null
from eventlens.functions.time import (
    Duration,
    floor_time,
    subtract_duration,
    add_duration,
)
from eventlens.operators.progress import WATERMARK, with_watermark
from eventlens.operators.running import before
from eventlens.operators.windows import WINDOW_START
from eventlens.streaming.state import FULL_INPUT_STATE, State

IS_LATE = "is_late"


def window_close_time(
    time: ColumnOrName, size: Duration, max_delay: Duration
) -> Column:
    """Return the time a row's tumbling window closes: ``max_delay`` after its last millisecond."""
    return add_duration(
        subtract_duration(add_duration(floor_time(time, size), size), "1 millisecond"),
        max_delay,
    )


def with_lateness(
    df: DataFrame,
    order: str,
    time: ColumnOrName,
    size: Duration,
    max_delay: Duration = "0 seconds",
    state: State = FULL_INPUT_STATE,
) -> DataFrame:
    """Add ``window_start`` and ``is_late``: whether the row's tumbling window had already closed.

    A window is closed once an earlier row's event time has reached its :func:`window_close_time`.
    Rows with a null event time are dropped.
    """
    valid_df = df.filter(all_not_null(time))
    is_late = col(before(WATERMARK)) >= window_close_time(time, size, max_delay)
    return with_watermark(valid_df, [order], time, state).select(
        *valid_df.columns,
        floor_time(time, size).alias(WINDOW_START),
        coalesce(is_late, lit(False)).alias(IS_LATE),
    )
