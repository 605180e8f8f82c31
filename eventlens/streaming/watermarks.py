"""Watermarks that bound the state of Spark's streaming aggregations, joins and timers."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, timestamp_millis, when

from eventlens.functions import ColumnOrName
from eventlens.functions.time import Duration, interval, to_millis

EVENT_CLOCK = "event_clock"
END_OF_TIME_MS = 2**52

# Events can be hours late. Arrival times are only off by the clock skew between receivers.
DEFAULT_MAX_DELAY = "12 hours"
MAX_CLOCK_SKEW = "1 minute"


@dataclass(frozen=True)
class Watermark:
    """A watermark delay with an optional end-of-input marker stream.

    Spark only closes a window when a later row arrives, so the last windows of a bounded stream
    would stay open. A row from ``end_marker`` advances the watermark past all of them.
    """

    max_delay: Duration
    end_marker: DataFrame | None = None

    def apply(
        self, stream: DataFrame, time: ColumnOrName, lead: Duration = timedelta(0)
    ) -> DataFrame:
        """Add a watermarked ``event_clock`` column derived from ``time``.

        ``lead`` is how far ``time`` can be ahead of the row's event time, e.g. for a window end.
        Spark's watermark starts at the epoch and drops rows at or behind it, so the column is
        clamped to at least 1 ms after the epoch and the delay is extended by 1 ms.
        """
        clamped_df = stream.withColumn(
            EVENT_CLOCK, greatest(time, timestamp_millis(lit(1)))
        )
        return self.on(clamped_df, EVENT_CLOCK, lead)

    def on(
        self, stream: DataFrame, time_col: str, lead: Duration = timedelta(0)
    ) -> DataFrame:
        """Set the watermark directly on the existing timestamp column ``time_col``."""
        delay = interval(
            timedelta(milliseconds=to_millis(self.max_delay) + to_millis(lead) + 1)
        )
        if self.end_marker is None:
            return stream.withWatermark(time_col, delay)
        sentinel_timestamp = timestamp_millis(lit(END_OF_TIME_MS))
        marker_df = self.end_marker.select(sentinel_timestamp.alias(time_col))
        is_data = ~col(time_col).eqNullSafe(sentinel_timestamp)
        # The marker row is null in every other column. Those columns must also be nullable in
        # batches without a marker, or Spark rejects the state that those batches saved.
        non_nullable_cols = [
            f.name for f in stream.schema if not f.nullable and f.name != time_col
        ]
        stream = stream.withColumns(
            {name: when(is_data, col(name)) for name in non_nullable_cols}
        )
        # Spark does not push a filter on the event-time column below the watermark, so the marker
        # advances the watermark before it is filtered out.
        combined_df = stream.unionByName(marker_df, allowMissingColumns=True)
        return combined_df.withWatermark(time_col, delay).filter(is_data)
