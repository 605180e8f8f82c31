"""Duration parsing and timestamp arithmetic."""

from datetime import timedelta

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_millis,
)

from eventlens.functions import ColumnOrName
from eventlens.functions.numbers import floor_div

Duration = str | timedelta

HOUR_MICROS = 3_600_000_000


def to_millis(duration: Duration) -> int:
    """Convert a duration such as ``"5 minutes"`` or ``"-2 milliseconds"`` to whole milliseconds."""
    millis, remainder = divmod(pd.Timedelta(duration), pd.Timedelta(milliseconds=1))
    if remainder:
        raise ValueError(f"{duration!r} is not a whole number of milliseconds")
    return int(millis)


def to_positive_millis(duration: Duration) -> int:
    """Like :func:`to_millis`, but raise ``ValueError`` if the duration is not positive."""
    millis = to_millis(duration)
    if millis <= 0:
        raise ValueError(f"expected a positive duration, got {duration!r}")
    return millis


def interval(duration: Duration) -> str:
    """Format the duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_millis(duration)} milliseconds"


def add_duration(time: ColumnOrName, duration: Duration) -> Column:
    """Add ``duration`` to a timestamp. Unlike in interval arithmetic, a day is always 24 hours."""
    return timestamp_micros(unix_micros(time) + to_millis(duration) * 1000)


def subtract_duration(time: ColumnOrName, duration: Duration) -> Column:
    """Subtract ``duration`` from a timestamp."""
    return add_duration(time, timedelta(milliseconds=-to_millis(duration)))


def floor_time(time: ColumnOrName, period: Duration) -> Column:
    """Return the start of the epoch-aligned period containing ``time``."""
    micros = unix_micros(time)
    return timestamp_micros(
        micros - pmod(micros, lit(to_positive_millis(period) * 1000))
    )


def last_instant(time: ColumnOrName, period: Duration) -> Column:
    """Return the last microsecond of the epoch-aligned period containing ``time``."""
    return timestamp_micros(
        unix_micros(add_duration(floor_time(time, period), period)) - 1
    )


def in_ms(name: str) -> Column:
    """Convert the timestamp column ``name`` to epoch milliseconds, aliased as ``NAME_ms``."""
    return unix_millis(name).alias(f"{name}_ms")


def local_date(time: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the calendar date in ``zone``."""
    return date_from_unix_date(
        floor_div(_local_micros(time, zone), 24 * HOUR_MICROS).cast("int")
    )


def local_hour(time: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the hour of the day (0 to 23) in ``zone``."""
    return pmod(floor_div(_local_micros(time, zone), HOUR_MICROS), lit(24)).cast("int")


def timestamp_at_hour(
    day: ColumnOrName, hour: Column | int, zone: str = "UTC"
) -> Column:
    """Return the timestamp for ``hour`` on ``day`` in ``zone``. Hour 24 is the end of the day."""
    hours = unix_date(day).cast("long") * 24 + hour
    return to_utc_timestamp(timestamp_micros(hours * HOUR_MICROS), zone)


def processing_time(clock: str | None) -> Column:
    """Return the arrival-time column named by ``clock``, or the current timestamp if not set."""
    return col(clock) if clock else current_timestamp()


def _local_micros(time: ColumnOrName, zone: str) -> Column:
    return unix_micros(time if zone == "UTC" else from_utc_timestamp(time, zone))
