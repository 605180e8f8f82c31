"""Cumulative distinct counts within each period, emitted at regular ticks."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from eventlens.functions import all_not_null
from eventlens.functions.time import (
    Duration,
    floor_time,
    to_millis,
    add_duration,
    to_positive_millis,
)
from eventlens.operators.measures import frame_through_current_row
from eventlens.operators.progress import advance_watermark, load_watermark
from eventlens.streaming.state import FULL_INPUT_STATE, State

PERIOD_START = "period_start"


class CumulativeCounts(NamedTuple):
    ticks: DataFrame
    too_late: DataFrame
    provisional: DataFrame


def cumulative_distinct(
    df: DataFrame,
    member_col: str,
    time: str,
    *,
    period: Duration,
    step: Duration,
    grace: Duration,
    max_delay: Duration = "0 seconds",
    state: State = FULL_INPUT_STATE,
) -> CumulativeCounts:
    """Count each period's distinct ``member_col`` values every ``step``, and once more at its end.

    Times are floored to seconds. Ticks follow the period's first row at intervals of ``step`` until
    the final tick, which comes ``grace`` after its last row. Each tick is a row with
    ``period_start``, ``tick``, ``members`` and ``is_final``.

    On a stream, a tick is emitted when event time is ``max_delay`` past it. A period closes, and
    its members are evicted from state, when event time is ``grace`` plus ``max_delay`` past its
    end. Rows that arrive for a closed period are returned in ``too_late``. Ticks that event time
    has passed, but that late rows can still change, are returned in ``provisional``.
    """
    closes_at = add_duration(
        add_duration(add_duration(PERIOD_START, period), grace), max_delay
    )
    was_closed = coalesce(closes_at <= load_watermark(state / "clock"), lit(False))
    df = df.filter(all_not_null(member_col, time)).withColumn(
        PERIOD_START, floor_time(time, period)
    )
    too_late = df.filter(was_closed).drop(PERIOD_START)

    members = _member_time_bounds(
        df.filter(~was_closed), member_col, time, state / "members"
    )
    counts_by_second = (
        (state / "seconds")
        .with_saved(_first_seen_deltas(members))
        .groupBy(PERIOD_START, "first_ms")
        .agg(F.sum("newcomers").alias("newcomers"), F.max("last_ms").alias("last_ms"))
    )
    if not state.is_last:
        counts_by_second = state.pin(counts_by_second)
    ticks = _generate_ticks(
        counts_by_second, to_positive_millis(step), to_millis(grace)
    )
    provisional = ticks.limit(0)

    if not state.is_last:
        watermark = advance_watermark(df, time, state / "clock")
        is_open = closes_at > watermark
        tick_is_complete = (
            add_duration(add_duration("tick", "1 second"), max_delay) <= watermark
        )
        can_emit = ~is_open | (tick_is_complete & ~col("is_final"))
        ticks = state.pin(ticks)
        provisional = ticks.filter(~can_emit & (col("tick") <= watermark))
        ticks = ticks.filter(can_emit)
        (state / "members").upsert(
            members.filter("is_earlier").select(PERIOD_START, member_col, "first_ms"),
            [PERIOD_START, member_col],
            keep=is_open,
            compact=not counts_by_second.filter(~is_open).isEmpty(),
        )
        (state / "seconds").replace(counts_by_second.filter(is_open))
        (state / "reported").replace(
            ticks.filter(is_open)
            .groupBy(PERIOD_START)
            .agg(F.max("tick").alias("reported"))
        )

    last_emitted = (state / "reported").read()
    if last_emitted is not None:
        is_new = col("reported").isNull() | (col("tick") > col("reported"))
        ticks = (
            ticks.join(last_emitted, PERIOD_START, "left")
            .filter(is_new)
            .drop("reported")
        )
    return CumulativeCounts(ticks, too_late, provisional)


def _member_time_bounds(
    df: DataFrame, member_col: str, time: str, state: State
) -> DataFrame:
    """Return each member's first and last second, plus its saved first second as ``known_ms``."""
    keys = [PERIOD_START, member_col]
    second = unix_millis(floor_time(time, "1 second"))
    bounds = df.groupBy(*keys).agg(
        F.min(second).alias("first_ms"), F.max(second).alias("last_ms")
    )
    saved = state.read(keys, keys_of=df)
    if saved is None:
        bounds = bounds.withColumn("known_ms", lit(None).cast("long"))
    else:
        bounds = bounds.join(
            saved.withColumnRenamed("first_ms", "known_ms"), keys, "left"
        )
    is_earlier = coalesce(col("first_ms") < col("known_ms"), lit(True))
    members = bounds.withColumn("is_earlier", is_earlier)
    return members if state.is_last else state.pin(members)


def _first_seen_deltas(members: DataFrame) -> DataFrame:
    """Return deltas to per-second first-seen counts. A late row can move a member earlier."""
    delta = col("is_earlier").cast("long")
    addition = struct("first_ms", delta.alias("newcomers"))
    retraction = struct(col("known_ms").alias("first_ms"), (-delta).alias("newcomers"))
    changes = members.select(
        PERIOD_START, inline(array(addition, retraction)), "last_ms"
    )
    return changes.filter(all_not_null("first_ms"))


def _generate_ticks(
    counts_by_second: DataFrame, step_ms: int, grace_ms: int
) -> DataFrame:
    """Generate all ticks for each period. The input has at most one row per period and second."""
    period_window = Window.partitionBy(PERIOD_START)
    ordered_window = period_window.orderBy("first_ms")
    intervals = counts_by_second.select(
        PERIOD_START,
        col("first_ms").alias("since"),
        lead("first_ms").over(ordered_window).alias("until"),
        F.sum("newcomers")
        .over(frame_through_current_row(ordered_window))
        .alias("members"),
        F.min("first_ms").over(period_window).alias("origin"),
        (F.max("last_ms").over(period_window) + grace_ms).alias("final"),
    )
    # Each cumulative count applies to the ticks in its interval [since, until).
    origin, since = col("origin"), col("since")
    start = greatest(origin + step_ms, since + pmod(origin - since, lit(step_ms)))
    stop = coalesce("until", "final")
    ticks = when(start < stop, sequence(start, stop - 1, lit(step_ms))).otherwise(
        array()
    )
    ticks_with_final = when(col("until").isNull(), array_append(ticks, col("final")))
    return intervals.withColumn(
        "tick_ms", explode(ticks_with_final.otherwise(ticks))
    ).select(
        PERIOD_START,
        timestamp_millis("tick_ms").alias("tick"),
        "members",
        (col("tick_ms") == col("final")).alias("is_final"),
    )
