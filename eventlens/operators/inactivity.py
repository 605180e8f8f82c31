"""Per-key inactivity detection with event-time timeouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, struct

from eventlens.functions import ColumnOrName
from eventlens.functions.time import Duration, add_duration
from eventlens.operators.measures import Count, Last
from eventlens.operators.progress import (
    WATERMARK,
    get_max_event_time,
    load_watermark,
    with_watermark,
)
from eventlens.operators.running import before, running, totals
from eventlens.streaming.state import FULL_INPUT_STATE, State


def inactivity_counts(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time: ColumnOrName,
    timeout: Duration,
    state: State = FULL_INPUT_STATE,
) -> DataFrame:
    """Return ``quiet_at`` and ``row_count`` for each row after which its key times out.

    Each row sets its key's timer to its event time plus ``timeout``. The timer fires if the global
    watermark reaches it before the key's next row arrives, or if the input ends. The count is
    cumulative and never resets.
    """
    timer = struct(
        *order,
        add_duration(time, timeout).alias("quiet_at"),
        lit(state.batch_id).alias("set_in")
    )
    measures = {"row_count": Count(), "timer": Last(timer)}
    expires_at = col("timer.quiet_at")
    previous_watermark = load_watermark(state / "clock")

    watermarked = state.pin(
        with_watermark(df, order, time, state / "clock").drop(WATERMARK)
    )
    gap_timeouts = (
        running(watermarked, keys, order, measures, state / "timers")
        .withColumns({name: col(before(name)) for name in measures})
        .filter(expires_at <= col(before(WATERMARK)))
        .select(*keys, *measures)
    )
    trailing_timeouts = totals(
        watermarked, keys, measures, (state / "timers").read(keys), order
    )
    if not state.is_last:
        watermark = greatest(previous_watermark, get_max_event_time(df, time))
        trailing_timeouts = trailing_timeouts.filter(expires_at <= watermark)

    already_fired = (col("timer.set_in") < state.batch_id) & (
        expires_at <= previous_watermark
    )
    return (
        gap_timeouts.unionByName(trailing_timeouts)
        .filter(~coalesce(already_fired, lit(False)))
        .select(
            *(col("timer")[name].alias(name) for name in order),
            *keys,
            expires_at,
            "row_count"
        )
    )
