"""Page view sessionization, order attribution and lateness metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_micros,
)

from eventlens.functions import all_not_null
from eventlens.functions.numbers import floor_div
from eventlens.functions.time import Duration, local_date, to_millis
from eventlens.operators.joins import lookback_join
from eventlens.operators.lateness import window_close_time
from eventlens.operators.progress import WATERMARK, with_watermark
from eventlens.operators.running import before
from eventlens.operators.sessions import session_aggregate
from eventlens.streaming.event_time import late_filtered_job
from eventlens.streaming.job import Job, append_job
from eventlens.streaming.run import Run
from eventlens.streaming.watermarks import DEFAULT_MAX_DELAY, Watermark


def summarise_sessions(
    page_views: DataFrame,
    run: Run,
    *,
    gap: Duration = "30 minutes",
    max_delay: Duration = DEFAULT_MAX_DELAY,
) -> Job:
    """Sessionize each user's views and emit the time range and view count of each session.

    Inactivity longer than ``gap`` ends a session. Out-of-order views are assigned by event time, so
    they can merge two open sessions. Views with a null user or timestamp are dropped.
    Views that arrive more than max_delay late go to the side output ``late``.
    """
    aggregates = F.max("view_time").alias("last_view"), count("*").alias("views")

    def build_job(views: DataFrame, watermark: Watermark) -> Job:
        sessions = session_aggregate(
            views, ["user_name"], "view_time", gap, *aggregates, watermark=watermark
        )
        return append_job(sessions, run)

    views = page_views.select("user_name", "view_time").filter(
        all_not_null("user_name", "view_time")
    )
    return late_filtered_job(views, run, "view_time", max_delay, build_job)


def attribute_orders(
    shop_orders: DataFrame, page_views: DataFrame, *, span: Duration = "30 minutes"
) -> DataFrame:
    """For each order, return the user's view count and last view in the ``span`` lookback window.

    Both window bounds are inclusive, and one view can match multiple orders. Orders with a null
    user or timestamp match no views.
    """
    attributed_orders = lookback_join(
        shop_orders, page_views, ["user_name"], "seq", "order_time", "view_time", span
    )
    return attributed_orders.select(
        col("seq").alias("order_seq"),
        col("matches").alias("views"),
        col("last_match.seq").alias("last_view_seq"),
        col("last_match.url").alias("last_url"),
    )


def measure_disorder(
    page_views: DataFrame,
    *,
    permilles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute daily quantiles of event-time lag behind the watermark, for tuning max_delay.

    Each quantile's rank error is at most the day's row count divided by ``accuracy``.
    """
    views = page_views.filter(all_not_null("view_time")).select("seq", "view_time")
    lag_ms = floor_div(unix_micros(WATERMARK) - unix_micros("view_time"), 1000)
    quantiles = percentile_approx(lag_ms, [p / 1000 for p in permilles], accuracy)
    return (
        with_watermark(views, ["seq"], "view_time")
        .groupBy(local_date("view_time").alias("view_day"))
        .agg(count("*").alias("row_count"), quantiles.alias("lag_ms"))
        .withColumn("permille", lit(list(permilles)))
        .select("view_day", "row_count", inline(arrays_zip("permille", "lag_ms")))
        .select("view_day", "permille", "row_count", "lag_ms")
    )


def count_late_views_by_delay(
    page_views: DataFrame,
    *,
    size: Duration = "1 hour",
    delays: Sequence[str] = (
        "0 seconds",
        "1 minute",
        "10 minutes",
        "1 hour",
        "12 hours",
    ),
) -> DataFrame:
    """Count the views that would arrive after their window closes, for each candidate max_delay."""
    views = page_views.filter(all_not_null("view_time")).select("seq", "view_time")

    def build_delay_stats(delay: Duration) -> Column:
        is_late = col(before(WATERMARK)) >= window_close_time("view_time", size, delay)
        return struct(
            lit(to_millis(delay)).cast("long").alias("max_delay_ms"),
            count_if(is_late).alias("late_views"),
            count("*").alias("views"),
        )

    delay_stats = array(*map(build_delay_stats, delays)).alias("outcomes")
    return (
        with_watermark(views, ["seq"], "view_time")
        .agg(delay_stats)
        .select(inline("outcomes"))
    )
