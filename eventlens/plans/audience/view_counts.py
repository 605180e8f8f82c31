"""Page view counts per user, page and hour. A null user name or URL is a valid grouping key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from eventlens.functions import all_not_null
from eventlens.functions.time import Duration
from eventlens.operators.changelog import changelog, count_of
from eventlens.operators.counting import count_changes
from eventlens.operators.lateness import IS_LATE, with_lateness
from eventlens.operators.measures import Sum
from eventlens.operators.ranking import with_row_number
from eventlens.operators.running import totals
from eventlens.operators.windows import WINDOW_START
from eventlens.sinks.batch_log import BatchLog
from eventlens.sinks.keyed_table import KeyedTable
from eventlens.streaming.event_time import sql_job
from eventlens.streaming.job import Job, custom_job, stateful_job, upsert_job
from eventlens.streaming.run import OUTPUT, Run
from eventlens.streaming.state import State
from eventlens.streaming.watermarks import DEFAULT_MAX_DELAY

HOURLY_VIEWS_SQL = """
    SELECT user_name, window.end AS window_end, count(url) AS url_count
    FROM IDENTIFIER(:view)
    GROUP BY user_name, window(view_time, '1 hour')
"""


def count_hourly_views(
    page_views: DataFrame,
    run: Run,
    *,
    sql: str = HOURLY_VIEWS_SQL,
    view: str = "hourly_page_views",
    max_delay: Duration = DEFAULT_MAX_DELAY,
) -> Job:
    """Count URLs per user and hour with a streaming SQL query, emitting each window once.

    Windows are emitted only after they close, so consumers never see updates. Views with a null
    timestamp are dropped, and a window with only null URLs has a count of 0. Views that arrive more
    than max_delay late go to the side output ``late``.
    """
    return sql_job(page_views, run, view, sql, "view_time", max_delay)


def maintain_view_counts(page_views: DataFrame, run: Run) -> Job:
    """Upsert each user's URL count into the output table."""
    counts = page_views.groupBy("user_name").agg(count("url").alias("url_count"))
    return upsert_job(counts, run, ["user_name"])


def log_view_count_changes(page_views: DataFrame, run: Run) -> Job:
    """Emit a changelog that retracts a user's old URL count and adds the new one on each change.

    Replaying the changelog reconstructs the counts as of any view. A user's first view always
    emits an add, even if the count is 0.
    """

    def process_batch(views: DataFrame, state: State) -> DataFrame:
        count_aggregate = count_of("has_url", "url_count")
        return changelog(views, ["user_name"], ["seq"], count_aggregate, state=state)

    return stateful_job(_strip_url_text(page_views), run, process_batch)


def number_views(page_views: DataFrame, run: Run) -> Job:
    """Assign 1-based row numbers to each user's views in arrival order."""

    def process_batch(views: DataFrame, state: State) -> DataFrame:
        return with_row_number(views, ["user_name"], ["seq"], "view_no", state)

    return stateful_job(
        page_views.select("seq", "user_name", "view_time"), run, process_batch
    )


def maintain_view_histogram(page_views: DataFrame, run: Run) -> Job:
    """Maintain a histogram table of users by URL count.

    A user whose count changes is retracted from the old bucket and added to the new one.
    """
    table = KeyedTable(run.output(), ["url_count"])
    has_users = col("users") > 0

    def process_batch(views: DataFrame, state: State) -> None:
        changes = state.pin(count_changes(views, ["user_name"], "has_url", state))
        retraction = struct(col("old_count").alias("url_count"), lit(-1).alias("users"))
        addition = struct(col("new_count").alias("url_count"), lit(1).alias("users"))
        deltas = changes.select(inline(array(retraction, addition))).filter(
            all_not_null("url_count")
        )
        previous_buckets = table.before(state.batch_id, keys_of=deltas)
        updated_buckets = totals(
            deltas, ["url_count"], {"users": Sum("users")}, previous_buckets
        )
        table.upsert(updated_buckets, state.batch_id, keep=has_users)

    views = _strip_url_text(page_views).drop("seq")
    return custom_job(
        views, run, process_batch, {OUTPUT: lambda: table.read().filter(has_users)}
    )


def correct_hourly_views(
    page_views: DataFrame, run: Run, *, max_delay: Duration = "0 seconds"
) -> Job:
    """Maintain a table of view counts per URL and hour, applying late views as corrections.

    A view is late if it arrives after its hourly window has closed. Late views are also written to
    the side output ``late``.
    """
    keys = ["url", WINDOW_START]
    table = KeyedTable(run.output(), keys)
    late_log = BatchLog(run.output("late"))
    is_late = col(IS_LATE)
    measures = {
        "on_time_views": Sum((~is_late).cast("long")),
        "late_views": Sum(is_late.cast("long")),
        "views": Sum(lit(1)),
    }

    def process_batch(views: DataFrame, state: State) -> None:
        flagged_views = state.pin(
            with_lateness(views, "seq", "view_time", "1 hour", max_delay, state)
        )
        late_log.append(flagged_views.filter(is_late).drop(IS_LATE), state.batch_id)
        previous_counts = table.before(state.batch_id, keys_of=flagged_views)
        table.upsert(
            totals(flagged_views, keys, measures, previous_counts), state.batch_id
        )

    views = page_views.filter(all_not_null("view_time")).select(
        "seq", "url", "view_time"
    )
    return custom_job(
        views, run, process_batch, {OUTPUT: table.read, "late": late_log.read}
    )


def _strip_url_text(page_views: DataFrame) -> DataFrame:
    """Replace each URL with a presence flag, since URLs can be very long and are only counted."""
    return page_views.select(
        "seq", "user_name", when(all_not_null("url"), True).alias("has_url")
    )
