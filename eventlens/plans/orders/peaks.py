"""User-defined streaming SQL queries over orders."""

from pyspark.sql import DataFrame

from eventlens.functions.time import Duration
from eventlens.streaming.event_time import sql_job
from eventlens.streaming.job import Job
from eventlens.streaming.run import Run
from eventlens.streaming.watermarks import DEFAULT_MAX_DELAY

BUSIEST_MINUTES_SQL = """
    WITH minutes AS (
        SELECT region_name, window AS minute, count(*) AS orders
        FROM IDENTIFIER(:view)
        GROUP BY region_name, window(order_time, '1 minute')
    )
    SELECT region_name,
           window.end AS window_end,
           sum(orders) AS order_count,
           count(*) AS active_minutes,
           max(orders) AS peak_orders,
           min_by(minute.start, struct(-orders, minute.start)) AS peak_minute
    FROM minutes
    GROUP BY region_name, window(minute, '1 hour')
"""


def query_orders(
    shop_orders: DataFrame,
    run: Run,
    *,
    sql: str = BUSIEST_MINUTES_SQL,
    view: str = "timed_orders",
    max_delay: Duration = DEFAULT_MAX_DELAY,
) -> Job:
    """Run a streaming SQL query on a view of the orders, with order_time as the event-time column.

    The query defines its own windows, which may be chained, and each result row is emitted once.
    The default query finds the busiest minute per region and hour, taking the earliest on ties.
    Orders that arrive more than max_delay late go to the side output ``late``.
    """
    return sql_job(shop_orders, run, view, sql, "order_time", max_delay)
