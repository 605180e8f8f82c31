"""Replay of historical orders through a streaming job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from eventlens.operators.progress import WATERMARK, with_watermark
from eventlens.streaming.job import Job, stateful_job
from eventlens.streaming.run import Run
from eventlens.streaming.state import State


def trace_order_progress(shop_orders: DataFrame, run: Run) -> Job:
    """Record each order's micro-batch ID and the watermark as of that order."""

    def process_batch(orders: DataFrame, state: State) -> DataFrame:
        batch_no = lit(state.batch_id).cast("long").alias("batch_no")
        watermarked_orders = with_watermark(orders, ["seq"], "order_time", state)
        return watermarked_orders.select("seq", "order_time", WATERMARK, batch_no)

    return stateful_job(shop_orders.select("seq", "order_time"), run, process_batch)
