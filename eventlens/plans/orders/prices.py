"""Revenue and prices per region. Names are compared by exact match; null is a valid grouping key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, when

from eventlens.functions import all_not_null
from eventlens.functions.numbers import (
    decimal_part,
    decimal_residual,
    is_finite,
    weighted_average,
)
from eventlens.operators.changelog import (
    TableAggregate,
    changelog,
    top_n_of,
    sum_of,
    weighted_average_of,
)
from eventlens.operators.measures import Sum
from eventlens.operators.ranking import top_n
from eventlens.operators.running import before, running
from eventlens.streaming.job import Job, stateful_job, upsert_job
from eventlens.streaming.run import Run
from eventlens.streaming.state import State

REGION_KEYS = ["region_name"]


def maintain_revenue(shop_orders: DataFrame, run: Run) -> Job:
    """Upsert each region's revenue, the sum of its order prices, into the output table.

    Quantities are ignored, and orders without a finite price are dropped.
    """
    revenue = F.sum(decimal_part("price")) + F.sum(decimal_residual("price"))
    region_totals = (
        _select_valid_prices(shop_orders)
        .groupBy(*REGION_KEYS)
        .agg(revenue.alias("revenue"))
    )
    return upsert_job(region_totals, run, REGION_KEYS)


def log_revenue_changes(shop_orders: DataFrame, run: Run) -> Job:
    """Emit a changelog that retracts a region's old revenue and adds the new value on each change.

    Each retraction exactly equals the preceding add, so consumers can match them by value.
    """
    return region_changelog(
        _select_valid_prices(shop_orders), run, sum_of("price", "revenue")
    )


def average_prices(shop_orders: DataFrame) -> DataFrame:
    """Return each region's total quantity and its quantity-weighted average price as an integer.

    Prices are converted to whole cents and the average is truncated. The average is null when
    returns bring the total quantity to zero.
    """
    return (
        _select_valid_weighted_prices(shop_orders)
        .groupBy(*REGION_KEYS)
        .agg(
            F.sum("quantity").alias("total_quantity"),
            weighted_average("price", "quantity").alias("weighted_price"),
        )
    )


def log_average_price_changes(shop_orders: DataFrame, run: Run) -> Job:
    """Emit an add/retract changelog of each region's weighted average price."""
    average = weighted_average_of("price", "quantity", "weighted_price")
    return region_changelog(_select_valid_weighted_prices(shop_orders), run, average)


def rank_prices(shop_orders: DataFrame, *, ranks: int = 2) -> DataFrame:
    """Return the top N positive prices per region. Ties get distinct ranks."""
    positive_prices = _select_valid_prices(shop_orders).filter(col("price") > 0)
    ranked = top_n(positive_prices, REGION_KEYS, [desc("price")], ranks, "price_rank")
    return ranked.select(*REGION_KEYS, "price_rank", "price")


def log_top_price_changes(
    shop_orders: DataFrame, run: Run, *, ranks: int = 2, only_changes: bool = False
) -> Job:
    """Emit a changelog of the top N positive prices per region.

    By default, all ranks are re-emitted on every order, which suits consumers that refresh the full
    ranking. With ``only_changes``, only changed ranks are emitted, producing far fewer rows.
    """
    positive_price = when(col("price") > 0, col("price"))
    ranking = top_n_of(positive_price, ranks, "price", "price_rank")
    return region_changelog(
        _select_valid_prices(shop_orders), run, ranking, only_changes
    )


def region_changelog(
    orders: DataFrame, run: Run, aggregate: TableAggregate, only_changes: bool = True
) -> Job:
    """Build a per-region changelog job for any built-in or user-defined aggregate over orders."""

    def process_batch(batch: DataFrame, state: State) -> DataFrame:
        return changelog(
            batch,
            REGION_KEYS,
            ["seq"],
            aggregate,
            only_changes=only_changes,
            state=state,
        )

    return stateful_job(orders, run, process_batch)


def fold_price_points(
    shop_orders: DataFrame, run: Run, *, min_price: float = 1.0
) -> Job:
    """Fold each region's (price, quantity) points in order, emitting an x and a y row per step.

    The first point initializes the accumulator, and each point (x, y) updates it from (a, b) to
    (a + b, x + y). The update is not associative, but a expands to the sum of x + y over all
    preceding points. The fold is therefore computed as a running sum, which avoids processing a
    large region in a single task.
    """
    x = col("price")
    y = col("quantity").cast("double")
    measures = {
        "exact": Sum(decimal_part(x + y)),
        "inexact": Sum(decimal_residual(x + y)),
    }
    prefix_sum = col(before("exact")) + col(before("inexact"))

    def process_batch(points: DataFrame, state: State) -> DataFrame:
        folded_points = running(
            points, REGION_KEYS, ["seq"], measures, state
        ).withColumns(
            {
                "x": coalesce(prefix_sum, x),
                "y": when(prefix_sum.isNull(), y).otherwise(x + y),
            }
        )
        return folded_points.unpivot(
            ["seq", *REGION_KEYS], ["x", "y"], "axis", "coordinate"
        )

    return stateful_job(
        _select_valid_weighted_prices(shop_orders).filter(x > min_price),
        run,
        process_batch,
    )


def _select_valid_prices(shop_orders: DataFrame) -> DataFrame:
    return shop_orders.filter(is_finite("price")).select("seq", *REGION_KEYS, "price")


def _select_valid_weighted_prices(shop_orders: DataFrame) -> DataFrame:
    valid_orders = shop_orders.filter(is_finite("price") & all_not_null("quantity"))
    return valid_orders.select("seq", *REGION_KEYS, "price", "quantity")
