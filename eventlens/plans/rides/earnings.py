"""Incremental per-driver earnings, with retractions for fare corrections."""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, size

from eventlens.functions.numbers import float_cents, is_finite
from eventlens.operators.changelog import upsert_changelog
from eventlens.operators.user_aggregate import (
    RESULTS,
    Aggregator,
    aggregate_changes,
    explode_results,
)
from eventlens.sinks.keyed_table import KeyedTable
from eventlens.streaming.job import Job, custom_job
from eventlens.streaming.run import OUTPUT, Run
from eventlens.streaming.state import State

FareTotals = tuple[int, int, int]


class Earnings(Aggregator):
    """Aggregate fares into a ride count, tip total, fare total and tip rate."""

    schema = "rides bigint, tip_cents bigint, fare_cents bigint, tip_rate double"

    def create(self) -> FareTotals:
        return 0, 0, 0

    def add(self, accumulator: FareTotals, rows: pa.RecordBatch) -> FareTotals:
        return self.merge(accumulator, _sum_fares(rows))

    def retract(self, accumulator: FareTotals, rows: pa.RecordBatch) -> FareTotals:
        return self.merge(accumulator, tuple(-amount for amount in _sum_fares(rows)))

    def merge(self, accumulator: FareTotals, other: FareTotals) -> FareTotals:
        return tuple(map(sum, zip(accumulator, other)))

    def results(self, key: tuple, accumulator: FareTotals) -> Iterable[tuple]:
        _, tip_cents, fare_cents = accumulator
        yield *accumulator, tip_cents / fare_cents if fare_cents else None


def maintain_driver_earnings(taxi_fares: DataFrame, run: Run) -> Job:
    """Upsert each driver's ride count, tip total, fare total and tip rate into a keyed table.

    Fares are deduplicated per ride by latest arrival, with ties broken by higher total, higher tip,
    then lower driver ID. A correction retracts the previous fare from its driver, and drivers with
    no remaining fares are deleted. Fares without a finite tip and total are excluded.
    """
    table = KeyedTable(run.output(), ["driver_id"])
    valid_fares = taxi_fares.filter(is_finite("tip") & is_finite("total_fare")).select(
        "ride_id", "driver_id", "arrived_at", "total_fare", "tip"
    )
    precedence = ["arrived_at", "total_fare", "tip", bitwise_not("driver_id")]

    def process_batch(batch: DataFrame, state: State) -> None:
        changelog = upsert_changelog(batch, ["ride_id"], precedence, state / "fares")
        cents_columns = {
            "tip_cents": float_cents("tip"),
            "fare_cents": float_cents("total_fare"),
        }
        amounts = changelog.withColumns(cents_columns).drop(
            "ride_id", "arrived_at", "total_fare", "tip"
        )
        driver_earnings = aggregate_changes(
            amounts, ["driver_id"], Earnings(), state / "earnings"
        )
        table.upsert(driver_earnings, state.batch_id, keep=size(RESULTS) > 0)

    return custom_job(
        valid_fares, run, process_batch, {OUTPUT: lambda: explode_results(table.read())}
    )


def _sum_fares(rows: pa.RecordBatch) -> FareTotals:
    return (
        rows.num_rows,
        pc.sum(rows["tip_cents"]).as_py(),
        pc.sum(rows["fare_cents"]).as_py(),
    )
