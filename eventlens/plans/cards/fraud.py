"""Card fraud detection. Stolen cards are often tested with a small charge before a large one."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, lit, struct, when

from eventlens.folders import materialize
from eventlens.functions import all_not_null
from eventlens.functions.time import Duration, to_millis
from eventlens.operators.measures import Last
from eventlens.operators.running import before, running
from eventlens.streaming.job import Job, stateful_job
from eventlens.streaming.run import Run
from eventlens.streaming.state import FULL_INPUT_STATE, State

# Default rule: a charge below SMALL_AMOUNT followed by one above LARGE_AMOUNT within TIMEOUT.
SMALL_AMOUNT = 1.00
LARGE_AMOUNT = 500.00
TIMEOUT = "1 hour"


def detect_fraud(
    card_transactions: DataFrame,
    run: Run,
    *,
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    timeout: Duration = TIMEOUT,
    on_alert: Callable[[Row], None] | None = None,
) -> Job:
    """Alert when a small charge is directly followed by a large one within the timeout.

    Alerts are written exactly once. ``on_alert`` runs on the executors for each alert with
    at-least-once semantics: it may be called again after a failure, so deduplicate on ``large_seq``.
    """

    def process_batch(charges: DataFrame, state: State) -> DataFrame:
        alerts = detect_small_then_large_charges(
            charges, ["seq"], small, large, timeout, state
        )
        if on_alert is not None:
            alerts = state.pin(alerts)
            alerts.foreach(on_alert)
        return alerts

    return stateful_job(_select_valid_charges(card_transactions), run, process_batch)


def audit_fraud_alerts(
    card_transactions: DataFrame,
    *,
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    timeout: Duration = TIMEOUT,
) -> DataFrame:
    """Reconcile arrival-order alerts with those from deduplicated charges in event-time order.

    ``found_by`` is ``both``, ``live_only`` for a false positive caused by out-of-order or duplicate
    delivery, or ``backfill_only`` for a false negative.
    """
    charges = _select_valid_charges(card_transactions)
    deduplicated = charges.groupBy("account_id", "ts_ms", "amount").agg(
        F.min("seq").alias("seq")
    )
    live_alerts = detect_small_then_large_charges(
        charges, ["seq"], small, large, timeout
    )
    backfill_alerts = detect_small_then_large_charges(
        materialize(deduplicated), ["ts_ms", "seq"], small, large, timeout
    )
    found_by = when(count("*") > 1, "both").otherwise(F.min("found_by"))
    return (
        live_alerts.withColumn("found_by", lit("live_only"))
        .unionByName(backfill_alerts.withColumn("found_by", lit("backfill_only")))
        .withColumnsRenamed({"large_seq": "seq", "large_amount": "amount"})
        .groupBy("seq", "account_id", "amount")
        .agg(found_by.alias("found_by"))
    )


def detect_small_then_large_charges(
    charges: DataFrame,
    order_by: Sequence[str],
    small: float,
    large: float,
    timeout: Duration,
    state: State = FULL_INPUT_STATE,
) -> DataFrame:
    """Return each alert's charge pair. Both amount thresholds are exclusive; NaN matches neither."""
    measures = {"charge": Last(struct("seq", "amount", "ts_ms"))}
    previous_charge = col(before("charge"))
    amount = col("amount")
    is_large = (amount > large) & ~isnan(amount)
    is_within_timeout = col("ts_ms") - previous_charge["ts_ms"] <= to_millis(timeout)
    return (
        running(charges, ["account_id"], order_by, measures, state)
        .filter((previous_charge["amount"] < small) & is_large & is_within_timeout)
        .select(
            "account_id",
            previous_charge["seq"].alias("small_seq"),
            previous_charge["amount"].alias("small_amount"),
            col("seq").alias("large_seq"),
            amount.alias("large_amount"),
            col("ts_ms").alias("large_ts_ms"),
        )
    )


def _select_valid_charges(card_transactions: DataFrame) -> DataFrame:
    charges = card_transactions.select("seq", "account_id", "ts_ms", "amount")
    return charges.filter(all_not_null("account_id", "ts_ms"))
