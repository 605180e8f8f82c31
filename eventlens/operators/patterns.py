"""Rule-based matching of two-step patterns: an event of one type eventually followed by another."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    col,
    explode,
    lead,
    lit,
    struct,
    when,
)

from eventlens.operators.joins import broadcast_if_small
from eventlens.operators.measures import Last
from eventlens.operators.running import before, running
from eventlens.streaming.state import FULL_INPUT_STATE, State

RULE_NAME = "rule_name"


def get_rule_history(
    versions_df: DataFrame, order_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Return all rule versions, each valid from its ``order_col`` value until the next version's."""
    valid_until = lead(order_col).over(Window.partitionBy(RULE_NAME).orderBy(order_col))
    return versions_df.select(
        RULE_NAME,
        col(first_col).alias("opens_on"),
        col(second_col).alias("closes_on"),
        col(order_col).alias("valid_from"),
        valid_until.alias("valid_until"),
    )


def get_latest_rules(
    versions_df: DataFrame, order_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Return the latest version of each rule, with an unbounded validity interval."""
    latest_df = get_rule_history(versions_df, order_col, first_col, second_col).filter(
        col("valid_until").isNull()
    )
    return latest_df.withColumn("valid_from", col("valid_until"))


def match_patterns(
    events_df: DataFrame,
    rules_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    type_col: str,
    state: State = FULL_INPUT_STATE,
) -> DataFrame:
    """Match each opening event of a rule to the rule's next closing event with the same key.

    Each match contains ``rule_name``, the keys, and the ``first`` and ``second`` events as structs
    of ``order_col`` (an integer) and ``type_col``. A closing event completes all pending matches
    and may also open a new one. Pending matches are keyed by rule name, so they survive rule updates.
    """
    steps_df = _join_active_rules(events_df, rules_df, keys, order_col, type_col)
    state_keys = [RULE_NAME, *keys, order_col]
    # Load only the pending matches that this micro-batch can complete.
    pending_df = state.read(
        state_keys, keys_of=steps_df.filter("closes").select(RULE_NAME, *keys)
    )
    steps_df = steps_df.withColumn("waits", lit(False))
    if pending_df is not None:
        steps_df = steps_df.unionByName(pending_df.filter("waits"))

    # In reverse order, the next closing event is the last one seen.
    event = struct(order_col, type_col)
    reversed_df = steps_df.withColumn("_backwards", bitwise_not(order_col))
    measures = {"closer": Last(when(col("closes"), event))}
    opening_df = running(
        reversed_df, [RULE_NAME, *keys], ["_backwards"], measures
    ).filter("opens")

    closing_event = col(before("closer"))
    if not state.is_last:
        opening_df = state.pin(opening_df)
        changed_df = opening_df.filter(col("waits") != closing_event.isNull())
        changed_df = changed_df.withColumn("waits", closing_event.isNull()).select(
            *steps_df.columns
        )
        state.upsert(changed_df, state_keys, keep=col("waits"))
    return opening_df.filter(closing_event.isNotNull()).select(
        RULE_NAME, *keys, event.alias("first"), closing_event.alias("second")
    )


def _join_active_rules(
    events_df: DataFrame,
    rules_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    type_col: str,
) -> DataFrame:
    """Return one row per event and active rule that the event ``opens``, ``closes`` or both."""
    triggers_df = rules_df.withColumn(
        type_col, explode(array_distinct(array("opens_on", "closes_on")))
    )
    has_started = col("valid_from").isNull() | (col(order_col) >= col("valid_from"))
    not_expired = col("valid_until").isNull() | (col(order_col) < col("valid_until"))
    opens, closes = (
        col(type_col).eqNullSafe(col(name)) for name in ("opens_on", "closes_on")
    )
    return (
        events_df.join(broadcast_if_small(triggers_df), type_col)
        .filter(has_started & not_expired)
        .select(
            RULE_NAME,
            *keys,
            order_col,
            type_col,
            opens.alias("opens"),
            closes.alias("closes")
        )
    )
