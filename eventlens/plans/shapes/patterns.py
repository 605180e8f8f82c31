"""Match pairs of same-colour items against shape rules. Null shapes never match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from eventlens.functions import all_not_null
from eventlens.operators.patterns import (
    RULE_NAME,
    get_latest_rules,
    match_patterns,
    get_rule_history,
)
from eventlens.sinks.batch_log import BatchLog
from eventlens.streaming.event_time import LATE
from eventlens.streaming.job import Job, custom_job, with_empty_fallback, stateful_job
from eventlens.streaming.run import OUTPUT, Run
from eventlens.streaming.state import State

ITEM_COLUMNS = ["seq", "color", "shape"]
RULE_VERSION_COLUMNS = ["seq", RULE_NAME, "first_shape", "second_shape"]
MISSED_UP_TO_SEQ = "missed_up_to_seq"

# Log format for a match: the first item, then the second.
MATCH_MESSAGE_FORMAT = "MATCH color: %s, shape: %s - color: %s, shape: %s"


def match_fixed_rules(shape_events: DataFrame, rule_table: DataFrame, run: Run) -> Job:
    """Match all items against the latest version of each rule in a static table.

    Each item with a rule's first shape is paired with the next same-colour item that has the
    second shape, ignoring any items in between.
    """
    rules = get_latest_rules(rule_table, "seq", "first_shape", "second_shape")
    message = format_string(
        MATCH_MESSAGE_FORMAT, "color", "first.shape", "color", "second.shape"
    )

    def transform_batch(items: DataFrame, state: State) -> DataFrame:
        return match_patterns(items, rules, ["color"], "seq", "shape", state).select(
            RULE_NAME,
            "color",
            col("first.seq").alias("first_seq"),
            col("second.seq").alias("second_seq"),
            message.alias("message"),
        )

    return stateful_job(_select_valid_items(shape_events), run, transform_batch)


def match_changing_rules(
    shape_events: DataFrame, pattern_rules: DataFrame, run: Run
) -> Job:
    """Match items while a second stream upserts rules by name.

    Both streams share one sequence counter, and a rule applies to items with a higher ``seq``. A
    rule that arrives after some of those items were processed applies only to the rest, and is
    reported in the ``late`` side output with the ``seq`` of the last item it missed.
    """
    output_log = BatchLog(run.output())
    late_log = BatchLog(run.output(LATE))

    def process_batch(batch_df: DataFrame, state: State) -> None:
        items = _select_valid_items(batch_df)
        new_rules = state.pin(
            batch_df.filter(all_not_null(RULE_NAME))[RULE_VERSION_COLUMNS]
        )
        max_seq = _get_max_seq((state / "reached").read())
        if max_seq is not None:
            late_rules = new_rules.filter(col("seq") <= max_seq)
            late_log.append(
                late_rules.withColumn(MISSED_UP_TO_SEQ, lit(max_seq).cast("long")),
                state.batch_id,
            )

        versions = (state / "rules").with_saved(new_rules)
        rules = get_rule_history(versions, "seq", "first_shape", "second_shape")
        matches = match_patterns(
            items, rules, ["color"], "seq", "shape", state / "waiting"
        )
        pairs = matches.select(
            RULE_NAME,
            "color",
            col("first.seq").alias("first_seq"),
            col("first.shape").alias("first_item_shape"),
            col("second.seq").alias("second_seq"),
            col("second.shape").alias("second_item_shape"),
        )
        output_log.append(pairs, state.batch_id)
        if not state.is_last:
            _save_progress(items, rules, state)

    rule_versions = pattern_rules.select(*RULE_VERSION_COLUMNS)
    items_and_rules = _select_valid_items(shape_events).unionByName(
        rule_versions, allowMissingColumns=True
    )
    read_late_rules = with_empty_fallback(
        late_log.read, rule_versions.withColumn(MISSED_UP_TO_SEQ, col("seq"))
    )
    return custom_job(
        items_and_rules,
        run,
        process_batch,
        {OUTPUT: output_log.read, LATE: read_late_rules},
    )


def _save_progress(items: DataFrame, rules: DataFrame, state: State) -> None:
    """Save the highest processed item ``seq`` and the rule versions still valid after it."""
    max_seq_df = (
        (state / "reached")
        .with_saved(items.select("seq"))
        .agg(F.max("seq").alias("seq"))
    )
    (state / "reached").replace(max_seq_df)
    is_expired = (col("valid_until") <= lit(_get_max_seq(max_seq_df))).eqNullSafe(True)
    unexpired_rules = rules.filter(~is_expired).select(
        "valid_from", RULE_NAME, "opens_on", "closes_on"
    )
    (state / "rules").replace(unexpired_rules.toDF(*RULE_VERSION_COLUMNS))


def _get_max_seq(df: DataFrame | None) -> int | None:
    return None if df is None else df.agg(F.max("seq")).first()[0]


def _select_valid_items(df: DataFrame) -> DataFrame:
    return df.filter(all_not_null("color", "shape")).select(*ITEM_COLUMNS)
