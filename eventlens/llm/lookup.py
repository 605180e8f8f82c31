"""Skew-aware joins to a lookup table with unique keys, where one hot key may match most rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
)

from eventlens.llm.columns import temp_column_name
from eventlens.llm.tables import materialize_compacted

BROADCAST_CONFIG_KEY = "spark.eventlens.lookupBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

# Estimated size of a hash table entry with a few numeric fields.
ENTRY_BYTES = 64

# A missing key is broadcast if it accounts for more than this fraction of the missing keys' load.
HOT_KEY_FRACTION = 1e-4


class Lookup:
    """A materialized lookup table that broadcast-joins hot keys and shuffle-joins the rest.

    ``entries`` has a unique ``key``, a ``load`` (the number of rows that will look up that key), and
    any other columns. Arrays must be sorted. ``extra_bytes`` is an entry's string and array size.

    A table within the broadcast budget is broadcast in full. Otherwise an entry is broadcast if its
    share of the load exceeds its share of the budget, so the hot entries always fit the budget.

    If keys missing from the table can also be skewed, pass ``demand`` with the ``key`` and ``load``
    of every probe-side key. It is only evaluated if the table exceeds the budget.
    """

    def __init__(
        self,
        entries: DataFrame,
        extra_bytes: Column | int = 0,
        *,
        demand: DataFrame | None = None
    ):
        budget = _get_broadcast_budget(entries)
        table = materialize_compacted(
            entries.withColumn("bytes", lit(extra_bytes) + ENTRY_BYTES)
        )
        self.entries = table.drop("bytes")
        self.count, total_load, n_bytes = table.agg(
            count("*"), F.sum("load"), F.sum("bytes")
        ).first()
        self._busy = self.entries
        self._quiet = None
        self._absent = None
        if self.count and n_bytes > budget:
            is_hot = col("load") / total_load * budget > col("bytes")
            self._busy = table.filter(is_hot).drop("bytes")
            self._quiet = table.filter(~is_hot).drop("bytes")
            self._absent = (
                None if demand is None else _find_missing_hot_keys(demand, table)
            )

    def attach(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Left join on ``key``, adding each row's entry as struct ``output_col`` (null if unmatched)."""
        join_key, salt, hot, cold, missing = (temp_column_name() for _ in range(5))
        df = df.withColumn(join_key, key).join(
            broadcast(_pack_entries(self._busy, join_key, hot)), join_key, "left"
        )
        if self._quiet is None:
            return df.withColumn(output_col, col(hot)).drop(join_key, hot)
        # Salt the rows that are already resolved so their keys do not skew the shuffle.
        is_resolved = col(hot).isNotNull() | col(join_key).isNull()
        if self._absent is not None:
            df = df.join(
                broadcast(_pack_entries(self._absent, join_key, missing)),
                join_key,
                "left",
            )
            is_resolved |= col(missing).isNotNull()
        df = df.withColumn(salt, when(is_resolved, spark_partition_id()).otherwise(-1))
        cold_df = _pack_entries(self._quiet, join_key, cold).withColumn(
            join_key, _salted_key(join_key, lit(-1))
        )
        df = df.withColumn(join_key, _salted_key(join_key, col(salt))).join(
            cold_df, join_key, "left"
        )
        return df.withColumn(output_col, coalesce(hot, cold)).drop(
            join_key, salt, hot, cold, missing
        )

    def matching(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Like :meth:`attach`, but drop unmatched rows (inner join)."""
        return self.attach(df, key, output_col).filter(col(output_col).isNotNull())

    def others(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key has no entry (left anti join)."""
        temp_col = temp_column_name()
        return (
            self.attach(df, key, temp_col).filter(col(temp_col).isNull()).drop(temp_col)
        )


def build_lookup_entries(
    df: DataFrame, key: Column | str, *aggregates: Column
) -> DataFrame:
    """Group ``df`` by ``key`` into :class:`Lookup` entries, with each key's row count as ``load``."""
    key = col(key) if isinstance(key, str) else key
    return df.groupBy(key.alias("key")).agg(count("*").alias("load"), *aggregates)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow numeric DataFrame and add a broadcast hint if it fits the budget.

    Broadcasting lets a join drop a wide table's unmatched rows before any shuffle.
    """
    table = materialize_compacted(df)
    return (
        broadcast(table)
        if table.count() * ENTRY_BYTES <= _get_broadcast_budget(df)
        else table
    )


def _get_broadcast_budget(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _find_missing_hot_keys(demand: DataFrame, entries: DataFrame) -> DataFrame | None:
    """Return any hot keys missing from ``entries``. There are fewer than ``1 / HOT_KEY_FRACTION``."""
    repeated_keys = demand.select("key", "load").filter(col("load") > 1)
    missing_keys = materialize_compacted(repeated_keys.join(entries, "key", "anti"))
    total_load = missing_keys.agg(F.sum("load")).first()[0]
    return (
        missing_keys.filter(col("load") > HOT_KEY_FRACTION * total_load)
        if total_load
        else None
    )


def _pack_entries(entries: DataFrame, key_col: str, value_col: str) -> DataFrame:
    value = struct(*(column for column in entries.columns if column != "key"))
    return entries.select(col("key").alias(key_col), value.alias(value_col))


def _salted_key(key_col: str, salt: Column) -> Column:
    return struct(col(key_col).alias("key"), salt.alias("salt"))
