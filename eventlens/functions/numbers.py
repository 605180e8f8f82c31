"""Deterministic arithmetic that does not depend on aggregation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    lit,
    nullifzero,
    pmod,
    signum,
    when,
)

from eventlens.functions import ColumnOrName, to_column


def is_finite(value: ColumnOrName) -> Column:
    """Check that a number is not NaN or infinite, using a range predicate for Parquet pushdown."""
    return (to_column(value) > float("-inf")) & (to_column(value) < float("inf"))


def decimal_part(value: ColumnOrName) -> Column:
    """Cast a finite double to a decimal so that sums do not depend on partitioning."""
    return coalesce(to_column(value).try_cast("decimal(28, 6)"), lit(0))


def decimal_residual(value: ColumnOrName) -> Column:
    """Return the residual of :func:`decimal_part`: 0 for currency, the full value on overflow."""
    return to_column(value) - decimal_part(value).cast("double")


def float_cents(value: ColumnOrName) -> Column:
    """Convert a finite 32-bit float's binary value to cents, rounding half away from zero."""
    cents = to_column(value).cast("double") * 100
    return (signum(cents) * floor(F.abs(cents) + 0.5)).cast("long")


def weighted_cents(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Multiply ``value`` in cents (rounded half away from zero) by integer ``weight``, exactly."""
    cents = (to_column(value).cast("decimal(34, 2)") * 100).cast("decimal(34, 0)")
    return cents * to_column(weight)


def truncated_average(total_cents: ColumnOrName, total_weight: ColumnOrName) -> Column:
    """Return the average in whole units, truncated toward zero, or null if the weights sum to 0."""
    weight = nullifzero(total_weight).cast("decimal(20, 0)")
    return call_function("div", to_column(total_cents), weight * 100)


def weighted_average(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate ``value`` into a weighted average, truncated to an integer.

    Rows with a null weight or a null, NaN or infinite value are skipped. A row is retracted by
    adding it again with its weight negated.
    """
    is_valid = is_finite(value)
    return truncated_average(
        F.sum(when(is_valid, weighted_cents(value, weight))),
        F.sum(when(is_valid, to_column(weight))),
    )


def remainder(value: ColumnOrName, divisor: int) -> Column:
    """Return the remainder with the sign of ``value``, e.g. -3 for -13 divided by 10."""
    return (to_column(value) % divisor).cast("int")


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity like Python's ``//``."""
    return call_function(
        "div", to_column(value) - pmod(value, lit(divisor)), lit(divisor)
    )
