"""Text formatting for records and their fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    lpad,
    pmod,
    regexp_replace,
    translate,
    unix_micros,
    when,
)
from pyspark.sql.types import FloatType, StringType, StructType, TimestampType

from eventlens.functions import ColumnOrName, to_column
from eventlens.functions.numbers import floor_div
from eventlens.functions.time import local_date, local_hour

FLOAT_DIGITS = 9


def format_fields(*fields: ColumnOrName) -> Column:
    """Join the fields with commas, unquoted, writing null values as ``null``."""
    return concat_ws(
        ",", *(coalesce(to_column(f).cast("string"), lit("null")) for f in fields)
    )


def format_tuple(*fields: ColumnOrName) -> Column:
    """Format the fields as a tuple, e.g. ``(4,null)``."""
    return concat(lit("("), format_fields(*fields), lit(")"))


def format_record(schema: StructType) -> Column:
    """Format all columns as a comma-separated line, stable across sessions and Java versions."""
    formatters = {
        StringType: single_line,
        TimestampType: instant_text,
        FloatType: float_text,
    }
    return format_fields(
        *(formatters.get(type(field.dataType), col)(field.name) for field in schema)
    )


def single_line(text: ColumnOrName) -> Column:
    """Replace each line break character with a space."""
    return translate(text, "\r\n", "  ")


def instant_text(time: ColumnOrName) -> Column:
    """Format as ISO 8601 (``2024-02-29T07:05:00Z``), with 3 or 6 fractional digits if needed."""
    minute, second, micros = (
        pmod(floor_div(unix_micros(time), unit_micros), lit(modulus))
        for unit_micros, modulus in ((60 * 10**6, 60), (10**6, 60), (1, 10**6))
    )
    fraction = (
        when(micros == 0, "")
        .when(
            micros % 1000 == 0, concat(lit("."), _zero_pad(floor_div(micros, 1000), 3))
        )
        .otherwise(concat(lit("."), _zero_pad(micros, 6)))
    )
    time_str = concat_ws(
        ":", *(_zero_pad(part, 2) for part in (local_hour(time), minute, second))
    )
    return concat(
        local_date(time).cast("string"), lit("T"), time_str, fraction, lit("Z")
    )


def format_hour(time: ColumnOrName) -> Column:
    """Format the UTC date and hour, e.g. ``2024-02-29--07``."""
    return concat(
        local_date(time).cast("string"), lit("--"), _zero_pad(local_hour(time), 2)
    )


def float_text(value: ColumnOrName) -> Column:
    """Format a 32-bit float as its shortest round-trip decimal, such as ``3.0`` or ``1.0E7``.

    Before Java 19 a cast can emit redundant digits in scientific notation, so those values are
    reformatted with the fewest digits that still parse back to the same float.
    """
    number = to_column(value)
    text = number.cast("string")
    candidates = (
        format_string(f"%.{digits}E", number) for digits in range(1, FLOAT_DIGITS)
    )
    shortest = coalesce(*(when(c.cast("float") == number, c) for c in candidates))
    normalized = regexp_replace(shortest, r"E\+?(-?)0?", "E$1")
    return when(text.contains("E"), normalized).otherwise(text)


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
