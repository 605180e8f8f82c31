"""Tokenization, string length and parsing helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    encode,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    shiftright,
    when,
)

from eventlens.functions import ColumnOrName, to_column

WORD = "[a-z0-9_]+"
INTEGER = "[+-]?[0-9]+"


def tokenize(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens made of ASCII letters, digits and ``_``."""
    return regexp_extract_all(lower(text), lit(WORD), 0)


def utf16_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units, as in Java and JavaScript (an emoji counts as 2)."""
    return shiftright(octet_length(encode(text, "UTF-16BE")), 1)


def parse_int(text: ColumnOrName) -> Column:
    """Parse text as a 32-bit integer, or return null if invalid. Whitespace is not allowed."""
    return when(
        to_column(text).rlike(rf"\A{INTEGER}\z"), to_column(text).try_cast("int")
    )


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode UTF-8 bytes, replacing each malformed sequence with U+FFFD."""
    return make_valid_utf8(to_column(data).cast("string"))
