"""Strict decoding and encoding of message payloads.

Spark's built-in JSON and CSV parsers are permissive: they accept trailing data and set mistyped
fields to null. These decoders return a null record instead, so bad messages can be quarantined.
"""

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    to_csv,
    to_json,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from eventlens.functions import ColumnOrName, to_column
from eventlens.functions.numbers import is_finite
from eventlens.functions.text import INTEGER

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Accepted JSON types for each Spark data type, as reported by schema_of_variant.
JSON_TYPE_PATTERNS = {
    IntegralType: "^BIGINT",
    FractionalType: "^(BIGINT|DECIMAL|DOUBLE)",
    BooleanType: "^BOOLEAN",
    StringType: "^STRING",
}

# Accepted CSV field formats for each Spark data type.
CSV_TYPE_PATTERNS = {
    IntegralType: rf"\A *{INTEGER} *\z",
    FractionalType: r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z",
    BooleanType: r"(?i)\A *(true|false) *\z",
    StringType: r"\A",
}
CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def decode_json(
    payload: ColumnOrName, schema: StructType, required: Collection[str]
) -> Column:
    """Parse a UTF-8 JSON object into a struct matching ``schema``, or null if it is invalid.

    Each field's JSON type must match the schema: ``"7"`` and ``7.5`` are not integers. Fields
    that are not ``required`` may be null or missing, and fields not in the schema are ignored.
    """
    text = try_validate_utf8(to_column(payload).cast("string"))
    # Wrap the payload in an array, followed by its checksum as a sentinel. The parser only reaches
    # the sentinel if the payload is a single complete value with no trailing data.
    checksum = xxhash64(payload)
    wrapped = concat(
        lit("["), text, lit(',{"_end":'), checksum.cast("string"), lit("}]")
    )
    variant_schema = StructType(
        [StructField(name, VariantType()) for name in schema.names]
    )
    variant_schema.add("_end", LongType())

    def validate_and_cast(elements: Column) -> Column:
        checks = [get(elements, 1)["_end"] == checksum]
        values = []
        for field in schema:
            variant = get(elements, 0)[field.name]
            value = try_variant_get(variant, "$", field.dataType.simpleString())
            is_valid = value.isNotNull() & schema_of_variant(variant).rlike(
                _kind(field, JSON_TYPE_PATTERNS)
            )
            is_null = variant.isNull() | is_variant_null(variant)
            checks.append(is_valid if field.name in required else is_null | is_valid)
            values.append(value.alias(field.name))
        return when(reduce(and_, checks), struct(*values))

    return _evaluate_once(
        from_json(wrapped, ArrayType(variant_schema), STANDARD_JSON), validate_and_cast
    )


def encode_json(*fields: ColumnOrName) -> Column:
    """Serialize the columns as a compact UTF-8 JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def decode_csv(payload: ColumnOrName, schema: StructType) -> Column:
    """Parse a UTF-8 CSV record into a struct, or null if it does not exactly match ``schema``.

    Fields may be quoted, numbers may be padded with spaces, and an empty field is null.
    """
    pattern = r"\A" + ",".join([CSV_FIELD] * len(schema)) + r"\z"
    text = try_validate_utf8(to_column(payload).cast("string"))
    fields = [
        _unquote(regexp_extract(text, pattern, n + 1)) for n in range(len(schema))
    ]

    def validate_and_cast(raw_fields: Column) -> Column:
        checks, values = [], []
        for position, field in enumerate(schema):
            raw = get(raw_fields, position)
            value = when(raw != "", raw.try_cast(field.dataType))
            is_fractional = isinstance(field.dataType, FractionalType)
            in_range = is_finite(value) if is_fractional else value.isNotNull()
            checks.append(
                (raw == "") | (raw.rlike(_kind(field, CSV_TYPE_PATTERNS)) & in_range)
            )
            values.append(value.alias(field.name))
        return when(reduce(and_, checks), struct(*values))

    return _evaluate_once(when(text.rlike(pattern), array(*fields)), validate_and_cast)


def encode_csv(*fields: ColumnOrName) -> Column:
    """Serialize the columns as one UTF-8 CSV record."""
    options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return to_csv(struct(*fields), options).cast("binary")


def _unquote(field: Column) -> Column:
    return replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))


def _kind(field: StructField, type_patterns: dict[type, str]) -> str:
    for data_type, pattern in type_patterns.items():
        if isinstance(field.dataType, data_type):
            return pattern
    raise TypeError(
        f"cannot decode {field.name} of type {field.dataType.simpleString()}"
    )


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return get(transform(array(value), func), 0)
