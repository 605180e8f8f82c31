"""All payloads here are made up for the tests, and some are corrupt on purpose."""

from collections import Counter

import pytest
from pyspark.sql.types import StructType

from eventlens.functions.codecs import decode_csv, decode_json, encode_csv, encode_json
from tests.compare import to_multiset

SCHEMA = "id int, price double, note string, rush boolean"
RECORDS = [
    (1, -2.5e-7, ' a,"b"\nç ', True),
    (-2, 3.0, "7", False),
    (3, None, None, None),
]


@pytest.fixture
def schema(spark):
    return StructType.fromDDL(SCHEMA)


def test_round_trip_preserves_records(table, schema):
    records_df = table(SCHEMA, *RECORDS)
    json_round_trip = decode_json(encode_json(*schema.names), schema, required={"id"})
    csv_round_trip = decode_csv(encode_csv(*schema.names), schema)
    for decoded in (json_round_trip, csv_round_trip):
        assert to_multiset(
            records_df.select(decoded.alias("r")).select("r.*")
        ) == Counter(RECORDS)


def test_decode_json_rejects_type_mismatches(table, schema):
    invalid_fields = [b'"price":"2"', b'"note":7', b'"rush":1']
    invalid_payloads = [
        b'{"id":2147483648}',
        *(b'{"id":1,%s}' % field for field in invalid_fields),
    ]
    payloads_df = table(
        "payload binary", *((p,) for p in [*invalid_payloads, b'{"id":1,"price":2}'])
    )
    decoded_df = payloads_df.select(
        decode_json("payload", schema, required={"id"}).alias("r")
    )
    assert to_multiset(decoded_df.filter("r IS NOT NULL").select("r.*")) == Counter(
        [(1, 2.0, None, None)]
    )


def test_decode_json_keeps_last_value_of_duplicate_key(table, schema):
    payloads_df = table("payload binary", (b'{"id":1,"id":2}',))
    assert (
        payloads_df.select(decode_json("payload", schema, required={"id"}))
        .first()[0]
        .id
        == 2
    )


def test_decode_csv_rejects_unexpected_whitespace(table, schema):
    payloads_df = table(
        "payload binary", (b" ,2,x,true",), (b' "1",2,x,true',), (b"1,2,x,true\n",)
    )
    assert to_multiset(
        payloads_df.select(decode_csv("payload", schema).isNull())
    ) == Counter(3 * [(True,)])


def test_decode_csv_does_not_truncate_long_fields(table, schema):
    note = 'a"' * 100_000
    records_df = table(SCHEMA, (1, 1.0, note, True))
    assert (
        records_df.select(decode_csv(encode_csv(*schema.names), schema)).first()[0].note
        == note
    )
