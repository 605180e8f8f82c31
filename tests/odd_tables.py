"""Generate small edge-case test tables. All data, including the corrupt messages, is synthetic.

Timestamps fall before and after the epoch and on window boundaries, and rows are skewed to one hot key.
"""

import random
from collections.abc import Callable
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from eventlens.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

NAMES = ["hot"] * 6 + [
    "Hot",
    " hot",
    "hot ",
    "",
    "   ",
    None,
    "a  b",
    "🌴 é",
    'x,"y"',
    "\tz\t",
]
SHAPES = ["oval", "oval", "star", "ring", "Star", "", None]
LONGITUDES = [-73.984375, -73.985, -73.9864, -73.9878, -73.9836, -73.95] * 10 + [
    -73.984375
] * 40
LONGITUDES += [-74.05, -73.7, 73.98, 0.0, nan, inf, None]
LATITUDES = [40.75, 40.7506, 40.7519, 40.7531, 40.7494] * 10 + [40.7506] * 40
LATITUDES += [40.5, 41.0, 0.0, nan, -inf, None]
PRICES = [
    19.99,
    19.99,
    0.1,
    0.125,
    -0.125,
    1.0,
    250.5,
    0.0,
    -7.0,
    1e-30,
    nan,
    inf,
    None,
]
FARES = [3.0, 0.125, 12.35, -12.35, 0.0, 7.5, 0.004, 1e7, 2e-4, nan, inf, None]
TEXTS = [
    "",
    "7",
    "+007",
    "-0",
    " 7",
    "7\n",
    "٧",
    "2147483647",
    "2147483648",
    "-2147483648",
    "1.0",
]
TEXTS += ["To be, or NOT to_be", "naïve café\tend", "🙂 a🙂b 雨", "K a a a"]
JSON_MESSAGES = [
    b'{"id":4,"timestamp":17}',
    b'{"id":-13,"timestamp":-1}',
    b' {"timestamp": null,\n "id": 6, "x": {"id": "\xc3\xa9"}} ',
    b'{"id":9223372036854775807}',
    b'{"id":-9223372036854775808}',
    b'{"id":9223372036854775808}',
    b'{"id":4.0}',
    b'{"id":4e2}',
    b'{"id":"4"}',
    b'{"id":true}',
    b'{"ID":4}',
    b'{"id":4,"timestamp":"17"}',
    b'{"id":4,"timestamp":[17]}',
    b'{"id":4} trailing',
    b'{"id":4},{"id":5}',
    b'{"id":4},{"_end":0}] ',
    b'[{"id":4}]',
    b"{'id':4}",
    b'{"id":4,"x":"\xff"}',
    b'{"id":4,"times',
    b"null",
    b"",
    None,
]
CSV_PAYLOADS = [
    b"1,2.5,3",
    b'"1"," -2.5e1 ","+3"',
    b" 1 ,.5, 3",
    b",,",
    b'"",5.,""',
    b"1,2.5",
    b"1,2.5,3,",
    b'"1,5",2.5,3',
    b"1.0,2.5,3",
    b"1,2.5,2147483648",
    b"9223372036854775808,2.5,3",
    b"1,1e999,3",
    b"1,NaN,3",
    b"1,2.5d,3",
    b"1,2.5,\xff",
    b"",
    None,
]


def write_all_tables(output_dir: Path, rows: int) -> str:
    for table_name, schema in SCHEMAS.items():
        rng = random.Random(table_name)
        row_count = min(
            rows, {"pattern_rules": 12, "driver_directory": 3}.get(table_name, rows)
        )
        columns = {}
        for column, data_type in map(str.split, schema.split(",")):
            generate_value = _make_value_generator(rng, table_name, column, data_type)
            columns[column] = pa.array(
                [generate_value(row) for row in range(row_count)],
                ARROW_TYPES[data_type],
            )
        table = pa.table(columns)
        if table_name in ("taxi_fares", "rate_events", "topic_messages"):
            table = pa.concat_tables(
                [table, table.slice(0, 40), *[table.slice(0, 1)] * 100]
            )
        pq.write_table(table, table_path(str(output_dir), table_name))
    return str(output_dir)


def _get_payload(row: int) -> bytes | None:
    payloads = CSV_PAYLOADS if row % 2 else JSON_MESSAGES
    return payloads[row // 4 % len(payloads)]


def _make_value_generator(
    rng: random.Random, table_name: str, column: str, data_type: str
) -> Callable[[int], object]:
    def one_of(*values):
        return lambda row: rng.choice(values)

    def generate_timestamp_micros(row: int) -> int:
        return rng.randint(-36, 36) * 300 * 10**6 + rng.choice(
            [0, 0, 1, -1, -1000, 60 * 10**6]
        )

    def with_nulls(generate_value):
        return lambda row: None if rng.random() < 0.05 else generate_value(row)

    if column == "seq":
        return rng.sample(range(-200, 200), 400).__getitem__
    if (
        column in ("doc_id", "msg_offset")
        or table_name == "driver_directory"
        and data_type == "bigint"
    ):
        return lambda row: row
    if column in ("arrived_at", "sent_at"):
        return lambda row: rng.randint(-6, 6) * 5 * 10**6 - rng.choice([0, 1])
    if data_type == "timestamp":
        return with_nulls(generate_timestamp_micros)
    if column == "ts_ms" and table_name == "sensor_readings":
        return with_nulls(
            lambda row: rng.choice([-1000, 0, 0, 1000]) + rng.randint(-12, 12)
        )
    if column.endswith(("_lon", "_lat")):
        return one_of(*(LONGITUDES if column.endswith("_lon") else LATITUDES))
    if column.endswith("shape"):
        return one_of(*SHAPES)
    if data_type == "float":
        return one_of(*FARES)
    return {
        "ts_ms": with_nulls(lambda row: generate_timestamp_micros(row) // 1000),
        "price": one_of(*PRICES),
        "quantity": one_of(1, -1, 2, -2, 0, 2**33, None),
        "amount": one_of(
            0.5, 0.5, 0.0, -3.0, 1.0, 500.0, 500.01, 900.0, nan, inf, -inf, None
        ),
        "reading": one_of(-5, -5, -1, 0, 1, 7, 2**40, None),
        "channel": one_of("A", "A", "B", "B", "a", "CAL", None),
        "ride_id": lambda row: rng.choice(
            [5, rng.randint(-60, 60), rng.randint(-60, 60)]
        ),
        "is_start": one_of(True, False),
        "id": lambda row: rng.choice([0, 2**40, -(2**40)]) + rng.randint(-15, 15),
        "payment_type": one_of("CARD", "CARD", "card", "a\r\nb", "", None),
        "rule_name": one_of("rule", "Rule", "other"),
        "file_name": one_of("numbers/1.txt", "prose/1.txt", "Numbers/2.txt"),
        "line_text": one_of(*TEXTS),
        "text": one_of(*TEXTS, None),
        "topic": lambda row: ("rates", "order_rows", "heartbeats", "Rates")[row % 4],
        "partition_no": one_of(0, 1),
        "msg_key": one_of(b"4", None),
        "msg_value": _get_payload,
    }.get(
        column,
        one_of(*NAMES) if data_type == "string" else one_of(1, 1, 1, 2, 3, -4, None),
    )
