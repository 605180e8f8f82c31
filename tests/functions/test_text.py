import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf, udtf

from eventlens.functions.records import float_text, format_hour, instant_text
from eventlens.functions.registry import SPLIT_WORDS, SUBSTRING_BETWEEN
from eventlens.functions.text import decode_utf8, tokenize
from eventlens.functions.time import to_millis
from tests.compare import to_multiset


def test_tokenize_keeps_only_ascii_word_characters_after_lowercasing(table):
    text_df = table("text string", ("To be, or NOT_2 naïve İs K",))
    assert (
        text_df.select(tokenize("text")).first()[0]
        == "to be or not_2 na ve i s k".split()
    )


def test_decode_utf8_replaces_malformed_bytes_like_python(table):
    # Synthetic byte strings that cover every kind of malformed UTF-8 sequence.
    rng = random.Random(5)
    alphabet = b"A\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xf5\xff"
    values = [bytes(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(2000)]
    decoded_df = table("data binary", *((v,) for v in values)).select(
        "data", decode_utf8("data")
    )
    assert to_multiset(decoded_df) == Counter(
        (v, v.decode(errors="replace")) for v in values
    )


def format_shortest_float(value: float) -> str:
    number = np.float32(value)
    if not np.isfinite(number):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[str(number)]
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return np.format_float_positional(number, trim="0")
    return (
        np.format_float_scientific(number, trim="0", exp_digits=1)
        .replace("+", "")
        .upper()
    )


def test_float_text_uses_shortest_decimal_representation(table):
    random_floats = (
        np.random.default_rng(6)
        .integers(0, 2**32, 20_000, dtype=np.uint32)
        .view(np.float32)
    )
    edge_cases = [
        0.0,
        -0.0,
        3.0,
        -12.35,
        0.001,
        0.00099,
        9999999.0,
        1e7,
        33554448.0,
        np.inf,
        np.nan,
    ]
    values = [*random_floats[np.isfinite(random_floats)].tolist(), *edge_cases]
    formatted_df = table("value float", *((v,) for v in values)).select(
        float_text("value")
    )
    assert to_multiset(formatted_df) == Counter(
        (format_shortest_float(v),) for v in values
    )


def test_timestamps_are_formatted_in_utc_during_session_dst_gap(table):
    base_us = 1_710_037_800 * 10**6
    times_df = table(
        "time timestamp",
        (base_us,),
        (base_us + 120_000,),
        (base_us + 1,),
        (-1,),
        (None,),
    )
    assert to_multiset(
        times_df.select(instant_text("time"), format_hour("time"))
    ) == Counter(
        [
            ("2024-03-10T02:30:00Z", "2024-03-10--02"),
            ("2024-03-10T02:30:00.120Z", "2024-03-10--02"),
            ("2024-03-10T02:30:00.000001Z", "2024-03-10--02"),
            ("1969-12-31T23:59:59.999999Z", "1969-12-31--23"),
            (None, None),
        ]
    )


def test_to_millis_accepts_only_whole_millisecond_durations():
    assert [to_millis(d) for d in ("1 day", "-2 ms", timedelta(seconds=1))] == [
        86_400_000,
        -2,
        1000,
    ]
    for invalid_duration in ("500 microseconds", "60", "soon"):
        with pytest.raises(ValueError):
            to_millis(invalid_duration)


def test_registered_functions_work_in_sql_and_dataframe_api(spark, table):
    SUBSTRING_BETWEEN.register(spark)
    SPLIT_WORDS.register(spark)
    names_df = table("name string", (" 🌴  b ",), ("",), ("  ",), (None,))
    words = [(1, "", 0), (2, "🌴", 2), (3, "", 0), (4, "b", 1)]
    inner_rows = Counter([*((" 🌴  b ", *word) for word in words), ("", 1, "", 0)])
    unmatched_rows = Counter([("  ", None, None, None), (None, None, None, None)])

    assert (
        to_multiset(
            spark.sql("SELECT * FROM {t} JOIN LATERAL split_words(name)", t=names_df)
        )
        == inner_rows
    )
    assert to_multiset(SPLIT_WORDS.join(names_df, "name")) == inner_rows
    assert (
        to_multiset(SPLIT_WORDS.join(names_df, "name", outer=True))
        == inner_rows + unmatched_rows
    )
    sql_df = spark.sql("SELECT substring_between(name, 1, 3) FROM {t}", t=names_df)
    api_df = names_df.select(SUBSTRING_BETWEEN("name", 1, 3))
    assert (
        to_multiset(sql_df)
        == to_multiset(api_df)
        == Counter([("🌴 ",), ("",), (" ",), (None,)])
    )


def test_python_udfs_compose_with_registered_functions(spark, table):
    @pandas_udf("string")
    def to_upper(words: pd.Series) -> pd.Series:
        return words.str.upper()

    @udtf(returnType="letter string")
    class SplitLetters:
        def eval(self, word):
            yield from ((letter,) for letter in word)

    SPLIT_WORDS.register(spark)
    spark.udf.register("shout", to_upper)
    spark.udtf.register("letters", SplitLetters)
    sql = "SELECT shout(letter) FROM {t} JOIN LATERAL split_words(name) JOIN LATERAL letters(word)"
    letters_df = spark.sql(sql, t=table("name string", ("ab c",)))
    assert to_multiset(letters_df) == Counter([("A",), ("B",), ("C",)])
