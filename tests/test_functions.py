import csv
import math
import random
from contextlib import suppress
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from sigmaloom.functions import times
from sigmaloom.functions.csv_text import split_fields
from sigmaloom.functions.json_text import with_json_object
from sigmaloom.functions.numbers import (
    finite_or_null,
    format_fixed_point,
    outside,
    parse_decimal,
    parse_integer,
)
from tests.support import frame


def evaluate(spark, column_fn, values, dtype="string"):
    df = frame(spark, [{"value": value} for value in values], f"value {dtype}")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def test_parse_decimal_accepts_only_plain_decimals(spark):
    valid = {"49.86": 49.86, "-1": -1.0, "+.5": 0.5, "7.": 7.0, "1E3": 1000.0}
    invalid = [
        "41F",
        "1d",
        " 7",
        "7\n",
        "",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "１２",
        "1,5",
        ".",
        None,
    ]
    assert evaluate(spark, parse_decimal, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_integer_accepts_only_32_bit_integers(spark):
    texts = ["350", "350.0", "3.5e2", "350.5", "-2147483648", "2147483648", "12F"]
    assert evaluate(spark, parse_integer, texts) == [
        350,
        350,
        350,
        None,
        -(2**31),
        None,
        None,
    ]


def test_non_finite_numbers_become_null(spark):
    assert evaluate(
        spark, finite_or_null, [math.nan, math.inf, -math.inf, None, 0.0], "double"
    ) == [None] * 4 + [0.0]


def test_format_fixed_point_matches_python_float_rounding(spark):
    values = [
        2.675,
        0.125,
        0.375,
        0.005,
        -0.001,
        1234567.891,
        *(number / 1000 for number in range(5, 5000, 10)),
    ]
    values += [
        1e23,
        -1e23,
        2.0**63,
        1e12 + 0.125,
        1e12 + 0.999,
        2.0**47 + 0.03125,
        1.7976931348623157e308,
    ]
    assert evaluate(
        spark, lambda value: format_fixed_point(value, 2), values, "double"
    ) == [f"{v:.2f}" for v in values]


def test_outside_ignores_floating_point_error_and_null_limits(spark):
    def is_outside_limits(value):
        return outside(value, lit(None).cast("double"), lit(0.3))

    assert evaluate(
        spark, is_outside_limits, [0.1 + 0.2, 0.3001, -1e9, None], "double"
    ) == [False, True, False, False]


def test_parse_timestamp_requires_exact_format_and_valid_datetime(spark):
    # The first timestamp falls in a DST gap in the session time zone.
    valid = ["2024-03-10 02:30:00", "2024-02-29 23:59:59"]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 12:00:60",
        "2024-3-1 12:00:00",
        "",
    ]
    invalid += [
        "2024-03-01T12:00:00",
        "2024-03-01 12:00:00.5",
        "2024-03-01 12:00:00\n",
        "0000-01-01 00:00:00",
    ]
    parsed = evaluate(spark, times.parse_timestamp, valid + invalid)
    assert parsed == [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]


def test_parse_timestamp_matches_strict_parser_on_fuzzed_input(spark):
    rng, texts = random.Random(2), []
    for _ in range(50_000):
        # Deliberately corrupted, but still 19 characters long.
        chars = list("2024-03-01 12:05:09")
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(19)
            del chars[index]
            chars.insert(
                rng.choice([index, 0, 18]), rng.choice("0123456789-: TZ+.\t\x7fé")
            )
        texts.append("".join(chars))

    def parse_strict(text):
        with suppress(ValueError):
            parsed = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            return parsed if parsed.isoformat(" ") == text else None

    assert evaluate(spark, times.parse_timestamp, texts) == list(
        map(parse_strict, texts)
    )


def test_time_keys_and_slots_ignore_session_time_zone(spark):
    def build_time_fields(timestamp):
        slot = times.slot_start(times.slot_number(timestamp, 600), 600)
        return struct(
            times.hour_key(timestamp), times.format_timestamp(timestamp), slot
        )

    timestamps = [
        datetime(2024, 3, 10, 2, 39, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    assert list(
        map(tuple, evaluate(spark, build_time_fields, timestamps, "timestamp_ntz"))
    ) == [
        ("2024/03/10/02", "2024-03-10 02:39:59", datetime(2024, 3, 10, 2, 30)),
        ("1969/12/31/23", "1969-12-31 23:59:59", datetime(1969, 12, 31, 23, 50)),
    ]


def test_timestamp_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp_literal(datetime(2024, 3, 1, tzinfo=UTC))


def test_json_must_be_exactly_one_object(spark):
    valid = ['{"a": 1}', ' {"\\u0061": "1", "b": {"a": 2}}\n']
    # Synthetic, deliberately invalid inputs.
    invalid = [
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1},{"a": 1}',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ['{"a": 1', '{"a": 1, "b":', "null", "3", "", None]
    invalid += ['{"a": 1},{"x": 1}] junk', '{"a": 1},null]', '{"a": 1}]']
    df = frame(spark, [{"text": text} for text in valid + invalid], "text string")
    parsed = [
        row.json and row.json.a
        for row in with_json_object(df, col("text"), ["a"]).collect()
    ]
    assert parsed == ["1"] * len(valid) + [None] * len(invalid)


def test_split_fields_matches_csv_module(spark):
    rng = random.Random(1)

    def make_random_field():
        text = "".join(rng.choices('ab ,"\\µ', k=rng.randrange(5)))
        quoted = rng.random() < 0.3 or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if quoted else text

    lines = [
        ",".join(make_random_field() for _ in range(rng.randrange(2, 6)))
        for _ in range(500)
    ]
    lines.append('x,"' + 'long, ""text"" ' * 5000 + '",y')
    assert evaluate(spark, split_fields, lines) == list(csv.reader(lines))
