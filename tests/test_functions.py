import csv
import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from shelfwave.functions.dates import calendar_features, utc_day
from shelfwave.functions.fingerprint import row_hash, shortest_text
from shelfwave.functions.parsing import (
    parse_day,
    parse_json_object,
    parse_number,
    split_csv_line,
)
from shelfwave.functions.scores import shock_flag
from tests.rows import make_readings_df, make_series


def apply(spark, function, values: list, data_type: str = "string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_day_accepts_only_valid_iso_dates(spark, any_ansi_mode):
    invalid = [
        "2014-02-30",
        "2015-02-29",
        "2014-1-7",
        "2014-01-07 ",
        "2014-01-07T00",
        "0000-01-01",
        "",
    ]
    assert (
        apply(spark, parse_day, ["2016-02-29", *invalid])
        == [dt.date(2016, 2, 29)] + [None] * 7
    )


def test_parse_number_accepts_only_finite_decimals(spark, any_ansi_mode):
    assert (
        apply(spark, parse_number, ["5", "5.00", "+5", " 5 ", "5.0e+00", ".5E1"])
        == [5.0] * 6
    )
    invalid = ["5d", "0x5", "1,5", "NaN", "inf", "1e999", "-1e999", "5\n", "", None]
    assert apply(spark, parse_number, invalid) == [None] * len(invalid)


def test_parse_number_normalizes_negative_zero(spark):
    assert [
        math.copysign(1, x) for x in apply(spark, parse_number, ["-0.0", "-0"])
    ] == [1, 1]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.text('ab,""\\ é', min_size=1, max_size=12), min_size=40, max_size=40)
)
def test_split_csv_line_matches_stdlib_csv_reader(spark, lines):
    assert apply(spark, split_csv_line, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_split_csv_line_handles_very_long_quoted_field(spark):
    line = '1,"' + 'a""' * 200_000 + '",2'
    assert apply(spark, split_csv_line, [line]) == [["1", 'a"' * 200_000, "2"]]


def test_parse_json_object_accepts_only_single_valid_object(spark):
    # Synthetic request bodies that are deliberately invalid.
    invalid = [
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1} // note',
    ]
    invalid += [
        '{"a": 1}] ',
        '{"a": 1},{"a": "x"}]',
        '{"a": 1, "b": [}',
        "[]",
        "null",
        "",
        None,
    ]
    valid = ['{"a": 1, "a": 2}', '{"b": {"a": 1}, "a": "\\u0032"}', '{"A": 1}']
    parsed = apply(spark, lambda text: parse_json_object(text, ["a"]), valid + invalid)
    assert parsed == [("2",), ("2",), (None,)] + [None] * len(invalid)


def test_doubles_are_formatted_as_shortest_round_trip_string(spark):
    cases = {5.0: "5.0", 12.25: "12.25", 0.0: "0.0", 0.001: "0.001", 0.0004: "4.0E-4"}
    cases |= {9_999_999.0: "9999999.0", 12_500_000.0: "1.25E7", 2e23: "2.0E23"}
    assert apply(spark, shortest_text, list(cases), "double") == list(cases.values())

    rng = random.Random(1)
    values = [rng.random() * 10.0 ** rng.randint(-20, 15) for _ in range(2_000)]
    values += [
        float(f"{rng.randint(1, 9_999)}e{rng.randint(10, 40)}") for _ in range(2_000)
    ]
    formatted = apply(spark, shortest_text, values, "double")
    assert [Decimal(text) for text in formatted] == [
        Decimal(repr(value)) for value in values
    ]


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(st.floats(1e-300, allow_infinity=False)), st.randoms(use_true_random=True)
)
def test_shortest_text_matches_python_repr_across_magnitudes(spark, values, rng):
    values += [
        rng.uniform(1, 10) * 10.0**power for power in range(-307, 308) for _ in range(5)
    ]
    values += [rng.uniform(1e17, 1e19) for _ in range(2_000)] + [
        2.0**n for n in range(-999, 999)
    ]
    formatted = apply(spark, shortest_text, values, "double")
    assert [Decimal(text) for text in formatted] == [
        Decimal(repr(value)) for value in values
    ]


def test_parse_json_object_ignores_extra_fields_of_any_size(spark):
    long_key = '"' + 'n\\"é' * 20_000 + '"'
    extra_fields = [
        '"b": ' + "[" * 5_000 + "]" * 5_000,
        '"b": ' + "9" * 5_000,
        f"{long_key} : {long_key}",
    ]
    bodies = [f'{{"c": "\\"", {field}, "a": 1}}' for field in extra_fields]
    # Synthetic case: an invalid escape sequence at the end of a long key.
    bodies.append(f'{{{long_key[:-1]}\\x": 0, "a": 1}}')
    parsed = apply(spark, lambda text: parse_json_object(text, ["a"]), bodies)
    assert parsed == [("1",), ("1",), ("1",), None]


def test_row_hash_matches_known_digest(spark):
    (digest,) = make_readings_df(spark, make_series([5])).select(row_hash()).first()
    assert digest == "7d11442b2e7492031ac1ce7578b42f180282d247f710b01270dff6e044cc0300"


def test_calendar_features_at_year_boundary(spark):
    days = [dt.date(2016, 1, 3), dt.date(2014, 12, 29)]
    actual = apply(
        spark, lambda day: array(*calendar_features(day).values()), days, "date"
    )
    assert actual == [[1, 53, 1], [2, 1, 12]]


def test_utc_day_ignores_session_time_zone(spark):
    midnight = dt.datetime(1969, 7, 21, tzinfo=dt.UTC)
    timestamps = [midnight, midnight - dt.timedelta(microseconds=1)]
    assert [day.day for day in apply(spark, utc_day, timestamps, "timestamp")] == [
        21,
        20,
    ]


def test_shock_flag_is_never_null(spark):
    scores = [2.999, 3.0, math.inf, math.nan, None]
    assert apply(spark, shock_flag, scores, "double") == [0, 1, 1, 0, 0]
