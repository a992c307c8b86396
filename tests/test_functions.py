"""Tests for scalar and date column expressions on hand-picked values."""

import math

import pytest
from pyspark.sql import functions as F

from barloom.functions import dates, scalar
from barloom.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from barloom.sources.tables import create_local_table
from tests.builders import INF, NAN, day, instant


@pytest.fixture
def apply(spark):
    def evaluate(expression, data_type, values) -> list:
        df = create_local_table(spark, zip(values), build_schema(x=data_type))
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate


def test_finite_or_null_replaces_nan_and_infinity_with_null(apply):
    assert apply(scalar.finite_or_null("x"), DOUBLE, [1.5, NAN, INF, -INF, None]) == [
        1.5,
        *[None] * 4,
    ]


def test_clip_preserves_null_and_supports_optional_bounds(apply):
    values = [-1.0, 0.1, 1.0, None]
    assert apply(scalar.clip("x", -0.3, 0.3), DOUBLE, values) == [-0.3, 0.1, 0.3, None]
    assert apply(scalar.clip("x", None, 0.3), DOUBLE, values) == [-1.0, 0.1, 0.3, None]


def test_log_transform_of_negative_values(apply):
    assert apply(scalar.log_transform("x"), LONG, [0, -3, None]) == [0.0, None, None]
    absolute = apply(scalar.log_transform("x", absolute=True), LONG, [-3, -(2**63)])
    assert absolute == pytest.approx([math.log(4), 63 * math.log(2)])


def test_trend_direction_is_zero_for_null(apply):
    assert apply(scalar.trend_direction("x"), DOUBLE, [0.1, 0.0, -0.1, None]) == [
        1,
        0,
        0,
        0,
    ]


def test_floor_fraction_avoids_floating_point_error(apply):
    assert apply(scalar.floor_fraction("x", 0.29), LONG, [100, 99, 0]) == [29, 28, 0]


def test_parse_decimal_is_stricter_than_cast(apply):
    valid = {"1": 1.0, "-.5": -0.5, "2.": 2.0, "+1E-2": 0.01}
    invalid = [
        "",
        " 1",
        "1d",
        "1f",
        "0x1p2",
        "Infinity",
        "NaN",
        "1e999",
        "1\n",
        "1,5",
        ".",
    ]
    assert apply(scalar.parse_decimal("x"), STRING, valid) == list(valid.values())
    assert set(apply(scalar.parse_decimal("x"), STRING, invalid)) == {None}


def test_parse_long_is_exact(apply):
    valid = {"5.0": 5, "5e2": 500, "-0.0": 0, "9007199254740993": 2**53 + 1, "0e99": 0}
    invalid = [
        "5.5",
        "9223372036854775808",
        "1e-30",
        "1e-999999999",
        "1e999999999",
        "abc",
    ]
    assert apply(scalar.parse_long("x"), STRING, valid) == list(valid.values())
    assert set(apply(scalar.parse_long("x"), STRING, invalid)) == {None}


def test_to_utc_date_ignores_session_time_zone(apply):
    timestamps = [
        "2024-01-05 00:00",
        "2024-01-05 23:59:59.999999",
        "1969-12-31 23:59:59.5",
    ]
    utc_dates = apply(dates.to_utc_date("x"), TIMESTAMP, map(instant, timestamps))
    assert utc_dates == [day("2024-01-05"), day("2024-01-05"), day("1969-12-31")]
    assert apply(dates.utc_midnight("x"), DATE, utc_dates[:1]) == [
        instant(timestamps[0])
    ]


def test_parse_utc_date_applies_offset(apply):
    values = [
        "2024-01-05",
        "2024-01-05 21:00:00-05:00",
        "2023-02-29",
        "2024-01-05 21:00:00",
        "2024",
    ]
    expected = [day("2024-01-05"), day("2024-01-06"), None, None, None]
    assert apply(dates.parse_utc_date("x"), STRING, values) == expected


def test_calendar_features_encode_monday_as_zero(apply):
    features = F.array(*dates.calendar_features("x").values())
    days = [day("2024-01-01"), day("2023-12-31")]
    assert apply(features, DATE, days) == [[0, 1, 2024], [6, 12, 2023]]
