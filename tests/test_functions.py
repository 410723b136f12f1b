"""Tests for column expressions, using Python's datetime, CSV and arithmetic as the reference."""

import csv
import io
import math
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct, transform

from claimdesk.functions import clock, geo, numbers, parsing
from claimdesk.session import session_settings
from tests.support.comparison import to_records
from tests.support.tables import parse_timestamp


def evaluate(spark, expression, **columns) -> list:
    result_df = spark.createDataFrame(pa.table(columns)).select(
        expression.alias("result")
    )
    return [row["result"] for row in to_records(result_df)]


@pytest.mark.parametrize(
    "session_zone", ["UTC", "Europe/Paris", "America/New_York", "Asia/Kathmandu"]
)
def test_local_time_is_independent_of_session_timezone(spark, session_zone):
    boundaries = [
        "2019-03-31T01:00",
        "2019-10-27T01:00",
        "2019-11-03T06:00",
        "2019-12-31T23:00",
        "1969-12-31T23:00",
    ]
    timestamps = [
        parse_timestamp(boundary) + timedelta(minutes=30 * step, seconds=-1)
        for boundary in boundaries
        for step in range(-3, 4)
    ]
    local_times = [
        timestamp.astimezone(ZoneInfo("Europe/Paris")) for timestamp in timestamps
    ]
    time_parts = struct(
        clock.local_clock("t").alias("clock"),
        clock.local_date("t").alias("date"),
        clock.local_hour("t").alias("hour"),
        clock.local_weekday("t").alias("weekday"),
        clock.local_month("t").alias("month"),
        clock.local_year("t").alias("year"),
    )
    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        actual = [
            tuple(row.values()) for row in evaluate(spark, time_parts, t=timestamps)
        ]
    assert actual == [
        (
            t.replace(tzinfo=None),
            t.date(),
            t.hour,
            t.weekday(),
            t.date().replace(day=1),
            t.year,
        )
        for t in local_times
    ]


def test_hours_between_uses_whole_elapsed_seconds(spark):
    starts = [
        parse_timestamp("2019-03-30T12:00:00+01:00"),
        parse_timestamp("2019-01-01T00:00:00.900"),
        parse_timestamp("2019-01-01T00:00:00"),
    ]
    ends = [
        parse_timestamp("2019-03-31T12:00:00+02:00"),
        parse_timestamp("2019-01-01T00:00:01.100"),
        None,
    ]
    assert evaluate(spark, clock.hours_between("a", "b"), a=starts, b=ends) == [
        23.0,
        1 / 3600,
        None,
    ]


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            parsing.parse_instant,
            {
                "2019-07-04T08:15:00+02:00": parse_timestamp("2019-07-04T06:15:00"),
                "2019-07-04T06:15:00Z": parse_timestamp("2019-07-04T06:15:00"),
            },
            [
                "2019-02-30T10:00:00Z",
                "2019-07-04T08:15:00",
                "2019-07-04T08:15:00Z\n",
                "2019-07-04T08:15:00+25:00",
                "2019",
            ],
        ),
        (
            parsing.parse_wall_clock,
            {
                "2019-03-31T02:30:00+01:00": datetime(2019, 3, 31, 2, 30),
                "2019-07-04T08:15:00?": datetime(2019, 7, 4, 8, 15),
            },
            ["2019-07-04T08:15", "2019-07-04T24:00:00Z"],
        ),
        (
            parsing.parse_date,
            {"2020-02-29": date(2020, 2, 29)},
            ["2019-02-29", "2019-7-4", "2019-07-04T00:00:00Z"],
        ),
        (
            parsing.parse_float,
            {"-0.25": -0.25, "1e2": 100.0, "7": 7.0},
            ["1,5", "1.5f", "0x1p3", "NaN", "warm"],
        ),
        (parsing.parse_int, {"007": 7, "-3": -3}, ["2.5", "4294967296", "two"]),
    ],
)
def test_parsers_are_strict_and_return_null_for_invalid_input(
    spark, parse, accepted, refused
):
    refused = [*refused, "", None]
    assert evaluate(spark, parse("text"), text=[*accepted, *refused]) == [
        *accepted.values(),
        *[None] * len(refused),
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ;"\\é', max_size=6), min_size=3, max_size=3),
        min_size=1,
        max_size=40,
    )
)
def test_csv_fields_round_trip(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", lineterminator="\n").writerows(rows)
    fields = parsing.split_fields("line", ";")
    field_values = transform(
        fields, lambda _, index: parsing.extract_field(fields, index)
    )
    assert evaluate(spark, field_values, line=buffer.getvalue().splitlines()) == [
        [f or None for f in row] for row in rows
    ]


def test_long_quoted_field_is_not_truncated(spark):
    field = 'a;"' * 100_000
    line = 'x;"' + field.replace('"', '""') + '";y'
    assert evaluate(
        spark, parsing.extract_field(parsing.split_fields("line", ";"), 1), line=[line]
    ) == [field]


def test_floor_divide_is_exact_for_large_and_negative_numbers(spark):
    values = [-(2**62) - 1, -8, -7, -1, 0, 6, 7, 2**62 + 1]
    assert evaluate(spark, numbers.floor_divide("n", 7), n=values) == [
        value // 7 for value in values
    ]


def test_is_finite_rejects_infinity_and_nan(spark):
    values = [0.0, -1e308, math.inf, -math.inf, math.nan, None]
    assert evaluate(spark, numbers.is_finite("x"), x=values) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_distance_km_returns_great_circle_distance(spark):
    origins = [[0.0, 0.0], [0.0, 179.5], [10.0, 20.0], [48.0, 2.0], None]
    destinations = [
        [90.0, 50.0],
        [0.0, -179.5],
        [-10.0, -160.0],
        [48.0, 2.0],
        [0.0, 0.0],
    ]
    arc_degrees = [90, 1, 180, 0]
    *distances, null_distance = evaluate(
        spark, geo.distance_km("a", "b"), a=origins, b=destinations
    )
    assert distances == pytest.approx(
        [math.radians(angle) * geo.EARTH_RADIUS_KM for angle in arc_degrees]
    )
    assert null_distance is None


def test_truncate_to_hour_rounds_down_in_utc(spark):
    timestamps = [
        parse_timestamp("2019-10-27T02:59:59.999+02:00"),
        parse_timestamp("1969-12-31T23:30:00"),
    ]
    expected = [
        datetime(2019, 10, 27, 0, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert evaluate(spark, clock.truncate_to_hour("t"), t=timestamps) == expected
