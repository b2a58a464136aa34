"""Tests comparing column functions with plain Python results. Malformed values are synthetic."""

import math
import random
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from cardsift.config import PeriodMap
from cardsift.functions import clock, geo, measures, parsing
from cardsift.functions.fingerprints import row_fingerprint, text_fingerprint
from cardsift.functions.names import comparable_name
from tests.support import at, make_df, collect_rows, session_setting


def apply_column_function(spark, data_type, values, function):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function(col("x"))))]


def check(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, data_type, cases, function)))
        == cases
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_cast_mode(request, spark):
    with session_setting(spark, "spark.sql.ansi.enabled", request.param):
        yield


def test_parse_int(spark, either_cast_mode):
    valid = {
        "01234": 1234,
        " -7 ": -7,
        "+0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    malformed = [
        "1.0",
        "1.5",
        "1,200",
        "2147483648",
        "abc",
        "",
        " ",
        "\t1",
        "1\n",
        "١",
        "1e3",
        "+",
        None,
    ]
    check(spark, parsing.parse_int, valid | dict.fromkeys(malformed))


def test_parse_double(spark, either_cast_mode):
    valid = {"12.50": 12.5, " -.5 ": -0.5, "+5.": 5.0, "9.38e+01": 93.8, "1E2": 100.0}
    malformed = [
        "12,50",
        "$5",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1d",
        "0x1p3",
        ".",
        "1e",
        "1 2",
        " ",
        None,
    ]
    check(spark, parsing.parse_double, valid | dict.fromkeys(malformed))


def test_parse_timestamp(spark, either_cast_mode):
    # The first timestamp falls in a daylight saving gap in the session time zone.
    valid = ["2024-03-10 02:30:00", "2024-02-29 23:59:59", "1500-01-01 00:00:00"]
    malformed = [
        "2024-01-01 24:00:00",
        "2024-01-01 7:15:00",
        "2024-09-31 01:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01T01:00:00",
        "2024-01-01",
        " 2024-01-01 01:00:00",
        "0000-01-01 00:00:00",
        None,
    ]
    cases = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        malformed
    )
    check(spark, parsing.parse_timestamp, cases)


def test_parse_date(spark):
    malformed = [
        "2023-02-29",
        "1990-13-40",
        "1990-1-01",
        "1990-01-01 ",
        "1990",
        "+1990-01-01",
    ]
    check(
        spark,
        parsing.parse_date,
        {"2004-02-29": date(2004, 2, 29)} | dict.fromkeys(malformed),
    )


def test_parse_custom_datetime_formats(spark):
    timestamp_cases = {
        "31/12/2024T23.05": datetime(2024, 12, 31, 23, 5),
        "1/12/2024T23.05": None,
        "31/12/2024T23x05": None,
    }
    check(
        spark,
        lambda text: parsing.parse_timestamp(text, "dd/MM/yyyy'T'HH.mm"),
        timestamp_cases,
    )
    check(
        spark,
        lambda text: parsing.parse_date(text, "yyyyMMdd"),
        {"20240229": date(2024, 2, 29), "20230229": None},
    )
    with pytest.raises(ValueError, match="MMM"):
        parsing.parse_date(col("x"), "dd MMM yyyy")


def test_text_fingerprint_depends_on_column_position(spark):
    df = make_df(
        spark,
        "a string, b string",
        [("x", None), ("x", ""), (None, "x"), ("xy", ""), ("x", "y")],
    )
    fingerprints = [
        str(value) for (value,) in collect_rows(df.select(text_fingerprint(["a", "b"])))
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4


def test_row_fingerprint_matches_distinct_semantics(spark):
    values = product(
        (None, "", "x"), (None, "", "x"), (None, 0, 1), (None, 0, 1), (0.0, -0.0, 1.0)
    )
    df = make_df(spark, "a string, b string, c int, d int, e double", [*values] * 2)
    fingerprints_df = df.select(row_fingerprint(df))
    assert fingerprints_df.distinct().count() == df.distinct().count() == 3**4 * 2


def test_two_places_matches_python_round(spark):
    rng = random.Random(0)
    values = [
        3.125,
        2.675,
        -2.675,
        1234567.895,
        0.0,
        *(rng.randrange(10**6) / 1000 for _ in range(5000)),
    ]
    assert apply_column_function(spark, "double", values, measures.two_places) == [
        round(value, 2) for value in values
    ]


def test_cents_rounds_half_away_from_zero(spark):
    check(
        spark,
        measures.cents,
        {0.125: 13, -0.125: -13, 1.005: 100, 19.99: 1999},
        "double",
    )


def test_bucket_lower_bound_is_inclusive(spark):
    cases = {-1.0: 0, 0.0: 1, 9.99: 1, 10.0: 2, None: None}
    check(spark, lambda value: measures.bucket_index(value, (0, 10)), cases, "double")


def test_date_parts_use_utc_including_before_epoch(spark):
    timestamps = [
        at("1969-12-31 23:59:59"),
        at("2024-03-10 02:30:00"),
        at("2024-12-31 23:00:00"),
    ]
    df = make_df(spark, "t timestamp", [(ts,) for ts in timestamps])
    extractors = (clock.utc_date, clock.utc_hour, clock.utc_month, clock.weekday_name)
    expected = [(ts.date(), ts.hour, f"{ts:%Y-%m}", f"{ts:%a}") for ts in timestamps]
    assert (
        collect_rows(df.select(*(extract(col("t")) for extract in extractors)))
        == expected
    )


def test_unmapped_hours_use_default_period(spark):
    periods = PeriodMap({"night": [23, 0]}, "day")
    check(
        spark,
        lambda hour: clock.hour_to_period(hour, periods),
        {23: "night", 0: "night", 1: "day", None: "day"},
        "int",
    )


def test_leap_day_birthday_is_march_1_in_non_leap_years(spark):
    ages = {
        date(2023, 2, 28): 18,
        date(2023, 3, 1): 19,
        date(2024, 2, 29): 20,
        date(2004, 2, 28): -1,
    }
    check(
        spark, lambda day: clock.age_in_years(lit(date(2004, 2, 29)), day), ages, "date"
    )


def test_distance_km(spark):
    points = [
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 179.5, 0.0, -179.5),
        (33.9, -28.8, -33.9, 151.2),
        (None, 1.0, 1.0, 1.0),
    ]
    df = make_df(spark, "a double, b double, c double, d double", points)
    actual = [
        km for (km,) in collect_rows(df.select(geo.distance_km(*map(col, "abcd"))))
    ]
    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    assert actual == pytest.approx(
        [0, half_circumference / 180, half_circumference, None]
    )


def test_comparable_name_normalizes_case_spacing_and_unicode(spark):
    check(
        spark,
        comparable_name,
        {"  CAFE\u0301   Um ": "café um", "a\tb": "a\tb", None: None},
    )
