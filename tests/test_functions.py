"""Edge case tests for column expressions."""

import hashlib
import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from riskflow.functions import times
from riskflow.functions.decisions import DEFAULT_POLICY, RiskPolicy
from riskflow.functions.geo import great_circle_km
from riskflow.functions.numbers import floor_to_multiple, is_finite
from riskflow.functions.sampling import md5_bucket, uniform
from riskflow.functions.text import parse_strict_number
from tests.support import INFINITY, NAN, create_df


def check(spark, schema, column, cases):
    """Assert that ``column`` evaluates to the expected value for each ``(*inputs, expected)`` case."""
    input_df = create_df(spark, schema, [case[:-1] for case in cases])
    assert input_df.select(column).toArrow()[0].to_pylist() == [
        case[-1] for case in cases
    ]


def utc(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def test_is_finite_never_returns_null(spark):
    cases = [
        (0.0, True),
        (-1e308, True),
        (None, False),
        (NAN, False),
        (INFINITY, False),
        (-INFINITY, False),
    ]
    check(spark, "x double", is_finite("x"), cases)


def test_floor_to_multiple_rounds_toward_negative_infinity(spark):
    check(
        spark,
        "x bigint",
        floor_to_multiple(F.col("x"), 60),
        [(0, 0), (59, 0), (60, 60), (-1, -60), (-60, -60)],
    )


def test_strict_number_parsing(spark):
    invalid_cases = [
        (text, None)
        for text in (" 1", "1\n", "", "1d", "0x1", "١", "Infinity", "nan", "1,5", None)
    ]
    int_cases = [
        ("+7", 7),
        ("-007", -7),
        ("2147483647", 2**31 - 1),
        ("2147483648", None),
        ("1.0", None),
    ]
    check(
        spark,
        "text string",
        parse_strict_number(F.col("text"), "int"),
        invalid_cases + int_cases,
    )
    double_cases = [
        ("9.90E+15", 9.9e15),
        (".5", 0.5),
        ("5.", 5.0),
        (".", None),
        ("1e", None),
    ]
    check(
        spark,
        "text string",
        parse_strict_number(F.col("text"), "double"),
        invalid_cases + double_cases,
    )


def test_parse_payment_time_accepts_exactly_two_formats(spark):
    invalid_times = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00",
        "2024-01-01T10:00:00",
        "01/03/2024 00:05:09",
        "1/3/2024 00:05",
        "2024-01-01 10:00:00 ",
    ]
    cases = [
        ("2024-02-29 23:59:59", utc(2024, 2, 29, 23, 59, 59)),
        ("01/03/2024 00:05", utc(2024, 3, 1, 0, 5)),
    ]
    check(
        spark,
        "text string",
        times.parse_payment_time(F.col("text")),
        cases + [(text, None) for text in invalid_times],
    )


def test_parse_iso_instant_defaults_to_utc_without_offset(spark):
    expected = utc(2024, 8, 1, 21)
    equivalent_times = [
        "2024-08-01T21:00:00",
        "2024-08-01T21:00Z",
        "2024-08-02T02:30:00.000+05:30",
        "2024-08-01T16:00-0500",
    ]
    invalid_times = [
        "2024-08-01",
        "2024",
        "now",
        "",
        "2024-13-01T00:00:00Z",
        "2024-08-01T21:00:00 Europe/Paris",
    ]
    cases = [(text, expected) for text in equivalent_times] + [
        (text, None) for text in invalid_times
    ]
    cases.append(
        ("2024-08-01T21:00:00.123456789Z", expected.replace(microsecond=123456))
    )
    check(spark, "text string", times.parse_iso_instant(F.col("text")), cases)


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    birth_date = date(2000, 2, 29)
    age_by_date = {
        date(2023, 2, 28): 22,
        date(2023, 3, 1): 23,
        date(2024, 2, 29): 24,
        birth_date: 0,
        date(2000, 2, 28): None,
    }
    age = times.age_in_years(F.col("born"), F.col("day"))
    check(
        spark,
        "born date, day date",
        age,
        [(birth_date, day, years) for day, years in age_by_date.items()],
    )


def test_great_circle_distances(spark):
    cases = [
        (48.1, 11.6, 48.1, 11.6, 0.0),
        (0.0, 179.5, 0.0, -179.5, pytest.approx(6371 * math.pi / 180)),
        (90.0, 0.0, -90.0, 0.0, pytest.approx(6371 * math.pi)),
        (90.1, 0.0, 0.0, 0.0, None),
        (0.0, NAN, 0.0, 0.0, None),
        (0.0, 0.0, None, 0.0, None),
    ]
    check(
        spark,
        "a double, b double, c double, d double",
        great_circle_km(*map(F.col, "abcd")),
        cases,
    )


def test_risk_thresholds_are_exclusive_and_overridden_by_fraud_prediction(spark):
    decision = DEFAULT_POLICY.columns(F.col("pct"), F.col("verdict"))
    cases = [
        (30.0, 0, ["LOW_RISK", "APPROVE"]),
        (30.01, 0, ["LOW_RISK", "FLAG"]),
        (40.0, 0, ["LOW_RISK", "FLAG"]),
        (40.01, 0, ["MEDIUM_RISK", "FLAG"]),
        (60.0, None, ["MEDIUM_RISK", "FLAG"]),
        (60.01, 0, ["MEDIUM_RISK", "HOLD_FOR_REVIEW"]),
        (10.0, 1, ["HIGH_RISK", "BLOCK"]),
        (None, None, ["LOW_RISK", "APPROVE"]),
        (NAN, 0, ["MEDIUM_RISK", "HOLD_FOR_REVIEW"]),
    ]
    check(
        spark,
        "pct double, verdict int",
        F.array(decision["fraud_status"], decision["recommended_action"]),
        cases,
    )


def test_payments_are_held_only_when_fraud_threshold_exceeds_hold_threshold(spark):
    actions = [
        RiskPolicy(fraud_above=threshold).columns(F.col("pct"))["recommended_action"]
        for threshold in (50, 70)
    ]
    check(
        spark,
        "pct double",
        F.array(*actions),
        [(50.0, ["FLAG", "FLAG"]), (65.0, ["BLOCK", "HOLD_FOR_REVIEW"])],
    )


def test_md5_bucket_matches_hashlib(spark):
    cases = [
        (text, int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 100)
        for text in ("", "a", "café", "17")
    ]
    check(spark, "text string", md5_bucket(F.col("text")), cases)


def test_samples_are_uniform_and_uncorrelated_across_salts(spark):
    samples_df = spark.range(100_000).select(
        uniform("id", "one").alias("a"), uniform("id", "other").alias("b")
    )
    minimum, maximum, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), F.avg("a"), F.corr("a", "b")
    ).first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.005)
    assert correlation == pytest.approx(0, abs=0.015)
