"""Tests for column functions against Python equivalents and hand-computed results."""

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.support import rows
from tillhouse.frames import create_small_df
from tillhouse.functions import contacts, dates, numbers, text
from tillhouse.session import overridden


def evaluate_expression(spark, expression, inputs, schema):
    """Evaluate the expression for each input row and return the results in input order."""
    df = create_small_df(
        spark, [(n, *row) for n, row in enumerate(inputs)], f"n int, {schema}"
    )
    return [value for _, value in rows(df.select("n", expression))]


def assert_function_outputs(spark, function, cases):
    assert evaluate_expression(
        spark, function("s"), [(value,) for value in cases], "s string"
    ) == list(cases.values())


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )


@pytest.mark.parametrize("places", [0, 1, 2])
def test_safe_divide_rounds_exactly(spark, places):
    rng = Random(places)
    pairs = [
        (Decimal(rng.randint(-(10**13), 10**13)) / 100, rng.choice([2, 3, 8, 200, -7]))
        for _ in range(300)
    ]
    # Include quotients just below a rounding midpoint, which would round up if first rounded to six places.
    pairs += [
        (Decimal(5 * 10 ** (11 - places)) - Decimal("0.01"), 10**12),
        (Decimal("0.01"), 2),
        (Decimal(-1), 2),
    ]
    actual = evaluate_expression(
        spark, numbers.safe_divide("a", "b", places), pairs, "a decimal(22,2), b bigint"
    )
    assert actual == [
        round_half_away_from_zero(Fraction(a) / b, places) for a, b in pairs
    ]


def test_percent_returns_null_for_zero_denominator_or_null_input(spark):
    assert (
        evaluate_expression(
            spark,
            numbers.percent("a", "b"),
            [(1, 0), (1, None), (None, 1)],
            "a int, b int",
        )
        == [None] * 3
    )


def test_bytes_to_kilobytes_rounds_half_up(spark):
    assert evaluate_expression(
        spark, numbers.bytes_to_kilobytes("b"), [(128,), (127,), (0,), (None,)], "b int"
    ) == [0.13, 0.12, 0, None]


def test_number_parsers_accept_only_plain_decimal_notation(spark):
    invalid = dict.fromkeys(
        [None, "", " 1", "1\n", "+1", "1e3", "1,000", ".5", "1.", "NaN", "５"]
    )
    assert_function_outputs(
        spark, numbers.parse_number, {"-012.50": -12.5, "7": 7.0, **invalid}
    )
    assert_function_outputs(
        spark,
        numbers.parse_money,
        {"-0.05": -0.05, "1.005": None, "1" * 13: None, **invalid},
    )
    assert_function_outputs(
        spark,
        numbers.parse_count,
        {"007": 7, "9" * 9: 999_999_999, "9" * 10: None, "-1": None, **invalid},
    )


def test_iso_date_rejects_invalid_and_malformed_dates(spark):
    invalid = [
        None,
        "2023-02-29",
        "2024-1-05",
        " 2024-01-05",
        "2024-01-05T00",
        "0000-01-01",
        "2024-13-01",
    ]
    assert_function_outputs(
        spark,
        dates.iso_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_log_timestamps_ignore_session_time_zone(spark, zone):
    cases = {
        "[01/Jan/2025:05:29:59 +0530]": datetime(2024, 12, 31, 23),
        "[31/Dec/2024:16:00:00 -0800]": datetime(2025, 1, 1, 0),
        "[31/Nov/2024:10:00:00 +0000]": None,
        "[01/dec/2024:10:00:00 +0000]": None,
        "[01/Dec/2024:10:00:00]": None,
    }
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        assert_function_outputs(
            spark,
            lambda s: dates.truncate_to_utc_hour(dates.parse_access_log_timestamp(s)),
            cases,
        )


def test_completed_months_between_excludes_partial_months(spark):
    cases = {
        (date(2024, 1, 31), date(2024, 2, 29)): 0,
        (date(2024, 1, 15), date(2025, 3, 15)): 14,
        (date(2025, 3, 14), date(2024, 1, 15)): -13,
        (date(2024, 1, 15), date(2024, 1, 15)): 0,
        (None, date(2024, 1, 15)): None,
    }
    assert evaluate_expression(
        spark, dates.completed_months_between("a", "b"), cases, "a date, b date"
    ) == list(cases.values())


TEXTS = [
    "",
    " ",
    "a",
    "  mary-jo O'NEIL  van  berg ",
    "ÉLODIE é",
    "\ta b\n",
    "a.b.a.c",
    "🙂x🙂 y",
    "abab",
]
TEXT_FUNCTIONS = {
    "title": (
        text.trim_title,
        lambda s: " ".join(word.capitalize() for word in s.strip(" ").split(" ")),
    ),
    "sentence": (text.sentence_case, str.capitalize),
    "strip": (text.strip_white_space, str.strip),
    "tokens": (text.tokens, str.split),
    "swap": (text.swap_ascii_case, lambda s: s.encode().swapcase().decode()),
    "replace": (
        lambda s: text.replace_first(s, ".", "$1", 2),
        lambda s: s.replace(".", "$1", 2),
    ),
    "count": (lambda s: text.count_occurrences(s, lit("ab")), lambda s: s.count("ab")),
    "unique": (
        text.first_unique_char,
        lambda s: next((char for char in s if s.count(char) == 1), None),
    ),
}


@pytest.mark.parametrize(
    ("function", "in_python"), TEXT_FUNCTIONS.values(), ids=TEXT_FUNCTIONS
)
def test_text_functions_match_python_equivalents(spark, function, in_python):
    assert_function_outputs(
        spark, function, {None: None, **{value: in_python(value) for value in TEXTS}}
    )


def test_contact_validation_and_domain_extraction(spark):
    # These email addresses and phone numbers are synthetic test data.
    invalid = dict.fromkeys([None, "", "a.b@x", "a@b@x.example", "x.example"], False)
    assert_function_outputs(
        spark,
        contacts.is_valid_email,
        {"first.last@x.example": True, "@.": True, **invalid},
    )
    assert_function_outputs(
        spark, contacts.email_domain, {"a@b@c": "b", "a@": "", "a": None}
    )
    assert_function_outputs(
        spark,
        contacts.is_valid_phone,
        {"(555) 010-0001": True, "+1 555 010 0001": False, None: False},
    )
