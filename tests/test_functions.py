"""Tests for column expressions, with ANSI mode on and off. Malformed values are synthetic."""

import math
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from filmstrata.functions import casts, lists, money, times
from tests.support import at


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Return a helper asserting that an expression maps each input (a value or tuple) to its expected output."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")

    def assert_outputs(expression, input_type: str, cases: dict) -> None:
        arguments = (case if isinstance(case, tuple) else (case,) for case in cases)
        outputs = (
            expression(*(F.lit(value).cast(input_type) for value in values))
            for values in arguments
        )
        assert dict(zip(cases, session.range(1).select(*outputs).first())) == cases

    return assert_outputs


def test_parses_boolean_flags(check):
    valid = {
        "True": True,
        " yes\t": True,
        "T": True,
        "1": True,
        "NO": False,
        "0": False,
    }
    check(
        casts.to_flag,
        "string",
        valid | dict.fromkeys(["nan", "", "2", "unknown", None]),
    )


def test_int32_overflow_returns_null(check):
    check(
        casts.to_int,
        "bigint",
        {2**31 - 1: 2**31 - 1, -(2**31): -(2**31), 2**31: None, 3_000_000_000: None},
    )


def test_parses_only_valid_full_iso_dates(check):
    invalid = [
        "2021-02-30",
        "2019-1-5",
        "2019",
        " 2020-01-01",
        "2020-01-01\n",
        "2020-01-01T00",
        "0000-01-01",
        "nan",
        "",
    ]
    check(
        casts.to_iso_date,
        "string",
        {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid),
    )


def test_parses_whole_numbers(check):
    invalid = ["97.5", "1,000", "1e3", "9" * 20, "", "٣"]
    valid = {"97": 97, "97.0": 97, "-3.0": -3, str(2**63 - 1): 2**63 - 1}
    check(casts.to_whole_number, "string", valid | dict.fromkeys(invalid))


def test_parses_scores(check):
    invalid = ["1.5f", "NaN", "inf", "1e99", "high", "."]
    check(
        casts.to_score,
        "string",
        {"6.5": 6.5, ".25": 0.25, "1e3": 1000.0, "-2": -2.0} | dict.fromkeys(invalid),
    )


def test_normalise_text_trims_only_ascii_spaces(check):
    check(
        casts.normalise_text,
        "string",
        {"  ÄB c ": "äb c", "A\t": "a\t", "\xa0A": "\xa0a", "   ": "", None: None},
    )


def test_silver_list_parsing_is_lossy(check):
    cases = {
        "['Drama', 'Comedy']": ["Drama", "Comedy"],
        "[]": [""],
        "[\"Côte d'Or\", 'A, B']": ['"Côte dOr"', "A", "B"],
        "nan": ["nan"],
        None: None,
    }
    check(lists.split_list_text, "string", cases)


def test_exact_list_parsing_preserves_names(check):
    malformed = ["nan", "['A','B']", "['A'] ", "['A', ]", "['it's']", None]
    cases = {
        "[\"Côte d'Or\", 'A, B', '', 'c\\']": ["Côte d'Or", "A, B", "", "c\\"],
        "[]": [],
    }
    check(lists.quoted_names, "string", cases | dict.fromkeys(malformed))


def test_list_text_round_trip(check):
    texts = ["[]", "['']", "[\"Côte d'Or\", 'A, B', 'say \"hi\"']"]
    check(
        lambda text: lists.to_list_text(lists.quoted_names(text)),
        "string",
        {text: text for text in texts},
    )


@pytest.mark.parametrize("empty_as_other, of_empty", [(False, []), (True, ["Other"])])
def test_reported_countries_handles_null_and_empty_lists(
    check, empty_as_other, of_empty
):
    cases = {None: ["Other"], "[]": of_empty, "['A', '', 'A']": ["A", "A"]}
    check(
        lambda text: lists.reported_countries(
            lists.split_list_text(text), empty_as_other
        ),
        "string",
        cases,
    )


def test_profit_is_zero_without_budget_or_revenue(check):
    missing_amounts = [(0, 5), (-1, 5), (None, 5), (10, None)]
    check(
        money.film_profit_percentage,
        "bigint",
        {(10, 20): 100.0, (10, 0): -100.0} | dict.fromkeys(missing_amounts, 0.0),
    )


def test_profit_rounds_half_away_from_zero(check):
    def compute_exact_percentage(budget: int, revenue: int) -> float:
        basis_points = Fraction(10_000 * abs(revenue - budget), budget)
        return math.copysign(
            math.floor(basis_points + Fraction(1, 2)) / 100, revenue - budget
        )

    pairs = [
        (20_000, 20_000 + profit) for profit in (1, -1, 29, -29, 57, 201, -803)
    ] + [(1, 2**63 - 1), (7, -(2**63))]
    check(
        money.film_profit_percentage,
        "bigint",
        {pair: compute_exact_percentage(*pair) for pair in pairs},
    )


def test_weeks_start_on_monday_in_utc(check):
    week_minutes = 7 * 24 * 60
    cases = {
        at(0): date(2025, 1, 6),
        at(-1 / 60e6): date(2024, 12, 30),
        at(week_minutes - 1): date(2025, 1, 6),
    }
    check(
        times.utc_week_start,
        "timestamp",
        cases | {at(-3000 * week_minutes + 1): date(1967, 7, 10)},
    )
