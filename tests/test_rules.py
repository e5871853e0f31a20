"""Test boundary values for every business rule threshold, and calendar edge cases."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col

from sportello import clock
from sportello.functions import dates, rules


@pytest.fixture
def check(spark):
    """Return a helper that checks a rule against (*inputs, expected) tuples."""

    def assert_rule(rule, schema: str, cases: list[tuple]) -> None:
        input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
        results = input_df.select("*", rule(*map(col, input_df.columns))).collect()
        assert [tuple(row) for row in results] == cases

    return assert_rule


def test_value_tier(check):
    cases = [
        (Decimal("500000"), "HIGH_VALUE"),
        (Decimal("499999.99"), "MID_VALUE"),
        (Decimal("100000"), "MID_VALUE"),
        (Decimal("99999.99"), "MASS_AFFLUENT"),
        (Decimal("10000"), "MASS_AFFLUENT"),
        (Decimal("9999.99"), "MASS"),
        (Decimal("-1"), "MASS"),
        (None, "MASS"),
    ]
    check(rules.value_tier, "aum decimal(18,2)", cases)


def test_complaint_churn_risk(check):
    cases = [
        (2, 2, "HIGH"),
        (1, 3, "MEDIUM"),
        (1, 2, "LOW"),
        (0, 1, "LOW"),
        (0, 0, "NONE"),
        (None, None, "NONE"),
    ]
    check(rules.complaint_churn_risk, "grave long, complaints long", cases)


def test_engagement_status(check):
    leap_day = date(2024, 2, 29)
    cases = [
        (None, None, "DORMANT"),
        (date(2024, 2, 28), 50, "INATTIVO"),
        (leap_day, 50, "MOLTO_ATTIVO"),
        (leap_day, 49, "ATTIVO"),
        (leap_day, 10, "ATTIVO"),
        (leap_day, 9, "POCO_ATTIVO"),
    ]
    check(
        partial(rules.engagement_status, as_of=date(2024, 8, 30)),
        "latest date, n long",
        cases,
    )


def test_performance_tier(check):
    cases = [
        (30, 3.5, "STAR"),
        (30, 3.49, "GROWING"),
        (30, None, "GROWING"),
        (29, 5.0, "GROWING"),
        (15, 1.0, "GROWING"),
        (14, 5.0, "NICHE"),
        (5, 5.0, "NICHE"),
        (4, 5.0, "UNDERPERFORMING"),
        (None, None, "UNDERPERFORMING"),
    ]
    check(rules.performance_tier, "active long, satisfaction double", cases)


def test_date_differences_count_calendar_boundaries(check):
    year_end = date(2000, 12, 31)
    new_year = date(2001, 1, 1)
    next_year_end = date(2001, 12, 31)
    year_cases = [
        (new_year, year_end, 1),
        (next_year_end, new_year, 0),
        (year_end, new_year, -1),
        (year_end, None, None),
    ]
    month_cases = [
        (new_year, year_end, 1),
        (next_year_end, new_year, 11),
        (year_end, next_year_end, -12),
        (None, year_end, None),
    ]
    check(dates.year_boundaries, "finish date, start date", year_cases)
    check(dates.month_boundaries, "finish date, start date", month_cases)


@pytest.mark.parametrize(
    ("day", "months", "expected"),
    [
        (date(2024, 8, 30), -6, date(2024, 2, 29)),
        (date(2024, 2, 29), -12, date(2023, 2, 28)),
        (date(2024, 6, 30), -6, date(2023, 12, 30)),
        (date(2023, 12, 31), 1, date(2024, 1, 31)),
    ],
)
def test_add_months_clamps_to_end_of_shorter_month(day, months, expected):
    assert clock.add_months(day, months) == expected


def test_month_is_complete_on_its_last_day():
    assert clock.last_month_end(date(2024, 8, 30)) == date(2024, 7, 31)
    assert clock.last_month_end(date(2024, 8, 31)) == date(2024, 8, 31)
