"""Tests for Period and Scope."""

from datetime import date

import pytest

from ledgerspark import Period, Scope


@pytest.mark.parametrize(
    ("text", "start", "end"),
    [
        ("2024", date(2024, 1, 1), date(2024, 12, 31)),
        ("2024-Q1", date(2024, 1, 1), date(2024, 3, 31)),
        ("2024-02-10..2024-03-05", date(2024, 2, 10), date(2024, 3, 5)),
        ("..2024-03-05", date.min, date(2024, 3, 5)),
        ("..", date.min, date.max),
    ],
)
def test_period_parses_and_round_trips_through_str(text, start, end):
    assert (
        Period.parse(text)
        == Period(start, end)
        == Period.parse(str(Period(start, end)))
    )


@pytest.mark.parametrize("text", ["2024-Q5", "yesterday", "2024-03-02..2024-03-01"])
def test_parse_rejects_invalid_period(text):
    with pytest.raises(ValueError):
        Period.parse(text)


def test_prior_periods_align_to_month_ends():
    quarter = Period.quarter(2024, 2)
    assert [quarter.previous(steps) for steps in (1, 2)] == [
        Period.quarter(2024, 1),
        Period.quarter(2023, 4),
    ]
    assert Period.parse("2025-02-01..2025-02-28").year_earlier() == Period.parse(
        "2024-02-01..2024-02-29"
    )


def test_previous_raises_for_unbounded_period():
    with pytest.raises(ValueError, match="start and an end"):
        Period(end=date(2024, 1, 1)).previous()


def test_month_ends_excludes_incomplete_final_month():
    assert Period.parse("2024-01-15..2024-03-30").month_ends == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


@pytest.mark.parametrize(
    ("first_month", "expected"),
    [(1, date(2024, 1, 1)), (4, date(2024, 4, 1)), (7, date(2023, 7, 1))],
)
def test_fiscal_year_can_start_in_any_month(first_month, expected):
    assert (
        Period(date(2024, 4, 1), date(2024, 6, 30), first_month).fiscal_year_start
        == expected
    )


def test_scope_validates_state_and_filter_types():
    assert Scope(state="ALL").any_state
    with pytest.raises(ValueError, match="entry state"):
        Scope(state="booked")
    with pytest.raises(TypeError, match="branches"):
        Scope(branches="north")
