"""Report filters: a date period, and a scope of companies, branches, units and accounts."""

import calendar
import re
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from datetime import date
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col

from ledgerspark.functions.dates import day


def _month_end(year: int, month: int) -> date:
    return date(year, month, calendar.monthrange(year, month)[1])


def _add_months(base_date: date, months: int, keep_month_end: bool) -> date:
    year, month_index = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    target_month_end = _month_end(year, month_index + 1)
    if keep_month_end and base_date == _month_end(base_date.year, base_date.month):
        return target_month_end
    return target_month_end.replace(day=min(base_date.day, target_month_end.day))


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`. Either side may be unbounded."""

    start: date = date.min
    end: date = date.max
    first_fiscal_month: int = 1

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before it starts on {self.start}."
            )

    def __str__(self) -> str:
        return f"{'' if self.start == date.min else self.start}..{'' if self.end == date.max else self.end}"

    @classmethod
    def year(cls, year: int) -> Self:
        """Return the period for a calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def quarter(cls, year: int, quarter: int) -> Self:
        """Return the period for a calendar quarter (1-4)."""
        return cls(date(year, 3 * quarter - 2, 1), _month_end(year, 3 * quarter))

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse `2024`, `2024-Q2` or `2024-04-01..2024-06-30`; a range may omit either date."""
        if match := re.fullmatch(r"(\d{4})(?:-Q([1-4]))?", text):
            return (
                cls.quarter(int(match[1]), int(match[2]))
                if match[2]
                else cls.year(int(match[1]))
            )
        start, separator, end = text.partition("..")
        if not separator:
            raise ValueError(
                f"{text!r} is neither a year, a quarter nor a range of dates."
            )
        return cls(
            date.fromisoformat(start) if start else date.min,
            date.fromisoformat(end) if end else date.max,
        )

    @property
    def fiscal_year_start(self) -> date:
        """The first day of the fiscal year in which the period starts."""
        year = self.start.year - (self.start.month < self.first_fiscal_month)
        return (
            date(year, self.first_fiscal_month, 1)
            if year >= date.min.year
            else date.min
        )

    @property
    def with_history(self) -> Self:
        """A copy of the period with no lower bound."""
        return replace(self, start=date.min)

    @property
    def month_ends(self) -> list[date]:
        """All month-end dates within the period."""
        first_end = _month_end(self.start.year, self.start.month)
        ends = (
            _add_months(first_end, offset, keep_month_end=True)
            for offset in range(self._month_count)
        )
        return [end for end in ends if end <= self.end]

    @property
    def _month_count(self) -> int:
        self.require_bounds()
        return (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )

    def previous(self, steps: int = 1) -> Self:
        """Return the period shifted back `steps` times by its length in calendar months, counting partial months."""
        return self._months_earlier(steps * self._month_count)

    def year_earlier(self) -> Self:
        """Return the same period one year earlier."""
        return self._months_earlier(12)

    def contains(self, column: str = "posting_date") -> Column:
        """Return a predicate for dates within the period."""
        return col(column).between(day(self.start), day(self.end))

    def starts_after(self, column: str = "posting_date") -> Column:
        """Return a predicate for dates before the period, which count towards its opening balance."""
        return col(column) < day(self.start)

    def require_bounds(self) -> None:
        """Raise `ValueError` if the period is unbounded on either side."""
        if self.start == date.min or self.end == date.max:
            raise ValueError(f"The period {self} needs both a start and an end here.")

    def _months_earlier(self, months: int) -> Self:
        self.require_bounds()
        start = _add_months(self.start, -months, keep_month_end=False)
        return replace(
            self, start=start, end=_add_months(self.end, -months, keep_month_end=True)
        )


@dataclass(frozen=True)
class Scope:
    """Journal item filters, combined with AND. An empty list disables its filter.

    Attributes:
        state: The entry state, or a case-insensitive "all".
        companies: None includes every company. Unlike the other filters, an empty list matches nothing.
        branches, units: Filter on the item's own tags. Items missing either tag are excluded.
        include_untagged: Include items without a branch or unit, unless a branch or unit filter is set.
        user: Include only the branches and units that this user can access.
        active_units_only: Exclude archived units.
        journals, journal_types: Filter journals by key and by type.
        accounts, account_types, account_classes, account_tags: Filter accounts by key, internal type, class
            and tag.
        partners: Filter on the item's own partner, for report drill-down.
        analytic_accounts, analytic_tags: Filter by the item's cost centre, and by a tag on the item or cost centre.
    """

    state: str = "posted"
    companies: Sequence[str] | None = None
    branches: Sequence[str] = ()
    units: Sequence[str] = ()
    include_untagged: bool = False
    user: str | None = None
    active_units_only: bool = False
    journals: Sequence[str] = ()
    journal_types: Sequence[str] = ()
    accounts: Sequence[str] = ()
    account_types: Sequence[str] = ()
    account_classes: Sequence[str] = ()
    account_tags: Sequence[str] = ()
    partners: Sequence[int] = ()
    analytic_accounts: Sequence[str] = ()
    analytic_tags: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.any_state and self.state not in ("draft", "posted", "cancel"):
            raise ValueError(
                f"Unknown entry state {self.state!r}; use draft, posted, cancel or all."
            )
        for field in fields(self):
            if field.name not in ("state", "user") and isinstance(
                getattr(self, field.name), str
            ):
                raise TypeError(f"{field.name} takes a list, not a single text.")

    @property
    def any_state(self) -> bool:
        """Whether entries are included regardless of state."""
        return self.state.lower() == "all"

    @property
    def tags_only(self) -> Self:
        """A copy of the scope with only its company, branch and unit filters."""
        tag_fields = (
            "companies",
            "branches",
            "units",
            "include_untagged",
            "user",
            "active_units_only",
        )
        return type(self)(
            state="all", **{name: getattr(self, name) for name in tag_fields}
        )
