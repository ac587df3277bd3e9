"""Default dates and scopes for jobs. No job depends on the system clock."""

from datetime import datetime, timedelta

from ledgerspark.scope import Period, Scope

QUARTER = Period.quarter(2024, 2)
YEAR = Period.year(QUARTER.end.year)
YEAR_TO_DATE = Period(YEAR.start, QUARTER.end)
ALL_DATES = Period()
AS_OF = QUARTER.end
NEXT_QUARTER_START = QUARTER.end + timedelta(days=1)
NOW = datetime(2024, 6, 15, 12)

# By default, reports include only posted items that have both a branch and a unit.
TAGGED_SCOPE = Scope()
POSTED_SCOPE = Scope(include_untagged=True)
UNFILTERED_SCOPE = Scope(state="all", include_untagged=True)
