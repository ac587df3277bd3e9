"""Date expressions, independent of the session time zone and the current time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, expr, lit, trunc, year

from ledgerspark.functions import ColumnOrName

# Maximum days overdue per aging bucket: not yet due, 1-30, 31-60, 61-90 and 91-120. A final bucket is open-ended.
AGE_BUCKET_LIMITS = (0, 30, 60, 90, 120)


def day(value: date) -> Column:
    """Return a date literal."""
    return expr(f"DATE '{value.isoformat()}'")


def start_of_day(value: date) -> Column:
    """Return the start of a day as a timestamp without time zone."""
    return day(value).cast("timestamp_ntz")


def month_start() -> Column:
    """Return the first day of the posting month."""
    return trunc("posting_date", "month").alias("month_start")


def posting_year() -> Column:
    """Return the year of the posting date."""
    return year("posting_date").alias("posting_year")


def due_date() -> Column:
    """Return an item's maturity date, falling back to its posting date."""
    return coalesce("maturity_date", "posting_date").alias("due_date")


def age_bucket(
    due: ColumnOrName, as_of: ColumnOrName, limits: Sequence[int] = AGE_BUCKET_LIMITS
) -> Column:
    """Return the zero-based aging bucket: the number of `limits` exceeded by the days overdue."""
    days_overdue = datediff(as_of, due)
    return sum(((days_overdue > limit).cast("int") for limit in limits), lit(0))
