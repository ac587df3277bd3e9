"""Exact decimal arithmetic on amounts. Rounding is always half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    greatest,
    lit,
    when,
)

from ledgerspark.functions import ColumnOrName, column

MONEY_TYPE = "decimal(18,2)"
QUANTITY_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(38,2)"

CENT = Decimal("0.01")
RATE_SCALE = 10


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the amount over the rows that match `where`, or over all rows by default. An empty sum is 0."""
    filtered_amount = column(amount) if where is None else when(where, column(amount))
    return zero_if_null(F.sum(filtered_amount)).cast(TOTAL_TYPE)


def sum_columns(*names: str) -> list[Column]:
    """Return a `total` aggregate for each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def sum_array(amounts: ColumnOrName) -> Column:
    """Sum an array of amounts, treating null elements and null arrays as 0."""
    zero = lit(0).cast(TOTAL_TYPE)
    return coalesce(
        aggregate(amounts, zero, lambda acc, amount: acc + zero_if_null(amount)), zero
    )


def debit_of(balance: ColumnOrName) -> Column:
    """Return the debit side of a signed amount."""
    return greatest(balance, lit(0))


def credit_amount(balance: ColumnOrName) -> Column:
    """Return the credit side of a signed amount."""
    return greatest(-column(balance), lit(0))


def net_balance(debit: ColumnOrName, credit: ColumnOrName) -> Column:
    """Return debit minus credit, treating nulls as 0."""
    return (zero_if_null(debit) - zero_if_null(credit)).cast(MONEY_TYPE)


def negate_unless(condition: Column, amount: ColumnOrName) -> Column:
    """Negate the amount unless the condition is true."""
    return when(condition, column(amount)).otherwise(-column(amount))


def translate(amount: ColumnOrName, rate: ColumnOrName = "report_rate") -> Column:
    """Convert the amount to the reporting currency, rounded to cents. A null rate is treated as 1."""
    amount, rate = column(amount), column(rate)
    return when(rate != 1, F.round(amount * rate, 2)).otherwise(amount)


def prorate(
    amount: ColumnOrName,
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    step: ColumnOrName | None = None,
) -> Column:
    """Compute `amount * numerator / denominator`, rounded once to a multiple of `step` (one cent by default).

    Decimal division rounds its own result first, so double rounding could round up a value just below a half.
    Counting half steps with integer division is exact. Each operand may have up to 18 digits.
    """
    step = lit(CENT) if step is None else column(step)
    product = column(amount) * column(numerator)
    return _round_half_steps(
        _integer_divide(product + product, column(denominator) * step), step
    )


def prorate_and_convert(
    amount: ColumnOrName,
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    target_rate: ColumnOrName,
    source_rate: ColumnOrName,
) -> Column:
    """Compute `amount * numerator / denominator * target_rate / source_rate`, rounded once to cents.

    The product of two amounts and a rate exceeds the maximum decimal precision, so this uses long division:
    the first ratio is split into a quotient in half cents and a remainder, and the rates are applied to both.
    """
    product = column(amount) * column(numerator)
    divisor = column(denominator) * lit(CENT / 2)
    target, source = (
        (column(rate) * 10**RATE_SCALE).cast("decimal(18,0)")
        for rate in (target_rate, source_rate)
    )
    scaled = _integer_divide(product, divisor) * target + _integer_divide(
        product % divisor * target, divisor
    )
    return _round_half_steps(_integer_divide(scaled, source), lit(CENT))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _round_half_steps(half_steps: Column, step: Column) -> Column:
    return F.round(half_steps * lit(Decimal("0.5"))) * step
