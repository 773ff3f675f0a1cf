"""Exact decimal arithmetic. Amounts are summed unrounded, then rounded half to even (banker's rounding).

Decimal sums do not depend on row order, so results are deterministic under any partitioning.
"""

import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY_TYPE = "decimal(12,3)"
QUANTITY_TOTAL_TYPE = "decimal(22,3)"
RATE_TYPE = "decimal(10,5)"
MONEY_TYPE = "decimal(23,8)"
DECIMAL_5DP_TYPE = "decimal(20,5)"
DECIMAL_2DP_TYPE = "decimal(18,2)"


def cast_money(amount: Column) -> Column:
    """Cast to the unrounded money type. Sums are cast back to it because Spark reduces scale beyond 38 digits."""
    return amount.cast(MONEY_TYPE)


def cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places, half to even."""
    return F.bround(amount, 2).cast(DECIMAL_2DP_TYPE)


def round_to_5dp(amount: Column | str) -> Column:
    """Round an amount to five decimal places, half to even."""
    return F.bround(amount, 5).cast(DECIMAL_5DP_TYPE)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    value = F.col(value) if isinstance(value, str) else value
    return or_zero(F.sum(value if where is None else F.when(where, value)))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any is null."""
    return reduce(operator.add, columns)


def exceeds_tolerance(difference: Column | str, tolerance: Decimal) -> Column:
    """Check whether the absolute difference exceeds ``tolerance``; null if the difference is null."""
    return F.abs(difference) > F.lit(tolerance)


def divide(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact quotient rounded half to even to ``scale`` decimal places; null for a zero denominator.

    Decimal division rounds implicitly, which can turn a near tie into a tie. To avoid double rounding, this uses
    integer division and checks the remainder to see if the fractional part is below, equal to or above one half.
    """
    dividend = F.abs(numerator) * 10**scale
    divisor = F.when(denominator != 0, F.abs(denominator))
    twice_remainder = (dividend % divisor) * 2
    fraction = (
        F.when(twice_remainder < divisor, F.lit(Decimal("0.0")))
        .when(twice_remainder == divisor, F.lit(Decimal("0.5")))
        .otherwise(F.lit(Decimal("1.0")))
    )
    quantum = Decimal(1).scaleb(-scale)
    signed_quantum = F.when(
        (numerator < 0) == (denominator < 0), F.lit(quantum)
    ).otherwise(F.lit(-quantum))
    return (
        F.bround(F.call_function("div", dividend, divisor) + fraction) * signed_quantum
    )


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded half to even to two places; null if ``whole`` is zero."""
    return (divide(part, whole, 4) * 100).cast(DECIMAL_2DP_TYPE)
