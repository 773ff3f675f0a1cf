"""Helpers for billing months (``YYYY-MM`` strings) and inclusive date ranges."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_day(month: str) -> date:
    """Return the first day of a month."""
    return date.fromisoformat(f"{month}-01")


def shift_month(month: str, offset: int) -> str:
    """Add ``offset`` months to ``month``. The offset may be negative."""
    year, index = divmod(_month_ordinal(month) + offset, 12)
    return f"{year:04d}-{index + 1:02d}"


def month_range(start: str, end: str) -> list[str]:
    """Return all months from ``start`` to ``end``, inclusive."""
    return [
        shift_month(start, offset)
        for offset in range(_month_ordinal(end) - _month_ordinal(start) + 1)
    ]


def month_index(months: Sequence[str]) -> Column:
    """Return the zero-based index of ``billing_month`` in ``months``, or -1 if not found."""
    return (F.array_position(F.lit(list(months)), F.col("billing_month")) - 1).cast(
        "int"
    )


def inclusive_days(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end``, inclusive; zero or negative for a reversed range."""
    return F.datediff(end, start) + 1


def is_effective_on(day: Column) -> Column:
    """Check whether ``day`` is within ``effective_from`` to ``effective_to``, inclusive; a null end is open-ended."""
    return day.between(F.col("effective_from"), F.coalesce("effective_to", day))


def price_year_of(day: Column, start_month: int) -> Column:
    """Return the price year containing ``day``, where price years start on the first of ``start_month``."""
    return F.year(F.add_months(day, 1 - start_month))


def _month_ordinal(month: str) -> int:
    month_start = first_day(month)
    return month_start.year * 12 + month_start.month - 1
