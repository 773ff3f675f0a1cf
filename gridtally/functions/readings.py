"""Row-level validation rules for usage data. A rule evaluates to null when a value it depends on is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.components import BAND_COLUMNS
from gridtally.functions.logic import any_of
from gridtally.functions.money import sum_columns
from gridtally.functions.months import inclusive_days

PERIOD_COLUMNS = ("billing_period_start", "billing_period_end")
REQUIRED_COLUMNS = (*PERIOD_COLUMNS, "icp_days", *BAND_COLUMNS, "total_kwh")


def has_missing_value() -> Column:
    """Check whether a period date, the day count, a band or the total is null."""
    return any_of(F.isnull(column) for column in REQUIRED_COLUMNS)


def has_wrong_day_count() -> Column:
    """Check whether ``icp_days`` differs from the length of the billing period."""
    return F.col("icp_days") != inclusive_days(*PERIOD_COLUMNS)


def has_negative_band() -> Column:
    """Check whether any band has negative usage."""
    return F.least(*BAND_COLUMNS) < 0


def has_wrong_band_total() -> Column:
    """Check whether the sum of the bands differs from ``total_kwh``, with no tolerance."""
    return sum_columns(F.col(band) for band in BAND_COLUMNS) != F.col("total_kwh")


def reading_fault_conditions() -> dict[str, Column]:
    """Return all four validation rules, keyed by quarantine reason code."""
    return {
        "MISSING_VALUE": has_missing_value(),
        "BAD_DAYS": has_wrong_day_count(),
        "NEGATIVE_USAGE": has_negative_band(),
        "BAND_TOTAL": has_wrong_band_total(),
    }
