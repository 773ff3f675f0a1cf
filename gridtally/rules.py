"""Business configuration for a revenue control: calendar, price change, tolerances and audit policy."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from decimal import Decimal

from gridtally.functions.months import first_day, month_range, shift_month


@dataclass(frozen=True)
class Rules:
    """The years, months, codes and thresholds that jobs depend on. Months use the ``YYYY-MM`` format."""

    # The range of billing months in scope, inclusive.
    first_month: str = "2025-02"
    last_month: str = "2026-05"

    # The price change to analyse. A price year starts on the first day of `price_year_start_month`.
    new_price_year: int = 2026
    price_year_start_month: int = 4

    # The categories a manually entered schedule must cover, and the code whose rate must match the published rate.
    categories: Sequence[str] = ("LUN", "LUC", "GUN", "GUC")
    anchor_code: str = "LUN-DAY"

    # What-if scenarios: plan switches, and the maximum increase per bill under a uniform uplift.
    category_moves: Mapping[str, str] = field(
        default_factory=lambda: {"LUN": "GUN", "LUC": "GUC", "GUN": "LUN", "GUC": "LUC"}
    )
    uplift_cap: Decimal = Decimal("12.00")

    # Input checks. A table without an entry in `control_row_counts` only has to be non-empty.
    data_origin: str = "Simulated"
    control_row_counts: Mapping[str, int] = field(default_factory=dict)
    late_after_days: int = 10
    plausible_usage_factor: int = 5

    # Tolerances. A difference equal to its tolerance passes.
    materiality: Decimal = Decimal("0.01")
    calculation_tolerance: Decimal = Decimal("0.00001")
    buildup_tolerance: Decimal = Decimal("0.000101")
    anchor_tolerance: Decimal = Decimal("0.00001")
    band_tolerance: Decimal = Decimal("0.001")
    impact_tolerance: Decimal = Decimal("0.000011")
    revenue_tolerance: Decimal = Decimal("0.011")
    parity_tolerance: Decimal = Decimal("0.0000001")

    # Investigation: the maximum absolute variance for each priority, and the number of bills in a drill-down.
    low_priority_limit: Decimal = Decimal("5.00")
    medium_priority_limit: Decimal = Decimal("20.00")
    drilldown_bills: int = 10

    # Audits: the bill sampling rates, and the date from which audit labels are held out of training.
    review_sample_rate: Decimal = Decimal("0.10")
    pass_sample_rate: Decimal = Decimal("0.01")
    holdout_from: date = date(2026, 3, 1)

    def __post_init__(self) -> None:
        if not self.months:
            raise ValueError(
                f"first_month {self.first_month} is after last_month {self.last_month}"
            )

    @classmethod
    def from_toml(cls, text: str) -> "Rules":
        """Parse a TOML document whose top-level keys override the defaults. Floats are read as exact decimals."""
        return cls(**tomllib.loads(text, parse_float=Decimal))

    @property
    def months(self) -> list[str]:
        """The billing months in scope, oldest first."""
        return month_range(self.first_month, self.last_month)

    @property
    def span(self) -> tuple[date, date]:
        """The first and last dates in scope."""
        return first_day(self.first_month), first_day(
            shift_month(self.last_month, 1)
        ) - timedelta(days=1)

    @property
    def old_price_year(self) -> int:
        """The price year before the price change."""
        return self.new_price_year - 1

    @property
    def change_date(self) -> date:
        """The first day of the new price year."""
        return date(self.new_price_year, self.price_year_start_month, 1)

    @property
    def months_after_change(self) -> list[str]:
        """The billing months in scope that fall in the new price year."""
        return [month for month in self.months if first_day(month) >= self.change_date]

    @property
    def price_windows(self) -> dict[int, tuple[date, date | None]]:
        """The effective date ranges of the old and new price years; the new one is open-ended."""
        old_start = self.change_date.replace(year=self.old_price_year)
        return {
            self.old_price_year: (old_start, self.change_date - timedelta(days=1)),
            self.new_price_year: (self.change_date, None),
        }

    @property
    def boundary_cases(self) -> dict[date, int]:
        """Two test dates on each side of the price change, mapped to their expected price year."""
        change_month = f"{self.change_date:%Y-%m}"
        return {
            first_day(shift_month(change_month, -2)): self.old_price_year,
            self.change_date - timedelta(days=1): self.old_price_year,
            self.change_date: self.new_price_year,
            first_day(shift_month(change_month, 1)): self.new_price_year,
        }


DEFAULT_RULES = Rules()
