"""Tests for business rule configuration and the derived billing calendar."""

from datetime import date
from decimal import Decimal

import pytest

from gridtally import DEFAULT_RULES, Rules


def test_default_calendar():
    assert len(DEFAULT_RULES.months) == 16
    assert DEFAULT_RULES.span == (date(2025, 2, 1), date(2026, 5, 31))
    assert DEFAULT_RULES.months_after_change == ["2026-04", "2026-05"]


def test_custom_price_year_shifts_windows_and_boundary_cases():
    rules = Rules(
        first_month="2027-11",
        last_month="2028-02",
        new_price_year=2028,
        price_year_start_month=1,
    )
    assert rules.span == (date(2027, 11, 1), date(2028, 2, 29))
    assert rules.price_windows == {
        2027: (date(2027, 1, 1), date(2027, 12, 31)),
        2028: (date(2028, 1, 1), None),
    }
    assert rules.boundary_cases == {
        date(2027, 11, 1): 2027,
        date(2027, 12, 31): 2027,
        date(2028, 1, 1): 2028,
        date(2028, 2, 1): 2028,
    }


def test_toml_overrides_defaults_and_parses_floats_as_decimals():
    rules = Rules.from_toml(
        "materiality = 0.1\nholdout_from = 2026-01-01\n[control_row_counts]\nicp_master = 5\n"
    )
    counts = {"icp_master": 5}
    assert rules == Rules(
        materiality=Decimal("0.1"),
        holdout_from=date(2026, 1, 1),
        control_row_counts=counts,
    )


def test_unknown_config_key_raises_error():
    with pytest.raises(TypeError, match="materialty"):
        Rules.from_toml("materialty = 0.1")


def test_first_month_after_last_month_raises_error():
    with pytest.raises(ValueError, match="after last_month"):
        Rules(first_month="2026-06")
