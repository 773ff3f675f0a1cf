"""Tests that compare expected billing with hand-calculated amounts."""

from datetime import date, datetime
from decimal import Decimal

from gridtally.plans import rating, scenarios
from tests.results import collect_by_key, read_csv_records, list_datasets

CHARGE = "expected_delivery_charge_unrounded"


def test_bill_has_six_priced_lines(extract, run):
    extract.bill("A", kwh=(10, 20, 0, "0.125", 50))
    lines_df = run(rating.expected_billing_detail)
    assert collect_by_key(
        lines_df,
        "component_name",
        "quantity_unit",
        "component_code",
        "expected_charge_unrounded",
    ) == {
        "Fixed Daily Charge": ("connection days", "LUN-DAY", 30),
        "Weekend": ("kWh", "LUN-WE", Decimal("0.5")),
        "Peak": ("kWh", "LUN-PK", 4),
        "Shoulder": ("kWh", "LUN-SD", 0),
        "Off Peak": ("kWh", "LUN-LO", Decimal("0.0025")),
        "Super Off Peak": ("kWh", "LUN-ZR", 0),
    }


def test_bill_is_rounded_once_after_summing(extract, run):
    extract.bill("small parts", kwh=("0.08", "0.02", "0.04", "0.2", 0))
    extract.bill("tie down", kwh=("2.5", 0, 0, 0, 0))
    extract.bill("tie up", kwh=("2.7", 0, 0, 0, 0))
    assert collect_by_key(
        run(rating.calculate_expected_billing),
        "icp_id",
        CHARGE,
        "expected_delivery_charge",
    ) == {
        "small parts": (Decimal("30.016"), Decimal("30.02")),
        "tie down": (Decimal("30.125"), Decimal("30.12")),
        "tie up": (Decimal("30.135"), Decimal("30.14")),
    }


def test_period_start_determines_price_year(extract, run):
    periods = {
        "last old day": (date(2026, 3, 31), date(2026, 3, 31)),
        "first new day": (date(2026, 4, 1), date(2040, 1, 1)),
        "crossing": (date(2026, 3, 15), date(2026, 4, 14)),
        "too early": (date(2024, 3, 31), date(2024, 4, 30)),
    }
    for icp_id, period in periods.items():
        extract.connect(icp_id)
        extract.read(icp_id, period=period)
    peak_lines_df = run(rating.expected_billing_detail).filter(
        "component_name = 'Peak'"
    )
    assert collect_by_key(
        peak_lines_df, "icp_id", "price_year", "price_effective_for_period"
    ) == {
        "last old day": (2025, True),
        "first new day": (2026, True),
        "crossing": (2025, False),
        "too early": (None, False),
    }


def test_unpriced_and_partially_priced_bills_are_retained(extract, run):
    extract.read("unregistered")
    for icp_id, category in {
        "lower case": "lun",
        "no peak rate": "LUC",
        "null band": "LUN",
    }.items():
        extract.connect(icp_id, category)
        usage = extract.read(icp_id)
    usage["peak_kwh"] = None
    extract.prices = [
        rate for rate in extract.prices if rate["component_code"] != "LUC-PK"
    ]
    assert collect_by_key(
        run(rating.calculate_expected_billing), "icp_id", CHARGE, "component_count"
    ) == {
        "unregistered": (None, 0),
        "lower case": (None, 0),
        "no peak rate": (94, 5),
        "null band": (47, 6),
    }


def test_inputs_are_deduplicated_to_latest_version(extract, run):
    extract.connections.append(extract.connect("A"))
    revision = extract.read("A", kwh=(0,) * 5, received_at=datetime(2025, 9, 1))
    extract.read("A")
    extract.usage.append(revision)
    assert collect_by_key(
        run(rating.calculate_expected_billing), "consumption_id", CHARGE
    ) == {"A-2025-06": 30}


def test_price_impact_filters_on_revised_billing_month(extract, run):
    extract.connect("A")
    for consumption_id, (original_month, revised_month) in {
        "in": ("2026-03", "2026-04"),
        "out": ("2026-04", "2026-03"),
    }.items():
        extract.read("A", original_month, consumption_id=consumption_id)
        extract.read(
            "A",
            revised_month,
            consumption_id=consumption_id,
            received_at=datetime(2026, 9, 1),
        )
    assert collect_by_key(
        run(scenarios.price_impact), "consumption_id", "price_change_impact"
    ) == {"in": Decimal("6.7")}


def test_valid_bills_are_written_and_released(extract, run, out):
    extract.bill("A")
    run(rating.calculate_expected_billing, out_dir=out.location.path)
    assert out.is_released
    assert (out.read("expected_bills").count(), out.read("expected_lines").count()) == (
        1,
        6,
    )


def test_failed_check_blocks_release_but_outputs_are_written(extract, run, out):
    extract.bill("A", period=(date(2026, 3, 15), date(2026, 4, 14)))
    assert (
        run(rating.calculate_expected_billing, out_dir=out.location.path).count() == 1
    )
    assert (out.is_released, out.failed_checks) == (False, ["B04"])
    assert list_datasets(out) == {"checks", "expected_bills", "expected_lines"}
    assert len(read_csv_records(out, "checks")) == 10
