"""Tests for scenario, coverage and investigation jobs against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from gridtally import Rules, catalog
from gridtally.operators import revisions
from gridtally.plans import investigation, quality, readings, reporting, scenarios
from tests.duck import assert_same_rows, run_reference_sql
from tests.extracts import update_billed_line
from tests.results import collect_by_key


def test_prorates_boundary_period_by_days_in_each_price_year(extract, run):
    boundary_period = (date(2026, 3, 22), date(2026, 4, 20))
    extract.bill("continuing", period=boundary_period)
    extract.bill("withdrawn", category="NST", period=boundary_period)
    extract.bill("within one year")
    segments = run(scenarios.prorate_boundary_periods)
    assert collect_by_key(
        segments, ("consumption_id", "price_year"), "segment_days", "prorated_charge"
    ) == {
        ("continuing-2025-06", 2025): (10, Decimal("22.33333")),
        ("continuing-2025-06", 2026): (20, Decimal("49.13333")),
        ("withdrawn-2025-06", 2025): (10, Decimal("111.66667")),
        ("withdrawn-2025-06", 2026): (20, None),
    }


def test_revenue_bridge_reconciles_year_over_year_change(extract, run):
    extract.bill("stays", "2025-04")
    extract.bill("stays", "2026-04", kwh=(200,) * 5)
    extract.bill("leaves", "2025-04")
    extract.bill("joins", "2026-04")
    bridge = run(scenarios.revenue_bridge)
    expected = tuple(map(Decimal, ("134", "10.4", "37", "73.7", "-67", "188.1")))
    assert collect_by_key(bridge, "retailer_id", *bridge.columns[1:]) == {
        "R1": expected
    }


def test_price_impact_uses_configured_price_year(extract, run):
    for month in ("2025-03", "2025-06", "2026-04"):
        extract.bill("A", month)
    impact = run(
        scenarios.price_impact, rules=Rules(last_month="2025-12", new_price_year=2025)
    )
    assert collect_by_key(
        impact, "billing_month", "charge_at_old_rates", "price_change_impact_pct"
    ) == {"2025-06": (Decimal("60.3"), Decimal("11.11"))}


def test_splits_revenue_by_rate_part(extract, run):
    extract.bill("A")
    peak = run(reporting.revenue_by_rate_part).filter("component_name = 'Peak'")
    assert collect_by_key(peak, "billing_month", *peak.columns[2:]) == {
        "2025-06": (100, 14, 2, 4, 20, 0)
    }


def test_decomposed_effects_sum_to_variance(extract, run):
    extract.connect("A")
    fixed, weekend, peak, shoulder, off_peak, _ = extract.charge(extract.read("A"))
    update_billed_line(peak, system_quantity=Decimal(110))
    update_billed_line(shoulder, system_delivery_price=Decimal("0.13"))
    fixed["system_charge_unrounded"] += 4
    extract.post(weekend)
    extract.billed_lines.remove(off_peak)
    extract.state("A-2025-06")["system_billed_amount_unrounded"] += 7
    effects = run(investigation.variance_decomposition)
    assert collect_by_key(
        effects, "billing_variance_unrounded", *effects.columns[2:]
    ) == {19: (2, 3, 4, 5, -2, 7)}


def test_finds_gaps_and_overlaps_with_nested_and_adjacent_periods(extract, run):
    def june(day):
        return date(2025, 6, day)

    extract.connect("A", connection_start_date=june(1), connection_end_date=june(30))
    for i, (start, end) in enumerate(
        [(3, 10), (5, 6), (11, 15), (15, 20), (29, 22), (26, 28)]
    ):
        extract.read("A", period=(june(start), june(end)), consumption_id=f"bill {i}")
    gaps = collect_by_key(run(quality.billing_period_gaps), "gap_start", "gap_days")
    overlaps = collect_by_key(
        run(quality.billing_period_overlaps), "overlap_start", "overlap_days"
    )
    assert (gaps, overlaps) == (
        {june(1): 2, june(21): 5, june(29): 2},
        {june(5): 2, june(15): 1},
    )


def test_flags_outliers_against_daily_usage_baseline(extract, run):
    for icp_id, kwh in {
        "vacant": 0,
        "a tenth": 10,
        "fivefold": 500,
        "tenfold": 1000,
    }.items():
        for meter in range(9):
            extract.read(icp_id, consumption_id=f"{icp_id} {meter}")
        extract.read(icp_id, "2025-09", (kwh,) * 5)
    extract.read("tenfold", "2025-10", (6,) * 5, (date(2025, 10, 1), date(2025, 10, 1)))
    extract.read("only one bill", kwh=(0,) * 5)
    assert collect_by_key(
        run(readings.implausible_usage), "consumption_id", "finding", "usual_kwh"
    ) == {
        "vacant-2025-09": ("ZERO", 500),
        "a tenth-2025-09": ("LOW", 500),
        "tenfold-2025-09": ("HIGH", 500),
    }


def test_outlier_does_not_cause_false_positives_in_other_readings(extract, run):
    for month, kwh in {"2025-04": 100, "2025-06": 100, "2025-09": 1000}.items():
        extract.read("short history", month, (kwh,) * 5)
        extract.read("decade", month)
    extract.read("decade", "2025-11", icp_days=3653)
    actual = collect_by_key(
        run(readings.implausible_usage), "consumption_id", "finding"
    )
    assert actual == {"short history-2025-09": "HIGH", "decade-2025-11": "LOW"}


def test_usage_baseline_is_exact_median_for_connection_with_many_readings(spark):
    usage = spark.range(120_001, numPartitions=7).selectExpr(
        "string(id) AS consumption_id",
        "if(id % 2 = 0, 'odd count', 'even count') AS icp_id",
        "'2025-06' AS billing_month",
        "10 AS icp_days",
        "cast(id div 2 AS decimal(12, 3)) AS total_kwh",
        "timestamp '2025-07-02' AS received_at",
    )
    outliers = revisions.implausible_usage(usage).filter("total_kwh IN (0, 6000)")
    assert collect_by_key(outliers, "icp_id", "finding", "usual_kwh") == {
        "odd count": ("ZERO", 30_000),
        "even count": ("ZERO", 29_999),
    }


def test_reports_stale_bills_and_revenue_impact_of_usage_revisions(extract, run):
    revised_readings = {
        "missed": (200, datetime(2025, 7, 3)),
        "late": (50, datetime(2025, 8, 1)),
    }
    for icp_id, (kwh, received_at) in (
        revised_readings | {"confirmed": (100, datetime(2025, 8, 1))}
    ).items():
        extract.bill(icp_id)
        extract.read(icp_id, kwh=(kwh,) * 5, received_at=received_at)
    extract.bill("never revised")
    stale_bills = collect_by_key(
        run(readings.detect_superseded_readings),
        "consumption_id",
        "revised_before_billing",
    )
    assert stale_bills == {"missed-2025-06": True, "late-2025-06": False}
    impact = run(readings.usage_revision_impact)
    assert collect_by_key(impact, "billing_month", *impact.columns[2:]) == {
        "2025-06": (3, 250, 37, 18.5, 18.5)
    }


@pytest.mark.parametrize(
    "name",
    [
        "exception_log",
        "issue_summary",
        "prepare_reporting_outputs",
        "upsert_consumption",
        "validate_inputs",
    ],
)
def test_jobs_match_reference_sql_on_extract_without_bills(
    spark, extract, tmp_path, name
):
    data_dir = extract.write(tmp_path)
    assert_same_rows(
        catalog.jobs()[name](spark, data_dir), run_reference_sql(name, data_dir)
    )
