"""Test jobs on a few bills against hand-calculated results. A default bill is $30 fixed plus $37 for usage."""

import hashlib
from datetime import date
from decimal import Decimal

from gridtally.plans import (
    audits,
    cross_check,
    investigation,
    quality,
    rating,
    reporting,
    root_causes,
    scenarios,
    schedules,
)
from tests.extracts import update_billed_line
from tests.results import collect_by_key


def test_only_bills_after_price_change_are_repriced_at_prior_year_rates(extract, run):
    extract.bill("A", "2026-03")
    extract.bill("A", "2026-04")
    extract.bill("A", "2026-05")["peak_kwh"] = None
    extract.bill("new plan", "2026-04", "EVF")
    peak_df = run(scenarios.reprice_at_version).filter("component_name = 'Peak'")
    columns = (
        "repriced",
        "scenario_price_year",
        "expected_charge_unrounded",
        "scenario_charge",
        "rate_missing",
    )
    assert collect_by_key(peak_df, "consumption_id", *columns) == {
        "A-2026-03": (False, 2025, 20, 20, False),
        "A-2026-04": (True, 2025, 22, 20, False),
        "A-2026-05": (True, 2025, None, None, False),
        "new plan-2026-04": (True, None, 132, None, True),
    }


def test_category_repricing_swaps_only_light_and_general_plans(extract, run):
    for category in ("LUN", "GUC", "NST", "lun", None):
        extract.connect(str(category), category)
        extract.read(str(category))
    peak_df = run(scenarios.reprice_with_category).filter("component_name = 'Peak'")
    assert collect_by_key(
        peak_df,
        "price_category_code",
        "repriced",
        "scenario_category",
        "scenario_charge",
        "rate_missing",
    ) == {
        "LUN": (True, "GUN", 60, False),
        "GUC": (True, "LUC", 40, False),
        "NST": (False, "NST", 100, False),
        "lun": (False, "lun", None, True),
        None: (False, None, None, True),
    }


def test_draft_increase_of_exactly_one_cent_is_not_counted_as_paying_more(extract, run):
    extract.draft(1, "0.00001")
    extract.draft(2, "1")[0]["unit"] = None
    extract.connect("A")
    extract.connect("B", retailer=None)
    extract.read("A", "2026-04", (970, 0, 0, 0, 0), peak_kwh=None)
    extract.read("B", "2026-04", (1970, 0, 0, 0, 0))
    extract.read("B", "2026-03")
    columns = ("bill_count", "approved_revenue", "revenue_change", "bills_paying_more")
    assert collect_by_key(
        run(scenarios.draft_revenue_impact), ("draft_id", "retailer_id"), *columns
    ) == {
        (1, "R1"): (1, Decimal("86.35"), Decimal("0.01"), 0),
        (1, None): (1, Decimal("141.35"), Decimal("0.02"), 1),
    }


def test_total_price_impact_is_rounded_after_summing_bills(extract, run):
    extract.bill("A", "2026-04", kwh=(1, 0, 0, 0, 0))
    extract.bill("A", "2026-05", kwh=(1, 0, 0, 0, 0))
    extract.bill("new plan", "2026-05", "EVF")
    summary_df = run(scenarios.price_impact_summary)
    assert collect_by_key(
        summary_df, "billing_month", "bill_count", "priced_bill_count", "total_impact"
    ) == {
        "2026-04": (1, 1, Decimal("3.00")),
        "2026-05": (2, 1, Decimal("3.10")),
        None: (3, 2, Decimal("6.11")),
    }


def test_each_detector_flags_only_lines_with_its_root_cause(extract, run):
    extract.bill("A")
    fixed, weekend, peak, shoulder, off_peak, zero_rated = extract.billed_lines
    update_billed_line(fixed, system_quantity=Decimal("30.001"))
    weekend.update(applied_price_year=2026, system_charge_unrounded=Decimal("5.00001"))
    peak.update(applied_price_year=None, system_charge_unrounded=Decimal("20.00001001"))
    shoulder.update(applied_price_category_code="LUN ", system_charge_unrounded=None)
    off_peak["applied_price_category_code"] = None
    zero_rated["system_delivery_price"] = None
    extract.post(fixed, system_line_id="no days", system_quantity=None)
    extract.post(
        fixed,
        system_line_id="no usage",
        consumption_id="unknown",
        applied_price_year=1999,
    )
    extract.billed_lines.append(peak)

    def collect_flagged_lines(job, *columns):
        return collect_by_key(run(job), "system_line_id", *columns)

    assert collect_flagged_lines(root_causes.detect_wrong_days, "excess_days") == {
        "L00001": Decimal("0.001"),
        "no days": None,
    }
    assert collect_flagged_lines(
        root_causes.detect_wrong_version, "applied_price_year"
    ) == {"L00002": 2026, "L00003": None}
    assert collect_flagged_lines(
        root_causes.detect_wrong_category, "applied_price_category_code"
    ) == {"L00004": "LUN ", "L00005": None}
    assert collect_flagged_lines(
        root_causes.detect_calculation_error, "difference"
    ) == {"L00003": Decimal("0.00001001")}
    assert collect_flagged_lines(root_causes.detect_wrong_rate, "rate_effect") == {
        "L00002": Decimal("-0.5"),
        "L00006": None,
    }


def test_audit_sample_rounds_size_up_and_selects_lowest_hashes(extract, run):
    r1_bill_ids = [
        extract.bill(f"A{i}", off_by="1")["consumption_id"] for i in range(10)
    ]
    unmatched_bill_ids = [
        extract.read(f"stranger {i}")["consumption_id"] for i in range(11)
    ]
    extract.audit(extract.bill("audited", off_by="1")["consumption_id"], "NO_ISSUE")
    extract.bill("right")

    def sample_by_hash(bill_ids, sample_size):
        return sorted(
            bill_ids, key=lambda bill_id: hashlib.sha256(bill_id.encode()).digest()
        )[:sample_size]

    assert collect_by_key(
        run(audits.audit_sample),
        "consumption_id",
        "retailer_id",
        "stratum_size",
        "sample_size",
    ) == {
        **dict.fromkeys(sample_by_hash(r1_bill_ids, 1), ("R1", 10, 1)),
        **dict.fromkeys(sample_by_hash(unmatched_bill_ids, 2), (None, 11, 2)),
        "right-2025-06": ("R1", 1, 1),
    }


def test_labelled_bills_are_numbered_by_period_with_nulls_last(extract, run):
    extract.bill("A")["billing_period_start"] = None
    extract.bill("B", "2025-07", off_by="0.000015")
    extract.bill("C", off_by="0.000025")
    extract.bill("cleared", off_by="9")
    extract.read("unbilled")
    for bill_id in ("A-2025-06", "B-2025-07", "C-2025-06", "unbilled-2025-06"):
        extract.audit(bill_id, "WRONG_RATE", "99")
    extract.audit("cleared-2025-06", "NO_ISSUE")
    assert collect_by_key(
        run(audits.labelled_impact), "exception_id", "icp_id", "financial_impact"
    ) == {
        "INJ001": ("C", Decimal("0.00002")),
        "INJ002": ("B", Decimal("0.00002")),
        "INJ003": ("A", None),
    }


def test_revenue_trend_fills_missing_months_and_resets_year_to_date_in_april(
    extract, run
):
    for month in ("2025-04", "2026-03", "2026-04"):
        extract.bill("A", month)
    extract.read("stranger")
    columns = (
        "bill_count",
        "expected_revenue",
        "change_on_month",
        "change_on_year",
        "revenue_year_to_date",
    )
    trend = collect_by_key(
        run(reporting.revenue_trend), ("retailer_id", "billing_month"), *columns
    )
    assert len(trend) == 32
    assert trend["R1", "2025-02"] == (0, 0, None, None, 0)
    assert trend["R1", "2025-05"] == (0, 0, -67, None, 67)
    assert trend["R1", "2026-03"] == (1, 68, 68, 68, 135)
    assert trend["R1", "2026-04"] == (
        1,
        Decimal("73.7"),
        Decimal("5.7"),
        Decimal("6.7"),
        Decimal("73.7"),
    )
    assert trend[None, "2025-06"] == (1, 0, 0, None, 0)


def test_exceptions_are_summarised_ranked_and_grouped_by_consecutive_months(
    extract, run
):
    errors_by_month = {
        "2025-11": "5",
        "2025-12": "-5.01",
        "2026-01": "1",
        "2026-02": "0.01",
        "2026-03": "3.99",
    }
    for month, error in errors_by_month.items():
        extract.bill("A", month, off_by=error)
    extract.connect("B", retailer=None)
    extract.bill("B", off_by="25")
    extract.read("A", "2025-10")

    breakdown_df = run(investigation.exception_breakdown).filter(
        "grouped_by IN ('all', 'priority')"
    )
    assert collect_by_key(
        breakdown_df,
        ("grouped_by", "priority"),
        "exception_count",
        "overbilled_amount",
        "underbilled_amount",
    ) == {
        ("all", None): (6, Decimal("34.99"), Decimal("5.01")),
        ("priority", "Low"): (3, Decimal("9.99"), 0),
        ("priority", "Medium"): (1, 0, Decimal("5.01")),
        ("priority", "High"): (1, 25, 0),
        ("priority", None): (1, 0, 0),
    }
    columns = (
        "retailer_name",
        "detected_issue_type",
        "exposure",
        "cumulative_share_pct",
    )
    assert collect_by_key(
        run(investigation.investigation_priorities), "priority_rank", *columns
    ) == {
        1: (None, "CALCULATION_ERROR", 25, Decimal("62.5")),
        2: ("Retailer 1", "CALCULATION_ERROR", 15, 100),
        3: ("Retailer 1", None, 0, 100),
    }
    consecutive_exceptions = run(investigation.repeat_exception_runs).collect()
    assert consecutive_exceptions == [
        ("A", "CALCULATION_ERROR", "2025-11", "2026-01", 3, 3, Decimal("0.99"))
    ]


def test_control_totals_and_rollups_deduplicate_rows_and_compare_exactly(extract, run):
    extract.bill("A")
    extract.billed_lines.append(extract.billed_lines[0])
    extract.statements[0].update(
        system_line_count=None, system_billed_amount_unrounded=Decimal("67.00000001")
    )
    extract.statements.append(extract.statements[0])
    assert collect_by_key(
        run(quality.check_control_total),
        "measure",
        "observed",
        "difference",
        "test_status",
    ) == {
        "bills": (1, 0, "PASS"),
        "fixed_lines": (1, 0, "PASS"),
        "lines": (6, 6, "FAIL"),
        "amount": (67, Decimal("-0.00000001"), "FAIL"),
    }
    assert collect_by_key(run(quality.check_rollup), "line_count", "difference") == {
        6: Decimal("0.00000001")
    }


def test_billed_days_are_validated_against_active_connection_days(extract, run):
    connection_periods = {
        "exactly": (date(2025, 6, 1), date(2025, 6, 30)),
        "undated": (None, None),
        "last day": (date(2025, 6, 30), None),
        "closed": (None, date(2025, 5, 31)),
    }
    for icp_id, (start, end) in connection_periods.items():
        extract.connect(icp_id, connection_start_date=start, connection_end_date=end)
        extract.bill(icp_id)
    violations = collect_by_key(
        run(quality.check_active_days), "icp_id", "active_days", "excess_days"
    )
    assert violations == {"last day": (1, 29), "closed": (0, 30)}


def test_drafts_with_gap_or_overlap_resolve_to_no_price_year(extract, run):
    extract.draft(1)
    extract.draft(2)[0].update(
        effective_to=None, unit=None, transmission_price=Decimal("0.20011")
    )
    for rate in extract.draft(3)[24:]:
        rate.update(
            effective_from=None,
            transmission_price=rate["transmission_price"] + Decimal("0.0001"),
        )
    day_before = date(2026, 3, 31)
    change_date = date(2026, 4, 1)
    extract.read("A", period=(day_before, day_before))
    extract.read("B", period=(change_date, change_date))
    extract.read("C", billing_period_start=None)
    assert collect_by_key(
        run(schedules.version_at_date),
        ("draft_id", "billing_date"),
        "match_count",
        "price_year",
    ) == {
        **dict.fromkeys([(1, day_before), (2, day_before), (3, day_before)], (1, 2025)),
        (1, change_date): (1, 2026),
        (2, change_date): (2, None),
        (3, change_date): (0, None),
    }
    boundary_failures_df = (
        run(schedules.version_boundary_check)
        .filter("test_status = 'FAIL'")
        .groupBy("draft_id")
        .count()
    )
    assert collect_by_key(boundary_failures_df, "draft_id", "count") == {2: 2, 3: 2}
    window_failures_df = (
        run(schedules.schedule_window_check).groupBy("draft_id").count()
    )
    assert collect_by_key(window_failures_df, "draft_id", "count") == {2: 1, 3: 24}
    for check in (schedules.schedule_unit_check, schedules.rate_buildup_check):
        assert collect_by_key(run(check), "draft_id", "line_no") == {2: 1}


def test_each_row_level_check_reports_only_its_own_violations(extract, run):
    extract.bill("right")
    extract.bill("days").update(icp_days=None, data_origin=None)
    extract.bill("total")["total_kwh"] += Decimal("0.001")
    extract.billed_lines.pop()
    extract.billed_lines[-1].update(component_name="Offpeak", retailer_id=None)
    extract.read("unbilled", billing_month="June")
    extract.connections[0]["control_type"] = None

    def collect_distinct(job, column, condition="true"):
        return {row[column] for row in run(job).filter(condition).collect()}

    assert collect_distinct(quality.check_day_count, "consumption_id") == {
        "days-2025-06"
    }
    assert collect_distinct(quality.check_row_identity, "consumption_id") == {
        "total-2025-06"
    }
    assert collect_distinct(quality.check_key_coverage, "consumption_id") == {
        "unbilled-2025-06"
    }
    assert collect_distinct(quality.check_not_null, "missing_columns") == {
        "retailer_id"
    }
    assert collect_distinct(quality.check_constant, "column_name") == {"data_origin"}
    assert collect_distinct(quality.check_functional_dependency, "control_type") == {
        "Type N",
        None,
    }
    assert collect_distinct(
        quality.check_value_set, "column_value", "finding = 'unexpected'"
    ) == {"June", "Offpeak"}
    assert collect_distinct(
        quality.check_group_cardinality, "actual_count", "expected_count = 6"
    ) == {5}


def test_sql_cross_check_excludes_period_spanning_price_change(extract, run):
    extract.bill("A", off_by="0.01")
    extract.connect("B", "LUC", retailer=None)
    extract.bill("B", category="LUC", off_by="-0.02")
    extract.bill("crossing", "2026-03", period=(date(2026, 3, 3), date(2026, 4, 1)))

    assert collect_by_key(
        run(rating.charge_quantities).groupBy("quantity").count(), "quantity", "count"
    ) == {30: 3, 100: 15}
    assert collect_by_key(
        run(reporting.retailer_performance), "retailer_id", "expected_revenue"
    ) == {"R1": 134, None: 134}
    assert collect_by_key(
        run(reporting.category_performance), "price_category_code", "exception_count"
    ) == {"LUN": 0, "LUC": 1}
    assert collect_by_key(
        run(cross_check.sql_reconciliation), "icp_id", "validation_status"
    ) == {"A": "PASS", "B": "REVIEW"}
    assert collect_by_key(
        run(cross_check.sql_monthly_performance), "billing_month", "expected_revenue"
    ) == {"2025-06": 201}
    failed_checks_df = run(cross_check.sql_data_quality).filter("failure_count > 0")
    assert collect_by_key(failed_checks_df, "test_id", "failure_count") == {"Q04": 1}
    assert collect_by_key(
        run(cross_check.compare_results), "sql_amount", "main_amount"
    ) == {67: 67, 134: 134, None: 67}


def test_invoice_rounds_once_per_rate_and_excludes_invalid_usage(extract, run):
    for icp_id in "ABC":
        extract.bill(icp_id, kwh=("0.1", 0, 0, 0, 0))
    extract.bill("unfit")["total_kwh"] = None
    lines = collect_by_key(
        run(reporting.retailer_invoices),
        "component_code",
        "bill_count",
        "quantity",
        "amount",
    )
    assert (len(lines), lines["LUN-DAY"], lines["LUN-WE"]) == (
        6,
        (3, 90, 90),
        (3, Decimal("0.3"), Decimal("0.02")),
    )


def test_unbilled_usage_is_aged_from_billing_period_end(extract, run):
    extract.bill("A")
    extract.read("A", "2026-04")
    extract.read("A", "2026-05", period=(date(2026, 5, 1), date(2026, 5, 1)))
    extract.read("stranger", billing_period_end=None)
    age_bands = collect_by_key(
        run(reporting.unbilled_ageing),
        "age_band",
        "retailer_id",
        "unpriced_bill_count",
        "unbilled_revenue",
    )
    assert age_bands == {
        "up to 30 days": ("R1", 0, Decimal("41.8")),
        "31 to 60 days": ("R1", 0, Decimal("73.7")),
        "undated": (None, 1, 0),
    }


def test_detects_missing_lines_and_statements_billed_to_wrong_retailer(extract, run):
    extract.bill("right")
    extract.bill("short")
    extract.billed_lines[-2]["component_name"] = "Offpeak"
    extract.statements[-1]["retailer_id"] = None
    extract.connect("switched", retailer="R2")
    extract.bill("switched")
    extract.read("right", "2025-07")
    missing_lines = collect_by_key(
        run(root_causes.detect_missing_lines),
        "component_name",
        "expected_charge_unrounded",
    )
    assert missing_lines == {"Off Peak": 2}
    retailer_mismatches = collect_by_key(
        run(root_causes.detect_wrong_retailer),
        "icp_id",
        "retailer_id",
        "billed_retailer_id",
    )
    assert retailer_mismatches == {"short": ("R1", None), "switched": ("R2", "R1")}


def test_cheaper_plans_considers_only_last_twelve_months(extract, run):
    for month in ("2025-05", "2025-06"):
        for category in ("LUN", "GUN", "NST"):
            extract.bill(category, month, category)
    extract.bill("GUN", "2025-09", "GUN")["peak_kwh"] = None
    assert run(scenarios.cheaper_plans).collect() == [
        ("GUN", "R1", "GUN", "LUN", 1, 201, 134)
    ]
