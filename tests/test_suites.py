"""Test that each validation check passes on valid data and fails on the defect it targets."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridtally import DEFAULT_RULES, Rules, Tables
from gridtally.operators import rating, reporting, tariffs
from gridtally.plans import quality, reconciliation, schedules, stages
from gridtally.plans.rating import validate_billing
from gridtally.session import materialize
from gridtally.suites import billing, outputs, published
from gridtally.views import register_views
from tests.extracts import spotless
from tests.results import collect_by_key, read_csv_records, collect_failure_counts

SINGLE_BILL_FILTER = "consumption_id = 'C0-2026-04'"
CHARGE = "expected_delivery_charge_unrounded"


@pytest.fixture
def extract():
    return spotless()


@pytest.fixture(scope="module")
def tables(spark, spotless_extract):
    return Tables(spark, spotless_extract)


@pytest.fixture(scope="module")
def reconciled(tables):
    return materialize(stages.get_reconciled_bills(tables, DEFAULT_RULES))


def increment_where(df, column, condition=SINGLE_BILL_FILTER):
    return df.withColumn(column, F.col(column) + F.expr(condition).cast("int"))


def test_each_input_defect_fails_corresponding_check(extract, run, out):
    first, second, third, fourth = extract.connections[:4]
    extract.connections += [first, first]
    second["retailer_id"] = None
    third["price_category_code"] = "NST"
    fourth.update(price_category_code="LUN", data_origin=None)
    extract.usage.append(extract.usage[0])
    extract.read("stranger", "2030-01")
    extract.usage[1]["icp_days"] += 1
    extract.usage[2].update(peak_kwh=Decimal(-1), weekend_kwh=Decimal(-1))
    rules = Rules(
        control_row_counts={
            "retailer_master": 4,
            "icp_master": 5,
            "monthly_consumption": 80,
        }
    )
    failure_counts = collect_failure_counts(
        run(quality.validate_inputs, out_dir=out.location.path, rules=rules)
    )
    assert failure_counts == {f"I{number:02d}": 1 for number in range(1, 16)} | {
        "I04": 2,
        "I13": 2,
    }
    assert out.failed_checks == sorted(failure_counts)
    assert len(read_csv_records(out, "checks")) == 15


def test_overlapping_price_years_fail_rating_checks(extract, run):
    for rate in extract.prices:
        if (rate["price_category_code"], rate["price_year"]) == ("GUC", 2025):
            rate["effective_to"] = date(2026, 4, 30)
    assert collect_failure_counts(run(validate_billing)) == {
        "B01": 6,
        "B02": 1,
        "B07": 1,
        "B08": 1,
        "B10": 1,
    }


def test_corrupted_lines_fail_rating_checks(tables, reconciled):
    lines_df = rating.rate_lines(reconciled).filter(
        f"NOT ({SINGLE_BILL_FILTER} AND component_name = 'Peak')"
    )
    lines_df = increment_where(lines_df, "expected_charge_unrounded")
    lines_df = lines_df.withColumn(
        "unit", F.when(~F.expr(SINGLE_BILL_FILTER), F.col("unit"))
    )
    failure_counts = collect_failure_counts(
        billing.validate_billing(lines_df, reconciled, tables.usage)
    )
    assert failure_counts == {"B01": 1, "B05": 5, "B07": 1, "B09": 1}
    rollup_checks_df = published.validate_rollup(
        lines_df, reconciled, tables.usage.limit(78)
    )
    assert collect_failure_counts(rollup_checks_df) == {
        "bill_count": 2,
        "line_count": 1,
        "line_sums": 1,
    }


def test_each_feed_defect_fails_corresponding_check(extract, run, out):
    extract.statements = [
        row for row in extract.statements if row["consumption_id"] != "F-2025-06"
    ]
    extract.audits.pop()
    extract.audits[-1]["audited_financial_impact"] = Decimal("0.01")
    extract.billed_lines[0]["system_charge_unrounded"] = None
    extract.billed_lines.append(extract.billed_lines[0])
    failure_counts = collect_failure_counts(
        run(reconciliation.accept_billed_feed, out_dir=out.location.path)
    )
    assert failure_counts == {
        "S01": 1,
        "S02": 6,
        "S03": 1,
        "S04": 1,
        "S05": 1,
        "S06": 1,
        "S07": 1,
    }
    assert not out.is_released
    assert (out.read("billed_lines").count(), out.read("billed_totals").count()) == (
        481,
        80,
    )


def test_each_reconciliation_defect_fails_corresponding_check(extract, run):
    extract.usage = [
        row for row in extract.usage if row["consumption_id"] != "C1-2025-02"
    ]
    extract.audit("C0-2025-02", "WRONG_RATE", "1")
    extract.audit("never billed", "WRONG_RATE", "1")
    extract.audits[1]["audited_exception_type"] = "NO_ISSUE"
    extract.statements[5]["system_billed_amount_unrounded"] += Decimal("0.00000001")
    failure_counts = collect_failure_counts(run(reconciliation.validate_reconciliation))
    assert failure_counts == {f"R{number:02d}": 1 for number in range(1, 12)} | {
        "R08": 2
    }


def test_corrupted_reports_fail_reporting_checks(tables, reconciled):
    cells_df = materialize(reporting.revenue_cells(reconciled))
    drop_condition = "billing_month <=> '2025-06' OR retailer_id <=> 'R1' OR price_category_code <=> 'GUN'"
    summary_df = reporting.compute_performance_by_level(cells_df).filter(
        f"NOT ({drop_condition})"
    )
    summary_df = materialize(
        increment_where(summary_df, "expected_revenue", "billing_month <=> '2025-02'")
    )
    impact_df = stages.get_bill_price_impacts(tables, DEFAULT_RULES).filter(
        "billing_month = '2026-04'"
    )
    impact_df = impact_df.withColumn(
        "charge_at_old_rates",
        F.when(~F.expr(SINGLE_BILL_FILTER), F.col("charge_at_old_rates")),
    )
    expected_summary_failures = {"P05": 1, "P06": 1, "P07": 1, "P08": 5, "P09": 1}
    failure_counts = collect_failure_counts(
        outputs.validate_reports(impact_df, summary_df, reconciled)
    )
    assert (
        failure_counts
        == {"P01": 5, "P02": 1, "P03": 1, "P04": 1, "P10": 1}
        | expected_summary_failures
    )
    assert (
        collect_failure_counts(
            published.validate_summary(summary_df, reconciled, DEFAULT_RULES)
        )
        == expected_summary_failures
    )


def test_sql_parity_checks_detect_error_in_main_calculation(tables, reconciled):
    views = register_views(tables, stored=["sql_expected_bills"])
    corrupted_df = increment_where(reconciled, CHARGE).filter(
        "billing_month != '2025-06'"
    )
    failure_counts = collect_failure_counts(
        outputs.validate_sql_parity(views, corrupted_df)
    )
    assert failure_counts == {
        "SQL01": 5,
        "SQL02": 5,
        "SQL03": 1,
        "SQL05": 5,
        "SQL06": 1,
        "SQL07": 1,
    }
    assert collect_failure_counts(
        published.validate_variances(corrupted_df, reconciled)
    ) == {"bill_count": 5, "control_total": 1}


def test_views_can_be_queried_by_name(spark, tables):
    register_views(tables)
    query = "SELECT * FROM sql_retailer_performance JOIN retailer_master USING (retailer_id)"
    exception_counts = collect_by_key(
        spark.sql(query), "retailer_name", "exception_count"
    )
    assert exception_counts == {"Retailer 1": 5, "Retailer 2": 0, "Retailer 3": 0}


def test_validates_drafts_independently_and_accepts_only_valid_drafts(
    extract, run, out
):
    extract.draft(1)[0]["transmission_price"] += Decimal("0.0001")
    extract.draft(2)[0]["transmission_price"] += Decimal("0.00011")
    extract.draft(3)[0]["unit"] = "$/kWh"
    extract.draft(4)[0]["effective_to"] = None
    extract.draft(5)[1]["component_name"] = "Week End"
    extract.drafts.append(extract.draft(6)[0] | {"line_no": 49})
    report_df = run(schedules.validate_price_schedules, out_dir=out.location.path)
    assert collect_by_key(
        report_df.filter("test_status = 'FAIL'"),
        ("draft_id", "check_name"),
        "failure_count",
    ) == {
        (2, "rate_buildup"): 1,
        (3, "units"): 1,
        (4, "effective_dates"): 1,
        (5, "completeness"): 2,
        (6, "row_count"): 1,
        (6, "unique_codes"): 1,
    }
    assert collect_by_key(
        out.read("accepted_drafts").groupBy("draft_id").count(), "draft_id", "count"
    ) == {1: 48}


def test_validates_single_schedule_without_draft_id(tables):
    schedule_df = tables.prices.filter(
        F.col("price_category_code").isin(*DEFAULT_RULES.categories)
    )
    two_year_df = schedule_df.filter("price_year > 2024")
    assert set(
        collect_by_key(
            tariffs.validate_schedule(two_year_df), "check_name", "accepted"
        ).values()
    ) == {True}
    assert (
        tariffs.validate_schedule_diff(two_year_df, tables.prices)
        .filter("failure_count > 0")
        .isEmpty()
    )
    grouped_findings = tariffs.check_schedule_completeness(
        schedule_df.filter("price_year < 2026")
    ).groupBy("price_year", "finding")
    counts = collect_by_key(grouped_findings.count(), "price_year", "finding", "count")
    assert counts == {2024: ("unexpected", 24), 2026: ("missing", 24)}
