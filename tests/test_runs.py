"""Tests for control run outputs, validation failures and restart behaviour."""

from decimal import Decimal
from pathlib import Path

import pytest

from gridtally import Rules, Tables
from gridtally.operators import rating, reporting
from gridtally.plans import control, cross_check, quality
from gridtally.plans.reporting import prepare_reporting_outputs
from gridtally.plans.runs import ControlRun, RunStopped
from gridtally.sources.datasets import list_committed_versions
from gridtally.sources.outputs import OutputNotReleasedError
from tests.duck import assert_same_rows, connect, run_reference_sql
from tests.extracts import spotless
from tests.results import collect_by_key, read_csv_records, list_datasets


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in Path(folder.location.path).rglob("*")
    }


def test_run_resumed_at_each_stage_matches_uninterrupted_run(spark, messy_extract, out):
    tables = Tables(spark, messy_extract)
    for output in ("screened_bills", "expected_lines", "reconciliation", "summary"):
        with pytest.raises(RunStopped):
            ControlRun(tables, out, stop_after_output=output).run()
        with pytest.raises(OutputNotReleasedError, match="unfinished"):
            ControlRun(tables, out).published("inputs", "screened_bills")
    run = ControlRun(tables, out)
    assert run.run()

    assert_same_rows(
        control.compute_control_totals(run),
        run_reference_sql("resume_control_run", messy_extract),
    )
    held_bills = run_reference_sql("held_bills", messy_extract)
    all_bills = run_reference_sql("reconcile_billing", messy_extract)
    conn = connect(messy_extract)
    accepted_bills = conn.from_arrow(all_bills).join(
        conn.from_arrow(held_bills), "consumption_id", "anti"
    )
    assert_same_rows(run.published("inputs", "held_bills"), held_bills)
    assert_same_rows(
        run.published("reconciliation", "reconciliation"),
        accepted_bills.to_arrow_table(),
    )

    expected_version_counts = {
        "schedule/price_changes": 1,
        "inputs/screened_bills": 2,
        "inputs/held_bills": 1,
    }
    assert {
        name: len(list_committed_versions(out.location / name))
        for name in expected_version_counts
    } == expected_version_counts
    mtimes_before = get_file_mtimes(out)
    assert ControlRun(tables, out).run()
    assert get_file_mtimes(out) == mtimes_before
    with pytest.raises(ValueError, match="other inputs or rules"):
        ControlRun(tables, out, Rules(materiality=Decimal(1))).run()


def test_run_holds_invalid_bills_and_publishes_valid_bills(extract, run, out):
    extract.bill("right")
    extract.bill("overbilled", off_by="6")
    extract.bill("bad reading")["icp_days"] = 31
    extract.usage.remove(extract.bill("unmetered"))
    extract.bill("misstated")
    extract.statements[-1]["system_billed_amount_unrounded"] += 1
    extract.read("stranger")
    summary_df = run(control.revenue_control_run, out_dir=out.location.path)

    assert collect_by_key(
        summary_df,
        "billing_month",
        "bill_count",
        "expected_revenue",
        "overbilled_amount",
    ) == {"2025-06": (2, 134, 6)}
    assert collect_by_key(
        out.subfolder("inputs").read("held_bills"), "consumption_id", "reasons"
    ) == {
        "bad reading-2025-06": "BAD_DAYS",
        "unmetered-2025-06": "NO_USAGE",
        "misstated-2025-06": "ROLLUP_MISMATCH",
        "stranger-2025-06": "UNKNOWN_ICP,NO_BILLED_AMOUNT",
    }
    assert [
        row["icp_id"]
        for row in read_csv_records(out.subfolder("reconciliation"), "exception_log")
    ] == ["overbilled"]
    expected_reports = {
        "month_summary",
        "retailer_summary",
        "category_summary",
        "price_impact",
    }
    assert expected_reports <= list_datasets(out.subfolder("reporting"))
    assert out.is_released
    assert all(
        read_csv_records(out.subfolder(stage), "checks") for stage in list_datasets(out)
    )


def test_invalid_schedule_stops_run_before_rating(extract, run, out):
    extract.bill("A")
    extract.prices[0]["unit"] = "$/kWh"
    assert run(control.revenue_control_run, out_dir=out.location.path).isEmpty()
    assert (out.is_released, out.failed_checks, list_datasets(out)) == (
        False,
        ["schedule: units"],
        {"schedule"},
    )

    extract.prices[0]["unit"] = "$/con/day"
    with pytest.raises(ValueError, match="other inputs or rules"):
        run(control.revenue_control_run, out_dir=out.location.path)


def test_sql_cross_check_stops_run_on_incorrect_rating(extract, run, out, monkeypatch):
    original_rate_cards = rating.rate_cards
    monkeypatch.setattr(
        rating,
        "rate_cards",
        lambda prices: original_rate_cards(
            prices.replace({"LUN": "LUC", "LUC": "LUN"})
        ),
    )
    extract.bill("A")
    assert run(control.revenue_control_run, out_dir=out.location.path).isEmpty()
    assert (out.is_released, out.failed_checks) == (False, ["sql: SQL03"])


def test_strict_run_passes_all_stages_on_valid_inputs(spark, spotless_extract, out):
    status_df = control.strict_control_run(spark, spotless_extract, out.location.path)
    assert collect_by_key(status_df, "stage_no", "stage_status") == dict.fromkeys(
        range(1, 8), "PASSED"
    )
    assert out.is_released
    exception_log = read_csv_records(out.subfolder("reconciliation"), "exception_log")
    assert len({issue["detected_issue_type"] for issue in exception_log}) == 5


def test_strict_run_writes_only_check_report_for_failed_stage(spark, tmp_path, out):
    extract = spotless()
    extract.billed_lines.append(extract.billed_lines[0])
    status_df = control.strict_control_run(
        spark, extract.write(tmp_path / "extract"), out.location.path
    )
    assert [
        (row.stage_status, row.failed_checks)
        for row in status_df.orderBy("stage_no").collect()
    ] == ([("PASSED", None)] * 3 + [("FAILED", "S07")] + [("SKIPPED", None)] * 3)
    assert list_datasets(out) == {"schedule", "inputs", "rating", "billed_feed"}
    assert list_datasets(out.subfolder("billed_feed")) == {"checks"}
    assert not out.is_released


def test_detects_modified_part_file_with_unchanged_size(spark, extract, tmp_path, out):
    extract.prices[0]["unit"] = None
    data_dir = extract.write(tmp_path / "extract")
    part_file = tmp_path / "extract" / "system_billing.csv" / "part-0.csv"
    Path(data_dir, "system_billing.parquet").unlink()
    part_file.parent.mkdir()
    part_file.write_text("100.00")
    ControlRun(Tables(spark, data_dir), out).run()
    ControlRun(Tables(spark, data_dir), out).run()
    part_file.write_text("900.00")
    with pytest.raises(ValueError, match="other inputs or rules"):
        ControlRun(Tables(spark, data_dir), out).run()


@pytest.mark.parametrize(
    "job", [quality.validate_inputs, cross_check.validate_sql_workflow]
)
def test_crashed_run_invalidates_previous_release(spark, tmp_path, out, job):
    out.finish()
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "nowhere"), out.location.path)
    assert not out.is_released


def test_summaries_with_missing_bill_are_not_released(
    spark, spotless_extract, out, monkeypatch
):
    original_revenue_cells = reporting.revenue_cells
    drop_bill_filter = "billing_variance_unrounded != 67"
    monkeypatch.setattr(
        reporting,
        "revenue_cells",
        lambda bills, rules: original_revenue_cells(
            bills.filter(drop_bill_filter), rules=rules
        ),
    )
    prepare_reporting_outputs(spark, spotless_extract, out.location.path)
    assert out.failed_checks == ["P08", "P09"]
