"""Tests for post-reconciliation jobs: month-end close, failed check reporting and bill corrections."""

from datetime import datetime
from decimal import Decimal

from gridtally.operators import corrections
from gridtally.plans import closing, quality, reconciliation
from tests.duck import run_reference_sql
from tests.extracts import update_billed_line
from tests.results import collect_by_key, read_csv_records


def test_late_arriving_rows_restate_prior_months_at_next_close(
    spark, extract, tmp_path, out
):
    extract.bill(
        "A", consumption_id="bill", received_at=datetime(2025, 7, 31, 23, 59, 59)
    )
    extract.read(
        "A",
        "2025-09",
        (200,) * 5,
        consumption_id="bill",
        received_at=datetime(2025, 10, 1),
    )
    extract.read("stranger", "2025-09", received_at=datetime(2025, 12, 1))
    data_dir = extract.write(tmp_path / "extract")
    assert sorted(
        closing.month_end_close(spark, data_dir, out.location.path).collect()
    ) == [
        ("2025-07", "2025-06", 1, 1, 67, 0, 67, 67, 0),
        ("2025-08", "2025-06", 1, 0, 67, 67, 0, 0, 67),
        ("2025-10", "2025-06", 0, 0, 0, 0, 0, -67, -67),
        ("2025-10", "2025-09", 1, 1, 104, 67, 0, 104, 67),
        ("2025-12", "2025-09", 2, 2, 104, 67, 0, 0, 0),
    ]
    charges_by_close = collect_by_key(
        out.read("changed_bills").filter("consumption_id = 'bill'"),
        "close_month",
        "expected_after",
    )
    assert charges_by_close == {"2025-07": 67, "2025-08": 67, "2025-10": 104}

    version_paths = out.location.glob("*/v*")
    closing.month_end_close(spark, data_dir, out.location.path)
    assert out.is_released and out.location.glob("*/v*") == version_paths


def test_failure_report_matches_reference_counts_and_lists_failing_keys(
    spark, messy_extract, out
):
    violations_df = quality.explain_input_failures(
        spark, messy_extract, out.location.path
    )
    report = {row["test_id"]: row for row in read_csv_records(out, "checks")}
    expected_counts = {
        row["test_id"]: row["failure_count"]
        for row in run_reference_sql("validate_inputs", messy_extract).to_pylist()
    }
    assert {
        test_id: int(row["failure_count"]) for test_id, row in report.items()
    } == expected_counts
    violation_rows = violations_df.filter(
        "test_id IN ('I06', 'I08', 'I10') AND offender IS NOT NULL"
    ).collect()
    assert violation_rows and all(
        f"'{row.offender}'" in report[row.test_id]["offenders"]
        for row in violation_rows
    )
    assert not out.is_released


def test_corrections_generate_reversal_charge_and_statement_entries(extract, run, out):
    extract.connect("A")
    fixed_line, weekend_line, peak_line, *_ = extract.charge(
        extract.read("A", consumption_id="bill")
    )
    update_billed_line(fixed_line, system_quantity=Decimal(31))
    extract.billed_lines.remove(weekend_line)
    extract.post(peak_line)
    extract.state("bill")["system_billed_amount_unrounded"] += 2
    extract.bill("within a cent", off_by="0.01")
    extract.bill("unfit", off_by="5")["total_kwh"] = None
    extract.read("A", consumption_id="unbilled")

    entries_df = run(reconciliation.prepare_bill_corrections, out_dir=out.location.path)
    assert collect_by_key(
        entries_df, ("entry_type", "component_name"), "system_line_id", "amount"
    ) == {
        ("REVERSAL", "Fixed Daily Charge"): ("L00001", -31),
        ("REVERSAL", "Peak"): ("L00007", -20),
        ("CHARGE", "Fixed Daily Charge"): (None, 30),
        ("CHARGE", "Weekend"): (None, 5),
        ("STATEMENT", None): (None, -2),
    }
    uncorrected = collect_by_key(
        out.read("uncorrected_bills"), "consumption_id", "reasons"
    )
    assert uncorrected == {"unfit-2025-06": "MISSING_VALUE", "unbilled": "NO_VARIANCE"}
    assert out.is_released


def test_incomplete_corrections_block_release(extract, run, out, monkeypatch):
    original_fn = corrections.correcting_entries
    monkeypatch.setattr(
        corrections,
        "correcting_entries",
        lambda *tables: original_fn(*tables).filter("amount < 0"),
    )
    extract.bill("A", off_by="5")
    run(reconciliation.prepare_bill_corrections, out_dir=out.location.path)
    assert out.failed_checks == ["corrected_bills"]
