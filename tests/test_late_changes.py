"""Tests for incremental jobs that update persisted tables as new input arrives."""

from datetime import datetime
from decimal import Decimal

from gridtally.plans import loading, reconciliation, schedules
from tests.results import collect_by_key

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2026, month, 10) for month in range(1, 5))


def test_usage_upsert_resumes_partial_quarter_and_is_idempotent(extract, run, out):
    def run_upsert():
        usage_df = run(loading.upsert_consumption, out_dir=out.location.path)
        return collect_by_key(
            usage_df,
            "consumption_id",
            "billing_month",
            "peak_kwh",
            "first_received_at",
            "version_count",
        )

    extract.usage.append(extract.read("A", consumption_id="bill", received_at=JANUARY))
    assert run_upsert() == {"bill": ("2025-06", 100, JANUARY, 1)}
    extract.read("A", consumption_id="bill", received_at=FEBRUARY)
    extract.read(
        "A", "2025-07", consumption_id="bill", received_at=APRIL, peak_kwh=None
    )
    assert run_upsert() == run_upsert() == {"bill": ("2025-07", None, JANUARY, 3)}


def test_stale_correction_does_not_overwrite_updates_or_restore_deleted_rows(
    extract, run, out
):
    def run_merge():
        return collect_by_key(
            run(loading.merge_icp_corrections, out_dir=out.location.path),
            "icp_id",
            "price_category_code",
        )

    for icp_id in ("untouched", "updated", "deleted", "tied", "returns"):
        extract.connect(icp_id)
    extract.correct("updated", FEBRUARY, FEBRUARY, "GUN")
    extract.correct("deleted", FEBRUARY, FEBRUARY)
    extract.correct("returns", FEBRUARY, FEBRUARY)
    extract.correct("tied", FEBRUARY, MARCH, "GUN")
    extract.correct("tied", FEBRUARY, FEBRUARY, "GUC")
    assert run_merge() == {"untouched": "LUN", "updated": "GUN", "tied": "GUC"}

    extract.correct("updated", JANUARY, APRIL, "LUC")
    extract.correct("deleted", JANUARY, APRIL, "LUC")
    extract.correct("returns", MARCH, APRIL, "LUC")
    assert (
        run_merge()
        == run_merge()
        == {"untouched": "LUN", "updated": "GUN", "tied": "GUC", "returns": "LUC"}
    )


def test_rerating_adjusts_each_bill_once(extract, run, out):
    def run_rerating():
        adjustments_df = run(
            loading.rerate_corrected_connections, out_dir=out.location.path
        )
        return collect_by_key(adjustments_df, "icp_id", "charge_before", "charge_after")

    for icp_id in ("untouched", "moved", "deleted", "confirmed"):
        extract.bill(icp_id)
    extract.read("found")
    for icp_id, category in {
        "moved": "LUC",
        "deleted": None,
        "confirmed": "LUN",
        "found": "LUN",
    }.items():
        extract.correct(icp_id, JANUARY, JANUARY, category)
    assert run_rerating() == {
        "moved": (67, 134),
        "deleted": (67, None),
        "found": (None, 67),
    }
    assert run_rerating() == {}
    extract.correct("moved", MARCH, MARCH, "GUN")
    assert run_rerating() == {"moved": (134, 201)}


def test_rebills_update_work_queue_and_preserve_issue_ids(extract, run, out):
    def run_revalidation():
        issues_df = run(reconciliation.revalidate_rebills, out_dir=out.location.path)
        return collect_by_key(
            issues_df, "consumption_id", "original_issue_id", "issue_status"
        )

    for consumption_id, variance in {
        "a": "0",
        "b": "5",
        "c": "5",
        "d": "0",
        "e": "0",
    }.items():
        extract.bill(consumption_id, off_by=variance, consumption_id=consumption_id)
    extract.rebill("a", 1, "70")
    extract.rebill("b", 1, "99")
    extract.rebill("b", 2, "60", "7.01", None)
    extract.rebill("d", 1, "67")
    expected = {
        "a": (None, "New"),
        "b": ("ISS001", "Resolved"),
        "c": ("ISS002", "Open - Review Required"),
        "d": (None, "Confirmed"),
    }
    assert run_revalidation() == expected
    assert collect_by_key(out.read("work_queue"), "consumption_id", "issue_id") == {
        "a": "ISS003",
        "b": "ISS001",
        "d": None,
    }
    assert run_revalidation() == expected
    assert out.read("work_queue").isEmpty()

    extract.rebill("d", 2, None)
    assert run_revalidation() == expected | {"d": (None, "New")}
    assert collect_by_key(out.read("work_queue"), "consumption_id", "issue_id") == {
        "d": "ISS004"
    }


def test_schedule_load_uses_latest_accepted_draft_and_is_idempotent(extract, run, out):
    def run_load():
        schedule_df = run(schedules.load_price_schedule, out_dir=out.location.path)
        return collect_by_key(
            schedule_df.filter("component_code = 'LUN-PK'"),
            "price_year",
            "delivery_price",
            "loaded_from_draft",
        )

    extract.draft(9, "0.5")[0]["unit"] = None
    assert run_load() == {
        2024: (Decimal("0.18"), None),
        2025: (Decimal("0.2"), None),
        2026: (Decimal("0.22"), None),
    }
    extract.draft(1, "0.1")
    extract.draft(2, "0.00001")
    expected = {
        2024: (Decimal("0.18"), None),
        2025: (Decimal("0.2"), 2),
        2026: (Decimal("0.22001"), 2),
    }
    assert run_load() == run_load() == expected
