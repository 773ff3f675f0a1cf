"""Boundary tests for reconciliation variances, statuses and root causes."""

from decimal import Decimal

from pyspark.sql import functions as F

from gridtally import Rules
from gridtally.operators.work_queue import with_serial_id
from gridtally.plans import reconciliation, reporting, root_causes
from tests.extracts import update_billed_line
from tests.results import collect_by_key, read_csv_records

NO_VARIANCE = "No material variance"


def test_only_variances_above_one_cent_require_review(extract, run):
    for variance in ("0.01", "-0.01", "0.01000004", "-0.01000001"):
        extract.bill(variance, off_by=variance)
    bills_df = run(reconciliation.reconcile_billing)
    assert collect_by_key(
        bills_df,
        "icp_id",
        "validation_status",
        "variance_direction",
        "absolute_variance",
    ) == {
        "0.01": ("PASS", NO_VARIANCE, Decimal("0.01")),
        "-0.01": ("PASS", NO_VARIANCE, Decimal("0.01")),
        "0.01000004": ("REVIEW", "Overbilled", Decimal("0.01")),
        "-0.01000001": ("REVIEW", "Underbilled", Decimal("0.01")),
    }


def test_unmatched_bills_require_review(extract, run):
    extract.connect("unbilled")
    extract.read("unbilled")
    extract.usage.remove(extract.bill("unmetered"))
    bills_df = run(reconciliation.reconcile_billing)
    assert collect_by_key(
        bills_df,
        "consumption_id",
        "match_status",
        "validation_status",
        "detected_issue_type",
    ) == {
        "unbilled-2025-06": ("left_only", "REVIEW", None),
        "unmetered-2025-06": ("right_only", "REVIEW", "NO_ISSUE"),
    }


def test_reports_count_only_material_variances(extract, run):
    for variance in ("0.009", "3", "-1"):
        extract.bill(variance, off_by=variance)
    measures = (
        "exception_count",
        "net_billing_variance",
        "total_absolute_variance",
        "billing_accuracy_rate_pct",
    )
    assert collect_by_key(run(reporting.headline_kpis), "bill_count", *measures) == {
        3: (2, 2, 4, Decimal("33.33"))
    }
    high_threshold_df = run(
        reporting.headline_kpis, rules=Rules(materiality=Decimal(1))
    )
    assert collect_by_key(high_threshold_df, "bill_count", *measures) == {
        3: (1, 3, 3, Decimal("66.67"))
    }


def test_root_cause_precedence(extract, run):
    fault_injectors = {
        "NO_ISSUE": lambda lines: extract.billed_lines.append(lines[1]),
        "DUPLICATE_CONSUMPTION": lambda lines: extract.post(lines[2]),
        "OLD_PRICE_APPLIED": lambda lines: lines[3].update(applied_price_year=2026),
        "WRONG_PRICE_CATEGORY": lambda lines: lines[4].update(
            applied_price_category_code="LUN "
        ),
        "INCORRECT_ICP_DAYS": lambda lines: update_billed_line(
            lines[0], system_quantity=Decimal("30.001")
        ),
        "CALCULATION_ERROR": lambda lines: lines[5].update(
            system_charge_unrounded=Decimal("0.00001001")
        ),
    }
    for fault_count, cause in enumerate(fault_injectors, start=1):
        extract.connect(cause)
        lines = extract.charge(extract.read(cause, consumption_id=cause))
        for inject_fault in list(fault_injectors.values())[:fault_count]:
            inject_fault(lines)
    causes = collect_by_key(
        run(root_causes.classify_root_cause), "consumption_id", "detected_issue_type"
    )
    assert causes == {cause: cause for cause in fault_injectors}


def test_root_cause_classification_handles_nulls_and_unknown_components(extract, run):
    def add_billed_lines(consumption_id):
        return extract.charge(extract.read("A", consumption_id=consumption_id))

    extract.connect("A")
    add_billed_lines("null year")[1]["applied_price_year"] = None
    add_billed_lines("null days")[0]["system_quantity"] = None
    add_billed_lines("null charge")[1]["system_charge_unrounded"] = None
    unknown_components = {
        "two foreign names": ("Levy", "peak"),
        "one foreign name twice": ("Levy", "Levy"),
    }
    for consumption_id, names in unknown_components.items():
        fixed_line = add_billed_lines(consumption_id)[0]
        for name in names:
            extract.post(fixed_line, component_name=name, applied_price_year=1999)
    assert collect_by_key(
        run(root_causes.classify_root_cause), "consumption_id", "detected_issue_type"
    ) == {
        "null year": "OLD_PRICE_APPLIED",
        "null days": "INCORRECT_ICP_DAYS",
        "null charge": "NO_ISSUE",
        "two foreign names": "NO_ISSUE",
        "one foreign name twice": "DUPLICATE_CONSUMPTION",
    }


def test_exception_log_is_prioritised_by_rounded_variance_and_sorted_by_issue_id(
    extract, run, out
):
    for icp_id, variance in {
        "e": "20.01",
        "d": "-20",
        "c": "5.01",
        "b": "5.004",
        "B": "5",
    }.items():
        extract.bill(icp_id, off_by=variance)
    extract.bill("z", "2025-05", off_by="1")
    extract.usage.remove(extract.bill("a"))
    run(reconciliation.exception_log, out_dir=out.location.path)
    assert [
        (row["issue_id"], row["icp_id"], row["priority"])
        for row in read_csv_records(out, "exception_log")
    ] == [
        ("ISS001", "z", "Low"),
        ("ISS002", "B", "Low"),
        ("ISS003", "b", "Low"),
        ("ISS004", "c", "Medium"),
        ("ISS005", "d", "Medium"),
        ("ISS006", "e", "High"),
        ("ISS007", "", ""),
    ]


def test_serial_ids_are_contiguous_across_partitions_and_extend_past_three_digits(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    bills_df = (
        spark.range(1, 1501)
        .repartition(5)
        .selectExpr(
            "id",
            "date'2025-06-01' AS billing_period_start",
            "'bulk' AS icp_id",
            "lpad(id, 4, '0') AS consumption_id",
        )
    )
    numbered_df = with_serial_id(bills_df, "issue_id", "ISS")
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 4
    assert collect_by_key(numbered_df, "id", "issue_id") == {
        i: f"ISS{i:03d}" for i in range(1, 1501)
    }
