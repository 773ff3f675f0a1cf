"""Validation checks for expected charges, billed charges and their reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.components import COMPONENTS, ZERO_RATED
from gridtally.functions.logic import any_of, is_distinct_from, is_true, null_as_true
from gridtally.functions.money import sum_columns, exceeds_tolerance, cast_money
from gridtally.functions.months import price_year_of
from gridtally.operators import audits as audit
from gridtally.operators.joins import BOTH
from gridtally.operators.reconciliation import needs_review
from gridtally.operators.records import union_by_name
from gridtally.operators.root_causes import CAUSE_FLAGS, NO_ISSUE
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.suites.report import (
    Check,
    abs_difference,
    measure,
    build_report,
    row_count,
)


def validate_billing(
    lines: DataFrame, bills: DataFrame, usage: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check that expected lines and bills are complete, validly priced and have matching totals (B01 to B10).

    Lines, bills and usage IDs are unioned and grouped by bill, so lines are partially aggregated before the shuffle.
    """
    unit_pairs = sorted(
        {(component.quantity_unit, component.price_unit) for component in COMPONENTS}
    )
    units_match = any_of(
        (F.col("quantity_unit") == pair[0]) & (F.col("unit") == pair[1])
        for pair in unit_pairs
    )
    is_free = is_true(
        (F.col("delivery_price") == 0) & (F.col("expected_charge_unrounded") == 0)
    )
    expected_price_year = price_year_of(
        F.col("billing_period_start"), rules.price_year_start_month
    )
    line_flags = {
        "lines": F.lit(True),
        "unpriced": F.isnull("delivery_price"),
        "outlasting": ~F.col("price_effective_for_period"),
        "wrong_units": ~is_true(units_match),
        "not_free": (F.col("component_name") == ZERO_RATED.name) & ~is_free,
    }
    bill_flags = {
        "bills": F.lit(True),
        "incomplete": F.col("component_count") != len(COMPONENTS),
        "wrong_years": null_as_true(F.col("price_year") != expected_price_year),
    }
    flags = [*line_flags, *bill_flags]
    combined = union_by_name(
        lines.withColumns(line_flags).select(
            "consumption_id", "expected_charge_unrounded", *line_flags
        ),
        bills.withColumns(bill_flags).select(
            "consumption_id", "expected_delivery_charge_unrounded", *bill_flags
        ),
        usage.select("consumption_id", F.lit(True).alias("has_usage")),
    )
    per_bill = combined.groupBy("consumption_id").agg(
        *[F.count_if(flag).alias(flag) for flag in flags],
        cast_money(F.sum("expected_charge_unrounded")).alias("line_sum"),
        F.max("expected_delivery_charge_unrounded").alias("bill_sum"),
        F.max("has_usage").alias("has_usage"),
    )
    metrics = measure(
        per_bill,
        **{flag: F.sum(flag) for flag in flags},
        usage_ids=F.count("has_usage"),
        unbalanced=F.count_if(
            (F.col("bills") > 0) & is_distinct_from("line_sum", "bill_sum")
        ),
        not_once=F.count_if(F.col("has_usage") & (F.col("bills") != 1)),
    )
    checks = [
        Check(
            "B01",
            "Lines too many or too few",
            abs_difference("lines", F.col("usage_ids") * len(COMPONENTS)),
        ),
        Check("B02", "Bills too many or too few", abs_difference("bills", "usage_ids")),
        Check("B03", "Lines without a rate", "unpriced"),
        Check("B04", "Lines whose rate does not cover the period", "outlasting"),
        Check("B05", "Lines whose quantity and price units disagree", "wrong_units"),
        Check("B06", "Bills without six priced components", "incomplete"),
        Check("B07", "Bills that are not the sum of their lines", "unbalanced"),
        Check("B08", "Bills in the wrong price year", "wrong_years"),
        Check("B09", "Zero-rated lines that are not free", "not_free"),
        Check("B10", "Usage ids without exactly one bill", "not_once"),
    ]
    return build_report([metrics], checks)


def validate_billed_feed(
    raw_lines: DataFrame,
    totals: DataFrame,
    statements: DataFrame,
    audits: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Check that a billing extract matches its statements and has valid audit labels (S01 to S07).

    ``raw_lines`` holds the billed lines as received. ``totals`` holds each bill's line count after deduplication.
    """
    stated_counts = statements.select(
        "consumption_id", "system_line_count", F.lit(True).alias("is_stated")
    )
    fault_labels = audits.filter(audit.is_labelled_faulty())
    bills = stated_counts.dropDuplicates(["consumption_id"]).join(
        fault_labels, "consumption_id", "full"
    )
    is_material = is_true(
        exceeds_tolerance("audited_financial_impact", rules.materiality)
    )
    cause_counts = [
        F.count_if(F.col("audited_exception_type") == cause) for cause in CAUSE_FLAGS
    ]
    metrics = [
        row_count(raw_lines, "delivered_rows"),
        measure(
            raw_lines.filter(F.isnull("system_charge_unrounded")),
            uncharged=F.count_distinct("system_line_id"),
        ),
        measure(totals, lines=F.sum("system_line_count"), billed_ids=F.count("*")),
        measure(
            bills,
            statements=F.count("is_stated"),
            stated_lines=F.sum("system_line_count"),
            unstated_labels=F.count_if(F.isnull("is_stated")),
            immaterial_labels=F.count_if(audit.is_labelled_faulty() & ~is_material),
            absent_causes=sum_columns(
                (count == 0).cast("int") for count in cause_counts
            ),
        ),
    ]
    checks = [
        Check(
            "S01",
            "Statements more or fewer than billed bills",
            abs_difference("statements", "billed_ids"),
        ),
        Check(
            "S02",
            "Lines more or fewer than stated",
            abs_difference("lines", "stated_lines"),
        ),
        Check("S03", "Labels without a statement", "unstated_labels"),
        Check("S04", "Root causes that no label carries", "absent_causes"),
        Check("S05", "Labels without a material impact", "immaterial_labels"),
        Check("S06", "Lines without a charge", "uncharged"),
        Check("S07", "Redelivered lines", abs_difference("delivered_rows", "lines")),
    ]
    return build_report(metrics, checks)


def validate_reconciliation(
    reconciled: DataFrame, usage: DataFrame, audits: DataFrame
) -> DataFrame:
    """Check that bills exist on both sides, equal the sum of their lines and match the audit labels (R01 to R11)."""
    is_reconciled = F.isnotnull("match_status")
    is_faulty = audit.is_labelled_faulty()
    metrics = [
        measure(usage, usage_ids=F.count_distinct("consumption_id")),
        measure(
            reconciled.join(audits, "consumption_id", "full"),
            rollup_breaks=F.count_if("breaks_rollup"),
            bills=F.count_if(is_reconciled),
            one_sided=F.count_if(F.col("match_status") != BOTH),
            unmetered=F.count_if(is_reconciled & F.isnull("total_kwh")),
            labelled_passes=F.count_if(is_faulty & ~needs_review()),
            cleared_reviews=F.count_if(
                (F.col("audited_exception_type") == NO_ISSUE) & needs_review()
            ),
            absent_labels=F.count_if(is_faulty & ~is_reconciled),
            wrong_causes=F.count_if(
                is_faulty & is_reconciled & ~audit.matches_audited_cause()
            ),
            false_positives=F.count_if(audit.is_false_positive()),
            false_negatives=F.count_if(audit.is_false_negative()),
            wrong_impacts=F.count_if(
                is_faulty & is_reconciled & ~audit.matches_audited_impact()
            ),
        ),
    ]
    checks = [
        Check(
            "R01",
            "Bills more or fewer than usage ids",
            abs_difference("bills", "usage_ids"),
        ),
        Check("R02", "Bills on one side only", "one_sided"),
        Check("R03", "Faulty bills that pass", "labelled_passes"),
        Check("R04", "Cleared bills in review", "cleared_reviews"),
        Check("R05", "Faulty bills that are not reconciled", "absent_labels"),
        Check("R06", "Faulty bills given another cause", "wrong_causes"),
        Check("R07", "False positives", "false_positives"),
        Check("R08", "False negatives", "false_negatives"),
        Check("R09", "Statements that are not the sum of their lines", "rollup_breaks"),
        Check("R10", "Faulty bills with another impact than audited", "wrong_impacts"),
        Check("R11", "Bills without consumption", "unmetered"),
    ]
    return build_report(metrics, checks)
