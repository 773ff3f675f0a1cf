"""Billing exception work queue: assign issue ids and priorities, and resolve issues corrected by a rebill."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.logic import (
    any_of,
    is_distinct_from,
    first_matching_label,
    lookup_value,
)
from gridtally.functions.money import cast_money
from gridtally.operators.ordering import add_row_numbers
from gridtally.operators.reconciliation import needs_review, is_within_tolerance
from gridtally.operators.records import once, union_by_name
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import checkpoint

OPEN = "Open - Review Required"
RESOLVED = "Resolved"
NEW = "New"
CONFIRMED = "Confirmed"

# Recommended investigator action for each root cause.
RECOMMENDED_ACTIONS = {
    "OLD_PRICE_APPLIED": "Correct price version and rebill affected record",
    "WRONG_PRICE_CATEGORY": "Confirm ICP category, correct master data and rebill",
    "INCORRECT_ICP_DAYS": "Correct billable day count and recalculate fixed charge",
    "DUPLICATE_CONSUMPTION": "Remove duplicate component and rerun billing validation",
    "CALCULATION_ERROR": "Investigate calculation routine and recalculate charge",
}

OUTCOME_COLUMNS = ("rebill_no", "variance_before", "variance_after", "issue_status")

_BILL_ORDER = ("billing_period_start", "icp_id", "consumption_id")
_LOGGED_COLUMNS = (
    "consumption_id",
    "icp_id",
    "retailer_id",
    "billing_month",
    "price_category_code",
    "expected_delivery_charge",
    "system_billed_amount",
    "billing_variance",
    "variance_direction",
    "detected_issue_type",
    "priority",
)


def prioritise_exceptions(
    reconciled: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return bills that need review, with a ``priority`` based on the rounded absolute variance (null if missing)."""
    abs_variance = F.col("absolute_variance")
    priority_conditions = {
        "Low": abs_variance <= F.lit(rules.low_priority_limit),
        "Medium": abs_variance <= F.lit(rules.medium_priority_limit),
        "High": abs_variance.isNotNull(),
    }
    return reconciled.filter(needs_review()).withColumn(
        "priority", first_matching_label(priority_conditions)
    )


def exception_log(
    reconciled: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one open issue per bill that needs review, ordered by ``issue_id``, with any extra ``keep`` columns."""
    exceptions = prioritise_exceptions(reconciled, rules).select(
        *_LOGGED_COLUMNS, "billing_period_start", *keep
    )
    return with_serial_id(exceptions, "issue_id", "ISS").select(
        "issue_id",
        *_LOGGED_COLUMNS,
        lookup_value("detected_issue_type", RECOMMENDED_ACTIONS).alias(
            "recommended_action"
        ),
        F.lit(OPEN).alias("issue_status"),
        *keep,
    )


def with_serial_id(
    bills: DataFrame, id_col: str, prefix: str, after: Column | int = 0
) -> DataFrame:
    """Sort bills by period start, connection and id, and assign sequential ids like ``ISS007`` or ``ISS1000``."""
    numbered = add_row_numbers(
        bills, [F.asc_nulls_last(column) for column in _BILL_ORDER], id_col
    )
    return numbered.withColumn(
        id_col, F.format_string(f"{prefix}%03d", F.col(id_col) + after)
    )


def get_latest_rebills(rebill_lines: DataFrame) -> DataFrame:
    """Return the latest ``rebill_no`` and its ``rebill_amount`` per bill. Each rebill replaces the whole bill."""
    return (
        once(
            rebill_lines,
            "rebill_line_id",
            "consumption_id",
            "rebill_no",
            "system_charge_unrounded",
        )
        .groupBy("consumption_id", "rebill_no")
        .agg(cast_money(F.sum("system_charge_unrounded")).alias("rebill_amount"))
        .groupBy("consumption_id")
        .agg(
            F.max_by("rebill_amount", "rebill_no").alias("rebill_amount"),
            F.max("rebill_no").alias("rebill_no"),
        )
    )


def revalidate_rebills(
    reconciled: DataFrame, rebill_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return bills that needed review or were rebilled, with their variance before and after and their status."""
    original_variance = F.col("billing_variance_unrounded")
    is_rebilled = F.isnotnull("rebill_no")
    rebill_variance = cast_money(
        F.col("rebill_amount") - F.col("expected_delivery_charge_unrounded")
    )
    within_tolerance = is_within_tolerance("variance_after", rules)
    status_conditions = {
        RESOLVED: needs_review() & within_tolerance,
        OPEN: needs_review(),
        CONFIRMED: within_tolerance,
    }
    return (
        reconciled.join(get_latest_rebills(rebill_lines), "consumption_id", "left")
        .filter(needs_review() | is_rebilled)
        .withColumns(
            {
                "variance_before": original_variance,
                "variance_after": F.when(is_rebilled, rebill_variance).otherwise(
                    original_variance
                ),
            }
        )
        .withColumn("issue_status", first_matching_label(status_conditions, NEW))
    )


def build_initial_queue(outcomes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the pre-rebill exception log, with initial values for the :func:`revalidate_rebills` outcome columns."""
    return exception_log(outcomes, rules, keep=["variance_before"]).withColumns(
        {
            "original_issue_id": F.col("issue_id"),
            "rebill_no": F.lit(None).cast("int"),
            "variance_after": F.col("variance_before"),
        }
    )


def build_queue_updates(queue: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build the rows to upsert into a stored queue from the outcomes of :func:`revalidate_rebills`.

    Existing issue ids are preserved. A bill that fails for the first time gets the next available id.
    """
    queue_only_columns = [
        column for column in queue.columns if column not in outcomes.columns
    ]
    stored = queue.select(
        "consumption_id",
        F.struct(*OUTCOME_COLUMNS).alias("stored"),
        *queue_only_columns,
    )
    has_changed = any_of(
        is_distinct_from(column, f"stored.{column}") for column in OUTCOME_COLUMNS
    )
    changed = checkpoint(
        outcomes.join(stored, "consumption_id", "left").filter(has_changed)
    )

    needs_id = F.isnull("issue_id") & (F.col("issue_status") != CONFIRMED)
    existing_id_count = queue.agg(F.count("issue_id")).scalar()
    new_issues = with_serial_id(
        changed.filter(needs_id), "issue_id", "ISS", after=existing_id_count
    )
    return union_by_name(changed.filter(~needs_id), new_issues).select(*queue.columns)
