"""Group exceptions with no detected root cause by fault pattern to suggest new rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.charges import is_known_component
from gridtally.functions.logic import (
    concat_matching_labels,
    any_of,
    first_matching_label,
    is_true,
    lookup_value,
)
from gridtally.functions.money import DECIMAL_2DP_TYPE, exceeds_tolerance, total
from gridtally.operators.investigation import (
    BILLED_VALUES,
    CASE_LINE_COLUMNS,
    build_component_effect_exprs,
    join_expected_and_billed_components,
    filter_exceptions_with_variance,
    filter_by_bills,
)
from gridtally.operators.joins import LEFT_ONLY, RIGHT_ONLY
from gridtally.operators.reconciliation import needs_review
from gridtally.operators.revisions import detect_superseded_readings
from gridtally.operators.root_causes import has_detected_cause
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import materialize

PATTERN_KEY = ("pattern", "components", "variance_direction")

# Maps each fault type to the rule that would detect it.
CANDIDATE_RULES = {
    "SUPERSEDED_READING": "Flag bills whose quantities are those of an earlier version of their usage",
    "UNUSABLE_READING": "Hold bills whose current reading has a null or negative band",
    "WRONG_QUANTITY": "Compare each billed quantity with current usage",
    "WRONG_RATE": "Compare each billed rate with the schedule of its year and category",
    "INCOMPLETE_LINE": "Reject lines without a quantity, a rate or a charge",
    "MISSING_LINE": "Require a line for each of the six components",
    "UNSUPPORTED_CHARGE": "Require approval for lines that the schedule does not price",
    "STATEMENT_DIFFERS_FROM_LINES": "Require each statement to equal the sum of its lines",
    "USAGE_NEVER_BILLED": "Chase usage that has no statement",
    "BILL_WITHOUT_USAGE": "Block statements that have no usage",
    "USAGE_CANNOT_BE_PRICED": "Require a registered connection and a priced category before billing",
    "STATEMENT_WITHOUT_AMOUNT": "Reject statements without an amount",
}

_STATED_AMOUNT_COLUMN = "system_billed_amount_unrounded"


def filter_unexplained_exceptions(reconciled: DataFrame) -> DataFrame:
    """Return the bills that need review but have no detected root cause."""
    return reconciled.filter(needs_review() & ~has_detected_cause())


def with_fault_signatures(
    exceptions: DataFrame,
    lines: DataFrame,
    usage: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add each exception's ``pattern``, affected ``components`` and their billed-to-expected ``ratio``.

    A pattern lists the fault types that affect the bill's amount or, if no variance can be computed, the reason
    why. ``exceptions`` must still include its quantities and rates, and is scanned several times.
    """
    exceptions_with_variance = filter_exceptions_with_variance(exceptions)
    exception_lines = materialize(
        filter_by_bills(lines, exceptions_with_variance).select(
            *CASE_LINE_COLUMNS, "posted_at"
        )
    )
    superseded = detect_superseded_readings(usage, exception_lines).select(
        "consumption_id", "billed_version_at"
    )
    quantity_fault = F.when(F.isnull("billed_version_at"), "WRONG_QUANTITY").otherwise(
        "SUPERSEDED_READING"
    )
    signatures = (
        _aggregate_bill_faults(
            join_expected_and_billed_components(
                exceptions_with_variance, exception_lines, [_STATED_AMOUNT_COLUMN]
            ),
            rules,
        )
        .join(superseded, "consumption_id", "left")
        .withColumn(
            "pattern", F.replace("pattern", F.lit("WRONG_QUANTITY"), quantity_fault)
        )
    )
    null_variance_reasons = {
        "USAGE_NEVER_BILLED": F.col("match_status") == LEFT_ONLY,
        "BILL_WITHOUT_USAGE": F.col("match_status") == RIGHT_ONLY,
        "USAGE_CANNOT_BE_PRICED": F.isnull("expected_delivery_charge_unrounded"),
        "STATEMENT_WITHOUT_AMOUNT": F.isnull(_STATED_AMOUNT_COLUMN),
    }
    enriched = exceptions.join(signatures, "consumption_id", "left")
    return enriched.withColumn(
        "pattern", F.coalesce(first_matching_label(null_variance_reasons), "pattern")
    )


def summarise_fault_patterns(signatures: DataFrame) -> DataFrame:
    """Return one row per fault pattern with its candidate rule, frequency, cost and highest-variance bill.

    A narrow range from ``ratio_low`` to ``ratio_high`` (the 10th and 90th percentiles) suggests a single cause.
    """
    ratio_percentiles = F.percentile_approx("ratio", [0.1, 0.5, 0.9])
    max_variance_bill = F.max(F.struct("absolute_variance", "consumption_id"))
    return signatures.groupBy(*PATTERN_KEY).agg(
        lookup_value(F.substring_index("pattern", ",", 1), CANDIDATE_RULES).alias(
            "candidate_rule"
        ),
        F.count("*").alias("bill_count"),
        (F.count("*") > 1).alias("is_recurring"),
        F.count_distinct("icp_id").alias("connection_count"),
        F.min("billing_month").alias("first_month"),
        F.max("billing_month").alias("last_month"),
        total("billing_variance").cast(DECIMAL_2DP_TYPE).alias("net_variance"),
        total("absolute_variance").cast(DECIMAL_2DP_TYPE).alias("exposure"),
        *[
            ratio_percentiles[index].alias(f"ratio_{name}")
            for index, name in enumerate(("low", "median", "high"))
        ],
        max_variance_bill.consumption_id.alias("example_consumption_id"),
    )


def _aggregate_bill_faults(joined_components: DataFrame, rules: Rules) -> DataFrame:
    fault_conditions = _component_faults(rules)
    is_faulty = any_of(map(F.col, fault_conditions))
    fault_flags = {fault_type: F.bool_or(fault_type) for fault_type in fault_conditions}
    fault_flags["STATEMENT_DIFFERS_FROM_LINES"] = exceeds_tolerance(
        F.max(_STATED_AMOUNT_COLUMN) - total("billed_charge"),
        rules.calculation_tolerance,
    )
    component_label = F.when(is_known_component(), F.col("component_name")).otherwise(
        "not in the schedule"
    )
    ratio = F.try_divide(
        total("billed_charge", is_faulty), total("expected_charge", is_faulty)
    )
    return (
        joined_components.withColumns(fault_conditions)
        .groupBy("consumption_id")
        .agg(
            concat_matching_labels(fault_flags).alias("pattern"),
            F.when(F.count_if(is_faulty) > 1, "several")
            .otherwise(F.max(F.when(is_faulty, component_label)))
            .alias("components"),
            ratio.cast("double").alias("ratio"),
        )
    )


def _component_faults(rules: Rules) -> dict[str, Column]:
    over_tolerance = {
        name: exceeds_tolerance(effect, rules.calculation_tolerance)
        for name, effect in build_component_effect_exprs().items()
    }
    is_incomplete = (F.col("billed_lines") > 0) & any_of(map(F.isnull, BILLED_VALUES))
    is_valid_reading = is_true(F.col("quantity") >= 0)
    return {
        "UNUSABLE_READING": over_tolerance["quantity_effect"] & ~is_valid_reading,
        "WRONG_QUANTITY": over_tolerance["quantity_effect"]
        & is_valid_reading
        & ~is_incomplete,
        "WRONG_RATE": over_tolerance["rate_effect"] & ~is_incomplete,
        "INCOMPLETE_LINE": is_incomplete,
        "MISSING_LINE": over_tolerance["missing_line_effect"],
        "UNSUPPORTED_CHARGE": over_tolerance["extra_line_effect"],
    }
