"""Quality gates for jobs that quarantine invalid bills.

These invariants hold for any input, so a failure indicates a broken run rather than bad data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.components import COMPONENTS
from gridtally.functions.logic import is_distinct_from, null_as_true
from gridtally.operators.closing import MOVEMENT_COLUMNS
from gridtally.operators.quality import check_control_total, compare_rollup
from gridtally.operators.reconciliation import is_within_tolerance
from gridtally.operators.records import union_by_name
from gridtally.rules import Rules
from gridtally.suites import outputs
from gridtally.suites.report import (
    Check,
    abs_difference,
    measure,
    build_report,
    row_count,
)


def validate_screening(screened: DataFrame) -> DataFrame:
    """Check that each bill has only one screening result, so none can be both quarantined and published."""
    metrics = measure(
        screened, verdicts=F.count("*"), bills=F.count_distinct("consumption_id")
    )
    return build_report(
        [metrics],
        [
            Check(
                "one_verdict",
                "Surplus verdicts on a bill",
                abs_difference("verdicts", "bills"),
            )
        ],
    )


def validate_rollup(lines: DataFrame, bills: DataFrame, usage: DataFrame) -> DataFrame:
    """Check that there is one bill per accepted usage row and that each bill equals the sum of its six lines."""
    amount_columns = ("expected_charge_unrounded", "expected_delivery_charge_unrounded")
    rollup_metrics = measure(
        compare_rollup(lines, bills, ["consumption_id"], *amount_columns),
        incomplete=F.count_if(F.col("line_count") != len(COMPONENTS)),
        unbalanced=F.count_if(null_as_true(F.col("difference") != 0)),
    )
    checks = [
        Check(
            "bill_count",
            "Bills more or fewer than accepted usage",
            abs_difference("bills", "accepted"),
        ),
        Check("line_count", "Bills without six lines", "incomplete"),
        Check("line_sums", "Bills that are not the sum of their lines", "unbalanced"),
    ]
    return build_report(
        [rollup_metrics, row_count(bills, "bills"), row_count(usage, "accepted")],
        checks,
    )


def validate_variances(reconciled: DataFrame, expected: DataFrame) -> DataFrame:
    """Check that the reconciled bill count and total match the rating output, and that each bill has a variance."""
    total_amount = F.sum("expected_delivery_charge_unrounded")
    metrics = [
        measure(
            reconciled,
            bills=F.count("*"),
            variances=F.count("billing_variance_unrounded"),
            amount=total_amount,
        ),
        measure(expected, rated_bills=F.count("*"), rated_amount=total_amount),
    ]
    checks = [
        Check(
            "bill_count",
            "Bills more or fewer than were rated",
            abs_difference("bills", "rated_bills"),
        ),
        Check(
            "control_total",
            "Totals that differ from the rated one",
            is_distinct_from("amount", "rated_amount"),
        ),
        Check(
            "variances",
            "Bills without a variance",
            abs_difference("bills", "variances"),
        ),
    ]
    return build_report(metrics, checks)


def validate_summary(
    summary: DataFrame, reconciled: DataFrame, rules: Rules
) -> DataFrame:
    """Check that the summary's group, bill and exception counts match the reconciliation."""
    population_metrics = outputs.compute_population_metrics(reconciled, rules)
    return build_report(
        [outputs.compute_summary_metrics(summary), population_metrics],
        outputs.build_summary_checks(),
    )


def validate_parity(
    sql_bills: DataFrame, main_bills: DataFrame, rules: Rules
) -> DataFrame:
    """Check that the SQL and main calculations produce the same bills and expected amounts."""
    return build_report(
        [outputs.compute_parity_metrics(sql_bills, main_bills, rules)],
        outputs.build_parity_checks(),
    )


def validate_closes(closes: DataFrame, histories: DataFrame) -> DataFrame:
    """Check that each billing month's movements sum to the totals of its latest bill versions."""
    movements = closes.select(
        "billing_month",
        *[F.col(column).alias(name) for column, name in MOVEMENT_COLUMNS.items()]
    )
    latest_bills = histories.filter("is_latest").select(
        "after.billing_month", "after.expected", "after.billed"
    )
    compared = check_control_total(
        movements, latest_bills.toDF(*movements.columns), ["billing_month"]
    )
    metrics = measure(compared, unbalanced=F.count_if(F.col("difference") != 0))
    return build_report(
        [metrics],
        [
            Check(
                "movements",
                "Revenues that are not the sum of their movements",
                "unbalanced",
            )
        ],
    )


def validate_corrections(
    entries: DataFrame, bills: DataFrame, rules: Rules
) -> DataFrame:
    """Check that each bill's variance would be within tolerance once its correction entries are posted."""
    variances = bills.select(
        "consumption_id", F.col("billing_variance_unrounded").alias("amount")
    )
    residuals = (
        union_by_name(variances, entries)
        .groupBy("consumption_id")
        .agg(F.sum("amount").alias("variance"))
    )
    metrics = measure(
        residuals, still_wrong=F.count_if(~is_within_tolerance("variance", rules))
    )
    return build_report(
        [metrics],
        [Check("corrected_bills", "Bills that would still need review", "still_wrong")],
    )
