"""Checks that validate published reports against the bills, and the main calculation against the SQL views."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.components import COMPONENTS
from gridtally.functions.logic import is_true, null_as_true
from gridtally.functions.money import exceeds_tolerance
from gridtally.operators.joins import BOTH, LEFT_ONLY, RIGHT_ONLY
from gridtally.operators.reconciliation import compare_results, needs_review
from gridtally.operators.reporting import LEVEL_COLUMNS, LEVELS
from gridtally.operators.scenarios import is_after_price_change
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.suites.report import Check, abs_difference, measure, build_report

# Reconciled bill columns required by the SQL parity checks.
PARITY_COLUMNS = (
    "consumption_id",
    *LEVELS["month"],
    "expected_delivery_charge_unrounded",
    "match_status",
    "validation_status",
)


def validate_reports(
    impact: DataFrame,
    summary: DataFrame,
    reconciled: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Check that the price impact and summary reports balance and cover the reconciled bills (P01 to P10)."""
    old_charge = F.col("charge_at_old_rates")
    new_charge = F.col("charge_at_new_rates")
    impact_residual = new_charge - old_charge - F.col("price_change_impact")
    revenue_residual = (
        F.col("system_billed_revenue")
        - F.col("expected_revenue")
        - F.col("net_billing_variance")
    )
    is_unbalanced_month = (F.col("level") == "month") & null_as_true(
        exceeds_tolerance(revenue_residual, rules.revenue_tolerance)
    )
    metrics = [
        compute_population_metrics(reconciled, rules),
        compute_summary_metrics(
            summary, unbalanced_months=F.count_if(is_unbalanced_month)
        ),
        measure(
            impact,
            impact_rows=F.count("*"),
            impact_months=F.size(
                F.collect_set(
                    F.when(is_after_price_change(rules), F.col("billing_month"))
                )
            ),
            unpriced=F.count_if(old_charge.isNull() | new_charge.isNull()),
            unbalanced_impacts=F.count_if(
                null_as_true(exceeds_tolerance(impact_residual, rules.impact_tolerance))
            ),
        ),
    ]
    checks = [
        Check(
            "P01",
            "Impact rows too many or too few",
            abs_difference("impact_rows", "bills_after_change"),
        ),
        Check(
            "P02",
            "Months absent from the impact",
            abs_difference("impact_months", len(rules.months_after_change)),
        ),
        Check("P03", "Impact rows without both charges", "unpriced"),
        Check("P04", "Impacts that are not new minus old", "unbalanced_impacts"),
        *build_summary_checks(),
        Check(
            "P10",
            "Months whose net variance is not billed minus expected",
            "unbalanced_months",
        ),
    ]
    return build_report(metrics, checks)


def validate_sql_parity(
    views: Mapping[str, DataFrame], reconciled: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check that the SQL ``views``, keyed by name, produce the same bills, amounts and exceptions (SQL01 to SQL08)."""
    sql_bills = views["sql_expected_bills"]
    metrics = [
        compute_parity_metrics(
            sql_bills, reconciled.filter(F.col("match_status") != RIGHT_ONLY), rules
        ),
        measure(
            reconciled,
            bills=F.count("*"),
            exceptions=F.count_if(needs_review()),
            month_groups=F.count_distinct(F.struct(*LEVELS["month"])),
        ),
        measure(
            sql_bills,
            incomplete=F.count_if(F.col("component_count") != len(COMPONENTS)),
        ),
        measure(
            views["sql_monthly_performance"],
            sql_reconciled=F.sum("bill_count"),
            sql_exceptions=F.sum("exception_count"),
            sql_months=F.count("*"),
        ),
        measure(views["sql_data_quality"], quality_failures=F.sum("failure_count")),
    ]
    checks = [
        *build_parity_checks(),
        Check("SQL04", "SQL bills without six components", "incomplete"),
        Check(
            "SQL05",
            "Reconciled bills more or fewer in SQL",
            abs_difference("sql_reconciled", "bills"),
        ),
        Check(
            "SQL06",
            "Exceptions more or fewer in SQL",
            abs_difference("sql_exceptions", "exceptions"),
        ),
        Check(
            "SQL07",
            "Monthly rows more or fewer in SQL",
            abs_difference("sql_months", "month_groups"),
        ),
        Check("SQL08", "Data-quality failures found in SQL", "quality_failures"),
    ]
    return build_report(metrics, checks)


def compute_population_metrics(reconciled: DataFrame, rules: Rules) -> DataFrame:
    """Count the bills, exceptions and groups that reports must match, independently of the reporting code."""
    group_counts = reconciled.groupBy(*LEVEL_COLUMNS).agg(
        F.count("*").alias("bills"), F.count_if(needs_review()).alias("exceptions")
    )
    return measure(
        group_counts,
        bills=F.sum("bills"),
        exceptions=F.sum("exceptions"),
        bills_after_change=F.sum(F.when(is_after_price_change(rules), F.col("bills"))),
        **{
            f"{level}_groups": F.count_distinct(F.struct(*keys))
            for level, keys in LEVELS.items()
        },
    )


def compute_summary_metrics(summary: DataFrame, **extra_metrics: Column) -> DataFrame:
    """Count the summary rows at each level, and sum the bill and exception counts at the month level."""
    is_month = F.col("level") == "month"
    return measure(
        summary,
        summarised_bills=F.sum(F.when(is_month, F.col("bill_count"))),
        summarised_exceptions=F.sum(F.when(is_month, F.col("exception_count"))),
        **{f"{level}_rows": F.count_if(F.col("level") == level) for level in LEVELS},
        **extra_metrics,
    )


def build_summary_checks() -> list[Check]:
    """Build checks P05 to P09, which use :func:`compute_summary_metrics` and :func:`compute_population_metrics`."""
    return [
        Check(
            "P05",
            "Monthly rows too many or too few",
            abs_difference("month_rows", "month_groups"),
        ),
        Check(
            "P06",
            "Retailer rows too many or too few",
            abs_difference("retailer_rows", "retailer_groups"),
        ),
        Check(
            "P07",
            "Category rows too many or too few",
            abs_difference("category_rows", "category_groups"),
        ),
        Check(
            "P08",
            "Bills that the months gain or lose",
            abs_difference("summarised_bills", "bills"),
        ),
        Check(
            "P09",
            "Exceptions that the months gain or lose",
            abs_difference("summarised_exceptions", "exceptions"),
        ),
    ]


def compute_parity_metrics(
    sql_bills: DataFrame, main_bills: DataFrame, rules: Rules
) -> DataFrame:
    """Count unmatched bills and expected amount mismatches between the SQL and main calculations."""
    aliases = ("sql_amount", "main_amount")
    compared = compare_results(
        sql_bills,
        main_bills,
        ["consumption_id"],
        "expected_delivery_charge_unrounded",
        aliases,
    )
    status = F.col("match_status")
    is_null_mismatch = F.isnull("sql_amount") != F.isnull("main_amount")
    is_mismatch = is_null_mismatch | is_true(
        exceeds_tolerance("absolute_difference", rules.parity_tolerance)
    )
    return measure(
        compared,
        sql_only=F.count_if(status == LEFT_ONLY),
        main_only=F.count_if(status == RIGHT_ONLY),
        disagreements=F.count_if((status == BOTH) & is_mismatch),
    )


def build_parity_checks() -> list[Check]:
    """Build checks SQL01 to SQL03, which use :func:`compute_parity_metrics`."""
    return [
        Check(
            "SQL01",
            "Expected bills more or fewer in SQL",
            abs_difference("sql_only", "main_only"),
        ),
        Check(
            "SQL02",
            "Bills in one calculation only",
            F.col("sql_only") + F.col("main_only"),
        ),
        Check("SQL03", "Bills whose expected amounts disagree", "disagreements"),
    ]
