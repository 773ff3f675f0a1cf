"""Billing exception analysis: financial impact, prioritisation and variance decomposition."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.models import fault_patterns
from gridtally.operators import investigation, reporting, work_queue
from gridtally.plans import stages
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import checkpoint, materialize
from gridtally.sources.tables import Tables


def issue_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise exception count, net variance and absolute impact by root cause, with a grand total."""
    return reporting.issue_summary(
        stages.get_diagnosed_exceptions(Tables(spark, data_dir), rules)
    )


def exception_breakdown(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a cube of exception counts and over- and under-billing for the investigation dashboard."""
    exceptions = work_queue.prioritise_exceptions(
        stages.get_diagnosed_exceptions(Tables(spark, data_dir), rules), rules
    )
    cube_input = exceptions.select(
        *reporting.BREAKDOWN_DIMENSIONS, "icp_id", "billing_variance"
    )
    return reporting.build_exception_cube(checkpoint(cube_input))


def investigation_priorities(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank retailers and root causes by financial exposure to prioritise investigation."""
    tables = Tables(spark, data_dir)
    return investigation.rank_investigation_priorities(
        stages.get_diagnosed_exceptions(tables, rules), tables.retailers
    )


def repeat_exception_runs(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find connections that are misbilled with the same root cause in consecutive months."""
    return investigation.find_consecutive_exceptions(
        stages.get_diagnosed_exceptions(Tables(spark, data_dir), rules), rules
    )


def exception_drilldown(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare expected and billed charges by component for the largest exceptions per retailer and month."""
    tables = Tables(spark, data_dir)
    top_exceptions = investigation.get_largest_exceptions(
        stages.get_reconciled_bills(tables, rules), rules
    )
    header_columns = ("retailer_id", "billing_month", "bill_rank", "billing_variance")
    cases = _materialize_cases(
        top_exceptions,
        *header_columns,
        "match_status",
        "price_category_code",
        "price_year"
    )
    return investigation.exception_drilldown(cases, tables.billed_lines, rules)


def variance_decomposition(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Split each exception's variance into quantity, rate, arithmetic, extra, missing and statement amounts."""
    tables = Tables(spark, data_dir)
    cases = _materialize_cases(
        investigation.filter_exceptions_with_variance(
            stages.get_reconciled_bills(tables, rules)
        )
    )
    return investigation.decompose_variance(cases, tables.billed_lines)


def discover_fault_patterns(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group unexplained exceptions into fault patterns as candidates for new root cause rules."""
    tables = Tables(spark, data_dir)
    unexplained = fault_patterns.filter_unexplained_exceptions(
        stages.get_diagnosed_exceptions(tables, rules)
    )
    measures = (
        "expected_delivery_charge_unrounded",
        "billing_variance",
        "absolute_variance",
        "variance_direction",
    )
    cases = _materialize_cases(
        unexplained,
        "icp_id",
        "billing_month",
        "match_status",
        "validation_status",
        *measures
    )
    signatures = fault_patterns.with_fault_signatures(
        cases, tables.billed_lines, tables.usage, rules
    )
    return fault_patterns.summarise_fault_patterns(signatures)


def _materialize_cases(bills: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize the bills under investigation so a small set can be joined without shuffling all billed lines."""
    return materialize(bills.select(*investigation.CASE_COLUMNS, *extra_columns))
