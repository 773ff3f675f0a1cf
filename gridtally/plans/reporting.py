"""Management reporting: revenue, accuracy and exposure metrics, and data profiles for the overview dashboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import profiles, reporting
from gridtally.operators.records import once
from gridtally.plans import stages
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import checkpoint, run_concurrently, materialize
from gridtally.sources.outputs import OutputFolder
from gridtally.sources.tables import Tables
from gridtally.suites import outputs


def prepare_reporting_outputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarise the reconciliation by month, retailer and category, with a grand total, in one DataFrame.

    Writes the three summaries and the price impact. The output is published only if all ten checks pass.
    """
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "prepare_reporting_outputs")
    folder.begin()
    bills, price_impact = run_concurrently(
        spark,
        partial(
            materialize,
            stages.get_reconciled_bills(tables, rules).select(
                *reporting.SUMMARISED_COLUMNS
            ),
        ),
        partial(
            folder.write,
            stages.build_impact_output(stages.get_bill_price_impacts(tables, rules)),
        ),
    )
    summary = checkpoint(
        reporting.compute_performance_by_level(
            reporting.revenue_cells(bills, rules=rules)
        )
    )
    report = outputs.validate_reports(price_impact, summary, bills, rules)
    folder.publish_if_valid(report, always=stages.build_summary_outputs(summary))
    return summary


def validate_reports(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the ten checks that reconcile the summaries and price impact with the bills, without writing output."""
    tables = Tables(spark, data_dir)
    bills = materialize(
        stages.get_reconciled_bills(tables, rules).select(*reporting.SUMMARISED_COLUMNS)
    )
    summary = reporting.compute_performance_by_level(
        reporting.revenue_cells(bills, rules=rules)
    )
    return outputs.validate_reports(
        stages.get_bill_price_impacts(tables, rules), summary, bills, rules
    )


def monthly_performance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report expected revenue, billed revenue and the number of bills that need review by month."""
    bills = stages.get_reconciled_bills(Tables(spark, data_dir), rules)
    return reporting.compute_performance(bills, reporting.LEVELS["month"], rules)


def retailer_performance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report revenue, accuracy and exposure by retailer, as recorded in the connection register."""
    bills = stages.get_reconciled_bills(Tables(spark, data_dir), rules)
    return reporting.compute_performance(bills, reporting.LEVELS["retailer"], rules)


def category_performance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report revenue, accuracy and exposure by price category, as recorded in the connection register."""
    bills = stages.get_reconciled_bills(Tables(spark, data_dir), rules)
    return reporting.compute_performance(bills, reporting.LEVELS["category"], rules)


def headline_kpis(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report revenue, accuracy and exposure across all bills in a single row."""
    return reporting.compute_performance(
        stages.get_reconciled_bills(Tables(spark, data_dir), rules), rules=rules
    )


def revenue_trend(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each retailer's monthly expected revenue with month-over-month and year-over-year comparisons."""
    return reporting.compute_revenue_trend(
        stages.rated_bills(Tables(spark, data_dir)), rules
    )


def revenue_by_rate_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split expected revenue into retained network revenue and pass-through transmission and other costs."""
    tables = Tables(spark, data_dir)
    return reporting.split_revenue_by_rate_part(
        stages.rated_bills(tables), tables.prices
    )


def retailer_invoices(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build each retailer's monthly invoice from valid usage, with one line per rate."""
    tables = Tables(spark, data_dir)
    return reporting.build_retailer_invoices(
        stages.get_valid_bills(tables, rules), tables.prices
    )


def unbilled_ageing(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build an ageing report by retailer for usage with no statement, showing revenue at risk of going unbilled."""
    tables = Tables(spark, data_dir)
    return reporting.compute_unbilled_ageing(
        stages.rated_bills(tables), tables.statements, rules
    )


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of billed charges by month and component to detect distribution shifts in a billing run."""
    group_keys = ("billing_month", "component_name")
    charge_column = "system_charge_unrounded"
    lines = once(
        Tables(spark, data_dir).billed_lines,
        "system_line_id",
        *group_keys,
        charge_column
    )
    quantiles = profiles.estimate_quantiles(
        lines, group_keys, charge_column, [5, 50, 95, 99]
    )
    return quantiles.withColumnsRenamed({"row_count": "line_count", "value": "charge"})


def approx_billed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct billed connection and bill counts by retailer and month, with subtotals and a grand total."""
    grouping_sets = {
        "retailer_month": ("retailer_id", "billing_month"),
        "retailer": ("retailer_id",),
        "month": ("billing_month",),
        "total": (),
    }
    count_columns = {"connection_count": "icp_id", "bill_count": "consumption_id"}
    return profiles.estimate_distinct_counts(
        Tables(spark, data_dir).billed_lines, grouping_sets, count_columns
    )
