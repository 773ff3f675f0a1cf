"""Jobs that query the independent SQL views and cross-check them against the main calculation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import reconciliation
from gridtally.plans import stages
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import run_concurrently, materialize
from gridtally.sources.outputs import OutputFolder
from gridtally.sources.tables import Tables
from gridtally.suites import outputs
from gridtally.views import register_views, view


def validate_sql_workflow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute the billing in SQL and write a report of eight parity checks against the main calculation."""
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "validate_sql_workflow")
    folder.begin()
    views, reconciled = run_concurrently(
        spark,
        partial(register_views, tables, rules, stored=["sql_expected_bills"]),
        partial(
            materialize,
            stages.get_reconciled_bills(tables, rules).select(*outputs.PARITY_COLUMNS),
        ),
    )
    return folder.publish_if_valid(
        outputs.validate_sql_parity(views, reconciled, rules)
    )


def compare_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bill's expected charge between SQL (left) and the main calculation (right)."""
    tables = Tables(spark, data_dir)
    return reconciliation.compare_results(
        view(tables, "sql_expected_bills"),
        stages.rated_bills(tables),
        ["consumption_id"],
        "expected_delivery_charge_unrounded",
        ("sql_amount", "main_amount"),
    )


def sql_expected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected charge lines in SQL for usage whose billing period falls within a single price year."""
    return view(Tables(spark, data_dir), "sql_expected_lines")


def sql_expected_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bill's expected total in SQL."""
    return view(Tables(spark, data_dir), "sql_expected_bills")


def sql_data_quality(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count violations of seven data quality rules in SQL, as an independent check of the inputs."""
    return view(Tables(spark, data_dir), "sql_data_quality", rules)


def sql_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile expected and billed totals in SQL for the bills that have both."""
    return view(Tables(spark, data_dir), "sql_reconciliation", rules)


def sql_monthly_performance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute revenue, variance and billing accuracy per month in SQL."""
    return view(Tables(spark, data_dir), "sql_monthly_performance", rules)


def sql_retailer_performance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute revenue, exceptions and exposure per retailer in SQL."""
    return view(Tables(spark, data_dir), "sql_retailer_performance", rules)
