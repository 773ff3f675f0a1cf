"""Root cause analysis: detect the billed lines that violate each rule, and assign one root cause per bill.

Redelivered records are deduplicated last, after filtering to the failing lines or after a join has co-located them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.money import QUANTITY_TOTAL_TYPE
from gridtally.operators import rating, root_causes
from gridtally.operators.records import current_usage, once
from gridtally.plans import stages
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.sources.tables import Tables

_LINE_COLUMNS = ("system_line_id", "consumption_id", "component_name")
_APPLIED_PRICE_COLUMNS = ("applied_price_category_code", "applied_price_year")


def align_billed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each billed line to its expected category, price year, quantity, rate and charge."""
    return once(_get_aligned_lines(Tables(spark, data_dir)))


def detect_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all billed lines for components charged more than once on the same bill."""
    lines = Tables(spark, data_dir).billed_lines.select(
        *_LINE_COLUMNS, "system_charge_unrounded"
    )
    return root_causes.detect_duplicate_lines(lines)


def detect_wrong_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed lines whose applied price year differs from the effective price year."""
    lines = root_causes.detect_wrong_version(
        _get_aligned_lines(Tables(spark, data_dir))
    )
    year_columns = ("applied_price_year", "expected_price_year")
    rate_columns = ("system_delivery_price", "expected_delivery_price")
    return once(lines, *_LINE_COLUMNS, *year_columns, *rate_columns)


def detect_wrong_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed lines whose applied price category differs from the connection's category."""
    lines = root_causes.detect_wrong_category(
        _get_aligned_lines(Tables(spark, data_dir))
    )
    return once(
        lines,
        *_LINE_COLUMNS,
        "applied_price_category_code",
        "expected_price_category_code",
        "system_charge_unrounded"
    )


def detect_wrong_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed charges whose billed day count differs from the usage record."""
    tables = Tables(spark, data_dir)
    lines = root_causes.detect_wrong_days(
        tables.billed_lines, current_usage(tables.usage)
    )
    typed_lines = lines.withColumn(
        "excess_days", F.col("excess_days").cast(QUANTITY_TOTAL_TYPE)
    )
    return once(
        typed_lines,
        "system_line_id",
        "consumption_id",
        "system_quantity",
        "icp_days",
        "excess_days",
    )


def detect_calculation_error(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the billed lines whose charge differs from billed quantity times billed rate."""
    lines = root_causes.detect_calculation_error(
        Tables(spark, data_dir).billed_lines, rules
    )
    return once(
        lines,
        *_LINE_COLUMNS,
        "system_charge_unrounded",
        "recalculated_charge",
        "difference"
    )


def detect_wrong_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed lines whose rate differs from the approved rate, indicating a rate table entry error."""
    tables = Tables(spark, data_dir)
    lines = root_causes.detect_wrong_rate(tables.billed_lines, tables.prices)
    return once(
        lines,
        *_LINE_COLUMNS,
        *_APPLIED_PRICE_COLUMNS,
        "system_delivery_price",
        "scheduled_price",
        "rate_effect"
    )


def detect_missing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the components missing from issued bills, with the expected charge for each."""
    tables = Tables(spark, data_dir)
    missing_lines = root_causes.detect_missing_lines(
        tables.billed_lines, stages.rated_bills(tables)
    )
    bill_columns = ("consumption_id", "retailer_id", "billing_month")
    return missing_lines.select(
        *bill_columns, "component_name", "quantity", "expected_charge_unrounded"
    )


def detect_wrong_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statements whose retailer differs from the connection register. Variances do not reveal this error."""
    tables = Tables(spark, data_dir)
    bills = rating.get_billable_usage(tables.usage, tables.connections)
    return root_causes.detect_wrong_retailer(tables.statements, bills).select(
        "consumption_id",
        "icp_id",
        "billing_month",
        "retailer_id",
        "billed_retailer_id",
        "system_billed_amount",
    )


def classify_root_cause(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each issued bill one root cause from its lines, using a fixed precedence and no audit labels."""
    tables = Tables(spark, data_dir)
    return root_causes.classify_root_cause(
        tables.billed_lines, stages.rated_bills(tables), rules
    )


def _get_aligned_lines(tables: Tables) -> DataFrame:
    charge_columns = (
        "system_quantity",
        "system_delivery_price",
        "system_charge_unrounded",
    )
    lines = tables.billed_lines.select(
        *_LINE_COLUMNS, *_APPLIED_PRICE_COLUMNS, *charge_columns
    )
    return root_causes.align_billed_lines(lines, stages.rated_bills(tables))
