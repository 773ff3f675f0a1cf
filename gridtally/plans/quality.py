"""Data quality: the input validation suite and individual checks that return their violations."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.components import BAND_COLUMNS, COMPONENT_NAMES, ZERO_RATED
from gridtally.functions.charges import is_fixed_charge
from gridtally.functions.logic import null_as_true
from gridtally.functions.money import QUANTITY_TOTAL_TYPE, exceeds_tolerance
from gridtally.functions.readings import PERIOD_COLUMNS
from gridtally.operators import coverage, quality
from gridtally.operators.reconciliation import (
    STATEMENT_AMOUNTS,
    find_statement_rollup_mismatches,
)
from gridtally.operators.records import once, union_by_name
from gridtally.plans import stages
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import run_concurrently
from gridtally.sources.outputs import Output, OutputFolder
from gridtally.sources.tables import Tables
from gridtally.suites import inputs

_USAGE_VERSION_KEY = ("consumption_id", "received_at")
_UNIQUE_KEYS = {
    "icp_master": "icp_id",
    "monthly_consumption": "consumption_id",
    "system_billing": "consumption_id",
    "system_billing_detail": "system_line_id",
}

# Columns that must be non-null for a billed line to be auditable.
_AUDITABLE_COLUMNS = (
    "retailer_id",
    "applied_price_category_code",
    "applied_price_year",
    "system_component_code",
    "system_quantity",
    "system_delivery_price",
    "system_charge_unrounded",
)


def validate_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the fifteen checks on retailers, connections and usage, and write the report for auditing.

    The output folder's status lists any failed checks so that downstream stages can fail fast.
    """
    folder = OutputFolder.of(spark, out_dir, "validate_inputs")
    folder.begin()
    return folder.publish_if_valid(stages.input_checks(Tables(spark, data_dir), rules))


def explain_input_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List every key, value and month that fails an input check so that the data can be fixed.

    Writes and returns all violations. Also writes a report of the fifteen checks with the first violation of each.
    """
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "explain_input_failures")
    folder.begin()
    violations = inputs.find_input_violations(
        tables.retailers, tables.connections, tables.usage, tables.prices, rules
    )
    stored_violations = folder.write(Output("offenders", violations))
    folder.publish_if_valid(inputs.build_violation_report(stored_violations, rules))
    return stored_violations


def check_control_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check billed lines for completeness against monthly statement control totals for bills, lines and amount."""
    tables = Tables(spark, data_dir)
    lines = tables.billed_lines.withColumn("is_fixed", is_fixed_charge())
    bill_counts = lines.groupBy("billing_month").agg(
        F.count_distinct("consumption_id").alias("bills")
    )
    line_totals = (
        once(
            lines,
            "system_line_id",
            "billing_month",
            "is_fixed",
            "system_charge_unrounded",
        )
        .groupBy("billing_month")
        .agg(
            F.count("*").alias("lines"),
            F.count_if("is_fixed").alias("fixed_lines"),
            F.sum("system_charge_unrounded").alias("amount"),
        )
    )
    control_totals = (
        once(tables.statements, "consumption_id", "billing_month", *STATEMENT_AMOUNTS)
        .groupBy("billing_month")
        .agg(
            F.count("*").alias("bills"),
            F.sum("system_line_count").alias("lines"),
            F.count("*").alias("fixed_lines"),
            F.sum("system_billed_amount_unrounded").alias("amount"),
        )
    )
    return quality.check_control_total(
        union_by_name(bill_counts, line_totals), control_totals, ["billing_month"]
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the connection register, usage, statements and billed lines."""
    tables = Tables(spark, data_dir)

    def find_duplicates(table: str, key: str) -> DataFrame:
        return quality.check_unique(tables.read(table), [key]).withColumnRenamed(
            key, "key_value"
        )

    violations = run_concurrently(
        spark,
        *[partial(find_duplicates, table, key) for table, key in _UNIQUE_KEYS.items()],
    )
    return _union_with_labels("table_name", dict(zip(_UNIQUE_KEYS, violations)))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List connections, usage and billed lines whose foreign key has no matching retailer or connection."""
    tables = Tables(spark, data_dir)

    def find_orphans(
        child: DataFrame, key: str, parent: DataFrame, foreign_key: str
    ) -> DataFrame:
        return (
            quality.check_references(child, parent, [foreign_key])
            .groupBy(
                F.col(key).alias("child_key"), F.col(foreign_key).alias("missing_value")
            )
            .agg(F.count("*").alias("row_count"))
        )

    violations = {
        "icp_master": find_orphans(
            tables.connections, "icp_id", tables.retailers, "retailer_id"
        ),
        "monthly_consumption": find_orphans(
            tables.usage, "consumption_id", tables.connections, "icp_id"
        ),
        "system_billing_detail": find_orphans(
            tables.billed_lines, "system_line_id", tables.connections, "icp_id"
        ),
    }
    return _union_with_labels("child_table", violations)


def check_common_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List categories in the connection register that have no prices in one or more price years."""
    tables = Tables(spark, data_dir)
    category_column = "price_category_code"
    categories = tables.connections.groupBy(category_column).agg(
        F.count_distinct("icp_id").alias("connection_count")
    )
    unpriced = quality.check_common_domain(
        categories, category_column, tables.prices, "price_year"
    )
    missing_years = F.array_join(F.col("missing_from").cast("array<string>"), ",")
    return unpriced.select(
        category_column, "connection_count", missing_years.alias("missing_years")
    )


def check_functional_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List categories in the connection register that map to more than one (connection group, control type) pair."""
    variants = quality.check_functional_dependency(
        Tables(spark, data_dir).connections,
        "price_category_code",
        ["connection_group", "control_type"],
        "icp_id",
    )
    return variants.withColumnsRenamed(
        {"record_count": "connection_count", "variant_count": "pair_count"}
    )


def check_value_set(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List missing or unexpected billing months in usage and component names in billed lines."""
    tables = Tables(spark, data_dir)
    violations = {
        "billing_month": quality.check_value_set(
            tables.usage, "billing_month", rules.months
        ),
        "component_name": quality.check_value_set(
            tables.billed_lines, "component_name", COMPONENT_NAMES
        ),
    }
    return _union_with_labels("column_name", violations)


def check_group_cardinality(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List connections without the expected number of months and bills without exactly six lines."""
    tables = Tables(spark, data_dir)

    def check_counts(
        df: DataFrame, key: str, expected: int, member_column: str
    ) -> DataFrame:
        return quality.check_group_cardinality(
            df, [key], expected, member_column
        ).withColumnRenamed(key, "group_key")

    violations = {
        "months_per_connection": check_counts(
            tables.usage, "icp_id", len(rules.months), "billing_month"
        ),
        "lines_per_bill": check_counts(
            tables.billed_lines,
            "consumption_id",
            len(COMPONENT_NAMES),
            "system_line_id",
        ),
    }
    return _union_with_labels("check_name", violations)


def check_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unbilled usage (``left_only``) and issued bills with no matching usage (``right_only``)."""
    tables = Tables(spark, data_dir)
    return quality.check_key_coverage(
        tables.usage, tables.billed_lines, ["consumption_id"]
    )


def check_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """List usage versions whose day count does not match their billing period."""
    violations = quality.check_day_count(
        Tables(spark, data_dir).usage, *PERIOD_COLUMNS, "icp_days"
    )
    return once(
        violations, *_USAGE_VERSION_KEY, *PERIOD_COLUMNS, "icp_days", "calculated_days"
    )


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """List usage versions with a negative quantity in any time band."""
    violations = quality.check_non_negative(Tables(spark, data_dir).usage, BAND_COLUMNS)
    violations_with_kwh = violations.withColumn(
        "negative_kwh", F.col("negative_sum").cast(QUANTITY_TOTAL_TYPE)
    )
    return once(
        violations_with_kwh, *_USAGE_VERSION_KEY, "negative_cells", "negative_kwh"
    )


def check_row_identity(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List usage versions whose time bands do not sum to the total, flagging those beyond the rounding tolerance."""
    violations = quality.check_row_identity(
        Tables(spark, data_dir).usage, list(map(F.col, BAND_COLUMNS)), "total_kwh"
    )
    return violations.select(
        *_USAGE_VERSION_KEY,
        F.col("term_sum").cast(QUANTITY_TOTAL_TYPE).alias("band_sum"),
        "total_kwh",
        F.col("difference").cast(QUANTITY_TOTAL_TYPE),
        null_as_true(exceeds_tolerance("difference", rules.band_tolerance)).alias(
            "beyond_tolerance"
        ),
    ).distinct()


def check_constant(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List records without the required ``data_origin`` and zero-rated lines with a non-zero price or charge."""
    tables = Tables(spark, data_dir)

    def count_violations(
        df: DataFrame, key: str, expected: Mapping[str, object]
    ) -> DataFrame:
        by_record = quality.check_constant(df, expected).groupBy(
            F.col(key).alias("record_key"), "column_name"
        )
        return by_record.agg(F.count("*").alias("row_count"))

    origin = {"data_origin": rules.data_origin}
    zero_charge = {"system_delivery_price": 0, "system_charge_unrounded": 0}
    zero_rated = tables.billed_lines.filter(F.col("component_name") == ZERO_RATED.name)
    violations = {
        "retailer_master": count_violations(tables.retailers, "retailer_id", origin),
        "icp_master": count_violations(tables.connections, "icp_id", origin),
        "monthly_consumption": count_violations(tables.usage, "consumption_id", origin),
        "system_billing_detail": count_violations(
            zero_rated, "system_line_id", zero_charge
        ),
    }
    return _union_with_labels("table_name", violations)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List billed lines with a null in any column required for auditing."""
    violations = quality.check_not_null(
        Tables(spark, data_dir).billed_lines, _AUDITABLE_COLUMNS
    )
    return once(
        violations,
        "system_line_id",
        "consumption_id",
        "component_name",
        "missing_columns",
    )


def check_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bills whose statement does not exactly match the sum of their billed lines."""
    tables = Tables(spark, data_dir)
    return find_statement_rollup_mismatches(tables.billed_lines, tables.statements)


def check_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bills whose fixed-charge days differ from the connection's actual active days."""
    tables = Tables(spark, data_dir)
    return coverage.check_active_days(
        tables.usage, tables.connections, tables.billed_lines
    )


def billing_period_gaps(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List date ranges in which an active connection has no usage period and is therefore unbilled."""
    tables = Tables(spark, data_dir)
    return coverage.find_billing_period_gaps(tables.usage, tables.connections, rules)


def billing_period_overlaps(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List date ranges in which a connection's usage periods overlap and may be double-billed."""
    return coverage.find_billing_period_overlaps(Tables(spark, data_dir).usage, rules)


def _union_with_labels(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    return union_by_name(
        *[
            df.select(F.lit(label).alias(label_column), "*")
            for label, df in dfs_by_label.items()
        ]
    )
