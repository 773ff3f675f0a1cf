"""Rating: calculate expected bills and their charge lines from usage."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.components import QUANTITY_COLUMNS
from gridtally.functions.readings import PERIOD_COLUMNS
from gridtally.operators import rating
from gridtally.plans import stages
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import materialize
from gridtally.sources.outputs import OutputFolder
from gridtally.sources.tables import Tables
from gridtally.suites import billing


def charge_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each bill's current usage into six chargeable quantities, with its retailer, category and region."""
    tables = Tables(spark, data_dir)
    quantities = rating.explode_charge_quantities(
        rating.get_billable_usage(tables.usage, tables.connections)
    )
    attribute_columns = [
        column for column in rating.BILL_ATTRIBUTES if column != "price_year"
    ]
    return quantities.select(
        *attribute_columns, "component_name", "quantity", "quantity_unit"
    )


def expected_billing_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate six charge lines per bill from current usage, at the rates effective on the period start date."""
    return rating.rate_lines(stages.rated_bills(Tables(spark, data_dir))).select(
        *rating.EXPECTED_LINE_COLUMNS
    )


def calculate_expected_billing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rate all usage, write the expected lines and bills, and return the bills.

    The ten rating checks run on the written data; the output is published only if they all pass.
    """
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "calculate_expected_billing")
    folder.begin()
    bills = folder.write(stages.build_bill_output(stages.rated_bills(tables)))
    lines = folder.write(
        stages.build_line_output(rating.attach_rates(bills, tables.prices))
    )
    folder.publish_if_valid(billing.validate_billing(lines, bills, tables.usage, rules))
    return bills.select(*rating.EXPECTED_BILL_COLUMNS)


def validate_billing(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the ten rating checks on completeness, prices, units and arithmetic, without publishing bills."""
    tables = Tables(spark, data_dir)
    required_columns = (
        "consumption_id",
        "price_category_code",
        *PERIOD_COLUMNS,
        *QUANTITY_COLUMNS,
    )
    usage = materialize(
        rating.get_billable_usage(tables.usage, tables.connections).select(
            *required_columns
        )
    )
    bills = rating.add_bill_totals(rating.attach_rates(usage, tables.prices))
    return billing.validate_billing(
        rating.rate_lines(bills), bills, tables.usage, rules
    )
