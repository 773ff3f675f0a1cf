"""Generate correcting entries for incorrect bills: reversals, replacement charges and statement adjustments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.logic import is_true
from gridtally.functions.money import cast_money, or_zero, total
from gridtally.operators.joins import lookup, prefilter
from gridtally.operators.rating import rate_lines
from gridtally.operators.records import once, union_by_name
from gridtally.operators.root_causes import COMPONENT_KEY, align_billed_lines
from gridtally.session import materialize

ENTRY_COLUMNS = (
    "consumption_id",
    "retailer_id",
    "billing_month",
    "entry_type",
    "component_name",
    "system_line_id",
    "quantity",
    "delivery_price",
    "amount",
)

# Maps each billed column to the expected column it must equal for the line to be correct.
_APPLIED_TO_EXPECTED_COLUMNS = {
    "applied_price_category_code": "expected_price_category_code",
    "applied_price_year": "expected_price_year",
    "system_quantity": "expected_quantity",
    "system_delivery_price": "expected_delivery_price",
    "system_charge_unrounded": "expected_charge_unrounded",
}


def correcting_entries(bills: DataFrame, lines: DataFrame) -> DataFrame:
    """Build correcting entries that exactly offset the variance of each given reconciled bill.

    For each component, keep the correct line with the lowest id. Emit a ``REVERSAL`` for every other line, a ``CHARGE``
    for each expected line with no retained line, and a ``STATEMENT`` entry if the statement differs from its line total.
    """
    bill_key = ["consumption_id"]
    line_columns = ("system_line_id", *COMPONENT_KEY, *_APPLIED_TO_EXPECTED_COLUMNS)
    billed_lines = lookup(
        once(prefilter(lines, bills, bill_key), *line_columns),
        bills.select(*bill_key),
        bill_key,
        "left_semi",
    )
    is_correct = F.forall(
        F.array(
            *[
                F.col(billed) == F.col(expected)
                for billed, expected in _APPLIED_TO_EXPECTED_COLUMNS.items()
            ]
        ),
        is_true,
    )
    checked_lines = materialize(
        align_billed_lines(billed_lines, bills).select(
            *line_columns, is_correct.alias("is_right")
        )
    )
    retained_lines = (
        checked_lines.filter("is_right")
        .groupBy(*COMPONENT_KEY)
        .agg(F.min("system_line_id").alias("system_line_id"))
    )

    def build_entry_columns(entry_type: str, amount: Column) -> list[Column]:
        return [
            F.col("consumption_id"),
            F.lit(entry_type).alias("entry_type"),
            cast_money(or_zero(amount)).alias("amount"),
        ]

    reversals = checked_lines.join(
        retained_lines, "system_line_id", "left_anti"
    ).select(
        *build_entry_columns("REVERSAL", -F.col("system_charge_unrounded")),
        "component_name",
        "system_line_id",
        F.col("system_quantity").alias("quantity"),
        F.col("system_delivery_price").alias("delivery_price"),
    )
    bill_attributes = ("retailer_id", "billing_month")
    pricing_columns = ("component_name", "quantity", "delivery_price")
    charges = rate_lines(bills).join(retained_lines, list(COMPONENT_KEY), "left_anti")
    line_totals = checked_lines.groupBy(*bill_key).agg(
        cast_money(total("system_charge_unrounded")).alias("charged")
    )
    statement_adjustment = or_zero("charged") - F.col("system_billed_amount_unrounded")
    return union_by_name(
        lookup(reversals, bills.select(*bill_key, *bill_attributes), bill_key),
        charges.select(
            *build_entry_columns("CHARGE", F.col("expected_charge_unrounded")),
            *bill_attributes,
            *pricing_columns,
        ),
        bills.join(line_totals, bill_key, "left")
        .select(
            *build_entry_columns("STATEMENT", statement_adjustment), *bill_attributes
        )
        .filter("amount != 0"),
    ).select(*ENTRY_COLUMNS)
