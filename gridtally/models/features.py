"""Feature extraction from billed lines, shared by the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.components import COMPONENTS, Component
from gridtally.functions.charges import arithmetic_difference, is_known_component
from gridtally.functions.slots import (
    DISTINCT_LINES_PREDICATE,
    aggregate_per_slot,
    with_slots,
)


def aggregate_billed_components(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate lines by ``keys`` into per-component arrays of billed values, plus the applied year and category.

    Unlike the rules, the models normalise case and whitespace, since an auditor would ignore those differences.
    """
    normalised_name = F.when(is_known_component(), F.col("component_name")).otherwise(
        F.initcap(F.trim("component_name"))
    )
    is_unknown_component = F.isnotnull("other_name")
    amounts = {
        "arithmetic": arithmetic_difference(),
        "foreign_charge": F.when(
            is_unknown_component, F.col("system_charge_unrounded")
        ),
    }
    return (
        with_slots(lines.withColumn("component_name", normalised_name))
        .withColumns({name: amount.cast("double") for name, amount in amounts.items()})
        .withColumn("slot", F.when(~is_unknown_component, F.col("slot")))
        .groupBy(*keys)
        .agg(
            aggregate_per_slot("double(max(system_quantity) {slot})").alias(
                "billed_quantities"
            ),
            aggregate_per_slot("double(max(system_delivery_price) {slot})").alias(
                "billed_rates"
            ),
            aggregate_per_slot("max(line_hash) {slot} IS NOT NULL").alias("is_billed"),
            aggregate_per_slot(DISTINCT_LINES_PREDICATE).alias("is_repeated"),
            F.max("applied_price_year").alias("applied_price_year"),
            F.max(_category_hash("applied_price_category_code")).alias(
                "applied_category_hash"
            ),
            F.bool_or(is_unknown_component).alias("has_foreign_line"),
            *[_sum_extremes(name).alias(name) for name in amounts],
        )
        .withColumn(
            "components_billed",
            F.expr(" + ".join(expand_per_component("int(is_billed[{i}])"))),
        )
    )


def has_category_mismatch() -> Column:
    """True if the applied category differs from the register's trimmed, upper-cased category."""
    return F.col("applied_category_hash") != _category_hash(
        F.upper(F.trim("price_category_code"))
    )


def expand_per_component(
    template: str, components: Sequence[Component] = COMPONENTS
) -> list[str]:
    """Render a SQL template for each component, replacing ``{i}`` with its array index."""
    return [template.format(i=COMPONENTS.index(component)) for component in components]


def _sum_extremes(amount_column: str) -> Column:
    """Add the most positive and most negative amounts. Unlike a plain sum, this is unaffected by duplicates."""
    return F.greatest(F.max(amount_column), F.lit(0.0)) + F.least(
        F.min(amount_column), F.lit(0.0)
    )


def _category_hash(category: Column | str) -> Column:
    """Hash a category to an integer for cheaper aggregation, preserving nulls."""
    return F.when(F.isnotnull(category), F.xxhash64(category))
