"""Column expressions for calculating bill charges from quantities and rates, and validating billed lines.

A bill's rates are stored as an array in ``COMPONENTS`` order, so a component's rate is looked up by index.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.components import COMPONENT_NAMES, COMPONENTS, FIXED, Component
from gridtally.functions.logic import is_true
from gridtally.functions.money import (
    MONEY_TYPE,
    QUANTITY_TYPE,
    exceeds_tolerance,
    cast_money,
)

_QUANTITY_EXPRS = tuple(
    f"CAST({component.usage_column} AS {QUANTITY_TYPE})" for component in COMPONENTS
)


def quantity_array() -> Column:
    """Return the bill's quantities (days and kWh) as an array in ``COMPONENTS`` order."""
    return F.expr(f"array({', '.join(_QUANTITY_EXPRS)})")


def get_component_rate(component: Component, rates_col: str = "rates") -> Column:
    """Return a component's billing rate from the array column ``rates_col``."""
    return F.col(rates_col)[COMPONENTS.index(component)]


def bill_charge(rates_col: str = "rates") -> Column:
    """Return the exact sum of quantity times rate over components that have both, or null if none do."""
    factors = [
        (quantity, f"{rates_col}[{position}]")
        for position, quantity in enumerate(_QUANTITY_EXPRS)
    ]
    has_charge_sql = " OR ".join(
        f"({quantity} IS NOT NULL AND {rate} IS NOT NULL)" for quantity, rate in factors
    )
    total_sql = " + ".join(
        f"coalesce({quantity} * {rate}, 0)" for quantity, rate in factors
    )
    return F.expr(
        f"CASE WHEN {has_charge_sql} THEN CAST({total_sql} AS {MONEY_TYPE}) END"
    )


def component_position() -> Column:
    """Return the zero-based index of the line's component in ``COMPONENTS``, or null for an unknown name."""
    branches = " ".join(
        f"WHEN '{name}' THEN {position}"
        for position, name in enumerate(COMPONENT_NAMES)
    )
    return F.expr(f"CASE component_name {branches} END")


def is_known_component() -> Column:
    """Check whether ``component_name`` exactly matches one of the six components."""
    return F.col("component_name").isin(*COMPONENT_NAMES)


def is_fixed_charge() -> Column:
    """Check whether the line is the fixed daily charge."""
    return F.col("component_name") == FIXED.name


def recalculated_charge() -> Column:
    """Recalculate a line's charge as its billed quantity times its billed rate."""
    return F.col("system_quantity") * F.col("system_delivery_price")


def arithmetic_difference() -> Column:
    """Return a line's billed charge minus its recalculated charge."""
    return cast_money(F.col("system_charge_unrounded") - recalculated_charge())


def has_calculation_error(tolerance: Decimal) -> Column:
    """Check whether billed and recalculated charges differ by more than ``tolerance``; false if either is null."""
    return is_true(exceeds_tolerance(arithmetic_difference(), tolerance))
