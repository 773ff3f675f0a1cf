"""Rating: calculate the expected charge for each bill.

Each bill stays a single row. It is enriched with its connection's attributes and then an array of the six effective
rates, so its total is a column expression. Charge lines are generated only for callers that need them, and are
never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.components import BAND_COLUMNS, COMPONENT_NAMES, COMPONENTS
from gridtally.functions.charges import bill_charge, is_known_component, quantity_array
from gridtally.functions.logic import is_true, string_array
from gridtally.functions.money import cents, round_to_5dp, cast_money, or_zero
from gridtally.functions.months import is_effective_on
from gridtally.operators.joins import broadcast_if_small, lookup
from gridtally.operators.records import current_usage, once, drop_superseded_usage

CONNECTION_ATTRIBUTES = ("retailer_id", "price_category_code", "region")

BILL_ATTRIBUTES = (
    "consumption_id",
    "icp_id",
    *CONNECTION_ATTRIBUTES,
    "billing_month",
    "billing_period_start",
    "billing_period_end",
    "icp_days",
    "price_year",
)
EXPECTED_BILL_COLUMNS = (
    *BILL_ATTRIBUTES,
    "expected_delivery_charge_unrounded",
    "component_count",
    "expected_delivery_charge",
)
# Stored bills keep their quantities so they can be repriced without rereading the usage.
STORED_BILL_COLUMNS = (*EXPECTED_BILL_COLUMNS, *BAND_COLUMNS)
EXPECTED_LINE_COLUMNS = (
    *BILL_ATTRIBUTES,
    "component_name",
    "quantity",
    "quantity_unit",
    "component_code",
    "delivery_price",
    "unit",
    "price_effective_for_period",
    "expected_charge_unrounded",
    "expected_charge_display",
)

# Maps each rate card array to its source column in the price schedule.
_RATE_CARD_ARRAYS = {
    "component_codes": "component_code",
    "rates": "delivery_price",
    "price_units": "unit",
}


def enrich_usage(
    usage: DataFrame,
    connections: DataFrame,
    attributes: Sequence[str] = CONNECTION_ATTRIBUTES,
) -> DataFrame:
    """Add the connection's ``attributes`` and ``known_connection`` to every usage row, matched or not.

    A bulk-supply connection can account for a large share of all usage; :func:`lookup` handles that skew.
    """
    connection_dim = once(connections, "icp_id", *attributes).withColumn(
        "known_connection", F.lit(True)
    )
    return lookup(usage, connection_dim, ["icp_id"]).withColumn(
        "known_connection", F.isnotnull("known_connection")
    )


def get_billable_usage(
    usage: DataFrame, connections: DataFrame, usage_subset: DataFrame | None = None
) -> DataFrame:
    """Return each bill's current usage with its connection's attributes, optionally limited to ``usage_subset``.

    Connections are joined first, which leaves the rows partitioned by bill for later joins.
    """
    if usage_subset is None:
        return current_usage(enrich_usage(usage, connections))
    return drop_superseded_usage(enrich_usage(usage_subset, connections), usage)


def rate_cards(prices: DataFrame, *extra_keys: str) -> DataFrame:
    """Build one rate card row per category and price year, with its effective dates and ``component_count``.

    ``rates``, ``component_codes`` and ``price_units`` are arrays in component order.
    """
    component_map = F.map_from_entries(
        F.collect_set(F.struct("component_name", F.struct(*_RATE_CARD_ARRAYS.values())))
    )
    return (
        prices.filter(is_known_component())
        .groupBy(
            *extra_keys,
            "price_category_code",
            "price_year",
            "effective_from",
            "effective_to",
        )
        .agg(
            component_map.alias("_by_name"),
            F.size(component_map).cast("long").alias("component_count"),
        )
        .withColumn(
            "_rows",
            F.transform(
                string_array(COMPONENT_NAMES),
                lambda name: F.try_element_at("_by_name", name),
            ),
        )
        .withColumns(
            {
                array: F.col(f"_rows.{column}")
                for array, column in _RATE_CARD_ARRAYS.items()
            }
        )
        .drop("_by_name", "_rows")
    )


def attach_rates(bills: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each bill to its category's rate card effective at the period start. Unmatched bills get nulls."""
    cards = rate_cards(prices).withColumnRenamed("price_category_code", "_category")
    join_condition = (
        F.col("price_category_code") == F.col("_category")
    ) & is_effective_on(F.col("billing_period_start"))
    return (
        bills.drop(*cards.columns)
        .join(broadcast_if_small(cards), join_condition, "left")
        .drop("_category")
    )


def add_bill_totals(priced_bills: DataFrame) -> DataFrame:
    """Add the bill's exact charge, that charge rounded once to cents, and the number of components priced."""
    total_exprs = {
        "expected_delivery_charge_unrounded": bill_charge(),
        "component_count": or_zero("component_count"),
    }
    rounded_charge = cents("expected_delivery_charge_unrounded")
    return priced_bills.withColumns(total_exprs).withColumn(
        "expected_delivery_charge", rounded_charge
    )


def rate_usage(
    usage: DataFrame,
    connections: DataFrame,
    prices: DataFrame,
    usage_subset: DataFrame | None = None,
) -> DataFrame:
    """Rate raw usage, returning one row per bill with its usage, connection, rates and expected charge."""
    return add_bill_totals(
        attach_rates(get_billable_usage(usage, connections, usage_subset), prices)
    )


def explode_charge_quantities(bills: DataFrame) -> DataFrame:
    """Explode each bill into six component rows (position, name, quantity, unit), keeping zero and null quantities."""
    labels = {
        "component_name": COMPONENT_NAMES,
        "quantity_unit": [component.quantity_unit for component in COMPONENTS],
    }
    lines = bills.select(
        "*", F.posexplode(quantity_array()).alias("component_position", "quantity")
    )
    return lines.withColumns(
        {
            name: F.get(string_array(values), "component_position")
            for name, values in labels.items()
        }
    )


def rate_lines(priced_bills: DataFrame) -> DataFrame:
    """Return six rated charge lines per bill, retaining the bill's columns.

    A period that extends past its price year is not prorated; its ``price_effective_for_period`` is false.
    """
    rate_exprs = {
        column: F.get(array, "component_position")
        for array, column in _RATE_CARD_ARRAYS.items()
    }
    lines = explode_charge_quantities(priced_bills).withColumns(rate_exprs)
    covers_period_end = F.isnull("effective_to") | (
        F.col("effective_to") >= F.col("billing_period_end")
    )
    has_rate = F.isnotnull("delivery_price")
    return lines.withColumns(
        {
            "price_year": F.when(has_rate, F.col("price_year")),
            "price_effective_for_period": is_true(has_rate & covers_period_end),
            "expected_charge_unrounded": cast_money(
                F.col("quantity") * F.col("delivery_price")
            ),
        }
    ).withColumn("expected_charge_display", round_to_5dp("expected_charge_unrounded"))
