"""Apply late-arriving and out-of-order changes (revised readings and register corrections) to bills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.logic import any_of, is_distinct_from
from gridtally.functions.money import cast_money
from gridtally.operators.joins import lookup
from gridtally.operators.rating import (
    CONNECTION_ATTRIBUTES,
    attach_rates,
    add_bill_totals,
)
from gridtally.operators.records import get_latest_records
from gridtally.sources import schemas

_TRACKED_COLUMNS = {
    "retailer": "retailer_id",
    "category": "price_category_code",
    "charge": "expected_delivery_charge_unrounded",
}
_RATED_COLUMNS = (
    *CONNECTION_ATTRIBUTES,
    "price_year",
    "component_count",
    "expected_delivery_charge_unrounded",
)


def aggregate_usage_receipts(usage: DataFrame) -> DataFrame:
    """Return each bill's latest usage row, with its distinct ``received_at`` timestamps in ``receipts``."""
    return _get_latest_reading(usage, F.collect_set("received_at"))


def merge_receipts(receipts: DataFrame) -> DataFrame:
    """Merge the :func:`aggregate_usage_receipts` output of several batches, which may overlap."""
    return _get_latest_reading(
        receipts, F.array_distinct(F.flatten(F.collect_list("receipts")))
    )


def _get_latest_reading(df: DataFrame, receipts: Column) -> DataFrame:
    reading = F.struct(
        *[column for column in schemas.USAGE.names if column != "consumption_id"]
    )
    history_columns = F.array_min("receipts").alias("first_received_at"), F.size(
        "receipts"
    ).cast("long").alias("version_count")
    return (
        df.groupBy("consumption_id")
        .agg(
            F.max_by(reading, "received_at").alias("reading"),
            receipts.alias("receipts"),
        )
        .select("consumption_id", "reading.*", *history_columns, "receipts")
    )


def get_latest_corrections(corrections: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest correction for each connection. Rows with a null ``changed_at`` are treated as oldest.

    Deletes are kept as tombstones, so an older correction that arrives late cannot restore the connection.
    """
    return get_latest_records(
        corrections, ["icp_id"], ["changed_at", "correction_id", *tie_breakers]
    )


def rerate_bills(
    stored_bills: DataFrame, corrections: DataFrame, prices: DataFrame
) -> DataFrame:
    """Re-rate and return the stored bills changed by corrections, with their previous values in ``before``.

    A deleted connection is treated as unknown. Bills of uncorrected connections are filtered out before rating.
    """
    attributes = [
        F.when(~F.col("is_delete"), F.col(column)).alias(column)
        for column in CONNECTION_ATTRIBUTES
    ]
    latest_corrections = get_latest_corrections(corrections).select(
        "icp_id", F.struct(*attributes).alias("corrected")
    )
    affected_bills = (
        lookup(stored_bills, latest_corrections, ["icp_id"], "inner")
        .withColumn("before", F.struct(*_RATED_COLUMNS))
        .withColumns(
            {column: F.col(f"corrected.{column}") for column in CONNECTION_ATTRIBUTES}
        )
    )
    rerated = add_bill_totals(attach_rates(affected_bills, prices)).select(
        *stored_bills.columns, "before"
    )
    return rerated.filter(
        any_of(
            is_distinct_from(column, f"before.{column}") for column in _RATED_COLUMNS
        )
    )


def adjustments(rerated: DataFrame) -> DataFrame:
    """Return before and after values for the re-rated bills whose retailer, category or charge changed."""
    before_after_exprs = [
        expr
        for name, column in _TRACKED_COLUMNS.items()
        for expr in (
            F.col(f"before.{column}").alias(f"{name}_before"),
            F.col(column).alias(f"{name}_after"),
        )
    ]
    return (
        rerated.filter(
            any_of(
                is_distinct_from(column, f"before.{column}")
                for column in _TRACKED_COLUMNS.values()
            )
        )
        .select("consumption_id", "icp_id", "billing_month", *before_after_exprs)
        .withColumn(
            "adjustment", cast_money(F.col("charge_after") - F.col("charge_before"))
        )
    )
