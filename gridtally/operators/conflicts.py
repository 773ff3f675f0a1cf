"""Detect keys with conflicting rows. Conflicts are never resolved automatically; affected bills are flagged instead.

Each table is already aggregated to one row per key, so the same aggregation checks whether the row hashes differ.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.digests import row_hash
from gridtally.operators.joins import lookup, materialize_for_lookup, prefilter
from gridtally.operators.rating import CONNECTION_ATTRIBUTES
from gridtally.operators.reconciliation import STATEMENT_AMOUNTS
from gridtally.operators.tariffs import RATE_KEY

HELD = "HELD"


class ConflictingRatesError(ValueError):
    """Raised when a price schedule has conflicting rows for the same price year, category and component."""


def validate_no_conflicting_rates(prices: DataFrame) -> None:
    """Raise :class:`ConflictingRatesError` if the price schedule is ambiguous, before it is used for rating."""
    if conflict := find_conflicting_keys(prices, RATE_KEY).orderBy(*RATE_KEY).first():
        raise ConflictingRatesError(
            f"The price schedule has different rows for {', '.join(map(str, conflict))}"
        )


def find_conflicting_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ in any column, using null-safe comparison."""
    return (
        rows.groupBy(*keys)
        .agg(_rows_differ(rows).alias("_differ"))
        .filter("_differ")
        .drop("_differ")
    )


def conflicting_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct rows for the given conflicting ``keys``, as evidence of the conflict."""
    keys = materialize_for_lookup(keys)
    return lookup(
        prefilter(rows, keys, keys.columns), keys, keys.columns, "left_semi"
    ).distinct()


def flag_usage_conflicts(usage: DataFrame, connections: DataFrame) -> DataFrame:
    """Return each bill's current usage with its connection attributes, ``connection_conflict`` and ``usage_conflict``.

    A later ``received_at`` is a revision, so only the latest rows can conflict. Without that column, any row can.
    """
    attributes = F.min(F.struct(*CONNECTION_ATTRIBUTES)).alias("connection")
    register = connections.groupBy("icp_id").agg(
        attributes, _rows_differ(connections).alias("connection_conflict")
    )
    if "received_at" not in usage.columns:
        usage = usage.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    usage_hash = row_hash(usage.columns)
    reading_columns = [column for column in usage.columns if column != "consumption_id"]
    bills = (
        lookup(usage, register, ["icp_id"])
        .groupBy("consumption_id")
        .agg(
            F.max(
                F.struct(
                    "received_at",
                    usage_hash.alias("hash"),
                    F.struct(*reading_columns, "connection").alias("row"),
                )
            ),
            F.max(
                F.struct(
                    "received_at", F.bitwise_not(usage_hash).alias("inverted_hash")
                )
            ),
            F.bool_or("connection_conflict"),
        )
        .toDF("consumption_id", "highest", "lowest", "connection_conflict")
    )
    return bills.select(
        "consumption_id",
        *[f"highest.row.{column}" for column in reading_columns],
        "highest.row.connection.*",
        F.isnotnull("highest.row.connection").alias("known_connection"),
        "connection_conflict",
        (F.col("highest.hash") != F.bitwise_not("lowest.inverted_hash")).alias(
            "usage_conflict"
        ),
    )


def flag_statement_conflicts(statements: DataFrame) -> DataFrame:
    """Return each bill's statement amounts with a ``statement_conflict`` flag."""
    amounts = [
        F.max(column).alias(column)
        for column in STATEMENT_AMOUNTS
        if column in statements.columns
    ]
    return statements.groupBy("consumption_id").agg(
        *amounts, _rows_differ(statements).alias("statement_conflict")
    )


def conflict_fault_conditions() -> dict[str, Column]:
    """Return the three conflict flags, keyed by the reason codes used for held bills."""
    return {
        flag.upper(): F.col(flag)
        for flag in ("connection_conflict", "usage_conflict", "statement_conflict")
    }


def _rows_differ(rows: DataFrame) -> Column:
    return F.min(row_hash(rows.columns)) < F.max(row_hash(rows.columns))
