"""Data quality screening: validate usage and bills, and record the failure reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.logic import concat_matching_labels, any_of, is_true
from gridtally.functions.months import is_effective_on
from gridtally.functions.readings import reading_fault_conditions
from gridtally.operators.conflicts import (
    flag_statement_conflicts,
    conflict_fault_conditions,
)
from gridtally.operators.joins import BOTH, LEFT_ONLY, broadcast_if_small
from gridtally.operators.reconciliation import (
    STATEMENT_AMOUNTS,
    join_expected_and_billed,
)
from gridtally.operators.records import once
from gridtally.operators.root_causes import line_summary
from gridtally.rules import DEFAULT_RULES, Rules

BATCH_KEY = ("retailer_id", "billing_month")
PUBLISHED, BLOCKED = "PUBLISHED", "BLOCKED"


def screen_usage(
    priced_usage: DataFrame, retailers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate usage already joined to its connection and rates, adding failure ``reasons`` (empty if valid)."""
    known_retailers = once(retailers, "retailer_id").withColumn(
        "_known_retailer", F.lit(True)
    )
    is_known_connection = F.col("known_connection")
    fault_conditions = reading_fault_conditions() | {
        "BAD_MONTH": ~is_true(F.col("billing_month").isin(rules.months)),
        "UNKNOWN_ICP": ~is_known_connection,
        "UNKNOWN_RETAILER": is_known_connection & F.isnull("_known_retailer"),
        "NO_RATE": is_known_connection
        & ~is_true(is_effective_on(F.col("billing_period_end"))),
    }
    joined = priced_usage.join(
        broadcast_if_small(known_retailers), "retailer_id", "left"
    )
    return joined.select(
        *priced_usage.columns, concat_matching_labels(fault_conditions).alias("reasons")
    )


def screen_bills(
    screened_usage: DataFrame,
    lines: DataFrame,
    statements: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per bill found in any input, with any failure ``reasons`` that block its publication.

    Extends the usage failures with missing usage or billed amounts, statements that do not match their lines, and
    conflicting rows. Each row also includes the statement amounts and line-level evidence, so reconciliation
    needs no further shuffle.
    """
    joined = join_expected_and_billed(
        screened_usage, flag_statement_conflicts(statements), line_summary(lines, rules)
    )
    fault_conditions = {
        "NO_USAGE": ~is_true(F.col("match_status").isin(BOTH, LEFT_ONLY)),
        "NO_BILLED_AMOUNT": F.isnull("system_billed_amount_unrounded"),
        "ROLLUP_MISMATCH": F.col("breaks_rollup"),
    }
    reasons = F.btrim(
        F.concat_ws(
            ",",
            "reasons",
            concat_matching_labels(fault_conditions | conflict_fault_conditions()),
        ),
        F.lit(","),
    )
    bills = joined.withColumn("reasons", reasons)
    return bills.select(
        *screened_usage.columns, *STATEMENT_AMOUNTS, "match_status", "evidence"
    )


def passes_screening() -> Column:
    """Return whether the row has no screening failures."""
    return F.col("reasons") == ""


def has_invalid_reading() -> Column:
    """Return whether the usage row has missing, negative or inconsistent values."""
    return any_of(reading_fault_conditions().values())


def evaluate_batches(usage: DataFrame) -> DataFrame:
    """Return the row count, invalid reading count and publication status per retailer and month."""
    return (
        usage.groupBy(*BATCH_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(has_invalid_reading()).alias("failed_rows"),
        )
        .withColumn(
            "batch_status",
            F.when(F.col("failed_rows") == 0, PUBLISHED).otherwise(BLOCKED),
        )
    )
