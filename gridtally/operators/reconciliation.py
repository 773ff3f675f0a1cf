"""Reconcile expected bill amounts against the amounts charged by the billing system."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.logic import first_matching_label, is_true, null_as_true
from gridtally.functions.money import exceeds_tolerance, cents, cast_money
from gridtally.operators import quality
from gridtally.operators.joins import (
    LEFT_ONLY,
    RIGHT_ONLY,
    full_outer_join_with_status,
    reduce_by_key,
)
from gridtally.operators.rating import BILL_ATTRIBUTES
from gridtally.operators.records import deduplicate_lines_by_bill, union_by_name
from gridtally.operators.root_causes import classify_from_evidence
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import bounded_partitions

PASS, REVIEW = "PASS", "REVIEW"

STATEMENT_AMOUNTS = (
    "system_billed_amount_unrounded",
    "system_billed_amount",
    "system_line_count",
)
RECONCILIATION_COLUMNS = (
    *BILL_ATTRIBUTES,
    "total_kwh",
    "expected_delivery_charge_unrounded",
    "expected_delivery_charge",
    *STATEMENT_AMOUNTS,
    "match_status",
    "billing_variance_unrounded",
    "billing_variance",
    "absolute_variance",
    "variance_direction",
    "validation_status",
    "detected_issue_type",
)


def reconcile_bills(
    expected: DataFrame, statements: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Full outer join expected bills to statements, adding ``match_status`` and the :func:`with_variance` columns.

    All columns of ``expected`` are preserved.
    """
    return with_variance(
        full_outer_join_with_status(
            expected, get_statement_amounts(statements), ["consumption_id"]
        ),
        rules,
    )


def get_statement_amounts(statements: DataFrame) -> DataFrame:
    """Return the billing system's statement amounts, deduplicated by bill."""
    return statements.select("consumption_id", *STATEMENT_AMOUNTS).dropDuplicates(
        ["consumption_id"]
    )


def with_variance(bills: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the variance, its direction and the validation status to bills with expected and billed amounts.

    The variance is billed minus expected, computed before rounding. Bills with a null variance are marked for review.
    """
    variance = F.col("billing_variance_unrounded")
    threshold = F.lit(rules.materiality)
    directions = {
        "Overbilled": variance > threshold,
        "Underbilled": variance < -threshold,
    }
    return bills.withColumn(
        "billing_variance_unrounded", billed_minus_expected()
    ).withColumns(
        {
            "billing_variance": cents(variance),
            "absolute_variance": F.abs(cents(variance)),
            "variance_direction": first_matching_label(
                directions, "No material variance"
            ),
            "validation_status": F.when(
                is_within_tolerance(variance, rules), PASS
            ).otherwise(REVIEW),
        }
    )


def attach_usage_total(bills: DataFrame, usage: DataFrame) -> DataFrame:
    """Join ``total_kwh`` from current usage if the column is missing, as it is in stored expected bills."""
    if "total_kwh" in bills.columns:
        return bills
    return bills.join(
        usage.select("consumption_id", "total_kwh"), "consumption_id", "left"
    )


def billed_totals(lines: DataFrame) -> DataFrame:
    """Return each bill's line count, unrounded total and total rounded to cents.

    Redelivered lines are deduplicated; repeated charges with distinct line ids are all counted.
    """
    return aggregate_line_totals(_deduplicate_charges(lines))


def aggregate_line_totals(distinct_lines: DataFrame) -> DataFrame:
    """Compute :func:`billed_totals` from lines that are already deduplicated."""
    amount = cast_money(F.sum("system_charge_unrounded"))
    return distinct_lines.groupBy("consumption_id").agg(
        F.count("*").alias("system_line_count"),
        amount.alias("system_billed_amount_unrounded"),
        cents(amount).alias("system_billed_amount"),
    )


def find_statement_rollup_mismatches(
    lines: DataFrame, statements: DataFrame
) -> DataFrame:
    """Return bills whose statement amount differs from the sum of their billed lines.

    For large inputs, both tables are co-partitioned by bill, using the partition count needed by the larger one.
    Otherwise each scan task would hold every statement it reads in memory, and the whole comparison would run with
    only one task per core.
    """
    keys = ["consumption_id"]
    amount_column = "system_billed_amount_unrounded"
    partitions = max(
        filter(None, map(bounded_partitions, (lines, statements))), default=None
    )
    if partitions:
        statements = reduce_by_key(
            statements.select(*keys, amount_column), keys, lambda df: df, partitions
        )
    charges = _deduplicate_charges(lines, partitions)
    return quality.check_rollup(
        charges, statements, keys, "system_charge_unrounded", amount_column
    )


def join_expected_and_billed(
    expected: DataFrame, statement_amounts: DataFrame, line_summary: DataFrame
) -> DataFrame:
    """Join expected bills to their statement amounts and line summary, and add the ``breaks_rollup`` flag.

    ``match_status`` compares expected bills with statements, and is null for bills that only have lines. The two
    billed inputs are combined by union and aggregation, because a full outer join would lose their partitioning by bill.
    """
    unioned = union_by_name(
        statement_amounts.withColumn("_is_stated", F.lit(True)), line_summary
    )
    billed = unioned.groupBy("consumption_id").agg(
        *[F.max(column).alias(column) for column in unioned.columns[1:]]
    )
    status = F.col("match_status")
    has_rollup_mismatch = null_as_true(
        F.col("system_billed_amount_unrounded") != F.col("line_sum")
    )
    status_columns = {
        "match_status": F.when(F.col("_is_stated"), status).when(
            status != RIGHT_ONLY, LEFT_ONLY
        ),
        "breaks_rollup": (status != LEFT_ONLY) & has_rollup_mismatch,
    }
    return (
        full_outer_join_with_status(expected, billed, ["consumption_id"])
        .withColumns(status_columns)
        .drop("_is_stated")
    )


def reconcile_and_diagnose_bills(
    expected: DataFrame,
    statements: DataFrame,
    line_summary: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the bills from :func:`join_expected_and_billed` with their variance and root cause."""
    classified = classify_from_evidence(
        with_variance(
            join_expected_and_billed(
                expected, get_statement_amounts(statements), line_summary
            ),
            rules,
        )
    )
    return classified.select(
        *RECONCILIATION_COLUMNS, "line_count", "line_sum", "breaks_rollup"
    )


def compare_results(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    amount_column: str,
    aliases: tuple[str, str],
) -> DataFrame:
    """Join two calculations of the same amount, renamed to ``aliases``, and add their ``absolute_difference``."""
    left_alias, right_alias = aliases
    joined = full_outer_join_with_status(
        left.select(*keys, F.col(amount_column).alias(left_alias)),
        right.select(*keys, F.col(amount_column).alias(right_alias)),
        keys,
    )
    difference = cast_money(F.abs(F.col(left_alias) - F.col(right_alias)))
    return joined.select(
        *keys, "match_status", *aliases, difference.alias("absolute_difference")
    )


def billed_minus_expected() -> Column:
    """Return a bill's unrounded variance."""
    return cast_money(
        F.col("system_billed_amount_unrounded")
        - F.col("expected_delivery_charge_unrounded")
    )


def is_within_tolerance(variance: Column | str, rules: Rules) -> Column:
    """Return true where the variance is non-null and within the materiality threshold."""
    return is_true(~exceeds_tolerance(variance, rules.materiality))


def needs_review() -> Column:
    """Return true where a reconciled bill is an exception, i.e. has status ``REVIEW``."""
    return F.col("validation_status") == REVIEW


def _deduplicate_charges(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    return deduplicate_lines_by_bill(
        lines.select("system_line_id", "consumption_id", "system_charge_unrounded"),
        partitions,
    )
