"""Detect incorrect billed lines and assign one root cause per bill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.components import QUANTITY_COLUMNS
from gridtally.functions.charges import (
    arithmetic_difference,
    component_position,
    has_calculation_error,
    is_fixed_charge,
    quantity_array,
    recalculated_charge,
)
from gridtally.functions.logic import is_distinct_from, first_matching_label, is_true
from gridtally.functions.money import QUANTITY_TYPE, cast_money
from gridtally.functions.slots import SLOT_GROUP_KEYS, has_duplicate_slot, with_slots
from gridtally.operators.joins import (
    RIGHT_ONLY,
    broadcast_if_small,
    lookup,
    materialize_for_lookup,
)
from gridtally.operators.rating import rate_lines
from gridtally.operators.records import once, deduplicate_lines_by_bill
from gridtally.rules import DEFAULT_RULES, Rules

NO_ISSUE = "NO_ISSUE"

# Detectable root causes and their flag columns, in order of precedence.
CAUSE_FLAGS = {
    "CALCULATION_ERROR": "has_calculation_error",
    "INCORRECT_ICP_DAYS": "has_wrong_days",
    "WRONG_PRICE_CATEGORY": "has_wrong_category",
    "OLD_PRICE_APPLIED": "has_wrong_version",
    "DUPLICATE_CONSUMPTION": "has_duplicate",
}

COMPONENT_KEY = ("consumption_id", "component_name")


def align_billed_lines(lines: DataFrame, rated: DataFrame) -> DataFrame:
    """Enrich each billed line with its expected category, year, code, quantity, rate, charge and days.

    Each line joins to one bill row instead of six expected lines, then looks up its component by index. For lines
    without usage or with an unknown component, ``matched`` is false and the expected columns are null.
    """
    columns = [
        "price_category_code",
        "price_year",
        "rates",
        "component_codes",
        *QUANTITY_COLUMNS,
    ]
    bills = rated.select("consumption_id", *columns, F.lit(True).alias("_has_usage"))
    joined = lookup(
        lines.withColumn("_position", component_position()), bills, ["consumption_id"]
    )
    quantity = F.get(quantity_array(), "_position")
    rate = F.get("rates", "_position")
    is_matched = F.isnotnull("_has_usage") & F.isnotnull("_position")
    return joined.select(
        *lines.columns,
        is_matched.alias("matched"),
        F.when(is_matched, F.col("price_category_code")).alias(
            "expected_price_category_code"
        ),
        F.when(is_matched, F.col("price_year")).alias("expected_price_year"),
        F.get("component_codes", "_position").alias("expected_component_code"),
        quantity.alias("expected_quantity"),
        rate.alias("expected_delivery_price"),
        cast_money(quantity * rate).alias("expected_charge_unrounded"),
        F.when(is_matched, F.col("icp_days")).alias("icp_days"),
    )


def detect_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct lines of bill components charged under multiple line ids, with their ``line_count``.

    A first pass finds the few affected bills, so only their lines need to be counted.
    """
    duplicate_groups = (
        with_slots(lines)
        .groupBy(*SLOT_GROUP_KEYS)
        .agg(has_duplicate_slot().alias("repeated"))
        .filter("repeated")
    )
    candidate_lines = lookup(
        lines,
        materialize_for_lookup(once(duplicate_groups, "consumption_id")),
        ["consumption_id"],
        "left_semi",
    )
    distinct_lines = materialize_for_lookup(once(candidate_lines))
    counts = distinct_lines.groupBy(*COMPONENT_KEY).agg(
        F.count("*").alias("line_count")
    )
    return lookup(
        distinct_lines, counts.filter("line_count > 1"), COMPONENT_KEY, "inner"
    ).select(*lines.columns, "line_count")


def detect_wrong_version(aligned_lines: DataFrame) -> DataFrame:
    """Return matched lines whose applied price year differs from the expected year, whether older or newer."""
    return aligned_lines.filter(
        F.col("matched") & is_distinct_from("applied_price_year", "expected_price_year")
    )


def detect_wrong_category(aligned_lines: DataFrame) -> DataFrame:
    """Return matched lines whose applied price category differs from the connection's category."""
    return aligned_lines.filter(
        F.col("matched")
        & is_distinct_from(
            "applied_price_category_code", "expected_price_category_code"
        )
    )


def detect_wrong_days(lines: DataFrame, usage: DataFrame) -> DataFrame:
    """Return fixed-charge lines whose quantity differs from ``icp_days`` in current usage, adding ``excess_days``."""
    expected_days = usage.select("consumption_id", "icp_days")
    return (
        lookup(
            lines.filter(is_fixed_charge()), expected_days, ["consumption_id"], "inner"
        )
        .filter(is_distinct_from("system_quantity", "icp_days"))
        .withColumn("excess_days", F.col("system_quantity") - F.col("icp_days"))
    )


def detect_calculation_error(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return lines whose charge is not billed quantity times billed rate, with the recalculated charge and difference."""
    return lines.filter(has_calculation_error(rules.calculation_tolerance)).withColumns(
        {
            "recalculated_charge": cast_money(recalculated_charge()),
            "difference": arithmetic_difference(),
        }
    )


def detect_wrong_rate(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Return lines whose rate differs from the ``scheduled_price`` for their applied price year and category.

    ``rate_effect`` is the resulting change in the charge. Lines with no match in the price schedule are skipped.
    """
    column_mapping = {
        "price_year": "applied_price_year",
        "price_category_code": "applied_price_category_code",
    }
    join_keys = [*column_mapping.values(), "component_name"]
    scheduled_prices = prices.withColumnsRenamed(column_mapping).select(
        *join_keys, F.col("delivery_price").alias("scheduled_price")
    )
    rate_difference = F.col("system_delivery_price") - F.col("scheduled_price")
    return (
        lines.join(broadcast_if_small(scheduled_prices), join_keys)
        .filter(is_distinct_from("system_delivery_price", "scheduled_price"))
        .withColumn(
            "rate_effect", cast_money(F.col("system_quantity") * rate_difference)
        )
    )


def detect_missing_lines(lines: DataFrame, rated: DataFrame) -> DataFrame:
    """Return expected lines that are missing from bills with at least one billed line.

    Each bill's lines are reduced to a six-bit component mask before the shuffle.
    """
    component_bit = F.call_function("shiftleft", F.lit(1), component_position())
    component_masks = lines.groupBy("consumption_id").agg(
        F.bit_or(F.coalesce(component_bit, F.lit(0))).alias("_components")
    )
    incomplete_bills = rated.join(
        component_masks.filter(F.bit_count("_components") < len(QUANTITY_COLUMNS)),
        "consumption_id",
    )
    return (
        rate_lines(incomplete_bills)
        .filter(F.bit_get("_components", "component_position") == 0)
        .drop("_components")
    )


def detect_wrong_retailer(statements: DataFrame, bills: DataFrame) -> DataFrame:
    """Return bills for registered connections whose statement has a different retailer, adding ``billed_retailer_id``."""
    billed_retailers = statements.select(
        "consumption_id", "retailer_id", "system_billed_amount"
    )
    billed_retailers = billed_retailers.dropDuplicates(
        ["consumption_id"]
    ).withColumnRenamed("retailer_id", "billed_retailer_id")
    registered_bills = bills.filter("known_connection")
    return registered_bills.join(billed_retailers, "consumption_id").filter(
        is_distinct_from("retailer_id", "billed_retailer_id")
    )


def aggregate_line_evidence(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate billed lines to one row per bill, with an ``evidence`` struct for root cause classification.

    The rules only check whether values differ, which the min and max of their 64-bit hashes are enough to detect.
    These aggregates are fixed-size and unaffected by duplicates, so partial aggregation reduces the largest table to
    about one row per bill before the first shuffle, without a sort. Hashes are only compared within a bill.
    """
    return _summarise_findings(_select_line_findings(lines, rules)).select(
        "consumption_id", "evidence"
    )


def line_summary(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return :func:`aggregate_line_evidence` plus the ``line_count`` and ``line_sum`` of each bill's distinct lines.

    Sums require deduplication, so the lines are pruned to the required columns and shuffled once, by bill.
    """
    return _summarise_findings(
        deduplicate_lines_by_bill(_select_line_findings(lines, rules))
    )


def _select_line_findings(lines: DataFrame, rules: Rules) -> DataFrame:
    return lines.select(
        *COMPONENT_KEY,
        "system_line_id",
        "system_charge_unrounded",
        "applied_price_year",
        "applied_price_category_code",
        F.when(is_fixed_charge(), F.col("system_quantity").cast(QUANTITY_TYPE)).alias(
            "billed_days"
        ),
        has_calculation_error(rules.calculation_tolerance).alias("miscalculated"),
    )


def _summarise_findings(findings: DataFrame) -> DataFrame:
    is_known_component = F.isnull("other_name")
    hash_exprs = {
        "year": F.when(
            is_known_component, F.xxhash64(F.col("applied_price_year").cast("int"))
        ),
        "category": F.when(
            is_known_component, F.xxhash64("applied_price_category_code")
        ),
        "days": F.when(is_fixed_charge(), F.xxhash64("billed_days")),
    }
    hashed = with_slots(findings).withColumns(
        {
            f"{agg}_{name}": expr
            for name, expr in hash_exprs.items()
            for agg in ("min", "max")
        }
        | {"line_count": F.lit(1), "line_sum": F.col("system_charge_unrounded")}
    )
    agg_by_column = {"miscalculated": "max"} | {
        f"{agg}_{name}": agg for name in hash_exprs for agg in ("min", "max")
    }
    agg_exprs = [
        F.expr(f"{agg}({column}) AS {column}") for column, agg in agg_by_column.items()
    ]
    sum_exprs = F.sum("line_count").alias("line_count"), cast_money(
        F.sum("line_sum")
    ).alias("line_sum")
    return (
        hashed.groupBy(*SLOT_GROUP_KEYS)
        .agg(has_duplicate_slot().alias("repeated"), *agg_exprs, *sum_exprs)
        .groupBy("consumption_id")
        .agg(
            F.struct(F.max("repeated").alias("repeated"), *agg_exprs).alias("evidence"),
            *sum_exprs,
        )
    )


def classify_root_cause(
    lines: DataFrame, expected: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the root cause flags and the highest-precedence ``detected_issue_type`` for each bill with billed lines."""
    bills = expected.withColumn("_has_usage", F.lit(True))
    flagged = (
        aggregate_line_evidence(lines, rules)
        .join(bills, "consumption_id", "left")
        .withColumns(_build_cause_flags(F.col("_has_usage")))
    )
    return flagged.select(
        "consumption_id",
        *reversed(CAUSE_FLAGS.values()),
        _build_cause_label().alias("detected_issue_type"),
    )


def with_root_cause(
    reconciled: DataFrame, lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``detected_issue_type`` to reconciled bills; it is null for a bill without billed lines."""
    return classify_from_evidence(
        reconciled.join(aggregate_line_evidence(lines, rules), "consumption_id", "left")
    )


def classify_from_evidence(reconciled: DataFrame) -> DataFrame:
    """Derive ``detected_issue_type`` from each bill's :func:`aggregate_line_evidence` struct, then drop the struct."""
    return (
        reconciled.withColumns(_build_cause_flags(F.col("match_status") != RIGHT_ONLY))
        .withColumn(
            "detected_issue_type",
            F.when(
                F.isnotnull("evidence") & F.isnotnull("match_status"),
                _build_cause_label(),
            ),
        )
        .drop("evidence", *CAUSE_FLAGS.values())
    )


def has_detected_cause() -> Column:
    """Return true where at least one rule detected an issue in the bill's lines."""
    return is_true(F.col("detected_issue_type") != NO_ISSUE)


def _build_cause_flags(has_usage: Column) -> dict[str, Column]:
    def has_mismatch(name: str, expected_sql: str) -> Column:
        mismatch_sql = " OR ".join(
            f"evidence.{agg}_{name} != xxhash64({expected_sql})"
            for agg in ("min", "max")
        )
        return is_true(has_usage & F.expr(mismatch_sql))

    return {
        "has_duplicate": F.col("evidence.repeated"),
        "has_wrong_version": has_mismatch("year", "CAST(price_year AS int)"),
        "has_wrong_category": has_mismatch("category", "price_category_code"),
        "has_wrong_days": has_mismatch("days", f"CAST(icp_days AS {QUANTITY_TYPE})"),
        "has_calculation_error": F.col("evidence.miscalculated"),
    }


def _build_cause_label() -> Column:
    return first_matching_label(
        {cause: F.col(flag) for cause, flag in CAUSE_FLAGS.items()}, NO_ISSUE
    )
