"""Generic data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.digests import row_digest
from gridtally.functions.logic import (
    concat_matching_labels,
    any_of,
    pass_or_fail,
    string_array,
    null_as_true,
)
from gridtally.functions.money import sum_columns, exceeds_tolerance, cast_money, total
from gridtally.functions.months import inclusive_days
from gridtally.operators.joins import LEFT_ONLY, RIGHT_ONLY, lookup, reduce_by_key
from gridtally.operators.records import union_by_name


def check_control_total(
    observed: DataFrame, control: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compare two summaries that have the same ``keys`` and measure columns, measure by measure.

    Unlike the other checks, this also returns passing rows as audit evidence. A null or missing value counts as 0.
    """
    measures = [column for column in observed.columns if column not in keys]
    unpivoted = union_by_name(
        observed.unpivot(list(keys), measures, "measure", "observed"),
        control.unpivot(list(keys), measures, "measure", "control"),
    )
    return (
        unpivoted.groupBy(*keys, "measure")
        .agg(
            cast_money(total("observed")).alias("observed"),
            cast_money(total("control")).alias("control"),
        )
        .withColumn("difference", cast_money(F.col("observed") - F.col("control")))
        .withColumn("test_status", pass_or_fail(F.col("difference") == 0))
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and number of ``distinct_rows``.

    The table is read once, and only its keys and a digest of each row are shuffled.
    """

    def find_duplicate_keys(digests: DataFrame) -> DataFrame:
        variants = digests.groupBy(*keys, "_digest").agg(F.count("*").alias("_copies"))
        counts = variants.groupBy(*keys).agg(
            F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
        )
        return counts.filter("row_count > 1")

    return reduce_by_key(
        df.select(*keys, row_digest(df.columns).alias("_digest")),
        keys,
        find_duplicate_keys,
    )


def check_references(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child rows whose foreign key is null or has no matching parent."""
    return lookup(child, parent.select(*keys).distinct(), keys, "left_anti")


def check_common_domain(
    df: DataFrame, column: str, domains: DataFrame, domain_column: str
) -> DataFrame:
    """Return rows whose ``column`` value is absent from at least one domain, with the sorted array ``missing_from``.

    ``domains`` lists the allowed values for a small number of domains, each identified by ``domain_column``.
    """
    all_domains = domains.agg(F.collect_set(domain_column)).scalar()
    domains_by_value = domains.groupBy(column).agg(
        F.collect_set(domain_column).alias("_found_in")
    )
    missing_from = F.sort_array(
        F.coalesce(F.array_except("_every_domain", "_found_in"), "_every_domain")
    )
    return (
        lookup(df, domains_by_value, [column])
        .withColumn("_every_domain", all_domains)
        .withColumn("missing_from", missing_from)
        .filter(F.size("missing_from") > 0)
        .drop("_every_domain", "_found_in")
    )


def check_functional_dependency(
    df: DataFrame, key: str, dependents: Sequence[str], id_column: str
) -> DataFrame:
    """Return each distinct combination of ``dependents`` for non-null keys that have more than one.

    ``record_count`` counts a combination's distinct ``id_column`` values; ``variant_count`` counts combinations per key.
    """
    return (
        df.filter(F.isnotnull(key))
        .groupBy(key, *dependents)
        .agg(F.count_distinct(id_column).alias("record_count"))
        .withColumn("variant_count", F.count("*").over(Window.partitionBy(key)))
        .filter("variant_count > 1")
    )


def check_value_set(df: DataFrame, column: str, expected: Sequence[str]) -> DataFrame:
    """Return the ``missing`` and ``unexpected`` values of a string column, with their ``row_count``."""
    observed_counts = df.groupBy(F.col(column).alias("column_value")).agg(
        F.count("*").alias("row_count")
    )
    expected_values = df.sparkSession.tvf.explode(string_array(expected)).toDF(
        "column_value"
    )
    counts = (
        union_by_name(observed_counts, expected_values)
        .groupBy("column_value")
        .agg(total("row_count").alias("row_count"))
    )
    is_expected = F.array_contains(string_array(expected), F.col("column_value"))
    finding = F.when(F.col("row_count") == 0, "missing").when(
        null_as_true(~is_expected), "unexpected"
    )
    return counts.select("column_value", finding.alias("finding"), "row_count").filter(
        F.isnotnull("finding")
    )


def check_group_cardinality(
    df: DataFrame,
    keys: Sequence[str],
    expected_count: int,
    distinct_column: str | None = None,
) -> DataFrame:
    """Return groups whose row count, or distinct count of ``distinct_column``, differs from ``expected_count``.

    Distinct values are counted after one shuffle by group, since map-side aggregation would hold nearly all its input.
    """
    actual_count = (
        F.count_distinct(distinct_column) if distinct_column else F.count("*")
    )

    def find_mismatched_groups(input_df: DataFrame) -> DataFrame:
        return (
            input_df.groupBy(*keys)
            .agg(
                actual_count.alias("actual_count"),
                F.lit(expected_count).cast("long").alias("expected_count"),
            )
            .filter("actual_count != expected_count")
        )

    return (
        reduce_by_key(df, keys, find_mismatched_groups)
        if distinct_column and keys
        else find_mismatched_groups(df)
    )


def check_key_coverage(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys present in only one table; ``side`` is ``left_only`` or ``right_only``."""
    combined = union_by_name(
        left.select(*keys, F.lit(True).alias("_left")),
        right.select(*keys, F.lit(False).alias("_left")),
    )
    side = F.when(F.bool_and("_left"), LEFT_ONLY).when(~F.bool_or("_left"), RIGHT_ONLY)
    return combined.groupBy(*keys).agg(side.alias("side")).filter(F.isnotnull("side"))


def check_rollup(
    detail: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    amount_column: str,
    total_column: str,
) -> DataFrame:
    """Return keys whose summary ``total_column`` is not exactly the sum of ``amount_column`` in the detail."""
    return compare_rollup(detail, summary, keys, amount_column, total_column).filter(
        null_as_true(F.col("difference") != 0)
    )


def compare_rollup(
    detail: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    amount_column: str,
    total_column: str,
) -> DataFrame:
    """Return ``line_count``, ``line_sum``, ``stated_amount`` and ``difference`` for every key in either table.

    Duplicate summary rows do not affect the result; detail rows are not deduplicated.
    """
    combined = union_by_name(
        detail.select(
            *keys, F.lit(True).alias("_is_line"), F.col(amount_column).alias("_amount")
        ),
        summary.select(*keys, F.col(total_column).alias("_stated")),
    )
    totals = combined.groupBy(*keys).agg(
        F.count("_is_line").alias("line_count"),
        cast_money(F.sum("_amount")).alias("line_sum"),
        cast_money(F.max("_stated")).alias("stated_amount"),
    )
    return totals.withColumn(
        "difference", cast_money(F.col("stated_amount") - F.col("line_sum"))
    )


def check_day_count(
    df: DataFrame, start_column: str, end_column: str, days_column: str
) -> DataFrame:
    """Return rows whose ``days_column`` differs from the inclusive period length, added as ``calculated_days``."""
    with_days = df.withColumn(
        "calculated_days", inclusive_days(start_column, end_column)
    )
    return with_days.filter(
        null_as_true(F.col(days_column) != F.col("calculated_days"))
    )


def check_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a negative value, with the number of ``negative_cells`` and their ``negative_sum``."""
    values = [F.col(column) for column in columns]
    return df.filter(any_of(value < 0 for value in values)).withColumns(
        {
            "negative_cells": sum_columns(
                F.when(value < 0, 1).otherwise(0) for value in values
            ),
            "negative_sum": sum_columns(
                F.when(value < 0, value).otherwise(0) for value in values
            ),
        }
    )


def check_row_identity(
    df: DataFrame,
    terms: Sequence[Column],
    total_column: str,
    tolerance: Decimal = Decimal(0),
) -> DataFrame:
    """Return rows whose signed ``terms`` do not sum to ``total_column`` within ``tolerance``.

    Nulls count as violations. The result includes ``term_sum`` and ``difference``.
    """
    summed = df.withColumn("term_sum", sum_columns(terms)).withColumn(
        "difference", F.col("term_sum") - F.col(total_column)
    )
    return summed.filter(null_as_true(exceeds_tolerance("difference", tolerance)))


def check_constant(
    df: DataFrame,
    expected_values: Mapping[str, object],
    condition: Column | None = None,
) -> DataFrame:
    """Return one row per ``column_name`` that differs from its expected value, for each row matching ``condition``."""
    violations = {
        column: ~F.col(column).eqNullSafe(value)
        for column, value in expected_values.items()
    }
    failed_columns = F.array_compact(
        F.array(
            *[F.when(violation, column) for column, violation in violations.items()]
        )
    )
    filtered = df if condition is None else df.filter(condition)
    return filtered.filter(any_of(violations.values())).withColumn(
        "column_name", F.explode(failed_columns)
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, listing the null columns in ``missing_columns``."""
    null_checks = {column: F.isnull(column) for column in columns}
    return df.filter(any_of(null_checks.values())).withColumn(
        "missing_columns", concat_matching_labels(null_checks)
    )
