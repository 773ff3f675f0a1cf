"""Helpers for building a validation report from metrics on multiple tables in a single lazy query plan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.logic import pass_or_fail
from gridtally.functions.money import total
from gridtally.operators.records import union_by_name


@dataclass(frozen=True)
class Check:
    """A validation check: its ID, a failure description, and the metric or expression that counts its failures."""

    test_id: str
    failures_are: str
    failure_count: Column | str


def measure(df: DataFrame, **metrics: Column) -> DataFrame:
    """Compute named aggregate metrics over a DataFrame in a single scan."""
    return df.agg(*[metric.alias(name) for name, metric in metrics.items()])


def row_count(df: DataFrame, name: str) -> DataFrame:
    """Return the row count of a DataFrame as a named metric."""
    return measure(df, **{name: F.count("*")})


def abs_difference(metric: str, other: Column | str | int) -> Column:
    """Return the absolute difference between a metric and another metric or constant."""
    return F.abs(F.col(metric) - (F.col(other) if isinstance(other, str) else other))


def build_report(metrics: Sequence[DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``test_id``, ``failure_count``, ``test_status`` and ``detail``.

    Metrics with the same name are summed, and null metrics are treated as 0.
    """
    combined = union_by_name(*metrics)
    totals = combined.agg(*[total(name).alias(name) for name in combined.columns])
    rows = [
        F.struct(F.lit(check.test_id), check.failure_count, F.lit(check.failures_are))
        for check in checks
    ]
    typed_rows = [
        row.cast("struct<test_id: string, failure_count: bigint, failures_are: string>")
        for row in rows
    ]
    return totals.select(F.inline(F.array(*typed_rows))).select(
        "test_id",
        "failure_count",
        pass_or_fail(F.col("failure_count") == 0).alias("test_status"),
        F.concat_ws(": ", "failures_are", F.format_number("failure_count", 0)).alias(
            "detail"
        ),
    )
