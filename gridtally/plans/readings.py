"""Meter readings: outliers to raise with the retailer, and the impact of revisions on revenue and bills."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import revisions
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.sources.tables import Tables


def implausible_usage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List outlier readings relative to each connection's typical daily usage. Arithmetic checks miss these."""
    return revisions.implausible_usage(Tables(spark, data_dir).usage, rules)


def usage_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the impact of revised readings on consumption and expected revenue by retailer and month."""
    tables = Tables(spark, data_dir)
    return revisions.usage_revision_impact(
        tables.usage, tables.connections, tables.prices
    )


def detect_superseded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bills that were based on a superseded reading and need rebilling."""
    tables = Tables(spark, data_dir)
    return revisions.detect_superseded_readings(tables.usage, tables.billed_lines)
