"""Streaming monitors for daily billed revenue and daily usage data quality.

Each record is counted in the first micro-batch that contains it. No watermark is set because duplicates can
arrive arbitrarily late.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.functions import readings
from gridtally.functions.charges import has_calculation_error
from gridtally.functions.logic import null_as_true
from gridtally.functions.money import cast_money
from gridtally.operators.rating import enrich_usage
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.sources.locations import Location
from gridtally.sources.upserts import UpsertTable
from gridtally.streaming.sink import StreamingUpsert

DAILY_REVENUE_SCHEMA = """
    posting_date date, retailer_id string, line_count bigint, billed_amount decimal(23,8),
    calculation_error_lines bigint
"""
DAILY_QUALITY_SCHEMA = """
    received_date date, retailer_id string, row_count bigint, unknown_icp_rows bigint, bad_day_rows bigint,
    negative_rows bigint, bad_total_rows bigint, late_rows bigint
"""

# Billed line columns required by the daily revenue stream.
REVENUE_INPUTS = (
    "system_line_id",
    "posted_at",
    "retailer_id",
    "system_quantity",
    "system_delivery_price",
    "system_charge_unrounded",
)


def build_billed_revenue_stream(
    lines: DataFrame, target: Location, rules: Rules = DEFAULT_RULES
) -> StreamingUpsert:
    """Aggregate a stream of billed lines into daily line counts, amounts and calculation errors per retailer."""
    group_keys = ("posting_date", "retailer_id")
    postings = lines.select(
        "system_line_id",
        F.col("posted_at").cast("date").alias("posting_date"),
        "retailer_id",
        "system_charge_unrounded",
        has_calculation_error(rules.calculation_tolerance).alias("miscalculated"),
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*group_keys).agg(
            F.count("*").alias("line_count"),
            cast_money(F.sum("system_charge_unrounded")).alias("billed_amount"),
            F.count_if("miscalculated").alias("calculation_error_lines"),
        )

    new_lines = deduplicate_stream(postings, ["system_line_id", "retailer_id"])
    return StreamingUpsert(
        new_lines,
        _build_running_totals_table(target, DAILY_REVENUE_SCHEMA, group_keys),
        aggregate_batch,
    )


def build_usage_quality_stream(
    usage: DataFrame,
    connections: DataFrame,
    target: Location,
    rules: Rules = DEFAULT_RULES,
) -> StreamingUpsert:
    """Count invalid and late usage rows per day and retailer. Each version of a bill is counted once."""
    group_keys = ("received_date", "retailer_id")
    quality_flags = {
        "bad_day_rows": null_as_true(readings.has_wrong_day_count()),
        "negative_rows": readings.has_negative_band(),
        "bad_total_rows": null_as_true(readings.has_wrong_band_total()),
        "late_rows": F.datediff("received_at", "billing_period_end")
        > rules.late_after_days,
    }
    dedup_keys = ["consumption_id", "received_at", "icp_id"]
    flagged_usage = usage.withColumns(quality_flags).select(*dedup_keys, *quality_flags)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            enrich_usage(batch_df, connections, ["retailer_id"])
            .withColumn("received_date", F.col("received_at").cast("date"))
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(~F.col("known_connection")).alias("unknown_icp_rows"),
                *[F.count_if(flag).alias(flag) for flag in quality_flags],
            )
        )

    table = _build_running_totals_table(target, DAILY_QUALITY_SCHEMA, group_keys)
    return StreamingUpsert(
        deduplicate_stream(flagged_usage, dedup_keys),
        table,
        aggregate_batch,
        cache_batches=True,
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each record once, in the first micro-batch that contains it. ``keys`` should include all string columns.

    ``dropDuplicates`` would shuffle every duplicate of a record to one task, whereas partial aggregation merges
    them before the shuffle. A record is new if all its occurrences have the same batch timestamp.
    """
    value_aggs = [
        F.first(column).alias(column) for column in stream.columns if column not in keys
    ]
    is_new = F.min("_batch_time") == F.max("_batch_time")
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(*keys)
    return (
        grouped.agg(*value_aggs, is_new.alias("_is_new"))
        .filter("_is_new")
        .select(*stream.columns)
    )


def _build_running_totals_table(
    target: Location, schema_ddl: str, keys: Sequence[str]
) -> UpsertTable:
    """Build an upsert table that adds each batch's metrics to the running totals per key."""
    schema = StructType.fromDDL(schema_ddl)
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in schema
        if field.name not in keys
    ]
    return UpsertTable(target, schema, lambda df: df.groupBy(*keys).agg(*sums))
