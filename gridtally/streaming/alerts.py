"""Alerts for duplicate charges of the same component on a bill, regardless of how far apart they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.functions.money import cast_money, or_zero
from gridtally.operators.root_causes import COMPONENT_KEY
from gridtally.sources.locations import Location
from gridtally.sources.upserts import UpsertTable, last_write_wins
from gridtally.streaming.sink import StreamingUpsert

ALERTS_SCHEMA = """
    consumption_id string, component_name string, first_line_id string, duplicated_at timestamp_ntz,
    line_count bigint, surplus_charge decimal(23,8)
"""

# Billed line columns needed to build an alert, in sort key order.
_LINE_COLUMNS = ("posted_at", "system_line_id", "system_charge_unrounded")
POSTING_COLUMNS = (*COMPONENT_KEY, *_LINE_COLUMNS)


def build_duplicate_alert_stream(lines: DataFrame, target: Location) -> StreamingUpsert:
    """Build a streaming upsert that maintains one alert per bill and duplicated component from billed lines.

    State holds the distinct lines for each key (normally one); exact duplicates are removed before the shuffle.
    A micro-batch touches only the state for its own keys and reads no stored tables, so cost scales with batch size.
    """
    postings = F.sort_array(F.collect_set(F.struct(*_LINE_COLUMNS))).alias("lines")
    repeated = lines.groupBy(*COMPONENT_KEY).agg(postings).filter(F.size("lines") > 1)
    table = UpsertTable(
        target, StructType.fromDDL(ALERTS_SCHEMA), last_write_wins(*COMPONENT_KEY)
    )
    return StreamingUpsert(repeated, table, _build_alerts)


def _build_alerts(repeated: DataFrame) -> DataFrame:
    """Build alerts with the first line's ID, the second line's posting time and the sum of the duplicate charges."""
    lines = F.col("lines")
    duplicate_charges = F.slice("lines.system_charge_unrounded", 2, F.size(lines))
    surplus = F.aggregate(
        duplicate_charges,
        cast_money(F.lit(0)),
        lambda acc, charge: cast_money(acc + or_zero(charge)),
    )
    return repeated.select(
        *COMPONENT_KEY,
        lines[0]["system_line_id"].alias("first_line_id"),
        lines[1]["posted_at"].alias("duplicated_at"),
        F.size(lines).alias("line_count"),
        surplus.alias("surplus_charge"),
    )
