"""Per-component aggregation of a bill's lines without grouping by component.

Each of the six components has a slot in the bill's row. The aggregates are numeric min and max, which ignore
redelivered duplicates and need no sort, so partial aggregation leaves about one row per bill to shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.components import COMPONENTS
from gridtally.functions.charges import component_position
from gridtally.functions.logic import is_true

# The six known components share a group. Each unknown component name gets its own group and uses slot 0.
SLOT_GROUP_KEYS = ("consumption_id", "other_name")

# Line ids differ if their min and max 64-bit hashes differ. Collisions only matter within a single slot.
DISTINCT_LINES_PREDICATE = "min(line_hash) {slot} < max(line_hash) {slot}"


def with_slots(lines: DataFrame) -> DataFrame:
    """Add the ``other_name``, ``slot`` and ``line_hash`` columns to billed lines."""
    return lines.withColumn("slot", component_position()).withColumns(
        {
            "other_name": F.when(F.isnull("slot"), F.col("component_name")),
            "slot": F.coalesce("slot", F.lit(0)),
            "line_hash": F.xxhash64("system_line_id"),
        }
    )


def aggregate_per_slot(agg_template: str) -> Column:
    """Return an array of a SQL aggregate's value per slot; ``{slot}`` is the placeholder for the FILTER clause."""
    slot_exprs = [
        agg_template.format(slot=f"FILTER (WHERE slot = {slot})")
        for slot in range(len(COMPONENTS))
    ]
    return F.expr(f"array({', '.join(slot_exprs)})")


def has_duplicate_slot() -> Column:
    """Return an aggregate that is true if any slot in the group has more than one distinct line."""
    return is_true(F.array_max(aggregate_per_slot(DISTINCT_LINES_PREDICATE)))
