"""Deduplicate redelivered records, drop superseded versions and union tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gridtally.operators.joins import reduce_by_key


def once(rows: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (all by default) and drop redelivered duplicates. The columns must include the record id.

    Passing ``columns`` prunes the rest from the scan and the shuffle. Duplicates are identical in every column, so
    decimal columns, which are slow to hash, are kept in the output but excluded from the deduplication key.
    """
    selected = rows.select(*columns) if columns else rows
    return selected.dropDuplicates(
        [
            field.name
            for field in selected.schema
            if not isinstance(field.dataType, DecimalType)
        ]
    )


def deduplicate_lines_by_bill(
    lines: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Deduplicate billed lines with :func:`once`, partitioning by bill so per-bill sums need no further shuffle."""
    return reduce_by_key(lines, ["consumption_id"], once, partitions)


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Spark also applies the rank limit before the shuffle, so at most one row per key is shuffled from each input
    partition, regardless of the number of versions and duplicates.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        rows.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def current_usage(usage: DataFrame) -> DataFrame:
    """Return the most recently received usage row for each bill."""
    return get_latest_records(usage, ["consumption_id"], ["received_at"])


def drop_superseded_usage(candidates: DataFrame, usage: DataFrame) -> DataFrame:
    """Deduplicate ``candidates`` and drop rows that have a later version in ``usage``.

    A revision can move a bill to another month, so filtering before :func:`current_usage` would be incorrect. This
    function still allows predicate pushdown on ``candidates``: only the id and ``received_at`` are read from ``usage``.
    """
    latest_timestamps = usage.groupBy("consumption_id").agg(
        F.max("received_at").alias("_last_receipt")
    )
    joined = current_usage(candidates).join(latest_timestamps, "consumption_id")
    # Use >= because an equality would become a second join key and reshuffle both sides.
    return joined.filter("received_at >= _last_receipt").drop("_last_receipt")


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
