"""Global row numbers and running totals without moving a whole table or group to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.operators.joins import join_null_safe
from gridtally.session import checkpoint


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Sort the rows and add consecutive row numbers, starting at 1, as ``output_column``.

    The rows are range-sorted and checkpointed, which keeps their positions stable even if executors are lost.
    Per-partition row counts then give the offsets that convert local positions to global row numbers.
    """
    position_exprs = {
        "_partition": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = checkpoint(df.orderBy(*order_by).withColumns(position_exprs))
    partition_stats = sorted(
        indexed.groupBy("_partition").agg(F.min("_place"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = 1
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = next_number - first_position
        next_number += row_count

    offset = F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in offsets)})"), "_partition"
    )
    return indexed.withColumn(output_column, F.col("_place") + offset).drop(
        *position_exprs
    )


def compute_bucket_offsets(
    df: DataFrame,
    keys: Sequence[str],
    bucket_column: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each group and bucket, sum each measure over the preceding buckets and over the whole group.

    The output columns are ``<name>_before`` and ``<name>_overall``. The window processes one row per bucket.
    """
    bucket_totals = df.groupBy(*keys, bucket_column).agg(
        *[F.sum(value).alias(name) for name, value in measures.items()]
    )
    group_window = Window.partitionBy(*keys)
    return bucket_totals.select(
        *keys,
        bucket_column,
        *[
            (F.sum(name).over(group_window.orderBy(bucket_column)) - F.col(name)).alias(
                f"{name}_before"
            )
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_overall") for name in measures],
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket_column: str,
    order_by: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add each group's running total ``<column>_so_far``, by ascending ``order_by``, and total ``<column>_overall``.

    ``bucket_column`` must be non-decreasing in ``order_by``. Tasks sort individual buckets, never a whole group.
    """
    offsets = compute_bucket_offsets(
        df, keys, bucket_column, {column: F.col(column) for column in columns}
    )
    bucket_window = Window.partitionBy(*keys, bucket_column).orderBy(order_by)
    running_totals = {
        f"{column}_so_far": F.col(f"{column}_before")
        + F.sum(column).over(bucket_window)
        for column in columns
    }
    joined = join_null_safe(df, offsets, [*keys, bucket_column])
    return joined.withColumns(running_totals).drop(
        *[f"{column}_before" for column in columns]
    )
