"""Approximate profiles for dashboards, from sketches that are built per partition and merged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.logic import first_matching_label
from gridtally.operators.joins import broadcast_if_small, join_null_safe
from gridtally.session import materialize

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000
# The sketch uses doubles, which preserve this many significant decimal digits.
_EXACT_DIGITS = 15
# HyperLogLog sketches with 2 ** 14 registers have a standard error below 1%.
_SKETCH_LOG_SIZE = 14


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return a decimal column's approximate ``value`` per group and ``percentile``, with the exact ``row_count``.

    Nulls are ignored. Estimates that may have lost precision in the sketch are replaced by the nearest actual value.
    """
    quantiles = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    estimates = materialize(
        df.groupBy(*keys)
        .agg(
            F.count(column).alias("row_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("_values"),
        )
        .select(*keys, F.explode("_values").alias("percentile", "value"), "row_count")
    )
    precision_limit = 10 ** (_EXACT_DIGITS - df.schema[column].dataType.scale)
    group_columns = [*keys, "percentile", "row_count"]
    is_exact = F.abs("value") < precision_limit
    if (rounded := estimates.filter(~is_exact)).isEmpty():
        return estimates.select(*group_columns, "value")
    candidates = join_null_safe(
        df.filter(F.abs(column) >= precision_limit), broadcast_if_small(rounded), keys
    )
    nearest = candidates.groupBy(*group_columns).agg(
        F.min_by(column, F.struct(F.abs(F.col(column) - F.col("value")), column))
    )
    return estimates.filter(is_exact).select(*group_columns, "value").union(nearest)


def estimate_distinct_counts(
    df: DataFrame, levels: Mapping[str, Sequence[str]], columns: Mapping[str, str]
) -> DataFrame:
    """Estimate distinct counts at each grouping ``level``. ``columns`` maps output names to input columns.

    Sketches are built once, at the finest grain, and merged to produce the other levels.
    """
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))
    sketches = [
        F.hll_sketch_agg(column, _SKETCH_LOG_SIZE).alias(name)
        for name, column in columns.items()
    ]
    grouping_flags = F.array(*[F.grouping(key) == 1 for key in keys])
    level = first_matching_label(
        {
            name: grouping_flags == F.lit([k not in level_keys for k in keys])
            for name, level_keys in levels.items()
        }
    )
    return (
        df.groupBy(*keys)
        .agg(*sketches)
        .groupingSets(list(levels.values()), *keys)
        .agg(
            level.alias("level"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in columns
            ],
        )
        .select("level", *keys, *columns)
    )
