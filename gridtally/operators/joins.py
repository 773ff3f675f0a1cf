"""Skew-aware joins that broadcast only after a size check."""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.logic import first_matching_label
from gridtally.session import (
    bounded_partitions,
    broadcast_limit,
    materialize,
    get_shuffle_partitions,
    estimate_source_bytes,
)

BOTH = "both"
LEFT_ONLY = "left_only"
RIGHT_ONLY = "right_only"

_SMALL_SOURCE_BYTES = 10 * 1024 * 1024

_PROBE_FRACTION = 0.01
_MIN_HOT_KEY_SAMPLE_ROWS = 20
_MAX_HOT_KEYS = 1_000
_SALT_BUCKETS_PER_PARTITION = 8
_SALT_COLUMN = "_salt"
_RECORD_ID_COLUMNS = ("system_line_id", "consumption_id", "received_at")
_BLOOM_FILTER_WORDS = 1 << 21


class SkewProfile(NamedTuple):
    """Key skew statistics estimated from a sample of a table.

    ``slices`` maps each hot key's 64-bit hash to its salt bucket count. A key is hot if it would fill over half a
    shuffle partition. ``has_heavy_copies`` is true if the duplicates of a single record exceed that threshold.
    """

    slices: dict[int, int]
    has_heavy_copies: bool


_SKEW_PROFILE_CACHE: WeakKeyDictionary[
    SparkSession, dict[tuple[int, ...], SkewProfile]
] = WeakKeyDictionary()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a filter or aggregate of small sources, such as a price schedule; otherwise let the join shuffle."""
    return F.broadcast(df) if estimate_source_bytes(df) <= _SMALL_SOURCE_BYTES else df


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the sources that ``df`` filters or aggregates currently fit the session's broadcast limit."""
    return estimate_source_bytes(df) <= broadcast_limit(df.sparkSession)


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension that has one row per key and grows with the fact table.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The dimension is broadcast if its sources are
    within the session's broadcast limit; otherwise this falls back to :func:`salted_join`.
    """
    if can_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    return salted_join(facts, dimension, keys, how)


def salted_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Shuffle-join facts to a dimension, salting hot keys to distribute their rows across tasks.

    The salt is a hash of the record ID columns, or of the first column if there are none. Hot keys are detected
    by sampling, which affects only partitioning, never the join result.
    """
    keys, spark = list(keys), facts.sparkSession
    if (skew := profile_skew(facts, keys)).slices:
        salt_count = F.coalesce(
            F.try_element_at(build_salt_map(skew.slices), F.xxhash64(*keys)), F.lit(1)
        )
        # Only the partition ID can spread exact duplicates, but it blocks predicate pushdown, so it is a last resort.
        salt_inputs = [
            *_get_record_id_columns(facts),
            *([F.spark_partition_id()] if skew.has_heavy_copies else []),
        ]
        facts = facts.withColumn(_SALT_COLUMN, F.pmod(F.hash(*salt_inputs), salt_count))
        dimension = dimension.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        keys.append(_SALT_COLUMN)
    # If the dimension's size per partition fits the broadcast limit, use a shuffle hash join to avoid sorting facts.
    if estimate_source_bytes(dimension) <= broadcast_limit(
        spark
    ) * get_shuffle_partitions(spark):
        dimension = dimension.hint("shuffle_hash")
    return facts.join(dimension, keys, how).drop(_SALT_COLUMN)


def materialize_for_lookup(df: DataFrame) -> DataFrame:
    """Materialize a small subset of large sources so that :func:`lookup` uses its size instead of theirs."""
    return df if can_broadcast(df) else materialize(df)


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply steps that group by ``keys`` and further columns, such as deduplicating and summing, in one shuffle.

    Rows are repartitioned by ``keys`` alone, and every step reuses that partitioning. Hot keys bypass that shuffle
    and use each step's own, finer-grained one. The partition count scales with the input to keep task size
    bounded. Pass the same ``num_partitions`` to co-partition tables and join them without another shuffle.
    """
    num_partitions = num_partitions or bounded_partitions(df)
    repartition_args = [num_partitions, *keys] if num_partitions else keys
    is_small = not num_partitions and can_broadcast(df)
    if is_small or not (hot_keys := profile_skew(df, keys, num_partitions).slices):
        return reduce_fn(df.repartition(*repartition_args))
    is_hot_key = F.xxhash64(*keys).isin(list(hot_keys))
    return reduce_fn(df.filter(~is_hot_key).repartition(*repartition_args)).unionByName(
        reduce_fn(df.filter(is_hot_key))
    )


def profile_skew(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> SkewProfile:
    """Detect hot keys from a sample. Results are cached per session and input.

    At most 1,000 hot keys are reported. Any others each hold under 0.1% of the rows and are not salted.
    """
    hashes = df.select(
        F.xxhash64(*keys).alias("key"),
        F.xxhash64(*_get_record_id_columns(df)).alias("record"),
    )
    num_partitions = num_partitions or get_shuffle_partitions(df.sparkSession)
    cache = _SKEW_PROFILE_CACHE.setdefault(df.sparkSession, {})
    cache_key = hashes.semanticHash(), estimate_source_bytes(df), num_partitions
    if cache_key not in cache:
        counts = (
            hashes.sample(_PROBE_FRACTION, seed=0)
            .rollup("key", "record")
            .agg(F.count("*").alias("rows"))
        )
        top_groups = (
            counts.filter(F.col("rows") >= _MIN_HOT_KEY_SAMPLE_ROWS)
            .orderBy(F.desc("rows"))
            .take(_MAX_HOT_KEYS)
        )
        rows_per_partition = top_groups[0].rows / num_partitions if top_groups else 0
        hot_groups = [
            group
            for group in top_groups
            if group.key is not None and group.rows > rows_per_partition / 2
        ]
        cache[cache_key] = SkewProfile(
            {
                key: math.ceil(_SALT_BUCKETS_PER_PARTITION * n / rows_per_partition)
                for key, record, n in hot_groups
                if record is None
            },
            any(group.record is not None for group in hot_groups),
        )
    return cache[cache_key]


def _get_record_id_columns(df: DataFrame) -> list[str]:
    return [
        column for column in _RECORD_ID_COLUMNS if column in df.columns
    ] or df.columns[:1]


def build_salt_map(hot_keys: Mapping[int, int]) -> Column:
    """Build a map literal of key hash to salt bucket count from the ``slices`` of :func:`profile_skew`."""
    entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in (hot_keys or {0: 1}).items()
    )
    return F.expr(f"map({entries})")


def prefilter(df: DataFrame, build_side: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter out rows with no matching key in ``build_side`` at scan time, without shuffling ``df``.

    Within the broadcast limit this is an exact semi join. Larger key sets use a Bloom filter of at most 2^21 words,
    which has no false negatives and a false positive rate that grows with the number of keys.
    """
    if can_broadcast(build_side):
        return df.join(F.broadcast(build_side.select(*keys)), list(keys), "left_semi")
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.shiftright(key_hash, shift).cast("int"))
        for shift in (40, 50)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.bit_count(mask.bitwiseAND(F.col("_bits"))) >= F.bit_count(mask)
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def full_outer_join_with_status(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a one-to-one full outer join, adding ``match_status`` to show which sides have each key."""
    joined = left.withColumn("_left", F.lit(True)).join(
        right.withColumn("_right", F.lit(True)), list(keys), "full"
    )
    status = first_matching_label(
        {LEFT_ONLY: F.isnull("_right"), RIGHT_ONLY: F.isnull("_left")}, BOTH
    )
    return joined.withColumn("match_status", status).drop("_left", "_right")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on identically named keys using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions: list[Column] = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
