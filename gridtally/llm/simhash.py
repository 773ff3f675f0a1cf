"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

When the 64 bits are split into blocks, two fingerprints within Hamming distance ``r`` differ in at most ``r`` blocks.
Each combination of matching blocks therefore defines a bucket, and a bucket's tree only needs to be probed by its own
members. Buckets are hash-partitioned into shards. A shard skewed by a large cluster of near-duplicates is split into
slices, each with its own trees, which are replicated so that every pair of slices is compared. This limits each search
to two slices without losing any edges.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm import bk_trees
from gridtally.llm.components import connected_components, merge_labels
from gridtally.llm.corpus import select_docs_with_id, without
from gridtally.llm.workers import make_row_udf, ship_library
from gridtally.operators.joins import can_broadcast, lookup
from gridtally.session import materialize, get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SLICE_SIZE = 50_000

_HASH_SEED = 42
_TARGET_BUCKET_SIZE = 256
_SHINGLE_BATCH_SIZE = 1 << 16
_SHARDS_PER_PARTITION = 8


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of ``text`` as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words returns zero.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    ).astype(">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Documents match when their fingerprints differ in at most ``max_distance`` bits, and grouping is transitive. Null
    and empty texts have fingerprint zero and are matched like any other. Texts are processed in full regardless of
    length. Duplicate rows are preserved, rows with a null ``doc_id`` are dropped, and empty input returns an empty
    result.
    """
    simhash_udf = make_row_udf(
        docs.sparkSession, partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints = materialize(
        select_docs_with_id(docs).select(
            "doc_id", simhash_udf("text").alias("fingerprint")
        )
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        build_fingerprint_edges(nodes, max_distance, slice_size)
    )
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return lookup(fingerprints, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved. Rows that share an id are treated as one document: at most one is kept, the one whose
    text sorts first.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    doc_stats = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads"),
        F.count("*").alias("rows"),
    )
    duplicate_ids = materialize(doc_stats.filter(~F.col("leads") | (F.col("rows") > 1)))
    unique_docs = without(docs, duplicate_ids)
    repeated_canonical_ids = duplicate_ids.filter("leads")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    copies = docs.select("doc_id", F.struct("*").alias("row")).join(
        repeated_canonical_ids, "doc_id", "left_semi"
    )
    first_row = F.min_by("row", F.coalesce("row.text", F.lit("")))
    return unique_docs.union(
        copies.groupBy("doc_id").agg(first_row.alias("row")).select("row.*")
    )


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Build edges (``node``, ``lower``) between distinct fingerprints, giving one component per near-duplicate group.

    Trees are broadcast if they fit within the session's broadcast threshold and no shard is sliced; otherwise they are
    shuffled to the slices that need them. Each search reduces its matching pairs to a spanning forest, so a dense
    cluster never produces all pairwise edges.
    """
    ship_library(nodes.sparkSession)
    trees = materialize(
        _assign_shards_and_slices(nodes, max_distance, slice_size)
        .groupBy("shard", "slice")
        .applyInArrow(_build_trees, "shard long, slice long, trees binary")
    )
    replicated_trees = trees.select(
        "shard", F.explode(F.sequence(F.lit(0), "slice")).alias("slice"), "trees"
    )
    slice_pairs = trees.withColumnRenamed("trees", "probes").join(
        (
            F.broadcast(replicated_trees)
            if _fits_broadcast(trees)
            else replicated_trees.hint("merge")
        ),
        ["shard", "slice"],
    )
    return slice_pairs.select("trees", "probes").mapInArrow(
        partial(_search_trees, radius=max_distance), "node long, lower long"
    )


def compute_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    Using more blocks produces more masks, but each is wider. Uses the fewest blocks that keep the expected bucket size
    small for random fingerprints.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be between 0 and 31")
    for matching_blocks in range(1, 5):
        num_blocks = max_distance + matching_blocks
        if num_fingerprints <= _TARGET_BUCKET_SIZE << (
            64 * matching_blocks // num_blocks
        ):
            break
    blocks = [
        (1 << 64 * (block + 1) // num_blocks) - (1 << 64 * block // num_blocks)
        for block in range(num_blocks)
    ]
    return [
        mask - (mask >> 63 << 64)
        for mask in map(sum, combinations(blocks, matching_blocks))
    ]


def _assign_shards_and_slices(
    nodes: DataFrame, max_distance: int, slice_size: int
) -> DataFrame:
    """Return one row per fingerprint and bucket, with the bucket's shard and the fingerprint's slice within it."""
    num_nodes = nodes.count()
    masks = compute_bucket_masks(num_nodes, max_distance)
    min_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(nodes.sparkSession)
    num_shards = max(min_shards, math.ceil(2 * num_nodes * len(masks) / slice_size))
    buckets = F.array(
        *[
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        ]
    )
    entries = nodes.withColumn("bucket", F.explode(buckets)).withColumn(
        "shard", F.pmod("bucket", F.lit(num_shards))
    )
    slice_counts = entries.groupBy("shard").agg(
        F.ceil(F.count("*") / slice_size).alias("slices")
    )
    joined = lookup(entries, materialize(slice_counts.filter("slices > 1")), ["shard"])
    slice_id = F.pmod(F.xxhash64("fingerprint"), F.coalesce("slices", F.lit(1)))
    return joined.select(
        "shard", slice_id.alias("slice"), "bucket", "fingerprint", "node"
    )


def _fits_broadcast(trees: DataFrame) -> bool:
    """Return whether the materialized trees fit the broadcast threshold and need no replication across slices."""
    return can_broadcast(trees) and trees.filter("slice > 0").isEmpty()


def _build_trees(entries: pa.Table) -> pa.Table:
    nodes, buckets, fingerprints = (
        entries[name].to_numpy() for name in ("node", "bucket", "fingerprint")
    )
    serialized = np.stack(
        [nodes, buckets, fingerprints, bk_trees.build_bk_trees(buckets, fingerprints)]
    ).tobytes()
    return (
        entries.select(["shard", "slice"])
        .slice(0, 1)
        .append_column("trees", pa.array([serialized]))
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slice_pair in zip(*batch.columns):
            trees, probes = (
                np.frombuffer(blob.as_py(), np.int64).reshape(4, -1)
                for blob in slice_pair
            )
            nodes, node_indices = np.unique(
                np.concatenate([trees[0], probes[0]]), return_inverse=True
            )
            tree_indices, probe_indices = np.split(node_indices, [trees.shape[1]])
            labels = np.arange(len(nodes))
            for probe_rows, match_rows in bk_trees.search(
                *trees[1:], *probes[1:3], radius
            ):
                merge_labels(
                    labels, probe_indices[probe_rows], tree_indices[match_rows]
                )
            if (is_non_root := nodes[labels] != nodes).any():
                yield pa.record_batch(
                    {"node": nodes[is_non_root], "lower": nodes[labels[is_non_root]]}
                )
