"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtally.llm import bk_trees, jobs, simhash
from gridtally.llm.components import connected_components, large_star, small_star
from gridtally.operators.joins import lookup
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    stored,
    table,
)
from tests.results import collect_by_key

BIT_FLIP_MASKS = st.sets(st.integers(0, 63), max_size=5).map(
    lambda bits: sum(1 << bit for bit in bits)
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, radius=3):
    labels = {}
    for root in sorted(fingerprints):
        queue = [root] if labels.setdefault(root, root) == root else []
        for node in queue:
            neighbors = [
                other
                for other in fingerprints.keys() - labels
                if (fingerprints[node] ^ fingerprints[other]).bit_count() <= radius
            ]
            labels |= dict.fromkeys(neighbors, root)
            queue += neighbors
    return labels


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@given(st.text("abAB É \n\t\v", max_size=30))
@settings(deadline=None)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text) == to_signed_int64(reference_fingerprint(text))


@given(
    st.lists(BIT_FLIP_MASKS, min_size=1, max_size=60, unique=True),
    st.lists(BIT_FLIP_MASKS, min_size=1),
    st.integers(0, 4),
)
@settings(deadline=None)
def test_bk_tree_search_finds_all_values_within_radius_and_bucket(
    values, queries, radius
):
    value_array, query_array = (
        np.array(items, np.uint64).view(np.int64) for items in (values, queries)
    )
    batches = bk_trees.search(
        value_array % 2,
        value_array,
        bk_trees.build_bk_trees(value_array % 2, value_array),
        query_array % 2,
        query_array,
        radius,
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (query_index, value_index)
        for query_index, query in enumerate(queries)
        for value_index, value in enumerate(values)
        if (query ^ value).bit_count() <= radius and query % 2 == value % 2
    ]


@pytest.mark.parametrize(
    ("fingerprints", "masks"), [(10**6, 4), (10**9, 10), (10**11, 20)]
)
@given(bits=st.sets(st.integers(0, 63), max_size=3))
def test_similar_fingerprints_share_bucket_across_corpus_sizes(
    fingerprints, masks, bits
):
    bucket_masks = simhash.compute_bucket_masks(fingerprints, 3)
    assert len(bucket_masks) == masks
    assert any(sum(1 << bit for bit in bits) & mask == 0 for mask in bucket_masks)


def test_groups_match_brute_force_reference(spark, medium_extract):
    texts = stored(medium_extract, "documents", "doc_id", "text")
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    expected_groups = reference_components(fingerprints)
    actual = collect_by_key(
        jobs.simhash_near_dedup(spark, medium_extract),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == {
        doc_id: (f"{fingerprints[doc_id]:016x}", expected_groups[doc_id])
        for doc_id in texts
    }


def test_shard_slicing_preserves_connectivity_of_dense_cluster_and_long_chain(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(24), 6)) for _ in range(700)
    }
    fingerprints = dict(
        enumerate(rng.sample([*cluster, *chain], len(cluster) + len(chain)))
    )
    nodes = table(
        spark,
        [(to_signed_int64(value), node) for node, value in fingerprints.items()],
        "fingerprint long, node long",
    )

    actual = collect_by_key(
        connected_components(simhash.build_fingerprint_edges(nodes, 3, slice_size=100)),
        "node",
        "component",
    )
    assert actual == {
        node: root
        for node, root in reference_components(fingerprints).items()
        if node != root
    }


@pytest.mark.parametrize(
    ("step", "node", "lower"),
    [(large_star, "id + 1", "0L"), (small_star, "999999L", "id")],
)
def test_high_degree_node_does_not_cause_partition_skew(
    spark, settings, monkeypatch, step, node, lower
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    partition_fractions = []

    def lookup_spy(*args):
        joined = lookup(*args)
        partition_fractions.extend(
            row["count"] / 50_000
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        return joined

    monkeypatch.setattr("gridtally.llm.components.lookup", lookup_spy)
    edges = spark.range(50_000).selectExpr(
        f"{node} AS node", f"{lower} AS lower", "false AS moved"
    )
    assert step(edges).count() == 50_000
    assert max(partition_fractions) < 0.3


def test_handles_edge_case_rows(spark):
    rows = simhash.find_near_duplicate_groups(make_edge_case_documents(spark)).collect()
    expected_groups = [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 5),
        (6, 6),
        (7, 7),
        (7, 7),
        (8, 1),
    ]
    assert sorted((row.doc_id, row.component_id) for row in rows) == expected_groups
    fingerprints = {row.doc_id: row.fingerprint for row in rows}
    assert (fingerprints[2], fingerprints[6]) == (
        0,
        to_signed_int64(reference_fingerprint(LONG_TEXT)),
    )


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, {})).isEmpty()
