"""Tests for the inverted multi-index, checked against brute-force nearest neighbour search."""

import math

import numpy as np

from gridtally.llm import jobs, multi_index
from tests.llm.corpora import stored, table, with_clashing_columns


def make_vector_table(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<float>")


def brute_force_knn(vectors, query_id, k):
    products = np.array(list(vectors.values())) * vectors[query_id]
    scores = dict(zip(vectors, np.cumsum(products, axis=1)[:, -1].tolist()))
    nearest_ids = sorted(
        scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
    )[:k]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(nearest_ids, start=1)
    ]


def test_probes_cells_by_summed_distance_until_candidate_count_is_reached():
    rng = np.random.default_rng(0)
    cells = multi_index.Cells(
        rng.normal(size=(7, 3)), rng.normal(size=(5, 4)), rng.integers(0, 4, 35)
    )
    query = rng.normal(size=7)
    sorted_cells = [
        cell
        for cell in np.argsort(np.add.outer(*cells.distances(query)).ravel())
        if cells.sizes[cell]
    ]
    assert cells.nearest(query, 1_000) == sorted_cells
    for position, num_candidates in enumerate(
        cells.candidates_to_reach(query, np.array(sorted_cells))
    ):
        assert cells.nearest(query, num_candidates) == sorted_cells[: position + 1]


def test_job_returns_exact_scores_with_high_recall(spark, large_extract):
    vectors = stored(large_extract, "embeddings", "vec_id", "embedding")
    ground_truth = [
        row
        for query_id in vectors
        if query_id % 20 == 0
        for row in brute_force_knn(vectors, query_id, len(vectors))
    ]
    exact_by_pair = {
        (query_id, vec_id): (rank, score)
        for query_id, rank, vec_id, score in ground_truth
    }
    actual = sorted(jobs.approximate_neighbours(spark, large_extract).collect())

    assert [row[:2] for row in actual] == sorted(
        row[:2] for row in ground_truth if row[1] <= 20
    )
    assert all(
        row.score == exact_by_pair[row.query_id, row.vec_id][1] for row in actual
    )
    assert actual == sorted(actual, key=lambda row: (row.query_id, -row.score))
    assert (
        np.mean([exact_by_pair[row.query_id, row.vec_id][0] <= 20 for row in actual])
        >= 0.9
    )


def test_sharded_search_handles_many_duplicates_and_breaks_ties_by_lowest_id(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(600, 9)) * rng.uniform(0.2, 3, (600, 1))).astype(
        np.float32
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_vector_table(spark, vectors.items()).repartition(3)

    index = multi_index.build_index(vectors_df, sample_size=200)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = multi_index.search(
        index, queries_df, 5, candidates=600, shard_size=64, query_block=16
    )
    assert sorted(result_df.collect()) == [
        row
        for query_id in range(0, 600, 10)
        for row in brute_force_knn(vectors, query_id, 5)
    ]


def test_clustered_vectors_need_few_candidates(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(12, 32))
    points = centroids[rng.integers(12, size=4_000)] + rng.normal(
        scale=0.2, size=(4_000, 32)
    )
    vectors_df = make_vector_table(spark, enumerate(points.tolist()))
    assert (
        multi_index.estimate_candidate_count(
            multi_index.build_index(vectors_df), vectors_df, 10, 0.95
        )
        < 800
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, [-1, 0, 5]),
        (None, [9, 9]),
        *enumerate(invalid_vectors, start=4),
    ]
    vectors_df = with_clashing_columns(make_vector_table(spark, rows))
    result_df = multi_index.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id != 3"), 20
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
    ]


def test_returns_no_neighbours_for_empty_input_or_single_vector(spark):
    empty_df = make_vector_table(spark, [])
    single_df = make_vector_table(spark, [(0, [1.0])])
    for vectors_df, queries_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert (
            multi_index.find_nearest_neighbours(vectors_df, queries_df, 3).collect()
            == []
        )


def test_large_query_batch_matches_brute_force(spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(3).normal(size=(1_100, 4)).astype(np.float32).tolist()
        )
    )
    vectors_df = make_vector_table(spark, vectors.items())
    result_df = multi_index.search(
        multi_index.build_index(vectors_df), vectors_df, 1, candidates=len(vectors)
    )
    assert sorted(result_df.collect()) == [
        row for query_id in vectors for row in brute_force_knn(vectors, query_id, 1)
    ]
