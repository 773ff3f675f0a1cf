"""Approximate nearest neighbour search by inner product, using an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and the pair of centroids identifies its cell. The distance from
a query to a centroid is their negated inner product, and the distance to a cell is the sum over both halves. Cells are
probed nearest first until they yield enough candidates, which are then reranked using the original vectors.

Cells are concatenated and split into equal-sized shards, so a cell with many duplicates spans several shards. Each
query is routed only to the shards that contain its cells, and hot shards process their queries in blocks.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.arrays import concat_ranges
from gridtally.llm.corpus import bounded_sample
from gridtally.llm.workers import flat_map_batches, ship_library
from gridtally.operators.joins import lookup
from gridtally.session import materialize, get_shuffle_partitions

SAMPLE_SIZE = 20_000
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.96
SHARD_SIZE = 8_192
QUERY_BLOCK = 8_192

_TARGET_CELL_SIZE = 16
_MAX_CENTROIDS = 1_024
_KMEANS_ITERATIONS = 10
_SHARDS_PER_CORE = 4
_ROW_BATCH_SIZE = 2_048
_QUERY_BATCH_SIZE = 512
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, cell long"


@dataclass(frozen=True)
class Cells:
    """Centroids for each vector half and the vector count per cell (centroid pair). There are at most 2^20 cells."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        """Start offset of each cell: the number of vectors in all preceding cells."""
        return np.cumsum(self.sizes) - self.sizes

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances from each half of the query to that half's centroids."""
        first_half, second_half = np.split(query, [self.first.shape[1]])
        return -(self.first @ first_half), -(self.second @ second_half)

    def nearest(self, query: np.ndarray, candidates: int) -> list[int]:
        """Return non-empty cells, nearest first, until they cover ``candidates`` vectors (multi-sequence algorithm)."""
        distances = self.distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        cells = []
        while heap and candidates > 0:
            _, row, column = heapq.heappop(heap)
            cell = rows[row] * len(columns) + columns[column]
            if size := self.sizes.item(cell):
                cells.append(cell)
                candidates -= size
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
        return cells

    def candidates_to_reach(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return, for each of ``cells``, the candidate count that guarantees :meth:`nearest` includes it."""
        distances = np.add.outer(*self.distances(query)).ravel()
        order = np.argsort(distances)
        cum_sizes = np.cumsum(self.sizes[order])[
            np.searchsorted(distances[order], distances[cells], "right") - 1
        ]
        return cum_sizes - self.sizes[cells] + 1


@dataclass(frozen=True)
class MultiIndex:
    """Materialized ``entries`` (``vec_id``, ``embedding``, ``cell``) for all valid vectors, plus cell metadata."""

    entries: DataFrame
    cells: Cells
    dimensions: int


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` vectors.

    Both inputs need ``vec_id`` and ``embedding``, and a query never matches its own id. The score is the inner product
    in double precision, with ties broken by the smaller id. If there are fewer than ``k`` other vectors, all are
    returned.

    Rows with a null id are ignored, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Shorter vectors are zero-padded. Rows are deduplicated by id, and empty input returns an empty result.
    """
    index = build_index(vectors, sample_size)
    return search(
        index, queries, k, estimate_candidate_count(index, queries, k, target_recall)
    )


def build_index(vectors: DataFrame, sample_size: int = SAMPLE_SIZE) -> MultiIndex:
    """Fit the centroids on at most ``sample_size`` vectors and assign every vector to a cell."""
    ship_library(vectors.sparkSession)
    valid_vectors = materialize(_filter_valid_vectors(vectors))
    num_vectors, max_dimensions = valid_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    dimensions = max(max_dimensions or 0, 2)
    sample = _to_matrix(
        bounded_sample(valid_vectors, "vec_id", sample_size).toArrow()["embedding"],
        dimensions,
    )
    num_centroids = min(
        math.ceil(math.sqrt(num_vectors / _TARGET_CELL_SIZE)), _MAX_CENTROIDS
    )
    first, second = (
        _fit_centroids(half, num_centroids)
        for half in np.hsplit(sample, [dimensions // 2])
    )

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        first_halves, second_halves = np.hsplit(
            _to_matrix(embeddings, dimensions), [dimensions // 2]
        )
        return pa.array(
            _quantise(first_halves, first) * len(second)
            + _quantise(second_halves, second)
        )

    entries = materialize(
        valid_vectors.withColumn("cell", F.arrow_udf(assign_cells, "long")("embedding"))
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(first) * len(second), np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, Cells(first, second, sizes), dimensions)


def estimate_candidate_count(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    max_queries: int = CALIBRATION_QUERIES,
) -> int:
    """Estimate the candidate count for ``target_recall`` by brute-force search on at most ``max_queries`` queries.

    Clustered vectors need few candidates. Unstructured vectors need a large fraction of the table with any index.
    """
    sample = bounded_sample(
        _filter_valid_vectors(queries), "vec_id", max_queries
    ).toArrow()
    ids = sample["vec_id"].to_numpy()
    points = _to_matrix(sample["embedding"], index.dimensions)
    scored = index.entries.mapInArrow(
        partial(_brute_force_search, ids, points, k), _CANDIDATE_SCHEMA
    )
    ground_truth = _rank_top_k(scored, k).select("query_id", "cell").toArrow()
    query_ids, cells = (column.to_numpy() for column in ground_truth.columns)
    counts = [
        index.cells.candidates_to_reach(point, cells[query_ids == qid])
        for qid, point in zip(ids, points)
    ]
    estimate = (
        np.quantile(np.concatenate(counts), target_recall, method="higher")
        if len(ground_truth)
        else 0
    )
    return max(int(estimate), k + 1)


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    candidates: int,
    shard_size: int = SHARD_SIZE,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` vectors, probing its nearest cells until they cover ``candidates`` vectors.

    A task holds about ``shard_size`` vectors and ``query_block`` queries at a time. The shard size is reduced if cores
    would otherwise be idle.
    """
    spark = queries.sparkSession
    dimensions = index.dimensions
    cells_bc = spark.sparkContext.broadcast(index.cells)
    min_shards = _SHARDS_PER_CORE * spark.sparkContext.defaultParallelism
    shard_size = min(shard_size, int(index.cells.sizes.sum()) // min_shards + 1)

    def assign_shards(cell: pa.Array, id_hash: pa.Array) -> pa.Array:
        cell = cell.to_numpy()
        id_hash = id_hash.to_numpy()
        return pa.array(
            (cells_bc.value.starts[cell] + id_hash % cells_bc.value.sizes[cell])
            // shard_size
        )

    route = partial(_route_queries, cells_bc, dimensions, candidates, shard_size)
    probe_schema = (
        "query_id long, embedding array<double>, shard long, cells array<int>"
    )
    # Routing is expensive relative to the size of the query data, so these partitions must not be coalesced by size.
    repartitioned_queries = _filter_valid_vectors(queries).repartition(
        get_shuffle_partitions(spark)
    )
    probes = materialize(flat_map_batches(repartitioned_queries, route, probe_schema))
    block_counts = materialize(
        probes.groupBy("shard").agg(F.ceil(F.count("*") / query_block).alias("blocks"))
    )
    probes = lookup(probes, block_counts, ["shard"]).withColumn(
        "block", F.pmod(F.xxhash64("query_id"), "blocks")
    )
    entries = (
        index.entries.withColumn(
            "shard", F.arrow_udf(assign_shards, "long")("cell", F.xxhash64("vec_id"))
        )
        .join(block_counts, "shard")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    probes, entries = (
        df.drop("blocks").groupBy("shard", "block") for df in (probes, entries)
    )
    scored = probes.cogroup(entries).applyInArrow(
        lambda block, shard: _rerank(block, shard, dimensions, k), _CANDIDATE_SCHEMA
    )
    return _rank_top_k(scored, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.isnotnull("vec_id")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    df = df.filter(is_finite & F.exists("embedding", lambda value: value != 0))
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a matrix with one row per vector, zero-padded or truncated to ``dimensions``."""
    lists = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :dimensions]


def _fit_centroids(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit centroids with Lloyd's k-means, initialised from the first distinct points."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:num_centroids]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _quantise(points, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T]
        )
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _quantise(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1)
    return np.concatenate(
        [(half_squared_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _route_queries(
    shared: Broadcast,
    dimensions: int,
    candidates: int,
    shard_size: int,
    ids: list[int],
    embeddings: list[list[float]],
) -> Iterator[tuple]:
    """Emit one row per query for each shard that contains any of its nearest cells."""
    index: Cells = shared.value
    for query_id, point in zip(ids, _to_matrix(pa.array(embeddings), dimensions)):
        cells = np.sort(np.array(index.nearest(point, candidates), np.int32))
        first_shards = index.starts[cells] // shard_size
        shard_counts = (
            (index.starts[cells] + index.sizes[cells] - 1) // shard_size
            - first_shards
            + 1
        )
        shards, offsets = np.unique(
            concat_ranges(first_shards, shard_counts), return_index=True
        )
        shard_cells = pa.ListArray.from_arrays(
            np.append(offsets, shard_counts.sum()), np.repeat(cells, shard_counts)
        )
        yield [query_id] * len(shards), [point] * len(shards), shards, shard_cells


def _rerank(probes: pa.Table, entries: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Score each query against the cells it probes in one shard and return its top ``k`` entries."""
    entries = entries.sort_by("cell")
    vectors = _to_matrix(entries["embedding"], dimensions)
    starts = range(0, max(len(probes), 1), _QUERY_BATCH_SIZE)
    return pa.concat_tables(
        [
            _score_cells(probes.slice(i, _QUERY_BATCH_SIZE), entries, vectors, k)
            for i in starts
        ]
    )


def _score_cells(
    probes: pa.Table, entries: pa.Table, vectors: np.ndarray, k: int
) -> pa.Table:
    points = _to_matrix(probes["embedding"], vectors.shape[1])
    cell_lists = probes["cells"].combine_chunks()
    order = np.argsort(probed_cells := cell_lists.flatten().to_numpy())
    cells, offsets = np.unique(probed_cells[order], return_index=True)
    query_rows_by_cell = np.split(
        cell_lists.value_parent_indices().to_numpy()[order], offsets[1:]
    )
    bounds = np.searchsorted(entries["cell"].to_numpy(), [cells, cells + 1])
    scores = np.full((len(points), len(vectors)), -np.inf)
    for rows, start, end in zip(query_rows_by_cell, *bounds):
        scores[rows, start:end] = points[rows] @ vectors[start:end].T
    return _select_top_k(
        scores, probes["query_id"].to_numpy(), points, entries, vectors, k
    )


def _brute_force_search(
    ids: np.ndarray, points: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch["embedding"], points.shape[1])
        yield from _select_top_k(
            points @ vectors.T, ids, points, batch, vectors, k
        ).to_batches()


def _select_top_k(
    scores: np.ndarray,
    query_ids: np.ndarray,
    points: np.ndarray,
    entries: pa.Table | pa.RecordBatch,
    vectors: np.ndarray,
    k: int,
) -> pa.Table:
    """Return the ``k`` highest-scoring entries for each query.

    Matrix multiplication may round the scores of identical vectors differently. Scores near the top are therefore
    recomputed by summing in component order, which makes ties exact and consistent across tasks.
    """
    ids = entries["vec_id"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    out_query_ids, out_rows, out_scores = [], [], []
    for query_id, point, query_scores in zip(query_ids.tolist(), points, scores):
        candidates = np.flatnonzero((query_scores > -np.inf) & (ids != query_id))
        if len(candidates) > k:
            approx_scores = query_scores[candidates]
            tolerance = 1e-12 * np.linalg.norm(point) * norms[candidates]
            candidates = candidates[
                approx_scores + tolerance
                >= np.partition(approx_scores - tolerance, -k)[-k]
            ]
        exact_scores = np.cumsum(vectors[candidates] * point, axis=1)[:, -1]
        top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
        out_query_ids += [query_id] * len(top_k)
        out_rows += candidates[top_k].tolist()
        out_scores += exact_scores[top_k].tolist()
    columns = [
        np.array(out_query_ids, np.int64),
        ids[out_rows],
        np.array(out_scores),
        entries["cell"].to_numpy()[out_rows],
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score", "cell"])
