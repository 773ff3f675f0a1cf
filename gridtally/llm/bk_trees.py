"""BK-trees for Hamming distance search over 64-bit values, stored in flat arrays and traversed level by level."""

from collections.abc import Iterator

import numpy as np

from gridtally.llm.arrays import concat_ranges

ROOT = -1
NUM_DISTANCES = 65

_MAX_FRONTIER_SIZE = 1 << 16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between signed 64-bit values, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_bk_trees(buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Build one tree per bucket and return each value's parent edge: ``parent * NUM_DISTANCES + distance`` or ``ROOT``.

    A parent has one child per distance. The first value at that distance is the child; the rest go in its subtree.
    """
    edges = np.full(len(values), ROOT)
    pending = np.arange(len(values))
    _, first_indices, inverse = np.unique(
        buckets, return_index=True, return_inverse=True
    )
    while len(first_indices) < len(pending):
        parents = np.delete(pending[first_indices][inverse], first_indices)
        pending = np.delete(pending, first_indices)
        edges[pending] = parents * NUM_DISTANCES + hamming_distance(
            values[pending], values[parents]
        )
        _, first_indices, inverse = np.unique(
            edges[pending], return_index=True, return_inverse=True
        )
    return edges


def search(
    buckets: np.ndarray,
    values: np.ndarray,
    edges: np.ndarray,
    probe_buckets: np.ndarray,
    probe_values: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe indices, value indices) for same-bucket pairs within ``radius``.

    By the triangle inequality, a probe at distance ``d`` from a node only needs to follow edges ``d - radius`` to
    ``d + radius``.
    """
    children = np.lexsort((buckets, edges))
    edges = edges[children]
    roots = children[edges == ROOT]
    probes = np.flatnonzero(np.isin(probe_buckets, buckets[roots]))
    frontiers = [
        (probes, roots[np.searchsorted(buckets[roots], probe_buckets[probes])])
    ]
    while frontiers:
        probes, nodes = frontiers.pop()
        distances = hamming_distance(probe_values[probes], values[nodes])
        yield probes[distances <= radius], nodes[distances <= radius]

        offsets = np.searchsorted(
            edges, nodes * NUM_DISTANCES + np.maximum(distances - radius, 0)
        )
        counts = (
            np.searchsorted(
                edges,
                nodes * NUM_DISTANCES
                + np.minimum(distances + radius + 1, NUM_DISTANCES),
            )
            - offsets
        )
        probes = np.repeat(probes, counts)
        nodes = children[concat_ranges(offsets, counts)]
        for start in range(0, len(probes), _MAX_FRONTIER_SIZE):
            frontiers.append(
                (
                    probes[start : start + _MAX_FRONTIER_SIZE],
                    nodes[start : start + _MAX_FRONTIER_SIZE],
                )
            )
