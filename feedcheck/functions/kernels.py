"""Iterative algorithms that cannot be written as Spark expressions. Each runs within a task on bounded input."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sigma_clip(
    histogram: Iterable[tuple[int, int]], num_stddevs: int
) -> tuple[int, int, int]:
    """Iteratively drop values more than `num_stddevs` standard deviations from the mean, using integer arithmetic.

    Takes (value, frequency) pairs. Returns the remaining count and sum, and the number of passes that dropped values.
    """
    remaining, passes = list(histogram), 0
    while True:
        count, total, sum_squares = (
            sum(value**power * freq for value, freq in remaining) for power in range(3)
        )
        threshold = num_stddevs**2 * (count * sum_squares - total * total)
        inliers = [
            (value, freq)
            for value, freq in remaining
            if (count * value - total) ** 2 <= threshold
        ]
        if len(inliers) == len(remaining):
            return count, total, passes
        remaining, passes = inliers, passes + 1


def binary_segmentation(
    daily_stats: Sequence[Sequence[int]], min_size: int
) -> Iterator[tuple[int, int, int, int]]:
    """Detect change points by binary segmentation of daily (count, sum, sum of squares), using integer arithmetic.

    Each segment is split at the point that minimizes the squared error around the two means, provided
    that both sides have at least `min_size` values and the split reduces the error by more than 25%.
    Yields the first day index, last day index, count and sum of each final segment.
    """
    counts, sums, sum_squares = (
        [0, *accumulate(map(int, column))] for column in zip(*daily_stats)
    )
    pending = [(0, len(daily_stats))]
    while pending:
        start, end = pending.pop()
        count = counts[end] - counts[start]
        total = sums[end] - sums[start]
        # A split reduces the error by gain / weight, in units of 1 / count. The initial threshold is 25% of the error.
        best_split = None
        best_gain = count * (sum_squares[end] - sum_squares[start]) - total * total
        best_weight = 4
        for split in range(start + 1, end):
            left_count = counts[split] - counts[start]
            right_count = counts[end] - counts[split]
            gain = (count * (sums[split] - sums[start]) - left_count * total) ** 2
            weight = left_count * right_count
            if (
                min(left_count, right_count) >= min_size
                and gain * best_weight > best_gain * weight
            ):
                best_split = split
                best_gain = gain
                best_weight = weight
        if best_split is None:
            yield start, end - 1, count, total
        else:
            pending += [(start, best_split), (best_split, end)]


def label_linked_nodes(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, label every node with the lowest-priority node in its connected component.

    Takes (scope, left, right, left_priority, right_priority) and yields (scope, node, label, priority).
    """
    buffered_batches = []
    for batch in batches:
        edges = pa.Table.from_batches([*buffered_batches, batch])
        while edges.num_rows >= chunk_edges:
            yield from _label_chunk_components(edges.slice(0, chunk_edges))
            edges = edges.slice(chunk_edges)
        buffered_batches = [
            remainder for remainder in edges.to_batches() if remainder.num_rows
        ]
    if buffered_batches:
        yield from _label_chunk_components(pa.Table.from_batches(buffered_batches))


def _label_chunk_components(edges: pa.Table) -> list[pa.RecordBatch]:
    sides = (
        edges.select(["scope", side, f"{side}_priority"]) for side in ("left", "right")
    )
    endpoints = pa.concat_tables(
        side.rename_columns(["scope", "node", "priority"]) for side in sides
    )
    nodes, node_indices = _index_nodes_by_priority(endpoints)
    left, right = np.split(node_indices, 2)
    roots = nodes.take(_find_component_roots(left, right, nodes.num_rows))
    labels = {
        "scope": nodes["scope"],
        "node": nodes["node"],
        "label": roots["node"],
        "priority": roots["priority"],
    }
    return pa.table(labels).to_batches(max_chunksize=65_536)


def _index_nodes_by_priority(endpoints: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the distinct nodes sorted by priority, and each endpoint's index into that table."""
    scopes, nodes = (
        endpoints[name].combine_chunks().dictionary_encode().indices.to_numpy()
        for name in ("scope", "node")
    )
    node_keys = scopes.astype(np.int64) << 32 | nodes
    _, first_indices, inverse_indices = np.unique(
        node_keys, return_index=True, return_inverse=True
    )
    order = np.argsort(endpoints["priority"].to_numpy()[first_indices])
    return endpoints.take(first_indices[order]), np.argsort(order)[inverse_indices]


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Run vectorized union-find: link each root to its smallest neighbour, compress paths, and repeat."""
    parent = np.arange(node_count)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent
