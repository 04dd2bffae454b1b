"""Cross-polytope locality-sensitive hashing of unit vectors (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

import numpy as np

from feedcheck.llm.arrays import concat_ranges

# Number of nearest axes to probe per hash when a table combines multiple hashes.
COMBINED_AXES = 16

_ROTATED_CELLS = 1 << 17


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform along the first axis, scaled to preserve vector norms."""
    size = len(columns)
    current = columns * np.float32(size**-0.5)
    next_buffer = np.empty(columns.shape, np.float32)
    for level in range(size.bit_length() - 1):
        pairs = current.reshape(1 << level, 2, -1)
        results = next_buffer.reshape(1 << level, 2, -1)
        np.add(pairs[:, 0], pairs[:, 1], out=results[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=results[:, 1])
        current = next_buffer
        next_buffer = pairs.reshape(columns.shape)
    return current


class CrossPolytopeLSH:
    """A set of hash functions that each rotate a vector pseudo-randomly and return the nearest signed axis.

    Each table is keyed by `hashes_per_table` consecutive hashes. Bucket IDs are unique across all tables.
    """

    def __init__(self, dimensions: int, num_hashes: int, seed: int):
        self.size = 1 << (dimensions - 1).bit_length()
        self.hashes = num_hashes
        self.axes = 2 * self.size
        self._signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (3, self.size, 1, num_hashes)
        )

    def nearest_axes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest axis index for each vector and hash. Negative axes are offset by `size`."""
        batch_results = []
        for rotated in map(self._rotate, self._batches(vectors)):
            axes = np.abs(rotated).argmax(axis=2, keepdims=True)
            batch_results.append(
                (axes + self.size * (np.take_along_axis(rotated, axes, axis=2) < 0))[
                    :, :, 0
                ]
            )
        return np.concatenate(batch_results)

    def buckets(self, nearest_axes: np.ndarray, hashes_per_table: int) -> np.ndarray:
        """Return each vector's bucket ID in each table."""
        buckets = np.arange(self.hashes // hashes_per_table)
        for offset in range(hashes_per_table):
            buckets = buckets * self.axes + nearest_axes[:, offset::hashes_per_table]
        return buckets

    def probe_order(
        self, vectors: np.ndarray, hashes_per_table: int, num_probes: int | None = None
    ) -> np.ndarray:
        """Return each vector's multi-probe sequence: the `num_probes` nearest buckets across tables, nearest first."""
        batch_results = []
        for rotated in map(self._rotate, self._batches(vectors)):
            similarities = np.concatenate([rotated, -rotated], axis=2)
            axes = np.broadcast_to(np.arange(self.axes), similarities.shape)
            if hashes_per_table > 1:
                axes = _top_k_indices(similarities, COMBINED_AXES)
                similarities = np.take_along_axis(similarities, axes, axis=2)
            shape = (len(rotated), self.hashes // hashes_per_table, -1)
            buckets = np.arange(shape[1])[:, None]
            scores = np.zeros(1, np.float32)
            for offset in range(hashes_per_table):
                buckets = (
                    buckets[..., None] * self.axes
                    + axes[:, offset::hashes_per_table, None]
                ).reshape(shape)
                scores = (
                    scores[..., None] + similarities[:, offset::hashes_per_table, None]
                ).reshape(shape)
            top_indices = _top_k_indices(scores.reshape(len(rotated), -1), num_probes)
            batch_results.append(
                np.take_along_axis(
                    buckets.reshape(len(rotated), -1), top_indices, axis=1
                )
            )
        return np.concatenate(batch_results)

    def _batches(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Split vectors into batches small enough for their rotations to fit in the CPU cache."""
        batch_size = max(1, _ROTATED_CELLS // (self.size * self.hashes))
        return np.split(vectors, range(batch_size, len(vectors), batch_size))

    def _rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Approximate a random rotation with three rounds of sign flips and Hadamard transforms.

        The result is indexed by (vector, hash, coordinate).
        """
        columns = np.zeros((self.size, len(vectors), 1), np.float32)
        columns[: vectors.shape[1], :, 0] = vectors.T
        for signs in self._signs:
            columns = hadamard_transform(columns * signs)
        return np.ascontiguousarray(columns.transpose(1, 2, 0))


class LSHTables:
    """Inverted index from bucket ID to row indices, built from each row's buckets."""

    def __init__(self, buckets: np.ndarray):
        order = np.argsort(buckets, axis=None)
        self._count = len(buckets)
        self._rows = order // buckets.shape[1]
        self._buckets, self._starts, self._sizes = np.unique(
            buckets.ravel()[order], True, return_counts=True
        )

    def candidates(self, probes: np.ndarray) -> np.ndarray:
        """Return the sorted distinct row indices in the probed buckets. Buckets are never truncated."""
        bucket_indices = np.searchsorted(self._buckets, probes).clip(
            max=len(self._buckets) - 1
        )
        bucket_indices = bucket_indices[self._buckets[bucket_indices] == probes]
        is_candidate = np.zeros(self._count, bool)
        is_candidate[
            self._rows[
                concat_ranges(self._starts[bucket_indices], self._sizes[bucket_indices])
            ]
        ] = True
        return np.flatnonzero(is_candidate)


def _top_k_indices(scores: np.ndarray, k: int | None) -> np.ndarray:
    """Return the indices of the top `k` scores along the last axis (all if `k` is None), highest score first."""
    if k is None or k >= scores.shape[-1]:
        return np.argsort(-scores)
    indices = np.argpartition(-scores, k)[..., :k]
    return np.take_along_axis(
        indices, np.argsort(-np.take_along_axis(scores, indices, axis=-1)), axis=-1
    )
