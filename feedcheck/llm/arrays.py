"""NumPy helpers for hashing and ragged arrays."""

from collections.abc import Callable
from functools import partial

import numpy as np

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash values with SplitMix64, a seeded pseudo-random permutation of the 64-bit integers."""
    values = values + np.uint64((seed + 1) * int(_GOLDEN_GAMMA) % (1 << 64))
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray, seed: int = 0) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into a single hash."""
    return splitmix64(first * _GOLDEN_GAMMA + second, seed)


def window_hashes(hashes: np.ndarray, window_size: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive hashes."""
    return _encode_windows(hashes, window_size, partial(hash_pairs, seed=seed))


def exact_window_ids(values: np.ndarray, window_size: int) -> np.ndarray:
    """Assign an ID to each sliding window of `window_size` 31-bit integers. Only identical windows share an ID."""

    def assign_pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.unique(first << 32 | second, return_inverse=True)[1]

    return _encode_windows(values.astype(np.int64), window_size, assign_pair_ids)


def _encode_windows(
    codes: np.ndarray, window_size: int, encode_pairs: Callable[..., np.ndarray]
) -> np.ndarray:
    """Encode each window by combining the codes of its two possibly overlapping halves, in O(log window_size) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        codes = encode_pairs(codes[:-step], codes[step:])
        current_size += step
    return codes


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = group_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. Always true for the first row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is many times faster than hash-based `np.unique`."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of 31-bit integers."""
    packed_pairs = distinct(first.astype(np.int64) << 32 | second)
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF
