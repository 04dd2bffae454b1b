"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower `total_before`, or -1. Used as a skip pointer in searches.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, end, score) for the top-scoring segment and, recursively, those on either side, by position."""
    prefix_sums = np.append(0.0, np.cumsum(scores))
    positive_indices = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for i, total_before, total_after in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        start, lower = i, len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].total_before >= total_before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].total_after >= total_after:
                break
            previous = candidates[lower]
            del candidates[lower:]
            start = previous.start
            total_before = previous.total_before
            lower = previous.lower
        candidates.append(_Candidate(start, i + 1, total_before, total_after, lower))
    return [
        (segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in candidates
    ]
