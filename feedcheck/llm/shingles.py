"""Similarity sketches and exact overlap counts for sets of word shingles."""

import numpy as np
import pyarrow as pa

from feedcheck.llm.arrays import (
    distinct_pairs,
    hash_pairs,
    group_offsets,
    group_indices,
    concat_ranges,
    run_start_mask,
    splitmix64,
    window_hashes,
    exact_window_ids,
)
from feedcheck.llm.words import Words

EMPTY_BIN = np.iinfo(np.uint64).max

# Shingles up to this document frequency are counted pairwise; more frequent ones use a matrix product.
_RARE_DOC_FREQUENCY = 8
_MATRIX_CELLS = 1 << 22


def hash_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, and the text index for each hash."""
    words = Words.split(texts, lower=True)
    tokens, shingle_starts, counts = _pad_short_texts(
        words, words.hashes(), shingle_size
    )
    shingles = window_hashes(tokens, shingle_size)[shingle_starts]
    text_indices = group_indices(counts)
    for text_shingles in np.split(shingles, group_offsets(counts)[1:-1]):
        text_shingles.sort()
    is_run_start = run_start_mask(shingles, text_indices)
    return shingles[is_run_start], text_indices[is_run_start]


def similarity_sketches(
    elements: np.ndarray, set_indices: np.ndarray, num_sets: int, num_bins: int
) -> np.ndarray:
    """Compute `num_bins` values per set using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

    In each of the first `num_bins` rounds, every element is hashed to a random bin, which keeps the minimum value
    from the earliest round. The next `num_bins` rounds assign all elements to each bin in turn, so a non-empty
    set has no empty bins. A set is finished as soon as all its bins are filled, which takes about
    num_bins * log(num_bins) hash evaluations. Two sketches match in a bin with probability equal to the sets'
    Jaccard similarity, and the number of matching bins satisfies Chernoff bounds.
    """
    sketches = np.full((num_sets, num_bins), EMPTY_BIN)
    round_bits = np.uint64((2 * num_bins).bit_length())
    completed_rounds = 0
    while len(elements):
        # Later rounds cannot change a filled bin, so rounds can run in batches of increasing size.
        rounds = np.arange(
            completed_rounds,
            min(completed_rounds + 1 + completed_rounds // 2, 2 * num_bins),
            dtype=np.uint64,
        )[:, None]
        hashes = splitmix64(elements ^ splitmix64(rounds))
        random_bins = (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(
            num_bins
        ) >> np.uint64(32)
        flat_indices = (
            np.where(rounds < num_bins, random_bins, rounds % np.uint64(num_bins)).view(
                np.int64
            )
            + set_indices * num_bins
        )
        values = rounds << (np.uint64(64) - round_bits) | hashes >> round_bits
        np.minimum.at(sketches.ravel(), flat_indices.ravel(), values.ravel())
        has_empty_bins = (sketches.max(axis=1) == EMPTY_BIN)[set_indices]
        elements = elements[has_empty_bins]
        set_indices = set_indices[has_empty_bins]
        completed_rounds += len(rounds)
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return each sketch's LSH bucket keys: a signed hash of each band's index and bin values."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for bins in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = hash_pairs(keys, bins)
    return keys.view(np.int64)


def exact_overlaps(texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts, without hashing. The diagonal holds the set sizes."""
    words = Words.split(texts, lower=True)
    num_texts = len(texts)
    tokens, shingle_starts, counts = _pad_short_texts(
        words, words.encode()[0] + 1, shingle_size
    )
    shingles, text_indices = distinct_pairs(
        exact_window_ids(tokens, shingle_size)[shingle_starts], group_indices(counts)
    )
    doc_frequencies = np.bincount(shingles)[shingles]
    is_rare = (doc_frequencies > 1) & (doc_frequencies <= _RARE_DOC_FREQUENCY)
    is_common = doc_frequencies > _RARE_DOC_FREQUENCY
    overlaps = _count_overlaps_sparse(
        shingles[is_rare], text_indices[is_rare], num_texts
    ) + _count_overlaps_dense(shingles[is_common], text_indices[is_common], num_texts)
    np.fill_diagonal(overlaps, np.bincount(text_indices, minlength=num_texts))
    return overlaps


def _pad_short_texts(
    words: Words, tokens: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short, non-empty texts to one shingle. Return tokens, shingle offsets and shingle counts per text."""
    padding = np.where(words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0)
    padded = np.insert(tokens, np.repeat(words.firsts + words.counts, padding), 0)
    counts = np.maximum(words.counts + padding - shingle_size + 1, 0)
    return (
        padded,
        concat_ranges(group_offsets(words.counts + padding)[:-1], counts),
        counts,
    )


def _count_overlaps_sparse(
    shingles: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    pair_counts = np.zeros((num_texts, num_texts), np.int32)
    for offset in range(1, min(_RARE_DOC_FREQUENCY, num_texts)):
        match_indices = np.flatnonzero(shingles[offset:] == shingles[:-offset])
        np.add.at(
            pair_counts.ravel(),
            text_indices[match_indices] * num_texts
            + text_indices[match_indices + offset],
            np.int32(1),
        )
    return pair_counts + pair_counts.T


def _count_overlaps_dense(
    shingles: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    overlaps = np.zeros((num_texts, num_texts), np.int32)
    rows = np.cumsum(run_start_mask(shingles)) - 1
    rows_per_chunk = max(1, _MATRIX_CELLS // num_texts)
    for start_row in range(0, rows.max(initial=-1) + 1, rows_per_chunk):
        chunk = slice(*np.searchsorted(rows, [start_row, start_row + rows_per_chunk]))
        incidence = np.zeros((rows[chunk][-1] - start_row + 1, num_texts), np.float32)
        incidence[rows[chunk] - start_row, text_indices[chunk]] = 1
        overlaps += (incidence.T @ incidence).astype(np.int32)
    return overlaps
