"""An FM-index (Ferragina and Manzini, 2000) over an integer sequence, with vectorized multi-pattern search."""

from typing import NamedTuple

import numpy as np

from feedcheck.llm.arrays import group_offsets, run_start_mask

SAMPLE_INTERVAL = 16

# Padding value for patterns shorter than the width of the pattern matrix.
NO_SYMBOL = -1


class BitVector(NamedTuple):
    """Bits packed into 64-bit blocks, with the cumulative count of set bits before each block."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitVector":
        packed = np.packbits(bits, bitorder="little")
        blocks = np.zeros(len(bits) // 64 + 1, "<u8")
        blocks.view(np.uint8)[: len(packed)] = packed
        return cls(blocks, group_offsets(np.bitwise_count(blocks)))

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.blocks[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (the wavelet matrix layout of Claude and Navarro).

    Levels partition by the least significant bit first, so the leaves are sorted by symbol. A descent
    therefore ends at the number of smaller symbols plus the symbol's rank, which is the last-to-first
    (LF) mapping of the index.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            self.levels.append(BitVector.of(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to the leaf for its entry in `symbols`, defaulting to the symbol stored there."""
        for bit, level in enumerate(self.levels):
            go_right = (
                level.get(positions)
                if symbols is None
                else (symbols >> bit & 1).astype(bool)
            )
            ranks = level.rank(positions)
            positions = np.where(
                go_right, self.size - level.ones_before[-1] + ranks, positions - ranks
            )
        return positions


class FMIndex:
    """Stores the Burrows-Wheeler transform and a sampled suffix array for a text of positive symbols."""

    def __init__(self, text: np.ndarray):
        terminated_text = np.append(text, 0).astype(np.int32)
        suffixes = suffix_array(terminated_text)
        is_sampled = suffixes % SAMPLE_INTERVAL == 0
        self.greatest_symbol = terminated_text.max()
        self.transform = WaveletTree(terminated_text[suffixes - 1])
        self.sampled_rows = BitVector.of(is_sampled)
        self.samples = suffixes.compress(is_sampled)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a backward search and return each matching pattern's index, first suffix array row and match count."""
        active = np.flatnonzero(
            ((patterns != 0) & (patterns <= self.greatest_symbol)).all(axis=1)
        )
        bounds = np.repeat([[0], [self.transform.size]], len(active), axis=1)
        for column in patterns.T[::-1]:
            symbols = column[active]
            bounds = np.where(
                symbols == NO_SYMBOL, bounds, self.transform.descend(bounds, symbols)
            )
            has_match = bounds[0] < bounds[1]
            active = active[has_match]
            bounds = bounds[:, has_match]
        return active, bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's position in the text by stepping back to the nearest sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self.sampled_rows.get(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled_rows.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.descend(rows[~is_sampled])
            steps += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling on tied suffixes. `text` must end with a unique 0 sentinel."""
    order = np.arange(len(text))
    tied = np.arange(len(text))
    rank = text.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_length *= 2
    return order
