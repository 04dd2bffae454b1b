"""Count BPE tokens with a deterministic finite-state transducer that reads characters and emits token counts.

This relies on two properties of BPE. First, a token sequence is a valid tokenization if and only if every
adjacent pair is the tokenization of its own text. Second, splitting a tokenization at a token boundary gives
the tokenizations of both sides. A state therefore only needs the text after the last boundary that further
input cannot change, and a transition emits the number of tokens it finalizes.

The full transducer would have many millions of states, but a corpus visits few of them. Transitions are
compiled lazily and cached in a hash table, with lookups vectorized across many input positions.
"""

from collections.abc import Mapping
from itertools import pairwise
from math import inf

import numpy as np

from feedcheck.llm.arrays import distinct

START_STATE = 0
# Sentinel one past the last Unicode code point. It ends a text and flushes all pending tokens.
END_OF_TEXT = 0x110000

MAX_TRANSITIONS = 900_000

_SYMBOL_BITS = 21
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
_EMPTY_SLOT = -1


class CountingTransducer:
    """BPE token counter. Merges by highest score, leftmost first. Unknown characters count as one token per byte."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._extendable = {
            piece[:end] for piece in scores for end in range(len(piece))
        }
        self._clear()

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process each row of symbols from its own start state and return the end states and token counts."""
        counts = np.zeros(len(states), np.int64)
        shifted_states = states << _SYMBOL_BITS
        for symbols in np.ascontiguousarray(chunks.T):
            outcomes = self._outcomes(shifted_states | symbols)
            emitted = outcomes & _SYMBOL_MASK
            counts += emitted
            shifted_states = outcomes - emitted
        return shifted_states >> _SYMBOL_BITS, counts

    def make_room(self, state: int) -> int:
        """Clear the transition cache if it exceeds `MAX_TRANSITIONS`. Return the id of `state`, which may change."""
        if self._table.count <= MAX_TRANSITIONS:
            return state
        pending = self._pending[state]
        last_lengths = self._last_lengths[state]
        self._clear()
        return self._state(pending, last_lengths)

    def _clear(self) -> None:
        # Each state stores its pending text and the length of the last token of every prefix of that text.
        self._pending, self._last_lengths, self._numbers = (
            [""],
            [b"\0"],
            {"": START_STATE},
        )
        self._neighbours = {}
        self._table = _HashTable()

    def _state(self, pending: str, last_lengths: bytes) -> int:
        state_id = self._numbers.setdefault(pending, len(self._pending))
        if state_id == len(self._pending):
            self._pending.append(pending)
            self._last_lengths.append(last_lengths)
        return state_id

    def _outcomes(self, transitions: np.ndarray) -> np.ndarray:
        outcomes = self._table.get(transitions)
        cache_misses = np.flatnonzero(outcomes == _EMPTY_SLOT)
        if len(cache_misses):
            uncached = distinct(transitions[cache_misses])
            self._table.add(
                uncached,
                np.array(
                    [self._compile(transition) for transition in uncached.tolist()]
                ),
            )
            outcomes[cache_misses] = self._table.get(transitions[cache_misses])
        return outcomes

    def _compile(self, transition: int) -> int:
        """Compute the packed (next state, emitted count) for a packed (state, symbol)."""
        state = transition >> _SYMBOL_BITS
        symbol = transition & _SYMBOL_MASK
        text, last_lengths = self._pending[state], self._last_lengths[state]
        finalized_end = len(text)
        if symbol != END_OF_TEXT:
            text += chr(symbol)
            last_lengths += bytes([self._last_token_length(text, last_lengths)])
            # The next token to end starts at one of these offsets. The common prefix of their tokenizations is final.
            candidate_starts = {
                start
                for start in range(len(text) + 1)
                if text[start:] in self._extendable
            }
            while len(candidate_starts) > 1:
                rightmost = max(candidate_starts)
                candidate_starts.remove(rightmost)
                candidate_starts.add(rightmost - last_lengths[rightmost])
            finalized_end = candidate_starts.pop()
        emitted, end = 0, finalized_end
        while end:
            token = text[end - last_lengths[end] : end]
            emitted += 1 if token in self._scores else len(token.encode())
            end -= len(token)
        return (
            self._state(text[finalized_end:], b"\0" + last_lengths[finalized_end + 1 :])
            << _SYMBOL_BITS
            | emitted
        )

    def _last_token_length(self, text: str, last_lengths: bytes) -> int:
        """Return the length of the last token: the only suffix piece that can follow its prefix's last token."""
        for start in range(len(text) - 1):
            if text[start:] in self._scores:
                previous_length = last_lengths[start]
                if self._boundary(text[start - previous_length :]) == previous_length:
                    return len(text) - start
        return 1

    def _boundary(self, text: str) -> int | None:
        """Return the start offset of the last token, or None if `text` has more than two tokens."""
        if text not in self._neighbours:
            tokens = list(text)
            while len(tokens) > 1:
                scores = [
                    self._scores.get(left + right, -inf)
                    for left, right in pairwise(tokens)
                ]
                if max(scores) == -inf:
                    break
                merge_index = scores.index(max(scores))
                tokens[merge_index : merge_index + 2] = [
                    tokens[merge_index] + tokens[merge_index + 1]
                ]
            self._neighbours[text] = (
                len(text) - len(tokens[-1]) if len(tokens) <= 2 else None
            )
        return self._neighbours[text]


class _HashTable:
    """Vectorized open-addressing hash table with non-negative integer keys and values."""

    def __init__(self):
        self.count = 0
        self._allocate(12)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or `_EMPTY_SLOT` if the key is missing."""
        return self._values[self._slots(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        self.count += len(keys)
        if 2 * self.count > len(self._keys):
            occupied = self._keys != _EMPTY_SLOT
            keys = np.append(self._keys[occupied], keys)
            values = np.append(self._values[occupied], values)
            self._allocate((2 * self.count).bit_length())
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _allocate(self, bits: int) -> None:
        self._bits = bits
        self._keys, self._values = np.full((2, 1 << bits), _EMPTY_SLOT)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, stopping at the first empty slot if the key is missing."""
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)
        probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[
                (stored_keys != keys[probing]) & (stored_keys != _EMPTY_SLOT)
            ]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return slots
