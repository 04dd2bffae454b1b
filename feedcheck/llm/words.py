"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedcheck.llm.arrays import (
    hash_pairs,
    group_offsets,
    group_indices,
    concat_ranges,
    splitmix64,
)

# Word separators. All are ASCII, so multi-byte characters are never split.
WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def texts_to_bytes(
    texts: pa.Array | pa.ChunkedArray, terminator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Return one UTF-8 buffer of all texts, each followed by `terminator`, and their offsets. Nulls become empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary_type = pa.large_binary()
    filled = texts.cast(binary_type).fill_null(b"")
    terminated = pc.binary_join_element_wise(
        filled, pa.scalar(b"", binary_type), pa.scalar(terminator, binary_type)
    )
    offsets = group_offsets(pc.binary_length(terminated).to_numpy())
    return (
        terminated.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def bytes_to_texts(content: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from the slices of UTF-8 `content` between consecutive offsets."""
    buffers = pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(
        content
    )
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts: word i is `content[starts[i]:ends[i]]`, and text t begins with word `firsts[t]`."""

    content: bytes
    separators: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> "Words":
        """Split texts into maximal runs of non-separator bytes. `lower` lowercases ASCII letters only."""
        content, offsets = texts_to_bytes(texts, separators[:1])
        is_word_byte = np.frombuffer(
            content.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        word_bounds = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = word_bounds[::2].copy()
        ends = word_bounds[1::2].copy()
        text_bounds = np.searchsorted(starts, offsets)
        content = content.lower() if lower else content
        return cls(
            content,
            separators,
            offsets,
            starts,
            ends,
            text_bounds[:-1],
            np.diff(text_bounds),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return group_indices(self.counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of every n-gram of `length` words within a single text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.firsts, counts), group_indices(counts)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their ids and the batch's vocabulary."""
        word_bytes = self.content.translate(None, self.separators)
        encoded = bytes_to_texts(
            word_bytes, group_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks. Words are read in 8-byte blocks."""
        blocks = np.ndarray(
            len(self.content) + 1, "<u8", self.content + bytes(8), strides=(1,)
        )
        sizes = self.ends - self.starts
        hashes = hash_pairs(
            splitmix64(sizes.view(np.uint64)),
            blocks[self.starts] & _LOW_BYTE_MASKS[sizes.clip(max=8)],
        )
        remaining = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = remaining[sizes[remaining] > offset]
            block = (
                blocks[self.starts[remaining] + offset]
                & _LOW_BYTE_MASKS[(sizes[remaining] - offset).clip(max=8)]
            )
            hashes[remaining] = hash_pairs(hashes[remaining], block)
        for word_index in remaining[sizes[remaining] > _LONG_WORD_BYTES]:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.content[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def passages(self, start_indices: np.ndarray, stop_indices: np.ndarray) -> pa.Array:
        """Return the text of each word range, from its start index (inclusive) to its stop index (exclusive)."""
        byte_ranges = zip(
            self.starts[start_indices].tolist(), self.ends[stop_indices - 1].tolist()
        )
        return pa.array(
            [self.content[start:end] for start, end in byte_ranges], pa.string()
        )
