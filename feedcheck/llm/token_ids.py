"""Encode texts to token ids with the `tokenizers` library, using a cache to avoid re-encoding repeated words.

A byte-level tokenizer splits its input with a fixed regex and encodes the parts independently. Texts
are split into fragments at boundaries where that regex is guaranteed to split, and only fragments missing
from the worker's cache are passed to the library. Any other kind of tokenizer receives whole texts.
"""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedcheck.llm.arrays import group_offsets
from feedcheck.llm.tasks import text_slices
from feedcheck.llm.words import bytes_to_texts, texts_to_bytes

REMEMBERED_FRAGMENTS = 500_000
CACHE_BYTES = 16 << 20

# The library holds on the order of a hundred bytes of memory per token during a call.
_ENCODE_BATCH_BYTES = 64 << 10

_BLANKS, _STOPS = b" \n", b".,"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Encoder:
    """Caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, with no truncation or padding."""

    def __init__(self, tokenizer_json: str):
        """Initialize the encoder from the contents of a tokenizer's JSON file."""
        self.definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._splits_by_pattern = _splits_by_pattern(config)
        self._special_leads = bytes(
            token["content"].encode()[0] for token in config["added_tokens"]
        )
        self._fragments = pa.array([], pa.large_string())
        self._fragment_ids = pa.array([], pa.large_list(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets between texts. Null text counts as empty."""
        content, offsets = texts_to_bytes(texts)
        split_offsets = self._cuts(content, offsets)
        n_cached = len(self._fragments)
        dict_array = pa.concat_arrays(
            [self._fragments, bytes_to_texts(content, split_offsets)]
        ).dictionary_encode()
        indices = dict_array.indices[n_cached:]
        uncached = dict_array.dictionary[n_cached:]
        encoded = [
            self._encode_fragments(uncached[row_slice])
            for row_slice in text_slices(uncached, _ENCODE_BATCH_BYTES)
        ]
        fragment_ids = pa.concat_arrays([self._fragment_ids, *encoded])
        self._remember(dict_array.dictionary, fragment_ids, indices.to_numpy())
        ids = fragment_ids.take(indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        encoding = self.tokenizer.encode(
            fragments.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(fragments)
        )
        return pa.LargeListArray.from_arrays(
            group_offsets(counts), pa.array(encoding.ids, pa.uint32())
        )

    def _remember(
        self, fragments: pa.Array, fragment_ids: pa.Array, used_indices: np.ndarray
    ) -> None:
        """Cache the fragments for the next call, evicting the least frequently used half until within the limits."""
        use_counts = np.bincount(used_indices, minlength=len(fragments))
        use_counts[: len(self._uses)] += self._uses
        while len(fragments) > REMEMBERED_FRAGMENTS or fragments.nbytes > CACHE_BYTES:
            top_indices = np.sort(np.argsort(-use_counts)[: len(use_counts) // 2])
            fragments = fragments.take(top_indices)
            fragment_ids = fragment_ids.take(top_indices)
            use_counts = use_counts[top_indices]
        self._fragments, self._fragment_ids, self._uses = (
            fragments,
            fragment_ids,
            use_counts,
        )

    def _cuts(self, content: bytes, offsets: np.ndarray) -> np.ndarray:
        def match_bytes(codes) -> np.ndarray:
            return np.frombuffer(
                content.translate(bytes(code in codes for code in range(256))), bool
            )

        is_boundary = np.zeros(len(content) + 1, bool)
        if self._splits_by_pattern:
            visible_ascii = range(33, 127)
            can_start_word = match_bytes(
                {*visible_ascii, *range(0xC2, 256)}
                - {*_UNICODE_SPACE_LEAD_BYTES, *self._special_leads}
            ).copy()
            can_start_word[offsets[offsets < len(content)]] = False
            # Split between visible ASCII and a space/newline, between a letter and a period/comma, and before a word's leading space.
            is_boundary[1:-1] = (
                match_bytes(visible_ascii)[:-1] & match_bytes(_BLANKS)[1:]
            )
            is_boundary[1:-1] |= (
                match_bytes({code for code in visible_ascii if chr(code).isalpha()})[
                    :-1
                ]
                & match_bytes(_STOPS)[1:]
            )
            is_boundary[:-2] |= match_bytes(b" ")[:-1] & can_start_word[1:]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


def _splits_by_pattern(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    boundary_conflicts = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or {*token["content"].encode()} & {*_BLANKS, *_STOPS}
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not any(boundary_conflicts)
    )
