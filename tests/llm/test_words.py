import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedcheck.llm.arrays import window_hashes, exact_window_ids
from feedcheck.llm.tasks import slice_by_size
from feedcheck.llm.words import PUNCTUATION, Words
from tests.llm.corpus import fold, split_words

PARTS = st.sampled_from(
    [" ", "\n", "\x1f", "\0", "a", "B", "É", "_", "abcdefgh", "x" * 60]
)
TEXTS = st.lists(st.none() | st.lists(PARTS, max_size=12).map("".join), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_regex_reference(texts):
    def to_word_lists(words: Words) -> list[list[str]]:
        word_ids, vocabulary = words.encode()
        flat_words = vocabulary.take(word_ids).to_pylist()
        return [
            flat_words[start : start + count]
            for start, count in zip(words.firsts, words.counts)
        ]

    column = pa.array(["cut off", *texts], pa.string())[1:]
    assert to_word_lists(Words.split(column)) == [split_words(text) for text in texts]
    expected_normalized = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text)) for text in texts
    ]
    assert (
        to_word_lists(Words.split(column, PUNCTUATION, lower=True))
        == expected_normalized
    )


@given(TEXTS, st.integers(1, 7))
@settings(deadline=None)
def test_hashes_and_ids_map_one_to_one_to_distinct_windows(texts, length):
    words = Words.split(pa.array(texts * 2, pa.string()))
    flat_words = [word for text in texts * 2 for word in split_words(text)]
    windows = [
        tuple(flat_words[start : start + length])
        for start in range(len(flat_words) - length + 1)
    ]
    for window_ids in (
        window_hashes(words.hashes(), length),
        exact_window_ids(words.encode()[0], length),
    ):
        assert (
            len(set(zip(window_ids, windows, strict=True)))
            == len(set(window_ids))
            == len(set(windows))
        )


def test_slices_cover_all_rows_and_isolate_oversized_row():
    assert [
        (row_slice.start, row_slice.stop)
        for row_slice in slice_by_size(np.array([3, 3, 50, 1, 5, 1]), 6)
    ] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
