import random
from collections import defaultdict

import pytest

from feedcheck.llm import queries
from feedcheck.llm.queries_sql import REPEATED_PASSAGES_SQL
from feedcheck.llm.substring_dedup import find_longest_repeats, deduplicate_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_tuples


def build_ngram_index(texts: dict, length: int) -> dict[tuple, set]:
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, text in texts.items():
        words = split_words(text)
        for start in range(len(words) - length + 1):
            doc_ids_by_ngram[tuple(words[start : start + length])].add(doc_id)
    return doc_ids_by_ngram


def brute_force(texts: dict, length: int) -> list[tuple]:
    doc_ids_by_ngram = build_ngram_index(texts, length)
    results = []
    for doc_id, text in texts.items():
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - length + 1):
            if min(doc_ids_by_ngram[tuple(words[start : start + length])]) < doc_id:
                removed_positions.update(range(start, start + length))
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, retained_words, len(words), len(removed_positions)))
    return results


def generate_overlapping_texts() -> dict:
    """Generate texts from unique words, variable-length spans of a shared source, and runs over a two-word vocabulary."""
    rng = random.Random(7)
    source_words = generate_words("source", 300)

    def generate_segment() -> list[str]:
        start = rng.randrange(len(source_words))
        length = rng.randint(1, 40)
        choices = [
            generate_words(str(rng.random()), length),
            source_words[start : start + length],
            rng.choices("aA", k=length),
        ]
        return rng.choice(choices)

    word_lists = [
        [word for _ in range(rng.randint(1, 5)) for word in generate_segment()]
        for _ in range(150)
    ]
    word_lists += word_lists[:1] * 60
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        for words in word_lists
    ]
    rng.shuffle(texts)
    return dict(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                " ".join(generate_words("own", 20) * 3),
            ],
            -30,
        )
    )


@pytest.mark.parametrize("window, first_length", [(13, 4), (8, 1), (3, 4)])
def test_deduplication_matches_brute_force(spark, window, first_length):
    texts = generate_overlapping_texts()
    deduplicated_df = deduplicate_passages(
        make_documents_df(spark, texts.items()), window, first_length, shard_bytes=4000
    )
    rows = [
        (row.doc_id, split_words(row.text), row.n_words, row.n_removed)
        for row in deduplicated_df.collect()
    ]
    assert_same_rows(rows, brute_force(texts, window))


def test_ngram_length_doubles_until_no_repeats_remain(spark):
    texts = generate_overlapping_texts()
    expected = {}
    for length in (8, 16, 32, 64, 128, 256):
        expected |= {
            doc_id: length
            for ids in build_ngram_index(texts, length).values()
            if len(ids) > 1
            for doc_id in ids
        }
    assert (
        dict(
            find_longest_repeats(
                make_documents_df(spark, texts.items()), first_length=8
            ).collect()
        )
        == expected
    )


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    long_text = " ".join(generate_words("long", 200_000))
    rows = [
        (1, long_text),
        (1, long_text),
        (None, long_text),
        (2, f"Keep\tthis, {long_text}\nand this."),
        (2, "same id"),
        (3, None),
    ]
    assert collect_sorted_tuples(
        deduplicate_passages(make_documents_df(spark, rows))
    ) == [
        *[(1, long_text, 200_000, 0, [])] * 2,
        (
            2,
            "Keep\tthis, \nand this.",
            200_004,
            200_000,
            [{"start": 2, "end": 200_002}],
        ),
        (2, "same id", 2, 0, []),
        (3, None, 0, 0, []),
        (None, long_text, 200_000, 0, []),
    ]


def test_input_without_duplicates_is_unchanged(spark):
    assert deduplicate_passages(make_documents_df(spark, [])).collect() == []
    assert find_longest_repeats(make_documents_df(spark, [])).collect() == []
    assert collect_sorted_tuples(
        deduplicate_passages(make_documents_df(spark, [(1, "a b c d e")]))
    ) == [(1, "a b c d e", 5, 0, [])]


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, sample_dir), sample_dir, REPEATED_PASSAGES_SQL
    )
