import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedcheck.llm import queries
from feedcheck.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from feedcheck.llm.fm_index import NO_SYMBOL, FMIndex
from feedcheck.llm.queries_sql import BENCHMARK_HITS_SQL
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, fold, generate_words
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_tuples


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def make_items_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string").selectExpr(
        "*", "1 as doc_id"
    )


def brute_force(texts: dict, items: list[tuple], ngram_size: int) -> list[tuple]:
    results = []
    for doc_id, text in texts.items():
        words, hit_positions, matched_ids = split_normalized_words(text), set(), set()
        for item_id, item in items:
            item = split_normalized_words(item)
            size = min(ngram_size, len(item))
            ngrams = {
                tuple(item[start : start + size])
                for start in range(len(item) - size + 1)
                if size
            }
            for start in range(len(words)):
                if tuple(words[start : start + size]) in ngrams:
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
        boundaries = sorted(hit_positions ^ {pos + 1 for pos in hit_positions})
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                spans,
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


@given(
    st.lists(st.integers(1, 4), max_size=150),
    st.lists(st.lists(st.integers(1, 9), min_size=1, max_size=3)),
)
@settings(deadline=None)
def test_fm_index_locates_all_occurrences(text, patterns):
    index = FMIndex(np.array(text))
    padded = np.array(
        [pattern + [NO_SYMBOL] * (3 - len(pattern)) for pattern in patterns], int
    ).reshape(-1, 3)
    matches = {
        (pattern_id, position)
        for pattern_id, first, count in zip(*index.search(padded))
        for position in index.locate(np.arange(first, first + count))
    }
    assert matches == {
        (pattern_id, start)
        for pattern_id, pattern in enumerate(patterns)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 900, "block_bytes": 400}], ids=["whole", "blocks"]
)
def test_hits_match_brute_force(spark, sizes):
    rng = random.Random(8)
    source_words = generate_words("source", 120)
    items = [(i, " ".join(source_words[i * 8 : i * 8 + 14])) for i in range(12)]
    items += [
        (20, "Short, item!"),
        (21, "中文"),
        (22, None),
        (23, "?!"),
        (None, "no id"),
    ]
    items += [items[0], (100, items[0][1])]

    def generate_fragment() -> list[str]:
        start = rng.randrange(len(source_words))
        return rng.choice(
            [
                source_words[start : start + rng.randint(8, 30)],
                ["short"],
                ["ITEM"],
                ["no", "id"],
            ]
        )

    generated = [
        "".join(
            word + rng.choice(" -\n") for _ in range(4) for word in generate_fragment()
        )
        for _ in range(100)
    ]
    texts = dict(enumerate([*generated, *EDGE_CASE_TEXTS], -5)) | {None: "short item"}
    result_df = find_contamination(
        make_documents_df(spark, [*texts.items(), (0, texts[0])]),
        make_items_df(spark, items),
        **sizes,
    )
    assert_same_rows(
        collect_sorted_tuples(result_df.drop("key")), brute_force(texts, items, 10)
    )


def test_removes_contaminated_documents_or_spans(spark):
    long_text = " ".join(generate_words("long", 400_000))
    rows = [
        (1, f"{long_text} (Quiz: TIME) ends"),
        (2, "quiz and time"),
        (2, "quiz time"),
        (None, "quiz time."),
        (4, None),
    ]
    docs_df = make_documents_df(spark, [*rows, rows[1]])
    items_df = make_items_df(spark, [(1, "quiz time"), (2, "a second block")])
    filtered_df = drop_contaminated(docs_df, items_df, block_bytes=15)
    cleaned_df = remove_contaminated_spans(
        docs_df, find_contamination(docs_df, items_df)
    )
    assert filtered_df.columns == cleaned_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == [
        rows[1],
        rows[1],
        (4, None),
    ]
    expected = [
        (1, f"{long_text} () ends"),
        (2, ""),
        rows[1],
        rows[1],
        (4, None),
        (None, "."),
    ]
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == expected


def test_handles_empty_documents_or_items(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_items_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    no_hits_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_items_df(spark, [])
    )
    assert collect_sorted_tuples(no_hits_df.drop("key")) == [(1, 2, 0, [], [])]


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_contamination(spark, sample_dir),
        sample_dir,
        BENCHMARK_HITS_SQL,
    )
