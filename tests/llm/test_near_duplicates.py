import random

import numpy as np
import pyarrow as pa
import pytest

from feedcheck.llm import queries
from feedcheck.llm.near_duplicates import (
    BLOCK_BYTES,
    drop_near_duplicates,
    near_duplicate_groups,
)
from feedcheck.llm.queries_sql import NEAR_DUPLICATE_GROUPS_SQL
from feedcheck.llm.shingles import EMPTY_BIN, exact_overlaps, similarity_sketches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    fold,
    generate_words,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_tuples


def get_shingles(text: str | None, length: int = 5) -> set:
    words = split_words(fold(text))
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def brute_force(texts: dict) -> list[tuple]:
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, left in shingle_sets.items():
        for right_id, right in shingle_sets.items():
            if (
                left
                and groups[left_id] is not groups[right_id]
                and 5 * len(left & right) >= 4 * len(left | right)
            ):
                merged = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def generate_near_duplicate_texts() -> dict:
    """Generate variants above and below the threshold, a transitive chain, a shared passage, copies and short texts."""
    rng = random.Random(3)
    base = generate_words("base", 90)
    chain = generate_words("chain", 700)
    passage = generate_words("passage", 60)
    word_lists = []
    for i in range(120):
        variant = list(base)
        for _ in range(rng.randint(1, 3)):
            variant[rng.randrange(len(base))] = f"edit{i}"
        word_lists.append(variant)
    word_lists += [chain[start : start + 100] for start in range(0, 600, 8)]
    word_lists += [passage + generate_words(i, 10) for i in range(40)]
    boundary_cases = [
        generate_words("edge", 14),
        generate_words("edge", 12),
        generate_words("below", 14),
        generate_words("below", 11),
    ]
    texts = [
        " ".join(words)
        for words in [
            *word_lists,
            *boundary_cases,
            *[generate_words("copied", 30)] * 100,
        ]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords ",
        "two words more",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


@pytest.mark.parametrize("size", [1, 5, 50, 5000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    num_pairs, num_bins = 100, 128
    elements = np.random.default_rng(size).integers(
        0, 1 << 63, (num_pairs, size), np.uint64
    )
    subsets = elements[:, : size - size // 5]
    sketches = [
        similarity_sketches(
            sets.ravel(),
            np.repeat(np.arange(num_pairs), sets.shape[1]),
            num_pairs,
            num_bins,
        )
        for sets in (elements, subsets)
    ]
    assert (np.array(sketches) != EMPTY_BIN).all()
    estimates = (sketches[0] == sketches[1]).mean(axis=1)
    assert estimates.mean() == pytest.approx(subsets.shape[1] / size, abs=0.012)
    assert estimates.std() <= 1.2 * (0.8 * 0.2 / num_bins) ** 0.5


def test_overlaps_match_set_intersections():
    texts = list(generate_near_duplicate_texts().values())
    shingle_sets = [get_shingles(text) for text in texts]
    assert exact_overlaps(pa.array(texts), 5).tolist() == [
        [len(left & right) for right in shingle_sets] for left in shingle_sets
    ]


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 10_000, 700], ids=["whole", "blocks", "buckets"]
)
def test_groups_match_brute_force_for_any_block_size(spark, block_bytes):
    texts = generate_near_duplicate_texts()
    result_df = near_duplicate_groups(
        make_documents_df(spark, texts.items()), block_bytes=block_bytes
    )
    assert_same_rows(collect_sorted_tuples(result_df.drop("key")), brute_force(texts))


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    long_text = " ".join(generate_words("long", 150_000))
    rows = [
        (5, long_text),
        (3, f"{long_text} and more"),
        (3, f"{long_text} and more"),
        (None, long_text),
        (7, None),
        (8, None),
        (9, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (3, 3, 7, 8, 9, None)
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir),
        sample_dir,
        NEAR_DUPLICATE_GROUPS_SQL,
    )
