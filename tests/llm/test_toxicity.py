import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedcheck.llm import queries
from feedcheck.llm.segments import maximal_segments
from feedcheck.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support import collect_rows, read_table_rows

# Synthetic insults, plus a synthetic non-toxic word that shares a prefix with some of them.
INSULTS = ["zorkhead", "zorkface", "snarple"]
HARMLESS = "zorkland"
COMMON_WORDS = generate_words("common", 200)
# Words that occur only in one heavily duplicated toxic document.
NEUTRAL_WORDS = ["lovely", "weather", "today"]


def sample_common_words(seed: int, count: int = 100) -> list[str]:
    return random.Random(seed).choices(COMMON_WORDS, k=count)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").selectExpr(
        "*", "'other' as text", "7 as label"
    )


def best_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    spans = [
        (left, right)
        for left in range(start, end)
        for right in range(left + 1, end + 1)
    ]
    left, right = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    score = sum(scores[left:right])
    if score <= 0:
        return []
    return [
        *best_segments(scores, start, left),
        (left, right, score),
        *best_segments(scores, right, end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = {seed: sample_common_words(seed) for seed in range(400)}
    for seed in range(0, 400, 5):
        texts[seed][20], texts[seed][60] = random.Random(seed).sample(INSULTS, 2)
    texts |= dict.fromkeys(range(0, 100, 5), [*texts[0], *NEUTRAL_WORDS, "end"])
    rows = [
        (seed, " ".join(words + [HARMLESS] * (seed % 50 == 1)))
        for seed, words in texts.items()
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(402)]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            *rows[:3],
            (400, None),
            (401, ""),
            (402, "unlabelled"),
            (None, "no id"),
        ],
    )
    return fit_toxicity(
        docs_df,
        make_labels_df(
            spark, [*labels, *labels[:9], (0, 0), (402, None), (None, 1), (999, 1)]
        ),
    )


@given(st.lists(st.integers(-4, 4), max_size=16))
@settings(deadline=None, max_examples=500)
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == best_segments(
        scores, 0, len(scores)
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row for row in read_table_rows(large_dir, "labels")}
    rows = collect_rows(queries.toxicity(spark, large_dir))
    assert len(rows) == len(read_table_rows(large_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    eval_rows = [
        row | labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert np.mean([row["predicted"] for row in eval_rows if not row["toxic"]]) < 0.01
    assert (
        np.mean(
            [row["predicted"] for row in eval_rows if row["toxic"] and row["quality"]]
        )
        > 0.98
    )
    # Some low-quality documents are labelled toxic even though they no longer contain any offensive words.
    assert np.mean([row["predicted"] for row in eval_rows if row["toxic"]]) > 0.92


def test_finds_all_toxic_passages_in_long_text(spark, model):
    words = [
        *sample_common_words(1000, 200_000),
        "ZORKHEAD,",
        "Snarple!",
        *sample_common_words(1001, 200_000),
        *INSULTS,
    ]
    (result,) = score_toxicity(
        make_documents_df(spark, [(1, " ".join(words))]), model
    ).collect()
    assert [(passage.start, passage.end) for passage in result.passages] == [
        (200_000, 200_002),
        (400_002, 400_005),
    ]
    assert result.score > 0.5


def test_only_unseen_words_fall_back_to_stem_scores(spark, model):
    docs_df = make_documents_df(
        spark, [(1, "you zorkbrain zorkwit"), (2, f"{HARMLESS} " * 20)]
    )
    assert {
        row.doc_id: row.score > 0.5 for row in score_toxicity(docs_df, model).collect()
    } == {1: True, 2: False}


def test_lexicon_includes_non_toxic_term_only_if_longest_stem_is_toxic(model):
    assert [
        term for term in model.lexicon["term"].to_pylist() if term.startswith("zorkl")
    ] == ["zorkl*"]


def test_lexicon_too_large_to_broadcast_raises_instead_of_truncating(spark):
    docs_df = make_documents_df(
        spark,
        [
            (seed, " ".join(sample_common_words(seed) + INSULTS * (seed < 20)))
            for seed in range(200)
        ],
    )
    with pytest.raises(ValueError, match="max_terms"):
        fit_toxicity(
            docs_df,
            make_labels_df(spark, [(seed, int(seed < 20)) for seed in range(200)]),
            max_terms=2,
        )


def test_duplicate_toxic_documents_do_not_bias_neutral_words(spark, model):
    assert (
        score_toxicity(make_documents_df(spark, [(1, " ".join(NEUTRAL_WORDS))]), model)
        .first()
        .passages
        == []
    )


def test_training_counts_all_distinct_documents_and_near_duplicates_once(spark):
    # These insults are also synthetic.
    texts = [sample_common_words(seed) for seed in range(400)]
    for words in texts[:40]:
        words[0], words[50:53], words[-1] = "vrunk", ["plix", "quomp", "trull"], "wusk"
    original = texts[40]
    for seed in range(40, 60):
        texts[seed] = [*original, COMMON_WORDS[seed], "lovely", COMMON_WORDS[-seed]]
    for seed in range(60, 80):
        texts[seed] = [*texts[seed - 60], "yorp"]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    lexicon = fit_toxicity(
        docs_df, make_labels_df(spark, [(seed, int(seed < 80)) for seed in range(400)])
    ).lexicon
    learned_terms = {
        entry["term"]
        for entry in lexicon.to_pylist()
        if entry["log_odds"] and "*" not in entry["term"]
    }
    assert learned_terms == {"vrunk", "plix", "quomp", "trull", "wusk", "yorp"}


def test_edge_case_texts_get_minimum_score(spark, model):
    rows = score_toxicity(
        make_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "")]),
        model,
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert len({row.score for row in rows}) == 1 and rows[0].score < 0.05
    assert not any(row.passages for row in rows)


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_scores_are_constant_when_trained_on_fewer_than_two_classes(spark, labels):
    docs_df = make_documents_df(spark, [(1, "zorkhead"), (2, "hello")])
    constant_model = fit_toxicity(docs_df, make_labels_df(spark, labels))
    (score,) = {row.score for row in score_toxicity(docs_df, constant_model).collect()}
    assert (score >= 0.5) == (labels == [(1, 1)])
    assert score_toxicity(make_documents_df(spark, []), constant_model).collect() == []


def test_training_respects_max_documents(spark):
    docs_df = make_documents_df(
        spark, [(seed, "snarple" if seed % 2 else "hello") for seed in range(100)]
    )
    labels_df = make_labels_df(spark, [(seed, seed % 2) for seed in range(100)])
    assert not len(fit_toxicity(docs_df, labels_df, max_documents=1).lexicon)
