import random
import zlib

import pytest

from feedcheck.llm import language_id, queries
from feedcheck.llm.language_id import (
    fit_dictionaries,
    identify_languages,
    filter_identified_documents,
)
from tests.llm.corpus import make_documents_df, generate_words
from tests.support import collect_rows, read_table_rows, collect_sorted_tuples

VOCABULARIES = {lang: generate_words(lang, 300) for lang in ("aa", "bb", "unseen")}


def generate_text(lang: str, seed: int, num_words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=num_words))


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (seed, generate_text(lang, seed), lang)
        for seed in range(30)
        for lang in ("aa", "bb")
    ]
    invalid_rows = [
        (90, generate_text("unseen", 0), None),
        (91, None, "null"),
        (92, "123 !", "digits"),
    ]
    return fit_dictionaries(make_documents_df(spark, [*rows, *rows[:5], *invalid_rows]))


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = collect_rows(queries.language_id(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["rejected"] == (row["score"] < 0.5)
        for row in rows
    )
    held_out = [row for row in rows if row["held_out"]]
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) > 0.98 * len(held_out)
    assert sum(row["rejected"] for row in held_out) < 0.03 * len(held_out)


def test_rejects_low_confidence_predictions_and_scores_full_text(spark, dictionaries):
    cases = {
        1: (generate_text("aa", 100).upper(), "aa", False),
        2: (
            generate_text("aa", 101, 1000) + " " + generate_text("bb", 102, 400_000),
            "bb",
            False,
        ),
        3: (None, "und", True),
        4: ("", "und", True),
        5: ("12 + 34 \U0001f600", "und", True),
        6: ("中", "aa", True),
        None: (generate_text("bb", 103), "bb", False),
    }
    rows = [(doc_id, text) for doc_id, (text, _, _) in cases.items()] * 2
    docs_df = make_documents_df(spark, [*rows, (7, generate_text("unseen", 104))])
    assert list(dictionaries) == ["aa", "bb"]
    actual = collect_sorted_tuples(
        identify_languages(docs_df, dictionaries), "doc_id", "lang_pred", "rejected"
    )
    assert [row for row in actual if row[0] != 7] == [
        (key, *case[1:]) for key, case in cases.items() for _ in range(2)
    ]
    filtered_df = filter_identified_documents(docs_df, dictionaries)
    assert filtered_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_tuples(filtered_df, "doc_id")] == [
        1,
        1,
        2,
        2,
        None,
        None,
    ]


def test_handles_single_language_and_empty_inputs(spark, dictionaries):
    docs_df = make_documents_df(
        spark, [(1, generate_text("aa", 200)), (2, generate_text("unseen", 201))]
    )
    single_lang_df = identify_languages(docs_df, {"aa": dictionaries["aa"]})
    assert collect_sorted_tuples(single_lang_df, "doc_id", "lang_pred", "rejected") == [
        (1, "aa", False),
        (2, "aa", True),
    ]
    empty_model = fit_dictionaries(make_documents_df(spark, []))
    assert (
        collect_sorted_tuples(
            identify_languages(docs_df, empty_model), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert (
        identify_languages(make_documents_df(spark, []), dictionaries).collect() == []
    )


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="too many languages"):
        fit_dictionaries(make_documents_df(spark, [(1, generate_text("aa", 1), "aa")]))
