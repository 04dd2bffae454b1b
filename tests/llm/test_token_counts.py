import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from feedcheck.llm import queries, token_counts, transducer
from feedcheck.llm.token_counts import TokenCounter, count_tokens, scan_state_maps
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_same_rows, read_table_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def model_file() -> str:
    return queries.tokenizer_path(queries.TOKEN_COUNT_TOKENIZER)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def counter(model_file) -> TokenCounter:
    return TokenCounter.load(model_file)


def assert_counts(counter, reference_tokenizer, texts) -> None:
    assert counter.count(texts).tolist() == [
        len(reference_tokenizer.encode(text)) for text in texts
    ]


def test_prefix_scan_matches_sequential_state_transitions():
    exit_states, counts = np.random.default_rng(0).integers(0, 4, (2, 37, 4))
    prefix_states, prefix_counts = scan_state_maps(exit_states, counts)
    for start_state in range(4):
        state, total = start_state, 0
        for chunk in range(37):
            state, total = exit_states[chunk, state], total + counts[chunk, state]
            assert (
                prefix_states[chunk, start_state],
                prefix_counts[chunk, start_state],
            ) == (state, total)


@given(texts=st.lists(st.text() | st.text(" ▁\nae.=-<s>"), max_size=20))
@settings(deadline=None, max_examples=40)
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    assert_counts(counter, library, texts)


def test_counts_match_sentencepiece_for_single_and_concatenated_pieces(
    counter, library
):
    pieces = library.id_to_piece(list(range(len(library))))
    rng = random.Random(9)
    assert_counts(
        counter,
        library,
        pieces + ["".join(rng.choices(pieces, k=40)) for _ in range(300)],
    )


def test_counts_match_sentencepiece_when_transducer_states_never_converge(
    counter, library
):
    rng = random.Random(10)
    patterns = ["a", " ", "=", "-", "ab", "ha", "the", "* ", "0", "...", "ss"]
    texts = [
        prefix + pattern * count
        for pattern in patterns
        for prefix in ("", "x", "xyz ")
        for count in (126, 127, 1000, 20_001)
    ]
    mixed_text = "".join(rng.choice(patterns) * rng.randint(1, 300) for _ in range(200))
    assert_counts(counter, library, [*texts, mixed_text])


def test_counts_are_independent_of_scan_and_cache_sizes(
    model_file, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "SCANNED_CHUNKS", 3)
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 5)
    assert_counts(
        TokenCounter.load(model_file),
        library,
        ["internationalization " * 90, "", "x" + " " * 1500, "é"],
    )


def test_rejects_model_with_normalization(model_file, monkeypatch):
    original_encode = SentencePieceProcessor.encode
    monkeypatch.setattr(
        SentencePieceProcessor,
        "encode",
        lambda model, text: original_encode(model, text.strip()),
    )
    with pytest.raises(ValueError, match="without normalization"):
        TokenCounter.load(model_file)


def test_handles_edge_case_rows_and_empty_input(spark, model_file, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, "<s> no id </s>"),
        (50, "a very long text " * 200_000),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted_tuples(count_tokens(make_documents_df(spark, rows), model_file)),
        expected,
    )
    assert count_tokens(make_documents_df(spark, []), model_file).collect() == []


def test_report_matches_sentencepiece(spark, sample_dir, library):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        token_count = len(library.encode(row["text"] or ""))
        expected.append(
            (
                row["doc_id"],
                len((row["text"] or "").encode()),
                token_count,
                token_count > 4096,
            )
        )
    assert_same_rows(
        collect_sorted_tuples(queries.token_counts(spark, sample_dir)), expected
    )
