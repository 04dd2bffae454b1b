"""Line deduplication tests. The sample lines are synthetic and their typos are intentional."""

import hashlib
import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, levenshtein, size

from feedcheck.llm import queries
from feedcheck.llm.edit_distance import (
    bigram_parity,
    passes_parity_filter,
    within_edit_distance,
)
from feedcheck.llm.line_dedup import LineMatchConfig, deduplicate_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    split_words,
)
from tests.support import assert_same_rows, read_table_rows, collect_sorted_tuples

LETTERS = "ab é\U0001f600"


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randint(0, 1) :]
    return text


def brute_force(texts: dict, rule: LineMatchConfig) -> list[tuple]:
    lines_by_doc = {
        doc_id: [] if text is None else text.split("\n")
        for doc_id, text in sorted(texts.items())
    }
    first_seen = {}
    for doc_id, lines in lines_by_doc.items():
        for i, line in enumerate(lines):
            if split_words(line):
                first_seen.setdefault(line, (doc_id, i))
    # DuckDB computes edit distance over bytes, so map each character to a single byte.
    char_to_byte = {
        ord(character): code
        for code, character in enumerate(set("".join(first_seen)), 1)
    }
    lines_table = pa.table(
        {
            "line": [line.translate(char_to_byte) for line in first_seen],
            "place": range(len(first_seen)),
        }
    )
    query = f"""select distinct a.place from listed a join listed b on b.place < a.place
        and len(b.line) between len(a.line) - {rule.max_edits} and len(a.line) + {rule.max_edits}
        where least(len(a.line), len(b.line)) >= {rule.min_length} and levenshtein(a.line, b.line) <= {rule.max_edits}"""
    locations = list(first_seen.values())
    near_duplicates = {
        locations[pos]
        for (pos,) in duckdb.connect()
        .register("listed", lines_table)
        .sql(query)
        .fetchall()
    }
    results = []
    for doc_id, lines in lines_by_doc.items():
        exact_lines = [
            i
            for i, line in enumerate(lines)
            if first_seen.get(line, (doc_id, i)) != (doc_id, i)
        ]
        near_lines = [i for i in range(len(lines)) if (doc_id, i) in near_duplicates]
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in exact_lines + near_lines
        )
        results.append(
            (
                doc_id,
                deduped_text if lines else None,
                len(lines),
                exact_lines,
                near_lines,
            )
        )
    return results


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_full_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices(LETTERS[: rng.randint(1, 5)], k=rng.randint(0, 90)))
        for _ in range(4000)
    ]
    edited_texts = [
        apply_random_edits(rng, text, rng.randint(0, max_edits + 3)) for text in texts
    ]
    left, right = col("one"), col("other")
    result_df = spark.createDataFrame(
        pa.table({"one": texts, "other": edited_texts})
    ).select(
        levenshtein(left, right) <= max_edits,
        within_edit_distance(left, right, max_edits),
        passes_parity_filter(bigram_parity(left), bigram_parity(right), max_edits),
    )
    outcomes = set(map(tuple, result_df.collect()))
    assert (
        {(True, True, True)}
        < outcomes
        <= {(True, True, True), (False, False, True), (False, False, False)}
    )


@pytest.mark.parametrize(
    "rule",
    [
        LineMatchConfig(),
        LineMatchConfig(2, 40),
        LineMatchConfig(1, 8),
        LineMatchConfig(3, 16),
    ],
    ids=str,
)
def test_dedup_matches_brute_force_without_python_udfs(spark, written_plans, rule):
    rng = random.Random(5)
    base_lines = [
        "".join(rng.choices(LETTERS, k=length))
        for length in range(rule.min_length - 3, rule.min_length + 30)
    ]
    base_lines += [base_lines[-1]] * 20

    def generate_line() -> str:
        if rng.random() < 0.15:
            return base_lines[-1][:30] + "".join(rng.choices(LETTERS, k=30))
        return apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))

    generated = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 9))) for _ in range(200)
    ]
    texts = dict(
        enumerate([*generated, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "\n\n"], -50)
    )
    result_df = deduplicate_lines(
        make_documents_df(spark, texts.items()), rule, tile_lines=40
    )
    assert_same_rows(collect_sorted_tuples(result_df), brute_force(texts, rule))
    forbidden_nodes = ("Python", "InArrow", "Cartesian", "NestedLoop")
    assert not any(
        node in plan
        for plan in [*written_plans, get_executed_plan(result_df)]
        for node in forbidden_nodes
    )


def test_handles_large_documents_duplicate_rows_and_null_ids(spark):
    long_line = "".join(random.Random(6).choices(LETTERS, k=200_000))
    short_line = "a line that is long enough to be compared at all"
    rows = [
        (1, long_line),
        (1, long_line),
        (2, f"x{long_line}x\nend"),
        (None, long_line),
        (3, "\n".join([short_line] * 20_000)),
    ]
    result_df = deduplicate_lines(make_documents_df(spark, rows)).withColumn(
        "exact_lines", size("exact_lines")
    )
    assert collect_sorted_tuples(result_df) == [
        *[(1, long_line, 1, 0, [])] * 2,
        (2, "end", 2, 0, [0]),
        (3, short_line, 20_000, 19_999, []),
        (None, long_line, 1, 0, []),
    ]


def test_deduplicates_short_lines_and_preserves_blank_lines(spark):
    blank_lines = ["", " \t\r", " " * 50]
    doc1_lines = ["All rights reserved.", "Back to top.", "Menu", "x", *blank_lines]
    doc2_lines = [*doc1_lines, "All right reserved", "Back to tip!", "Home", "Home"]
    result_df = deduplicate_lines(
        make_documents_df(
            spark, [(1, "\n".join(doc1_lines)), (2, "\n".join(doc2_lines))]
        )
    )
    assert collect_sorted_tuples(result_df) == [
        (1, "\n".join(doc1_lines), 7, [], []),
        (2, "\n".join([*blank_lines, "Home"]), 11, [0, 1, 2, 3, 10], [7, 8]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).collect() == []


def test_rejects_min_length_too_short_for_segments():
    with pytest.raises(ValueError, match="min_length"):
        LineMatchConfig(max_edits=3, min_length=10)


def test_report_matches_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    expected = [
        (
            doc_id,
            num_lines,
            len(exact_lines),
            len(near_lines),
            hashlib.sha256((deduped_text or "").encode()).hexdigest(),
        )
        for doc_id, deduped_text, num_lines, exact_lines, near_lines in brute_force(
            texts, LineMatchConfig()
        )
    ]
    assert_same_rows(
        collect_sorted_tuples(queries.line_dedup(spark, small_dir)), expected
    )
