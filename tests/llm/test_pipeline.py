import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedcheck.llm.tasks import materialize_and_free_shuffle
from feedcheck.llm.token_records import read_index
from tests.llm.corpus import make_documents_df, generate_words
from tests.support import collect_sorted_tuples


def generate_text(lang: str, seed: int, word_count: int = 150) -> str:
    return " ".join(
        random.Random(seed).choices(generate_words(lang, 300), k=word_count)
    )


@pytest.fixture
def tables(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text("aa", -500, 12)]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_documents(spark, tables):
    clean = [
        (seed, generate_text(lang, seed), lang, lang)
        for seed, lang in enumerate(["aa", "bb"] * 20)
    ]
    clean += [
        (50, generate_text("aa", 50, 50_000), None, None),
        (None, generate_text("bb", 51), "bb", "bb"),
        clean[2],
    ]
    unknown_language = [
        (60, None, "aa", "aa"),
        (61, "", "aa", "aa"),
        (62, "404 500 302", None, "aa"),
    ]
    duplicates = [
        (70, clean[0][1], "aa", "bb"),
        (71, f"{clean[1][1]} more", "bb", "bb"),
    ]
    contaminated = [
        (
            80,
            f"{generate_text('aa', 80)} {generate_text('aa', -500, 12).upper()}",
            "aa",
            "aa",
        )
    ]
    docs_df = make_documents_df(
        spark, clean + unknown_language + duplicates + contaminated
    )
    columns, id_counts_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize_and_free_shuffle(stage(spark, docs_df, tables))
        id_counts_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        )

    def count_ids(rows: list[tuple]) -> Counter:
        return Counter(row[0] for row in rows)

    assert id_counts_by_stage["language_id"] == count_ids(
        clean + duplicates + contaminated
    )
    assert id_counts_by_stage["near_dedup"] == count_ids(clean + contaminated)
    assert id_counts_by_stage["decontamination"] == count_ids(clean)
    # The two small sources are upsampled 2x, leaving enough budget for one copy of the long document.
    assert (
        id_counts_by_stage["mixing"]
        == id_counts_by_stage["token_records"]
        == count_ids(clean * 2) - Counter([50])
    )


def test_run_writes_records_to_output_dir(spark, small_dir, tmp_path):
    written_df = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    columns = ("doc_id", "start", "n_tokens")
    assert (
        collect_sorted_tuples(written_df, *columns)
        == collect_sorted_tuples(read_index(spark, str(tmp_path)), *columns)
        != []
    )


def test_empty_input_produces_no_records(spark, tables):
    make_documents_df(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).collect() == []
