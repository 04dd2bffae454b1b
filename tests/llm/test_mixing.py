import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from feedcheck.llm import queries
from feedcheck.llm.mixing import (
    count_copies,
    cyclic_weights,
    measure_documents,
    plan_mix,
    sample_mix,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    split_words,
)
from tests.support import collect_rows, read_table_rows, collect_sorted_tuples


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        remaining_budget -= sum(capped.values())


def assert_meets_targets(rows: list[dict], budget: float) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)},
        budget,
        2,
    )
    for source, source_rows in by_source.items():
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert source_rows[0]["target"] == pytest.approx(targets[source])
        assert {row["copies"] for row in source_rows} <= {0, 1, 2}
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a corpus with half its rows in one source. Source names sort differently by code point and in UTF-16."""
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["", "Z", "é", "\uffff", "\U0001f600", None]
    rows = [
        (i, "word " * rng.randint(0, 40), None, rng.choice(sources))
        for i in range(8000)
    ]
    rows += [(-1 - i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return make_documents_df(
        spark,
        [*rows, (9000, None, None, "silent"), (9001, "long " * 30_000, None, "lone")],
    )


def test_nested_samples_meet_budgets_without_python_udfs(skewed, written_plans):
    budgets = [0.1, 0.7, 1.5, 3.0]
    sizes_df = measure_documents(skewed)
    copies_df = count_copies(
        sizes_df, plan_mix(sizes_df, cyclic_weights(sizes_df, (3, 1, 2)), budgets, 2)
    )
    rows = collect_rows(copies_df.orderBy("budget"))
    for budget in budgets:
        assert_meets_targets([row for row in rows if row["budget"] == budget], budget)
    copies_by_doc = defaultdict(list)
    for row in rows:
        copies_by_doc[row["doc_id"]].append(row["copies"])
    assert all(counts == sorted(counts) for counts in copies_by_doc.values())
    assert not any(
        node in plan
        for plan in [*written_plans, get_executed_plan(copies_df)]
        for node in ("Python", "InArrow")
    )


def test_mix_upsamples_full_rows_and_samples_duplicates_together(spark):
    rows = [(i, "a b c", None, "half") for i in range(10)] * 2
    rows += [
        (None, "no id", None, None),
        (20, "twice over", None, None),
        (21, "left out", None, "unweighted"),
    ]
    docs_df = make_documents_df(spark, rows)
    sizes_df = measure_documents(docs_df, size=lit(1))
    weights_df = spark.createDataFrame(
        [("half", 6.0), ("half", 4.0), (None, 4.0)], "source string, weight double"
    )
    mixed_df = sample_mix(
        docs_df, plan_mix(sizes_df, weights_df, [14 / 23], 2), 14 / 23
    )
    assert mixed_df.columns == docs_df.columns
    counts = Counter(collect_sorted_tuples(mixed_df, "source", "doc_id"))
    assert set(counts.values()) == {2}
    assert Counter(source for source, _ in counts) == {"half": 5, None: 2}


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_documents_df(spark, [])
    sizes_df = measure_documents(docs_df)
    assert (
        sample_mix(
            docs_df, plan_mix(sizes_df, cyclic_weights(sizes_df, (1,)), [1], 1), 1
        ).count()
        == 0
    )


def test_report_includes_size_of_every_document(spark, sample_dir):
    rows = collect_rows(queries.source_mix(spark, sample_dir))
    expected_sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_table_rows(sample_dir, "documents")
    }
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(
        expected_sizes.items()
    )
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)
    assert_meets_targets(rows, 1.5)
