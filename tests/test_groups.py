"""Test connected components and the two queries that use them against a pure Python reference."""

import random
from collections import Counter, defaultdict

import pytest

from feedcheck.operators.components import connected_components
from feedcheck.queries import history, records
from tests.support import collect_rows, read_table_rows, collect_sorted_tuples


def merge_overlapping_sets(sets) -> set[frozenset]:
    """Merge overlapping sets until all sets are disjoint."""
    group_by_member = {}
    for members in sets:
        merged = frozenset(members).union(
            *(group_by_member.get(member, ()) for member in members)
        )
        group_by_member.update(dict.fromkeys(merged, merged))
    return set(group_by_member.values())


def compute_components(spark, edges, node_type: str, **options) -> set[frozenset]:
    edges_df = spark.createDataFrame(
        edges, f"scope bigint, left {node_type}, right {node_type}"
    )
    groups = defaultdict(list)
    for row in collect_rows(connected_components(edges_df, **options)):
        groups[row["scope"], row["label"]].append((row["scope"], row["node"]))
    assert all(len(members) == len(set(members)) for members in groups.values())
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("chunk_edges", [200, 1_000_000])
def test_components_of_path_star_and_random_graphs(spark, chunk_edges):
    rng = random.Random(3)
    path_nodes = rng.sample(range(-10_000, 10_000), 1500)
    edges = [(1, left, right) for left, right in zip(path_nodes, path_nodes[1:])]
    edges += [(2, path_nodes[0], leaf) for leaf in range(20_000, 20_500)]
    edges += [(3, rng.randrange(900), rng.randrange(900)) for _ in range(400)]
    expected = merge_overlapping_sets(
        {(scope, left), (scope, right)} for scope, left, right in edges
    )
    assert (
        compute_components(spark, edges, "bigint", chunk_edges=chunk_edges) == expected
    )


def test_string_nodes_use_exact_comparison(spark):
    edges = [
        (1, "a", "a "),
        (1, "A", "a\0"),
        (1, "\u00e9", "A"),
        (1, "e\u0301", ""),
        (2, "a", "A"),
    ]
    assert compute_components(spark, edges, "string") == merge_overlapping_sets(
        {(scope, a), (scope, b)} for scope, a, b in edges
    )


def test_empty_graph_has_no_components(spark):
    assert compute_components(spark, [], "string") == set()


def test_shared_outage_groups(spark, data_dir):
    failed_jobs = [
        job
        for job in read_table_rows(data_dir, "ingestion_jobs")
        if job["status"] == "failed"
    ]
    sources_by_outage = defaultdict(set)
    for job in failed_jobs:
        outage_key = (
            (job["batch_date"], job["error_message"])
            if job["error_message"]
            else job["job_id"]
        )
        sources_by_outage[outage_key].add(job["source_id"])
    failure_counts = Counter(job["source_id"] for job in failed_jobs)
    expected = [
        (
            source,
            min(group),
            len(group),
            sum(failure_counts[member] for member in group),
        )
        for group in merge_overlapping_sets(sources_by_outage.values())
        for source in group
    ]
    assert collect_sorted_tuples(
        history.shared_outage_groups(spark, data_dir)
    ) == sorted(expected)


def test_id_collision_groups(spark, data_dir):
    customers_by_record_key = defaultdict(set)
    for row in read_table_rows(data_dir, "delivered_records"):
        if row["external_record_id"] and row["customer_id"]:
            customers_by_record_key[row["source_id"], row["external_record_id"]].add(
                (row["source_id"], row["customer_id"])
            )
    groups = merge_overlapping_sets(
        members for members in customers_by_record_key.values() if len(members) > 1
    )
    expected = [
        (*member, min(group)[1], len(group)) for group in groups for member in group
    ]
    assert (
        collect_sorted_tuples(records.id_collision_groups(spark, data_dir))
        == sorted(expected)
        != []
    )
