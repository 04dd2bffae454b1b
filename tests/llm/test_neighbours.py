import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from feedcheck.llm import queries
from feedcheck.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from feedcheck.llm.neighbours import (
    ProbeConfig,
    build_index,
    exact_neighbours,
    nearest_neighbours,
    tune_probing,
)
from tests.support import read_table_rows, collect_sorted_tuples


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).selectExpr(
        "*", "1 as score", "2 as axes", "3 as shard", "4 as rank"
    )


def recall(result_df, vectors: dict, query_ids: list[int], k: int) -> float:
    """Return recall@k against a brute-force search, asserting that scores are exact and ranks are ordered."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in collect_sorted_tuples(result_df):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
    assert sorted(neighbours_by_query) == query_ids
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = dict(zip(ids, (matrix * matrix[ids == query_id]).sum(axis=1)))
        assert neighbours == sorted(neighbours) and len(neighbours) == k
        assert all(
            -score == pytest.approx(scores[vec_id], rel=1e-12)
            for score, vec_id in neighbours
        )
        exact_top_k = sorted(
            set(ids) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        hits += len(set(exact_top_k) & {vec_id for _, vec_id in neighbours})
    return hits / (k * len(neighbours_by_query))


def test_hadamard_transform_matches_hadamard_matrix():
    indices = np.arange(16)
    matrix = (-1.0) ** np.bitwise_count(indices[:, None] & indices) / 4
    assert np.allclose(hadamard_transform(np.eye(16, dtype=np.float32)), matrix)


@pytest.mark.parametrize("width", [1, 2])
def test_probe_order_starts_with_home_bucket_in_each_table(width):
    lsh = CrossPolytopeLSH(20, 4, seed=0)
    vectors = np.random.default_rng(0).normal(size=(30, 20))
    home_buckets = lsh.buckets(lsh.nearest_axes(vectors), width)
    for buckets, order in zip(home_buckets, lsh.probe_order(vectors, width)):
        assert (
            order[np.unique(order // lsh.axes**width, return_index=True)[1]].tolist()
            == buckets.tolist()
        )


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(large_dir, "embeddings")
    }
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 20 == 0)
    assert (
        recall(queries.embedding_neighbours(spark, large_dir), vectors, query_ids, 20)
        >= 0.93
    )


def test_recall_with_varying_norms_duplicate_vectors_and_many_shards(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 24)) * rng.lognormal(0, 0.7, (1500, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_vectors_df(spark, vectors.items())
    index = build_index(vectors_df, shard_bytes=100_000)
    query_df = vectors_df.filter("vec_id % 5 = 0")
    assert (
        recall(
            nearest_neighbours(index, query_df, 10),
            vectors,
            list(range(0, 1500, 5)),
            10,
        )
        >= 0.93
    )
    assert (
        recall(
            exact_neighbours(index, query_df, 10), vectors, list(range(0, 1500, 5)), 10
        )
        == 1
    )


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(200, 48)), 15, axis=0) + rng.normal(
        0, 0.2, (3000, 48)
    )
    vectors_df = make_vectors_df(
        spark,
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist()),
    )
    probe_config = tune_probing(build_index(vectors_df), vectors_df, 10)
    assert (
        probe_config.width == 2
        and probe_config.probes < 20
        and probe_config.recall >= 0.97
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    result_df = nearest_neighbours(
        build_index(vectors_df),
        vectors_df.filter("vec_id = 1 or vec_id >= 10"),
        5,
        ProbeConfig(2, 1, 0),
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    empty_df = make_vectors_df(spark, [])
    assert (
        nearest_neighbours(
            build_index(empty_df), make_vectors_df(spark, [(1, [1.0])]), 3
        ).collect()
        == []
    )
    assert nearest_neighbours(build_index(empty_df), empty_df, 3).collect() == []
