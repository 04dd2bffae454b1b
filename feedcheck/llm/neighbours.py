"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

An extra coordinate gives all vectors the same norm, so the largest inner product is the smallest angle.
Every vector is hashed once, and the index is sharded by id, so clusters of similar vectors do not cause skew.
Each block of queries is replicated to every shard, where the tables are probed and candidates are ranked exactly.

The number of probes is tuned against brute-force ground truth for a bounded sample of the queries. The
search uses the cheapest tables and the fewest probes that reach the target recall on that sample. Clustered
vectors need few candidates; unstructured vectors require scanning a large fraction of the index.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    exists,
    forall,
    lit,
    size,
    sqrt,
    xxhash64,
)

from feedcheck.llm.cross_polytope import CrossPolytopeLSH, LSHTables
from feedcheck.llm.expressions import explode_range, hash_bucket
from feedcheck.llm.tasks import materialize_and_free_shuffle, ship_library
from feedcheck.operators.joins import join_lookup
from feedcheck.operators.ranking import top_per_group

SHARD_BYTES = 16 << 20
TABLE_WIDTHS = (1, 2)

_PROBE_BATCH_SIZE = 256


@dataclass(frozen=True)
class VectorIndex:
    """LSH index. `rows` (vec_id, embedding, axes) holds `count` valid vectors of at most `dimensions` components."""

    rows: DataFrame
    count: int
    dimensions: int
    polytopes: CrossPolytopeLSH
    shard_rows: int


class ProbeConfig(NamedTuple):
    """Hashes per table (`width`), buckets probed per query, and the recall measured on the sampled queries."""

    width: int
    probes: int
    recall: float


def build_index(
    vectors: DataFrame,
    num_hashes: int = 32,
    seed: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> VectorIndex:
    """Build an LSH index over (vec_id, embedding) rows. `num_hashes` must be even.

    Rows with a null id are dropped, as are vectors that are null, zero, or have a null or non-finite component.
    Shorter vectors are zero-padded. Ids are deduplicated by keeping the greatest vector in array order.
    """
    if any(num_hashes % width for width in TABLE_WIDTHS):
        raise ValueError(f"hashes must be a multiple of each of {TABLE_WIDTHS}")
    ship_library(vectors.sparkSession)
    valid_df = materialize_and_free_shuffle(_get_valid_vectors(vectors))
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    count, dimensions, max_norm = valid_df.agg(
        F.count("*"), F.max(size("embedding")), sqrt(F.max(squared_norm))
    ).first()
    dimensions = dimensions or 1
    lsh = CrossPolytopeLSH(dimensions + 1, num_hashes, seed)

    @arrow_udf("array<int>")
    def nearest_axes(embeddings: pa.Array) -> pa.Array:
        scaled = _to_padded_matrix(embeddings, dimensions) / max_norm
        extra_coordinate = np.sqrt(
            np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0)
        )
        axes = lsh.nearest_axes(np.column_stack([scaled, extra_coordinate]))
        return pa.FixedSizeListArray.from_arrays(axes.ravel(), num_hashes).cast(
            pa.list_(pa.int32())
        )

    hashed_df = materialize_and_free_shuffle(
        valid_df.withColumn("axes", nearest_axes("embedding"))
    )
    return VectorIndex(
        hashed_df,
        count,
        dimensions,
        lsh,
        max(1, shard_bytes // (8 * (dimensions + num_hashes))),
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probe_config: ProbeConfig | None = None,
) -> DataFrame:
    """Return the approximate top `k` (query_id, rank, vec_id, score) for each query, excluding its own id.

    `score` is the inner product of the original vectors in double precision, and ties go to the smaller vec_id.
    Queries (vec_id, embedding) are filtered and deduplicated as in `build_index`. A query with fewer than `k`
    results falls back to brute force. `probe_config` defaults to the result of `tune_probing`.
    """
    queries = materialize_and_free_shuffle(_get_valid_vectors(queries))
    neighbours = materialize_and_free_shuffle(
        _search(index, queries, k, probe_config or tune_probing(index, queries, k))
    )
    complete_query_ids = neighbours.filter(col("rank") == k).select("query_id")
    incomplete_queries = materialize_and_free_shuffle(
        queries.join(complete_query_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return neighbours
    return neighbours.join(complete_query_ids, "query_id", "left_semi").unionByName(
        _search(index, incomplete_queries, k, None)
    )


def exact_neighbours(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the exact top `k` neighbours by brute force, with the same schema as `nearest_neighbours`."""
    return _search(
        index, materialize_and_free_shuffle(_get_valid_vectors(queries)), k, None
    )


def tune_probing(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    sample_size: int = 128,
) -> ProbeConfig:
    """Return the cheapest probe configuration that reaches `target_recall` on up to `sample_size` queries."""
    sample_df = materialize_and_free_shuffle(
        _get_valid_vectors(queries).orderBy(xxhash64("vec_id")).limit(sample_size)
    )
    ground_truth = materialize_and_free_shuffle(
        _search(index, sample_df, k, None).select("vec_id", "query_id")
    )
    true_neighbours = join_lookup(
        index.rows.select("vec_id", "axes"), ground_truth, ["vec_id"]
    ).toArrow()
    if not len(true_neighbours):
        return ProbeConfig(1, 1, 1.0)
    query_table = sample_df.toArrow().sort_by("vec_id")
    query_indices = np.searchsorted(
        query_table["vec_id"].to_numpy(), true_neighbours["query_id"].to_numpy()
    )
    unit_queries = _normalize_vectors(
        _to_padded_matrix(query_table["embedding"], index.dimensions)
    )
    lsh = index.polytopes
    configs = []
    for width in TABLE_WIDTHS:
        order = lsh.probe_order(unit_queries, width)
        buckets = lsh.buckets(
            _to_padded_matrix(true_neighbours["axes"], lsh.hashes, np.int64), width
        )
        hit_masks = (
            neighbour_buckets[order[i] // lsh.axes**width] == order[i]
            for i, neighbour_buckets in zip(query_indices, buckets)
        )
        required_probes = np.sort(
            [mask.argmax() + 1 if mask.any() else np.inf for mask in hit_masks]
        )
        num_probes = required_probes[
            math.ceil(target_recall * len(required_probes)) - 1
        ]
        if num_probes < np.inf:
            configs.append(
                ProbeConfig(
                    width,
                    int(num_probes),
                    float(np.mean(required_probes <= num_probes)),
                )
            )
    rows_per_shard = min(index.count, index.shard_rows)
    return min(
        configs,
        key=lambda config: config.probes
        * (1 + rows_per_shard / lsh.axes**config.width),
    )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _search(
    index: VectorIndex, queries: DataFrame, k: int, probe_config: ProbeConfig | None
) -> DataFrame:
    """Search every shard with every query block and merge the top `k`. Use brute force if `probe_config` is None."""
    num_shards = max(1, math.ceil(index.count / index.shard_rows))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(queries.count() / index.shard_rows),
        math.ceil(parallelism / num_shards),
    )
    replicated_index = index.rows.withColumns(
        {
            "shard": hash_bucket(num_shards, "vec_id"),
            "block": explode_range(lit(num_blocks)),
        }
    )
    replicated_queries = queries.withColumns(
        {
            "block": hash_bucket(num_blocks, "vec_id"),
            "shard": explode_range(lit(num_shards)),
        }
    )
    lsh = index.polytopes
    dimensions = index.dimensions
    shard_results = (
        replicated_index.groupBy("shard", "block")
        .cogroup(replicated_queries.groupBy("shard", "block"))
        .applyInArrow(
            lambda shard, query_block: _search_shard(
                shard, query_block, lsh, dimensions, k, probe_config
            ),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    ranked_df = top_per_group(
        shard_results, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", col("rank").cast("int"), "vec_id", "score")


def _search_shard(
    shard: pa.Table,
    query_block: pa.Table,
    lsh: CrossPolytopeLSH,
    dimensions: int,
    k: int,
    probe_config: ProbeConfig | None,
) -> pa.Table:
    if not len(shard) or not len(query_block):
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ids = shard["vec_id"].to_numpy()
    vectors = _to_padded_matrix(shard["embedding"], dimensions)
    query_ids = query_block["vec_id"].to_numpy()
    queries = _to_padded_matrix(query_block["embedding"], dimensions)
    if probe_config:
        tables = LSHTables(
            lsh.buckets(
                _to_padded_matrix(shard["axes"], lsh.hashes, np.int64),
                probe_config.width,
            )
        )
        batches = np.split(
            _normalize_vectors(queries),
            range(_PROBE_BATCH_SIZE, len(queries), _PROBE_BATCH_SIZE),
        )
        probes = (
            query_probes
            for batch in batches
            for query_probes in lsh.probe_order(
                batch, probe_config.width, probe_config.probes
            )
        )
        candidates = map(tables.candidates, probes)
    else:
        candidates = [slice(None)] * len(queries)
    # Unlike a matrix product, einsum's rounding does not depend on row position, so equal vectors get equal scores.
    top_ids, top_scores = zip(
        *(
            _top_k_neighbours(
                ids[rows], np.einsum("ij,j->i", vectors[rows], query), query_id, k
            )
            for query_id, query, rows in zip(query_ids, queries, candidates)
        )
    )
    repeated_query_ids = np.repeat(query_ids, list(map(len, top_ids)))
    return pa.table(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(top_ids),
            "score": np.concatenate(top_scores),
        }
    )


def _top_k_neighbours(
    ids: np.ndarray, scores: np.ndarray, query_id: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    min_score = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
    rows = np.flatnonzero((scores >= min_score) & (ids != query_id))
    rows = rows[np.lexsort((ids[rows], -scores[rows]))[:k]]
    return ids[rows], scores[rows]


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack lists as rows, zero-padded or truncated to `width`. Truncated values would only be multiplied by zero."""
    lists = (
        pc.list_slice(lists, 0, width)
        if pc.max(pc.list_value_length(lists)).as_py() > width
        else lists
    )
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )
