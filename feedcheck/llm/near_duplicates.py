"""Near-duplicate detection using similarity sketches, LSH banding and exact Jaccard verification.

1. Sketch every text in a single pass. Exact duplicates are collapsed, so each distinct text is processed once.
2. Texts whose sketches match in a whole band are candidates. They are clustered using one edge
   per text and band, without enumerating candidate pairs.
3. Send each cluster's texts to one task, which computes their exact overlaps and returns a spanning
   forest of the matches. Oversized clusters are split into blocks twice, with different hash salts.
4. In an oversized cluster, texts that are still outside the largest connected component are compared
   with all their candidates, one pair of blocks (a tile) at a time.

A group of a million near duplicates therefore shuffles about two million texts, with no cap on group size.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from feedcheck.llm.expressions import explode_range, hash_bucket
from feedcheck.llm.shingles import (
    band_keys,
    exact_overlaps,
    hash_shingle_sets,
    similarity_sketches,
)
from feedcheck.llm.tasks import (
    document_key,
    materialize_and_free_shuffle,
    shuffle_partitions,
    make_text_udf,
    join_findings,
)
from feedcheck.operators.components import connected_components, build_star_edges
from feedcheck.operators.joins import join_lookup
from feedcheck.sources.scratch import checkpoint

BLOCK_BYTES = 2 << 20
BLOCK_DOCUMENTS = 768

_MIN_BLOCK_DOCUMENTS = 64
_SKETCH_SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their shingles of `shingle_words` words is at least `threshold`.

    LSH misses a pair with similarity s with probability about (1 - s ** band_bins) ** bands: by default
    3 in a million at 0.8, and 2 in a billion at 0.85. A lower threshold needs narrower or more bands.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bands: int = 42
    band_bins: int = 6


def near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return key, doc_id, n_shingles, component_id (the connected component's minimum doc_id) and kept per row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as one
    shingle. A null or blank text has no shingles and matches nothing. Rows with the same doc_id
    share a component. A row with a null doc_id matches nothing, has no component, and is kept.
    """
    sketches_df = materialize_and_free_shuffle(_sketch_documents(documents, config))
    valid_df = sketches_df.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
    distinct_texts = materialize_and_free_shuffle(
        valid_df.groupBy("digest", "text_hash", "size", "buckets").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    exact_duplicate_edges = join_lookup(
        valid_df.select("digest", col("doc_id").alias("right")),
        distinct_texts.select("digest", col("doc_id").alias("left")),
        ["digest"],
    ).filter(col("left") != col("right"))

    components = _find_components(
        _find_verified_edges(
            documents, distinct_texts, config, block_bytes
        ).unionByName(exact_duplicate_edges.drop("digest"))
    )
    min_doc_ids = checkpoint(
        components.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    members = join_lookup(components, min_doc_ids, ["component"])
    component_id = coalesce("component_id", "doc_id")
    return (
        sketches_df.withColumn("key", _key_struct())
        .join(members, "doc_id", "left")
        .select(
            "key",
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the rows with the minimum doc_id in each of the `near_duplicate_groups`."""
    duplicate_keys = materialize_and_free_shuffle(
        near_duplicate_groups(documents, config).filter(~col("kept")).select("key")
    )
    return join_findings(documents, duplicate_keys, "left_anti").select("row.*")


def _key_struct() -> Column:
    return struct("doc_id", "text_hash").alias("key")


def _sketch_documents(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, text_indices = hash_shingle_sets(texts, config.shingle_words)
        sketches = similarity_sketches(
            shingles, text_indices, len(texts), config.bands * config.band_bins
        )
        buckets = pa.FixedSizeListArray.from_arrays(
            band_keys(sketches, config.bands).ravel(), config.bands
        )
        fields = [
            np.bincount(text_indices, minlength=len(texts)),
            buckets.cast(pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "buckets"])

    sketch_schema = "n_shingles bigint, buckets array<bigint>"
    return documents.select(
        document_key(),
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("size"),
        make_text_udf(
            documents.sparkSession, sketch_batch, sketch_schema, _SKETCH_SLICE_BYTES
        )("text").alias("sketch"),
    ).select("key.*", "digest", "size", "sketch.*")


def _find_components(edges: DataFrame) -> DataFrame:
    """Return (doc_id, component) for every endpoint of the (left, right) edges."""
    labels = connected_components(edges.select(lit(0).alias("scope"), "left", "right"))
    return labels.select(col("node").alias("doc_id"), col("label").alias("component"))


def _find_verified_edges(
    documents: DataFrame,
    distinct_texts: DataFrame,
    config: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return (left, right) edges that yield the same connected components as all matching pairs of distinct texts."""
    buckets = distinct_texts.select("doc_id", explode("buckets").alias("bucket"))
    clusters = _find_components(
        build_star_edges(buckets, "doc_id", ["bucket"], lit(0))
    ).toDF("doc_id", "cluster")
    load = greatest(col("size") / block_bytes, lit(1 / BLOCK_DOCUMENTS)).alias("load")
    members = materialize_and_free_shuffle(
        distinct_texts.join(clusters, "doc_id").select(
            _key_struct(), "doc_id", "cluster", "buckets", load
        )
    )
    # Also limit block size to the average rows per partition, to preserve parallelism when there are few candidates.
    rows_per_task = max(
        members.count() / shuffle_partitions(members), _MIN_BLOCK_DOCUMENTS
    )
    num_blocks = ceil(greatest(F.sum("load"), count("*") / rows_per_task)).alias(
        "blocks"
    )
    large_clusters = materialize_and_free_shuffle(
        members.groupBy("cluster").agg(num_blocks).filter(col("blocks") > 1)
    )

    salted_blocks = array(
        *(
            struct(lit(salt), hash_bucket(col("blocks"), lit(salt), "key"))
            for salt in range(2)
        )
    )
    block_ids = when(col("blocks").isNull(), F.slice(salted_blocks, 1, 1)).otherwise(
        salted_blocks
    )
    block_assignments = join_lookup(
        members, large_clusters, ["cluster"], "left"
    ).select("key", "cluster", explode(block_ids).alias("block"))
    candidate_rows = join_findings(
        documents.select("doc_id", "text"), members.select("key"), "left_semi"
    )
    candidates = materialize_and_free_shuffle(
        candidate_rows.select("key", "row.text").distinct()
    )
    edges = _compare_within_tiles(
        candidates,
        block_assignments.select("key", xxhash64("cluster", "block").alias("tile")),
        config,
    )
    if large_clusters.isEmpty():
        return edges
    labelled_df = join_lookup(
        members, large_clusters.select("cluster"), ["cluster"]
    ).join(_find_components(edges), "doc_id", "left")
    partial_components = materialize_and_free_shuffle(
        labelled_df.withColumn("component", coalesce("component", "doc_id"))
    )
    return edges.union(
        _compare_within_tiles(
            candidates, _remaining_tiles(partial_components, config.bands), config
        )
    )


def _remaining_tiles(members: DataFrame, num_bands: int) -> DataFrame:
    """Return (key, tile) rows such that every candidate pair from different components shares a tile.

    Tiling by cluster replicates a text once per block outside the largest component, while tiling by LSH bucket
    replicates it at least once per band. The latter is cheaper only for a sparse cluster, in which few pairs
    of texts are candidates.
    """
    cluster_blocks = materialize_and_free_shuffle(
        _assign_blocks(members.withColumnRenamed("cluster", "group"))
    )
    is_sparse = col("stray_blocks") > num_bands
    tiles = _assign_tiles(cluster_blocks.filter(~is_sparse))
    if cluster_blocks.filter(is_sparse).isEmpty():
        return tiles
    bucket_members = cluster_blocks.filter(is_sparse).select(
        "key", "component", "load", explode("buckets").alias("group")
    )
    return tiles.union(_assign_tiles(_assign_blocks(bucket_members)))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each multi-component group into blocks, numbering the largest component's blocks last."""
    group_stats = (
        members.groupBy("group", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            max_by("component", "load").alias("largest"),
            ceil(F.max("load")).alias("largest_blocks"),
            ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
        )
    )
    largest_component_block = col("stray_blocks") + hash_bucket(
        col("largest_blocks"), "key"
    )
    block = when(col("component") == col("largest"), largest_component_block).otherwise(
        hash_bucket(col("stray_blocks"), "key")
    )
    return join_lookup(
        members,
        materialize_and_free_shuffle(group_stats.filter(col("stray_blocks") > 0)),
        ["group"],
    ).withColumn("block", block)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that pair each block outside the largest component with every block in its group."""
    is_outside_largest = col("block") < col("stray_blocks")
    num_paired_blocks = col("stray_blocks") + when(
        is_outside_largest, col("largest_blocks")
    ).otherwise(0)
    tile = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    return members.withColumn("partner", explode_range(num_paired_blocks)).select(
        "key", tile.alias("tile")
    )


def _compare_within_tiles(
    texts: DataFrame, tiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare all texts within each tile and return a spanning forest of the matches as (left, right) edges."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        overlaps = exact_overlaps(tile["text"], config.shingle_words).astype(np.int64)
        sizes = overlaps.diagonal()
        numerator, denominator = config.threshold.as_integer_ratio()
        roots = _component_roots(
            overlaps * (numerator + denominator)
            >= np.add.outer(sizes * numerator, sizes * numerator)
        )
        doc_ids = tile["doc_id"].to_numpy()
        non_root_indices = np.flatnonzero(doc_ids[roots] != doc_ids)
        return pa.table(
            {
                "left": doc_ids[roots[non_root_indices]],
                "right": doc_ids[non_root_indices],
            }
        )

    by_tile = (
        texts.join(tiles.hint("shuffle_hash"), "key")
        .select("tile", "key.doc_id", "text")
        .groupBy("tile")
    )
    return materialize_and_free_shuffle(
        by_tile.applyInArrow(find_tile_edges, "left bigint, right bigint")
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
