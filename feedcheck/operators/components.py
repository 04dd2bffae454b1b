"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration every node takes the label of a reachable node with a lower pseudo-random priority,
and the edges are rewritten between labels. This removes a constant fraction of the nodes, so even a
long chain converges in a logarithmic number of iterations. Reachability is computed within the chunk
of edges that a task processes, which resolves most components in the first iteration.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from feedcheck.functions.kernels import label_linked_nodes
from feedcheck.operators.joins import join_lookup
from feedcheck.sources.scratch import checkpoint

CHUNK_EDGES = 1_000_000
# Distributing this few edges would leave each task too little to contract, so they form one final chunk.
FINAL_ITERATION_MAX_EDGES = 100_000


def build_star_edges(
    df: DataFrame, node_col: str, group_cols: Sequence[str], scope: Column
) -> DataFrame:
    """Build edges (scope, left, right) connecting all values of `node_col` that match on `group_cols`.

    Each node is linked to its group's minimum node, so n nodes need n - 1 edges rather than all pairs.
    """
    hubs = df.groupBy(*group_cols).agg(
        F.min(node_col).alias("left"), F.max(node_col).alias("greatest")
    )
    hubs = checkpoint(hubs.filter(col("left") != col("greatest")).drop("greatest"))
    edges = join_lookup(df, hubs, group_cols).select(
        scope.alias("scope"), "left", col(node_col).alias("right")
    )
    return edges.filter(col("left") != col("right")).distinct()


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return (scope, node, label) for each node in the edges (scope, left, right). Edges never cross scopes.

    Two nodes in a scope are connected if and only if they share a label, which is a node of their component.
    """
    label_history = []
    edges = checkpoint(edges)
    while edges.count() > min(chunk_edges, FINAL_ITERATION_MAX_EDGES):
        # Range partitioning keeps a small scope in one task but still splits large scopes and high-degree nodes.
        candidates = _label_chunks(
            edges.repartitionByRange("scope", "left", "right"),
            len(label_history),
            chunk_edges,
        )
        labels = checkpoint(
            candidates.groupBy("scope", "node").agg(
                min_by("label", "priority").alias("label")
            )
        )
        label_history.append(labels)
        edges = _relabel(_relabel(edges, "left", labels), "right", labels)
        edges = checkpoint(edges.filter(col("left") != col("right")).distinct())
    final_labels = checkpoint(
        _label_chunks(edges.coalesce(1), len(label_history), chunk_edges).drop(
            "priority"
        )
    )
    return reduce(
        lambda acc, prev: checkpoint(_relabel(prev, "label", acc)),
        reversed(label_history),
        final_labels,
    )


def _label_chunks(edges: DataFrame, iteration: int, chunk_edges: int) -> DataFrame:
    node_type = edges.schema["left"].dataType.simpleString()
    scope_type = edges.schema["scope"].dataType.simpleString()
    priorities = {
        f"{side}_priority": xxhash64(lit(iteration), side) for side in ("left", "right")
    }
    return edges.withColumns(priorities).mapInArrow(
        partial(label_linked_nodes, chunk_edges=chunk_edges),
        f"scope {scope_type}, node {node_type}, label {node_type}, priority bigint",
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        "scope", col("node").alias(column), col("label").alias("new_label")
    )
    relabelled = join_lookup(df, lookup, ["scope", column], "left")
    return relabelled.withColumn(column, coalesce("new_label", column)).select(
        *df.columns
    )
