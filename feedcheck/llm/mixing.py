"""Mixing sources to target weights by hash thresholds, with built-in functions only.

Every document has a fixed pseudo-random draw. A source that is to give 1.4 times its size gives all
its documents once, and those with a draw below a threshold once more. The threshold is read off a
histogram of sizes by source and leading bits of the draw. Only the bucket in which the target is
crossed is split by further bits, until it holds one draw. Documents are never sorted or shuffled, and
a hot source sends no more than one histogram from each task.

Thresholds are nested: whatever a smaller budget takes, a larger one takes too.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    floor,
    greatest,
    least,
    lit,
    nvl2,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from feedcheck.llm.expressions import explode_range, word_count
from feedcheck.llm.tasks import materialize_and_free_shuffle
from feedcheck.operators.joins import join_lookup
from feedcheck.operators.ranking import with_row_number

BUCKET_BITS = 10
_SAMPLING_HASH_BITS = 60


def measure_documents(
    documents: DataFrame, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Each row's doc_id, source, size and draw. `size` may be a token count; by default it counts words.

    A null text or size counts 0. The draw comes from the doc_id, or from the text where that is null,
    so repeated rows all count and share their fate.
    """
    size = word_count("text") if size is None else zeroifnull(size).cast("bigint")
    return materialize_and_free_shuffle(
        documents.select("doc_id", "source", size.alias("size"), _sampling_hash(seed))
    )


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """(source, weight): the weights of `cycle`, dealt over and over to the sources by code point, null last."""
    sources = with_row_number(
        documents.select("source").distinct(), [asc_nulls_last("source")]
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source",
        weights[((col("position") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Per budget and source: its source_size, its target, and the epochs and threshold that meet the target.

    `sizes` comes from `measure_documents`, and a budget is a multiple of their sum. Sources share it by
    `weights` (source, weight), but no target exceeds `max_epochs` times its source's size: the excess is
    shared again among the others. What a source gives misses its target by at most half a document.

    Null is a source like any other. Repeated weights add up, and a source without a positive one gives nothing.
    """
    totals = sizes.groupBy(_source_join_key(), "source").agg(
        F.sum("size").alias("source_size")
    )
    weighed = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize_and_free_shuffle(
        totals.join(weighed, "source_key", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    targets = reduce(
        DataFrame.union,
        (
            _allocate_targets(sources, budget, max_epochs)
            for budget in sorted(set(budgets))
        ),
    )
    plan = targets.join(
        _find_sampling_thresholds(sizes, targets), ["budget", "source_key"], "left"
    )
    threshold = zeroifnull("threshold").alias("threshold")
    return materialize_and_free_shuffle(
        plan.select("budget", "source", "source_size", "target", "epochs", threshold)
    )


def count_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """For each row with a source and a draw, and each budget of the plan: how many `copies` of it the mix takes."""
    lookup = plan.select(
        _source_join_key(), "budget", "source_size", "target", "epochs", "threshold"
    )
    planned = join_lookup(sizes.select("*", _source_join_key()), lookup, ["source_key"])
    copies = col("epochs") + (col("draw") < col("threshold")).cast("bigint")
    return planned.select(
        *sizes.columns, "budget", "source_size", "target", copies.alias("copies")
    )


def sample_mix(
    documents: DataFrame, plan: DataFrame, budget: float, seed: int = 0
) -> DataFrame:
    """Each document as many times as that budget of the plan takes it. `seed` is that of `measure_documents`."""
    drawn = documents.select(struct("*").alias("row"), "source", _sampling_hash(seed))
    taken = count_copies(drawn, plan.filter(col("budget") == budget)).filter(
        col("copies") > 0
    )
    return taken.select("row", explode_range(col("copies"))).select("row.*")


def _sampling_hash(seed: int) -> Column:
    hashed = nvl2("doc_id", xxhash64(lit(seed), "doc_id"), xxhash64(lit(seed), "text"))
    return shiftrightunsigned(hashed, 64 - _SAMPLING_HASH_BITS).alias("draw")


def _source_join_key() -> Column:
    """A join key under which null equals null."""
    return struct("source").alias("source_key")


def _allocate_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Raise the size given per unit of weight until the budget is spent. Each step fills more sources to the limit."""
    limit = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        full = limit <= col("weight") * level
        total, spent, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(full, limit).otherwise(0.0)),
            F.sum(when(~full, col("weight"))),
        ).first()
        raised = (budget * total - spent) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    target = least(limit, col("weight") * level)
    epochs = zeroifnull(floor(try_divide(target, "source_size")))
    return sources.withColumns(
        {"budget": lit(float(budget)), "target": target, "epochs": epochs}
    )


def _find_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """(budget, source_key, threshold) wherever whole epochs leave part of the target `missing`."""
    missing = col("target") - col("epochs") * col("source_size")
    searches = targets.select(
        "budget",
        "source_key",
        lit(0).cast("bigint").alias("prefix"),
        missing.alias("missing"),
    )
    found = []
    for shift in range(_SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = materialize_and_free_shuffle(
            _refine_boundary_buckets(sizes, searches, shift)
        )
        single = col("least_draw") == col("greatest_draw")
        threshold = col("least_draw") + (2 * col("missing") >= col("held")).cast(
            "bigint"
        )
        found.append(
            boundaries.filter(single).select(
                "budget", "source_key", threshold.alias("threshold")
            )
        )
        searches = boundaries.filter(~single).select(
            "budget", "source_key", col("bucket").alias("prefix"), "missing"
        )
        if searches.isEmpty():
            break
    return reduce(DataFrame.union, found)


def _refine_boundary_buckets(
    sizes: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Split each search's bucket by the next bits of the draw, and keep the part in which its target is crossed."""
    parent = ["source_key", "prefix"]
    rows = sizes.select(
        _source_join_key(),
        shiftright("draw", shift + BUCKET_BITS).alias("prefix"),
        "draw",
        "size",
    )
    histogram = (
        join_lookup(rows, searches.select(*parent).distinct(), parent)
        .groupBy(*parent, shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("held"),
            F.min("draw").alias("least_draw"),
            F.max("draw").alias("greatest_draw"),
        )
        .withColumn(
            "before",
            F.sum("held").over(Window.partitionBy(*parent).orderBy("bucket"))
            - col("held"),
        )
    )
    buckets = histogram.join(searches, parent).withColumn(
        "missing", col("missing") - col("before")
    )
    return buckets.filter((col("missing") > 0) & (col("missing") <= col("held")))
