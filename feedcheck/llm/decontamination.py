"""Benchmark decontamination for a training corpus, using one FM-index per shard.

Each task indexes the words of its documents one shard at a time, runs a backward search for every
benchmark n-gram, and locates the matches. Words are compared by value rather than by hash.
No text is shuffled. The benchmark is broadcast in blocks of a target size, with one corpus pass per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    collect_set,
    concat_ws,
    flatten,
    octet_length,
    size,
    sort_array,
)

from feedcheck.llm.arrays import (
    distinct_pairs,
    group_indices,
    concat_ranges,
    run_start_mask,
)
from feedcheck.llm.expressions import hash_bucket
from feedcheck.llm.fm_index import NO_SYMBOL, FMIndex
from feedcheck.llm.spans import (
    SPANS_TYPE,
    count_covered_words,
    remove_spans,
    group_values_by_row,
    merge_spans,
)
from feedcheck.llm.tasks import (
    document_key,
    materialize_and_free_shuffle,
    make_text_udf,
    join_findings,
)
from feedcheck.llm.words import PUNCTUATION, Words

SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 4 << 20

_BETWEEN_DOCUMENTS, _FIRST_WORD_SYMBOL = 1, 2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return key, doc_id, n_words, n_hit, merged `spans` of matched words and sorted `item_ids` per document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A word counts as a hit
    if it is part of an n-gram of `window` words that occurs in a `benchmark` item (item_id, text). A shorter
    item is treated as a single n-gram. Item ids are returned and sorted as strings.

    Null or empty text has no words in either table. Duplicate documents produce one row and duplicate items
    count once. Documents with a null doc_id are still searched. Items with a null id match but are not listed.
    """
    block_results = (
        materialize_and_free_shuffle(
            documents.select(
                document_key(),
                _contamination_column(documents.sparkSession, ngrams, shard_bytes),
            )
        )
        for ngrams in _iter_benchmark_blocks(benchmark, window, block_bytes)
    )
    merged = (
        reduce(DataFrame.union, block_results)
        .groupBy("key")
        .agg(collect_set("found").alias("found"))
        .select(
            "key",
            array_max("found.n_words").alias("n_words"),
            merge_spans(flatten("found.spans")).alias("spans"),
            sort_array(array_distinct(flatten("found.item_ids"))).alias("item_ids"),
        )
    )
    return merged.select(
        "key",
        "key.doc_id",
        "n_words",
        count_covered_words("spans").alias("n_hit"),
        "spans",
        "item_ids",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag. Each task filters its own rows, so no join is needed."""
    for block_index, ngrams in enumerate(
        _iter_benchmark_blocks(benchmark, window, block_bytes)
    ):
        documents = (
            materialize_and_free_shuffle(documents) if block_index else documents
        )
        documents = documents.filter(
            size(
                _contamination_column(documents.sparkSession, ngrams, shard_bytes)[
                    "spans"
                ]
            )
            == 0
        )
    return documents


def remove_contaminated_spans(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return all documents with the spans reported by `find_contamination` removed from their text."""
    joined = join_findings(
        documents,
        materialize_and_free_shuffle(
            findings.filter(size("spans") > 0).select("key", "spans")
        ),
    )
    removal_result = remove_spans(
        documents.sparkSession, col("row.text"), col("spans"), PUNCTUATION
    )
    cleaned = joined.select("row", removal_result.alias("cut"))
    return cleaned.select(
        col("row").withField("text", col("cut.text")).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class _Phrases:
    """The distinct n-grams of a benchmark block, as rows of `vocabulary` ids, and the items containing each."""

    vocabulary: pa.Array
    windows: np.ndarray
    items: pa.Array
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, ngram_size: int) -> "_Phrases":
        words = Words.split(block["text"], PUNCTUATION, lower=True)
        word_ids, vocabulary = words.encode()
        ngram_counts = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
        starts = concat_ranges(words.firsts, ngram_counts)
        item_indices = group_indices(ngram_counts)
        windows = word_ids.take(starts[:, None] + np.arange(ngram_size), mode="clip")
        windows[np.arange(ngram_size) >= words.counts[item_indices, None]] = NO_SYMBOL
        windows, ngram_indices = np.unique(windows, axis=0, return_inverse=True)
        ngram_indices, item_indices = distinct_pairs(
            ngram_indices.ravel(), item_indices
        )
        items = group_values_by_row(ngram_indices, pa.array(item_indices), len(windows))
        return cls(vocabulary, windows, items, block["item_id"].combine_chunks())


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_Phrases]:
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), "text"
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_index in range(num_blocks):
        yield _Phrases.of(
            items.filter(
                hash_bucket(num_blocks, "item_id", "text") == block_index
            ).toArrow(),
            window,
        )


def _contamination_column(
    spark: SparkSession, ngrams: _Phrases, shard_bytes: int
) -> Column:
    broadcast_ngrams = spark.sparkContext.broadcast(ngrams)
    result_schema = f"n_words bigint, spans {SPANS_TYPE}, item_ids array<string>"
    search_udf = make_text_udf(
        spark,
        lambda texts: _search_shard(texts, broadcast_ngrams.value),
        result_schema,
        shard_bytes,
    )
    return search_udf("text").alias("found")


def _search_shard(texts: pa.Array, ngrams: _Phrases) -> pa.Array:
    words = Words.split(texts, PUNCTUATION, lower=True)
    word_ids, vocabulary = words.encode()
    index = FMIndex(
        np.insert(
            word_ids + _FIRST_WORD_SYMBOL,
            words.firsts + words.counts,
            _BETWEEN_DOCUMENTS,
        )
    )
    doc_offsets = words.firsts + np.arange(len(texts))

    # Words missing from the shard map to a symbol outside its alphabet. The appended entry maps padding to itself.
    symbols = (
        pc.index_in(ngrams.vocabulary, vocabulary).fill_null(len(vocabulary)).to_numpy()
        + _FIRST_WORD_SYMBOL
    )
    matched, first_rows, counts = index.search(
        np.append(symbols, np.int32(NO_SYMBOL))[ngrams.windows]
    )
    starts = index.locate(concat_ranges(first_rows, counts))
    ends = starts + np.repeat(
        (ngrams.windows[matched] != NO_SYMBOL).sum(axis=1), counts
    )

    doc_indices, ngram_indices = distinct_pairs(
        np.searchsorted(doc_offsets, starts, "right") - 1, np.repeat(matched, counts)
    )
    item_lists = ngrams.items.take(ngram_indices)
    doc_indices, item_indices = distinct_pairs(
        doc_indices[item_lists.value_parent_indices().to_numpy()],
        item_lists.flatten().to_numpy(),
    )
    item_ids = ngrams.item_ids.take(item_indices)
    has_id = item_ids.is_valid().to_numpy(zero_copy_only=False)
    return pa.StructArray.from_arrays(
        [
            words.counts,
            _spans_by_document(starts, ends, doc_offsets),
            group_values_by_row(doc_indices[has_id], item_ids.drop_null(), len(texts)),
        ],
        ["n_words", "spans", "item_ids"],
    )


def _spans_by_document(
    starts: np.ndarray, ends: np.ndarray, doc_offsets: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent matches into spans. The separator symbol prevents merging across documents."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = run_start_mask(np.cumsum(starts > np.roll(ends, 1)))
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_indices], ends - doc_offsets[doc_indices]],
        ["start", "end"],
    )
    return group_values_by_row(doc_indices, spans, len(doc_offsets))
