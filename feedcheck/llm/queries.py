"""Predefined corpus reports with the signature `query(spark, data_dir) -> DataFrame`.

`data_dir` contains `documents`, `embeddings`, `benchmark` and `labels` as `<name>.parquet`. Each query
applies one operator to a whole table. If the operator returns texts or files, the query reports their digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from feedcheck.llm.decontamination import find_contamination
from feedcheck.llm.expressions import normalize_whitespace
from feedcheck.llm.language_id import fit_dictionaries, identify_languages
from feedcheck.llm.line_dedup import deduplicate_lines
from feedcheck.llm.mixing import (
    count_copies,
    cyclic_weights,
    measure_documents,
    plan_mix,
)
from feedcheck.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from feedcheck.llm.neighbours import build_index, nearest_neighbours
from feedcheck.llm.substring_dedup import deduplicate_passages
from feedcheck.llm.token_counts import count_tokens
from feedcheck.llm.token_records import verify_token_records, write_token_records
from feedcheck.llm.toxicity import fit_toxicity, score_toxicity
from feedcheck.session import apply_defaults
from feedcheck.sources.files import Location
from feedcheck.sources.scratch import create_scratch_dir

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2
BENCHMARK_WINDOW = 10
RECORD_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
TOKEN_COUNT_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file so it is not processed by just one task."""
    documents = read_table(spark, data_dir, "documents")
    if (
        len(documents.inputFiles()) > 1
        or Location(spark, f"{data_dir}/documents.parquet").size() > _ROW_GROUP_BYTES
    ):
        return documents
    return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(tokenizer_dir) / name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes, including repeats, to a mix 1.5 times the corpus size."""
    sizes = measure_documents(read_documents(spark, data_dir))
    plan = plan_mix(
        sizes, cyclic_weights(sizes, MIX_WEIGHTS), [MIX_BUDGET], MIX_MAX_EPOCHS
    )
    sampled_word_count = (col("size") * col("copies")).alias("taken")
    return count_copies(sizes, plan).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count,
        "source",
        "copies",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus. The rest is marked `held_out`."""
    documents = read_documents(spark, data_dir)
    is_held_out = _in_fold(1, folds=3)
    predictions = identify_languages(
        documents, fit_dictionaries(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "rejected",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every vector whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    ).drop("key")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on four fifths of the labels. The rest are marked `held_out`."""
    documents = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    is_held_out = _in_fold(0, folds=5)
    return score_toxicity(
        documents, fit_toxicity(documents, labels.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per document that duplicate an earlier line, exactly or within two edits, and hash the rest."""
    return deduplicate_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        size("exact_lines").cast("bigint").alias("n_exact"),
        size("near_lines").cast("bigint").alias("n_near"),
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per document covered by a 13-gram seen in an earlier document, and hash the remaining text."""
    deduplicated_df = deduplicate_passages(read_documents(spark, data_dir), window=13)
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark text, with a count and digest of the matched items."""
    documents = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(documents, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's size in bytes and tokens, and whether it exceeds the context window."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        tokenizer_path(TOKEN_COUNT_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records to the shared scratch directory and return a verification report."""
    output_dir = create_scratch_dir(spark, "tokens")
    tokenizer_file = tokenizer_path(RECORD_TOKENIZER, tokenizer_dir)
    index = write_token_records(
        read_documents(spark, data_dir), output_dir, tokenizer_file, EOS_TOKEN_ID
    )
    return verify_token_records(index, output_dir)


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
