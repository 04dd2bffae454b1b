"""Five-stage pipeline that turns raw documents into token records for training.

Each stage consumes the full output of the previous one. Its result is materialized as Parquet in shared
storage, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from feedcheck.llm import queries
from feedcheck.llm.decontamination import drop_contaminated
from feedcheck.llm.language_id import fit_dictionaries, filter_identified_documents
from feedcheck.llm.mixing import cyclic_weights, measure_documents, plan_mix, sample_mix
from feedcheck.llm.near_duplicates import drop_near_duplicates
from feedcheck.llm.tasks import materialize_and_free_shuffle
from feedcheck.llm.token_records import verify_token_records, write_token_records
from feedcheck.sources.scratch import create_scratch_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently identified as one of the corpus's labelled languages."""
    return filter_identified_documents(docs, fit_dictionaries(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (at least 80% overlap in five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, queries.BENCHMARK_WINDOW)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights. A document sampled twice produces two rows."""
    sizes = measure_documents(docs)
    plan = plan_mix(
        sizes,
        cyclic_weights(sizes, queries.MIX_WEIGHTS),
        [queries.MIX_BUDGET],
        queries.MIX_MAX_EPOCHS,
    )
    return sample_mix(docs, plan, queries.MIX_BUDGET)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token records, by default to the shared scratch directory, and return a summary of the written records."""
    folder = folder or create_scratch_dir(spark, "tokens")
    index_df = write_token_records(
        docs,
        folder,
        queries.tokenizer_path(queries.RECORD_TOKENIZER),
        queries.EOS_TOKEN_ID,
    )
    return verify_token_records(index_df, folder)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Token records are temporary unless `output` is set.

    Returns (doc_id, start, n_tokens, ids_crc32) for each record. The first stage drops null and empty texts.
    A null source counts as a separate source, extra columns pass through, and empty input produces no records.
    """
    *selection_stages, (_, write_stage) = STAGES
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in selection_stages:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return materialize_and_free_shuffle(write_stage(spark, docs, sf_dir, output))
