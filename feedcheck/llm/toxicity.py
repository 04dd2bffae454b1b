"""Detect toxic passages as maximal scoring segments of per-word log-odds.

1. Score each word by the log-odds of it occurring in toxic versus clean documents, with a Dirichlet prior
   (Monroe, Colaresi and Quinn, 2008). Rare words back off to the score of their longest known stem.
   A small penalty is subtracted from every word so that the cumulative score decreases over neutral text.
2. Find all maximal segments in one pass, so a short toxic passage is not diluted by a long document.
3. In clean text of n words, the expected number of segments scoring at least S is about K * n * exp(-lambda * S)
   (Karlin and Altschul, 1990). Fit both constants on clean documents, then compute a p-value for each
   segment and a sum statistic over each document's significant segments.
4. Calibrate that statistic to a probability with Platt scaling.

Steps 3 and 4 are fitted on leave-one-out scores: each labelled document is excluded from the counts of step 1.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exp,
    explode,
    expm1,
    greatest,
    left,
    lit,
    log,
    log1p,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
)

from feedcheck.llm.arrays import distinct_pairs
from feedcheck.llm.near_duplicates import near_duplicate_groups
from feedcheck.llm.segments import maximal_segments
from feedcheck.llm.tasks import (
    materialize_and_free_shuffle,
    ship_library,
    make_text_udf,
    text_slices,
)
from feedcheck.llm.words import PUNCTUATION, Words
from feedcheck.operators.joins import join_lookup
from feedcheck.operators.ranking import with_row_number

# Pseudo-count of documents per term, split between the labels in proportion to their total term counts.
PRIOR_DOCUMENTS = 1.0
MIN_LOG_ODDS = 1.0
MIN_Z_SCORE = 3.0
WORD_PENALTY = 0.1
STEM_LENGTHS = (7, 6, 5, 4)
# A term seen in at least this many clean documents uses its own score instead of backing off to a stem.
MIN_KNOWN_TERM_DOCUMENTS = 3
# E-value threshold: a segment contributes to the document score only if its E-value is below this.
MAX_EXPECTED_SEGMENTS = 0.1

_COUNT_SLICE_BYTES = 4 << 20
_COUNT_COLUMNS = ["term", "toxic", "clean"]
# Maps each lexicon score column to the amounts subtracted from a term's (toxic, clean) document counts.
_LEAVE_ONE_OUT_OFFSETS = {
    "without_clean": (0, 1),
    "without_toxic": (1, 0),
    "log_odds": (0, 0),
}
_SEGMENTS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "score": pa.float64()})
)


@dataclass(frozen=True)
class ToxicityModel:
    """Term log-odds (stems end in `*`), the Karlin-Altschul lambda and K, and the Platt scaling coefficients."""

    lexicon: pa.Table
    decay: float
    rate: float
    intercept: float
    slope: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 250_000,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in `labels` (doc_id, toxic 0 or 1).

    At most `max_documents` labels are used, sampled by hash. This cap allows the labels to be broadcast,
    so the corpus is never shuffled. The lexicon is also broadcast and is never truncated: `ValueError` is
    raised if it needs more than `max_terms` terms.

    Null ids and labels are ignored, and a document with conflicting labels is treated as toxic. Within a group
    of exact or near duplicates, each word counts once per label. Unless both classes are present, every text
    gets the same score.
    """
    spark = documents.sparkSession
    ship_library(spark)
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = with_row_number(doc_labels, [xxhash64("doc_id"), "doc_id"]).filter(
        col("position") <= max_documents
    )
    labelled = materialize_and_free_shuffle(
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("position")
    )
    lexicon = _fit_lexicon(_merge_duplicates(labelled), max_terms)
    segments_col = _find_segments(spark, lexicon, col("label"))
    segments_df = materialize_and_free_shuffle(
        labelled.select("label", segments_col.alias("found")).select("label", "found.*")
    )
    decay, rate = _fit_tail(segments_df.filter(col("label") == 0))
    evidence = F.round(log1p(_sum_statistic(decay, rate)), 2).alias("evidence")
    return ToxicityModel(
        lexicon,
        decay,
        rate,
        *_fit_platt_scaling(segments_df.groupBy(evidence, "label").count().collect()),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Return doc_id, the toxicity probability `score` and `passages` for every row, including duplicate and null ids.

    Passages are the segments (start, end, score, p_value) whose p-value, relative to clean text of the same
    length, is at most `significance`. Offsets are in words: case-insensitive runs of letters, digits and
    non-ASCII characters. Null or empty text gets no passages and the minimum score.
    """

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", -expm1(-exp(-_neg_log_evalue(segment, model.decay, model.rate)))
        )

    segments_col = _find_segments(
        documents.sparkSession, model.lexicon, lit(None).cast("int")
    )
    segments_df = documents.select("doc_id", segments_col.alias("found")).select(
        "doc_id", "found.*"
    )
    logit = model.intercept + model.slope * log1p(
        _sum_statistic(model.decay, model.rate)
    )
    passages = F.filter(
        transform("segments", with_p_value),
        lambda passage: passage["p_value"] <= significance,
    )
    return segments_df.select(
        "doc_id", (1 / (1 + exp(-logit))).alias("score"), passages.alias("passages")
    )


def _merge_duplicates(labelled: DataFrame) -> DataFrame:
    """Return (text, label), merging exact and near duplicates with the same label into the union of their words.

    Counting duplicates of a toxic document separately would make all of its rare words look toxic.
    """
    groups = materialize_and_free_shuffle(
        near_duplicate_groups(labelled).select("doc_id", "component_id")
    )
    duplicate_groups = materialize_and_free_shuffle(
        groups.groupBy("component_id").count().filter(col("count") > 1).drop("count")
    )
    # Safe to broadcast: there is at most one row per labelled document, and the labels are already broadcast.
    duplicates = broadcast(
        materialize_and_free_shuffle(
            join_lookup(groups, duplicate_groups, ["component_id"]).distinct()
        )
    )
    words = labelled.join(duplicates, "doc_id").withColumn(
        "word", explode(array_distinct(split("text", " ")))
    )
    merged = words.groupBy("component_id", "label").agg(
        array_join(collect_set("word"), " ").alias("text")
    )
    return (
        labelled.join(duplicates, "doc_id", "left_anti")
        .select("text", "label")
        .union(merged.select("text", "label"))
    )


def _extract_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the lowercased words, then their stems from longest to shortest. A stem is null if the word is too short."""
    words = pc.utf8_lower(vocabulary.cast(pa.string()))
    yield words
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents containing each term, per batch slice."""
    for batch_slice in (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], _COUNT_SLICE_BYTES)
    ):
        words = Words.split(batch_slice["text"], PUNCTUATION, lower=True)
        labels = batch_slice["label"].to_numpy()
        word_ids, vocabulary = words.encode()
        doc_indices, distinct_word_ids = distinct_pairs(words.owners(), word_ids)
        for terms in map(pc.dictionary_encode, _extract_terms(vocabulary)):
            # Null terms are counted under a sentinel id, which is dropped below.
            null_id = len(terms.dictionary)
            word_to_term = terms.indices.fill_null(null_id).to_numpy()
            term_doc_indices, term_ids = distinct_pairs(
                doc_indices, word_to_term[distinct_word_ids]
            )
            clean, toxic = (
                np.bincount(
                    2 * term_ids + labels[term_doc_indices], minlength=2 * null_id + 2
                )
                .reshape(-1, 2)[:null_id]
                .T
            )
            yield pa.record_batch([terms.dictionary, toxic, clean], _COUNT_COLUMNS)


def _term_counts(labelled: DataFrame) -> DataFrame:
    """Return each term's document frequency by label, as (term, toxic, clean)."""
    partial_counts = labelled.mapInArrow(
        _count_terms, "term string, toxic bigint, clean bigint"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _fit_lexicon(labelled: DataFrame, max_terms: int) -> pa.Table:
    counts = materialize_and_free_shuffle(_term_counts(labelled))
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return pa.schema(
            {"term": pa.string(), **dict.fromkeys(_LEAVE_ONE_OUT_OFFSETS, pa.float64())}
        ).empty_table()

    def score_term(offsets: tuple[int, int]) -> Column:
        toxic, clean = (
            greatest(col(name) - offset, lit(0))
            for name, offset in zip(("toxic", "clean"), offsets)
        )
        prior_scale = PRIOR_DOCUMENTS / (total_toxic + total_clean)
        toxic, clean, is_known = (
            toxic + prior_scale * total_toxic,
            clean + prior_scale * total_clean,
            clean >= MIN_KNOWN_TERM_DOCUMENTS,
        )
        log_odds = log(toxic / clean * (total_clean / total_toxic))
        is_significant = (log_odds >= MIN_LOG_ODDS) & (
            log_odds >= MIN_Z_SCORE * sqrt(1 / toxic + 1 / clean)
        )
        return when(is_significant, log_odds).when(is_known, 0.0)

    scored = counts.withColumns(
        {name: score_term(offsets) for name, offsets in _LEAVE_ONE_OUT_OFFSETS.items()}
    )
    is_significant = greatest(*_LEAVE_ONE_OUT_OFFSETS) > 0
    # Keep significant terms, plus known neutral terms that would otherwise inherit a toxic score from their longest stem.
    # That stem is at least as frequent as the term, so it has its own score and shorter stems are never consulted.
    candidates = scored.filter(
        greatest(*_LEAVE_ONE_OUT_OFFSETS).isNotNull()
    ).withColumn("stem", _longest_stem(col("term")))
    toxic_stems = candidates.filter(
        is_significant & col("term").endswith("*")
    ).selectExpr("term as stem", "true as suspect")
    lexicon_df = materialize_and_free_shuffle(
        join_lookup(candidates, toxic_stems, ["stem"], "left").filter(
            is_significant | col("suspect")
        )
    )
    if (size := lexicon_df.count()) > max_terms:
        raise ValueError(
            f"the lexicon needs {size} terms, but max_terms allows only {max_terms} to be broadcast"
        )
    return (
        lexicon_df.select("term", *_LEAVE_ONE_OUT_OFFSETS)
        .toArrow()
        .sort_by("term")
        .combine_chunks()
    )


def _longest_stem(term: Column) -> Column:
    """Return the first stem that a word or longer stem backs off to, or null if there is none."""
    max_length = F.length(term) - when(term.endswith("*"), 2).otherwise(0)
    return concat(
        left(
            term,
            coalesce(*(when(max_length >= length, length) for length in STEM_LENGTHS)),
        ),
        lit("*"),
    )


def _find_segments(
    spark: SparkSession, lexicon: pa.Table, training_label: Column
) -> Column:
    """Return a struct of each text's n_words and segments. A non-null `training_label` selects leave-one-out scores."""
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    def scan(texts: pa.Array, labels: pa.Array) -> pa.Array:
        words = Words.split(texts, PUNCTUATION, lower=True)
        word_ids, vocabulary = words.encode()
        lexicon_table = broadcast_lexicon.value
        entries = [
            lexicon_table.take(pc.index_in(terms, lexicon_table["term"]))
            for terms in _extract_terms(vocabulary)
        ]
        score_tables = np.stack(
            [
                pc.coalesce(*(entry[name] for entry in entries), 0.0).to_numpy()
                for name in _LEAVE_ONE_OUT_OFFSETS
            ]
        )
        scores = (
            score_tables[
                np.repeat(labels.fill_null(-1).to_numpy(), words.counts), word_ids
            ]
            - WORD_PENALTY
        )
        segments = pa.array(
            map(maximal_segments, np.split(scores, words.firsts[1:])), _SEGMENTS_TYPE
        )
        return pa.StructArray.from_arrays(
            [words.counts, segments], ["n_words", "segments"]
        )

    result_schema = "n_words bigint, segments array<struct<start: bigint, end: bigint, score: double>>"
    return make_text_udf(spark, scan, result_schema)("text", training_label)


def _fit_tail(clean_df: DataFrame) -> tuple[float, float]:
    """Estimate lambda and K from the excesses of clean segment scores over `MIN_LOG_ODDS`.

    One pseudo-observation with excess 1, as expected of true log-odds, keeps the fit defined when there are none.
    """
    tail_scores = F.filter("segments.score", lambda score: score > MIN_LOG_ODDS)
    excess = aggregate(
        tail_scores, lit(0.0), lambda total, score: total + score - MIN_LOG_ODDS
    )
    sums = clean_df.agg(
        F.sum(F.size(tail_scores)),
        F.sum(excess.cast("decimal(28, 6)")),
        F.sum("n_words"),
    ).first()
    segment_count, total_excess, word_count = (float(value or 0) + 1 for value in sums)
    decay = segment_count / total_excess
    return decay, segment_count / word_count * math.exp(decay * MIN_LOG_ODDS)


def _neg_log_evalue(segment: Column, decay: float, rate: float) -> Column:
    """Return -log(E), where E is the expected number of segments scoring at least as high in equally long clean text."""
    return decay * segment["score"] - log(rate * col("n_words"))


def _sum_statistic(decay: float, rate: float) -> Column:
    def add_segment(total: Column, segment: Column) -> Column:
        return total + greatest(
            _neg_log_evalue(segment, decay, rate) + math.log(MAX_EXPECTED_SEGMENTS),
            lit(0.0),
        )

    return aggregate("segments", lit(0.0), add_segment)


def _fit_platt_scaling(histogram: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit Platt scaling to (evidence, label, count) rows using damped Newton steps. The slope is never negative."""
    evidence, labels, weights = np.array(sorted(histogram), float).reshape(-1, 3).T
    toxic_count = weights @ labels
    clean_count = weights @ (1 - labels)
    targets = np.where(
        labels, (toxic_count + 1) / (toxic_count + 2), 1 / (clean_count + 2)
    )
    features = np.stack([np.ones(len(evidence)), evidence])
    intercept_only = coefficients = np.array(
        [math.log((toxic_count + 1) / (clean_count + 2)), 0.0]
    )
    for _ in range(200):
        predicted = (1 + np.tanh(coefficients @ features / 2)) / 2
        hessian = (
            features * weights * predicted * (1 - predicted)
        ) @ features.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features @ (weights * (targets - predicted)))
        coefficients = coefficients + step / max(1.0, np.abs(step).max())
    return tuple((coefficients if coefficients[1] >= 0 else intercept_only).tolist())
