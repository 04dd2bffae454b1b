"""Utilities for word spans. Word indices are zero-based, with `start` inclusive and `end` exclusive."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from feedcheck.llm.expressions import let
from feedcheck.llm.tasks import make_text_udf
from feedcheck.llm.words import Words

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""

    def merge(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs only where a start exceeds the previous end.
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(merge, sort_array(spans["start"]), sort_array(spans["end"]))


def count_covered_words(spans: Column | str) -> Column:
    """Count the words covered by `spans`, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def remove_spans(
    spark: SparkSession, text: Column, spans: Column, separators: bytes
) -> Column:
    """Remove already merged spans, returning a struct of the cleaned `text` and the original word count `n_words`.

    Separators around a span are preserved, so the words on either side are never concatenated. A null text
    stays null, and null spans remove nothing.
    """
    return make_text_udf(
        spark, partial(_cut, separators), "text string, n_words bigint"
    )(text, spans)


def group_values_by_row(
    row_indices: np.ndarray, values: pa.Array, num_rows: int
) -> pa.Array:
    """Group `values` into one list for each of `num_rows` rows. `row_indices` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def _cut(separators: bytes, texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.split(texts, separators)
    has_spans = pc.greater(pc.list_value_length(spans), 0).fill_null(False)
    replacements = []
    for row in pc.indices_nonzero(has_spans).to_pylist():
        starts, ends = (
            field.to_numpy() + words.firsts[row]
            for field in spans[row].values.flatten()
        )
        retained_ranges = zip(
            [words.offsets[row], *words.ends[ends - 1]],
            [*words.starts[starts], words.offsets[row + 1] - 1],
        )
        replacements.append(
            b"".join(words.content[start:end] for start, end in retained_ranges)
        )
    cleaned_texts = pc.replace_with_mask(
        texts, has_spans, pa.array(replacements, texts.type)
    )
    return pa.StructArray.from_arrays(
        [cleaned_texts, words.counts], ["text", "n_words"]
    )
