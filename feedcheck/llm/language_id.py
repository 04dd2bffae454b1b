"""Compression-based language identification.

Each language's model is a text sample used as a Zstandard raw-content dictionary. The predicted language
is the one whose dictionary gives the smallest compressed size. If the runner-up is almost as good, the
text is assumed to be mixed-language, in an unknown language or not prose, and is rejected.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    min_by,
    octet_length,
    pmod,
    substring,
    try_divide,
    xxhash64,
    zeroifnull,
)

from feedcheck.llm.expressions import hash_bucket
from feedcheck.llm.tasks import materialize_and_free_shuffle, make_text_udf

UNDETERMINED = "und"
MIN_MARGIN = 0.03
MAX_MODEL_BYTES = 64 << 20

# Compress in chunks of this size. Otherwise a long text would mostly match against itself, not the dictionary.
PIECE_BYTES = 2048
# Lower levels take the first match they find, so they often miss a longer match in the correct dictionary.
COMPRESSION_LEVEL = 6
_TYPICAL_DICTIONARY_BYTES = 256 << 10

_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "margin": pa.float64()})
_NON_LETTERS_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


def fit_dictionaries(
    labelled: DataFrame, sample_documents: int = 512, excerpt_chars: int = 512
) -> dict[str, bytes]:
    """Build a compression dictionary for each `lang` in the labelled documents.

    Each dictionary holds one excerpt of `excerpt_chars` characters from each of up to `sample_documents`
    documents, all sampled by hash. Rows with a null lang or no letters are ignored, and excerpts are deduplicated.
    Raises `ValueError` if there are so many languages that the model would exceed `MAX_MODEL_BYTES`.
    """
    text_hash = xxhash64("text")
    start = (
        pmod(text_hash, greatest(length("text") - excerpt_chars + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    # Sample one excerpt per (lang, hash bucket) to avoid skew: a dominant language is spread across all tasks.
    sample_df = materialize_and_free_shuffle(
        labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select(
            "lang",
            text_hash.alias("draw"),
            substring("text", start, excerpt_chars).alias("excerpt"),
        )
        .groupBy("lang", hash_bucket(sample_documents, "draw").alias("place"))
        .agg(min_by("excerpt", "draw").alias("excerpt"))
    )
    if (
        sample_df.agg(F.sum(octet_length("excerpt"))).first()[0] or 0
    ) > MAX_MODEL_BYTES:
        raise ValueError(
            "too many languages for samples of this size: lower sample_documents or excerpt_chars"
        )
    sample_table = sample_df.toArrow().sort_by("place")
    excerpts_by_lang = defaultdict(list)
    for lang, excerpt in zip(
        sample_table["lang"].to_pylist(), _normalize_texts(sample_table["excerpt"])
    ):
        excerpts_by_lang[lang].append(excerpt)
    return {
        lang: b" ".join(dict.fromkeys(excerpts_by_lang[lang]))
        for lang in sorted(excerpts_by_lang)
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return doc_id, lang_pred, score, margin and rejected for every row, including duplicates and null ids.

    `margin` is the best dictionary's relative reduction in compressed size over the runner-up. A text is
    rejected if its margin is below `min_margin`, which corresponds to a `score` (0 to 1) of 0.5. Ties resolve
    to the first language by name and are rejected. If the text is null or has no letters, or there are no
    dictionaries, the row is labelled `und` with score 0 and rejected.
    """
    predictions = documents.select(
        "doc_id",
        _prediction_column(documents.sparkSession, dictionaries).alias("found"),
    )
    margin = col("found.margin")
    score = zeroifnull(try_divide(margin, margin + min_margin)).alias("score")
    return predictions.select(
        "doc_id",
        "found.lang_pred",
        score,
        margin,
        (~_clear(margin, min_margin)).alias("rejected"),
    )


def filter_identified_documents(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Keep the documents that `identify_languages` would accept, in a single pass without a shuffle."""
    return documents.filter(
        _clear(
            _prediction_column(documents.sparkSession, dictionaries)["margin"],
            min_margin,
        )
    )


def _clear(margin: Column, min_margin: float) -> Column:
    return margin >= min_margin if min_margin > 0 else margin > 0


def _prediction_column(
    spark: SparkSession, dictionaries: Mapping[str, bytes]
) -> Column:
    classifier = spark.sparkContext.broadcast(_LanguageClassifier(dictionaries))
    predict_udf = make_text_udf(
        spark,
        lambda texts: classifier.value.predict(texts),
        "lang_pred string, margin double",
    )
    return predict_udf("text")


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and collapse each run of non-letter ASCII characters to a single space."""
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary())
    return [
        b" ".join(text.translate(_NON_LETTERS_TO_SPACE).split())
        for text in lowercased.to_pylist()
    ]


class _LanguageClassifier:
    """A classifier that is broadcast as raw dictionaries and lazily builds its compressors once per worker."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.languages = sorted(dictionaries)
        self.contents = [dictionaries[lang] for lang in self.languages]

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """One identically configured compressor per language. A single language gets a no-dictionary baseline."""
        params = zstandard.ZstdCompressionParameters.from_level(
            COMPRESSION_LEVEL,
            source_size=PIECE_BYTES,
            dict_size=_TYPICAL_DICTIONARY_BYTES,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        dictionaries = [
            zstandard.ZstdCompressionDict(text, zstandard.DICT_TYPE_RAWCONTENT)
            for text in self.contents
        ]
        for dictionary in dictionaries:
            dictionary.precompute_compress(compression_params=params)
        candidates = dictionaries if len(dictionaries) > 1 else [*dictionaries, None]
        return [
            zstandard.ZstdCompressor(dict_data=candidate, compression_params=params)
            for candidate in candidates
        ]

    def predict(self, texts: pa.Array) -> pa.Array:
        has_letter_mask = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        predictions = [
            (
                self._choose(normalized_text)
                if has_letter and self.languages
                else (UNDETERMINED, 0.0)
            )
            for normalized_text, has_letter in zip(
                _normalize_texts(texts), has_letter_mask
            )
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    def _choose(self, text: bytes) -> tuple[str, float]:
        chunks = [
            text[start : start + PIECE_BYTES]
            for start in range(0, len(text), PIECE_BYTES)
        ]
        compressed_sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in self.compressors
        ]
        best_index = int(np.argmin(compressed_sizes[: len(self.languages)]))
        best_size = compressed_sizes.pop(best_index)
        return self.languages[best_index], max(
            0.0, 1 - best_size / min(compressed_sizes)
        )
