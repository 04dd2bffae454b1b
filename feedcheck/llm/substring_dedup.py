"""Find passages duplicated across documents by doubling the window length in successive passes.

A window of words can occur in two documents only if both of its halves do. Each pass therefore keeps only
the passages in which every window is shared, and the next pass searches just those with windows twice as
long, until no candidates remain or the target length is reached.

Each pass partitions its passages into shards of bounded size. A shard deduplicates its windows, sends each
packed fingerprint to its hash bucket, and gets back two bits: whether the window occurs in another shard,
and whether it occurs in an earlier document there. This avoids skew: even a window that makes up a third of
the corpus costs only one entry per shard. Approximate passes send 4 bytes per window, since a hash
collision only keeps an extra candidate. Exact passes send 128 bits and the doc_id.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    struct,
)

from feedcheck.llm.arrays import (
    group_offsets,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from feedcheck.llm.expressions import hash_bucket
from feedcheck.llm.spans import (
    SPANS_TYPE,
    count_covered_words,
    remove_spans,
    merge_spans,
)
from feedcheck.llm.tasks import (
    document_key,
    materialize_and_free_shuffle,
    ship_library,
    shuffle_partitions,
    join_findings,
)
from feedcheck.llm.words import WHITE_SPACE, Words, bytes_to_texts, texts_to_bytes

INITIAL_WINDOW_LENGTH = 4
SHARD_BYTES = 4 << 20

_PASSAGES_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, end bigint, text string"
)
_LOOKUP_RESULTS_SCHEMA = "asker int, bucket int, shared binary, earlier binary"
_APPROX_SHARDS_PER_BUCKET = 3
_APPROX_ENTRY_DTYPE = np.dtype([("low", "<u4")])
_EXACT_ENTRY_DTYPE = np.dtype([("low", "<u8"), ("high", "<u8"), ("doc_id", "<i8")])


def deduplicate_passages(
    documents: DataFrame,
    window: int = 13,
    first_length: int = INITIAL_WINDOW_LENGTH,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove duplicate passages, returning doc_id, remaining `text`, original n_words, n_removed and removed `spans` per row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is part of
    `window` consecutive words that also occur in a document with a smaller doc_id, so the first occurrence
    is kept. Repeats within one doc_id, in one text or across rows, are ignored. A null text has no words
    and stays null. A row with a null doc_id is neither changed nor counted as an occurrence.

    The first pass should leave few candidates: increase `first_length` for a corpus in which most windows of
    that length repeat. It only affects performance.
    """
    passages = _documents_to_passages(documents)
    length = first_length
    while length < window:
        next_length = min(2 * length, window)
        passages = _WindowFilterPass(length, least_words=next_length).survivors(
            passages, shard_bytes
        )
        length = next_length
    duplicates = _WindowFilterPass(
        window, least_words=window, exact=True, later_only=True
    ).survivors(passages, shard_bytes)
    spans = duplicates.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        merge_spans(collect_set(struct("start", "end"))).alias("spans")
    )
    joined_df = join_findings(
        documents.select("doc_id", "text"), materialize_and_free_shuffle(spans)
    ).select("row.*", coalesce("spans", array().cast(SPANS_TYPE)).alias("spans"))
    deduped_df = joined_df.withColumn(
        "cut",
        remove_spans(documents.sparkSession, col("text"), col("spans"), WHITE_SPACE),
    )
    return deduped_df.select(
        "doc_id",
        "cut.text",
        "cut.n_words",
        count_covered_words("spans").alias("n_removed"),
        "spans",
    )


def find_longest_repeats(
    documents: DataFrame,
    first_length: int = INITIAL_WINDOW_LENGTH,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return (doc_id, length) with the largest tested window length each document shares with another doc_id.

    The length doubles from `first_length` until no candidates remain. Documents with no shared window are omitted.
    Use the distribution of lengths to choose a `window` that separates common phrases from copied passages.
    """
    passages = _documents_to_passages(documents)
    length = first_length
    pass_results = []
    while not pass_results or not passages.isEmpty():
        passages = _WindowFilterPass(length, least_words=length, exact=True).survivors(
            passages, shard_bytes
        )
        pass_results.append(
            passages.select("doc_id", lit(length).cast("bigint").alias("length"))
        )
        length *= 2
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy("doc_id")
        .agg(F.max("length").alias("length"))
    )


def _documents_to_passages(documents: DataFrame) -> DataFrame:
    valid_df = documents.filter(col("doc_id").isNotNull() & col("text").isNotNull())
    return valid_df.select(document_key(), "text").select(
        "key.*", lit(0).cast("bigint").alias("start"), "text"
    )


@dataclass(frozen=True)
class _WindowFilterPass:
    """Keeps runs of at least `least_words` words in which every window of `length` also occurs under another doc_id."""

    length: int
    least_words: int
    exact: bool = False
    later_only: bool = False

    @property
    def entry(self) -> np.dtype:
        return _EXACT_ENTRY_DTYPE if self.exact else _APPROX_ENTRY_DTYPE

    def survivors(self, passages: DataFrame, shard_bytes: int) -> DataFrame:
        total_bytes = passages.agg(F.sum(octet_length("text"))).first()[0]
        if not total_bytes:
            return passages.withColumn("end", col("start")).filter(lit(False))
        ship_library(passages.sparkSession)
        n_partitions = shuffle_partitions(passages)
        n_shards = n_partitions * math.ceil(total_bytes / shard_bytes / n_partitions)
        n_buckets = (
            n_shards
            if self.exact
            else n_partitions
            * math.ceil(n_shards / n_partitions / _APPROX_SHARDS_PER_BUCKET)
        )

        def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
            """Assign groups to partitions round-robin. Hash partitioning would skew the load across tasks."""
            return df.repartitionById(n_partitions, id_col).groupBy(id_col)

        # The lookup and filter steps reuse the same shuffle of the texts.
        sharded = repartition_and_group(
            passages.withColumn(
                "shard", hash_bucket(n_shards, "doc_id", "text_hash").cast("int")
            ),
            "shard",
        )
        requests = sharded.applyInArrow(
            lambda shard: self._ask(shard, n_buckets),
            "asker int, bucket int, entries binary",
        )
        responses = repartition_and_group(requests, "bucket").applyInArrow(
            lambda bucket: self._answer(bucket), _LOOKUP_RESULTS_SCHEMA
        )
        cogrouped = sharded.cogroup(repartition_and_group(responses, "asker"))
        return materialize_and_free_shuffle(
            cogrouped.applyInArrow(
                lambda shard, results: self._cut(shard, results, n_buckets),
                _PASSAGES_SCHEMA,
            )
        )

    def _ask(self, shard: pa.Table, n_buckets: int) -> pa.Table:
        windows = _ShardWindows(shard, self, n_buckets)
        packed = bytes_to_texts(
            windows.entries.tobytes(),
            group_offsets(windows.bucket_sizes) * self.entry.itemsize,
        )
        shard_ids = pa.repeat(shard["shard"][0], len(packed))
        entries = packed.view(pa.large_binary()).cast(pa.binary())
        return pa.table(
            {"asker": shard_ids, "bucket": windows.buckets, "entries": entries}
        )

    def _answer(self, bucket: pa.Table) -> pa.Table:
        content, offsets = texts_to_bytes(bucket["entries"])
        entries = np.frombuffer(content, self.entry)
        if self.exact:
            groups = _EquivalenceClasses(entries["low"], entries["high"])
            has_earlier = (
                entries["doc_id"]
                > groups.reduce(np.minimum, entries["doc_id"])[groups.classes]
            )
        else:
            groups = _EquivalenceClasses(entries["low"])
            has_earlier = False
        is_shared = np.bincount(groups.classes)[groups.classes] > 1
        sizes = np.diff(offsets) // self.entry.itemsize
        bitmaps = {
            "shared": _pack_bits(is_shared, sizes),
            "earlier": _pack_bits(has_earlier, sizes),
        }
        return pa.table(
            {"asker": bucket["asker"], "bucket": bucket["bucket"], **bitmaps}
        )

    def _cut(
        self, shard: pa.Table, lookup_results: pa.Table, n_buckets: int
    ) -> pa.Table:
        windows = _ShardWindows(shard, self, n_buckets)
        bitmaps = lookup_results.sort_by("bucket")[
            "earlier" if self.later_only else "shared"
        ]
        in_other_shard = _unpack_bits(bitmaps, windows.bucket_sizes)[
            windows.equal.classes
        ]
        match_indices = np.flatnonzero(
            in_other_shard | windows.repeated_here(self.later_only)
        )
        window_starts = windows.firsts[match_indices]
        row_indices = windows.owners[match_indices]
        is_run_start = run_start_mask(
            window_starts - np.arange(len(match_indices)), row_indices
        )
        starts = window_starts[is_run_start]
        ends = window_starts[np.roll(is_run_start, -1)] + self.length
        row_indices = row_indices[is_run_start]
        is_long_enough = ends - starts >= self.least_words
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        row_indices = row_indices[is_long_enough]
        shift = (shard["start"].to_numpy() - windows.words.firsts)[row_indices]
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(row_indices),
                "text_hash": shard["text_hash"].take(row_indices),
                "start": starts + shift,
                "end": ends + shift,
                "text": windows.words.passages(starts, ends),
            }
        )


class _EquivalenceClasses:
    """Groups rows by one or two key columns. Class ids are assigned in ascending key order."""

    def __init__(self, *columns: np.ndarray):
        self._order = np.argsort(columns[0])
        is_run_start = run_start_mask(*(column[self._order] for column in columns))
        if (
            len(columns) > 1
            and (is_run_start != run_start_mask(columns[0][self._order])).any()
        ):
            # The slower lexsort is only needed for the rare hash collision in the first column.
            self._order = np.lexsort(columns[::-1])
            is_run_start = run_start_mask(*(column[self._order] for column in columns))
        self._starts = np.flatnonzero(is_run_start)
        self.examples = self._order[self._starts]
        self.classes = np.empty(len(is_run_start), np.int64)
        self.classes[self._order] = np.cumsum(is_run_start) - 1

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values[self._order], self._starts)


class _ShardWindows:
    """A shard's windows, with one lookup entry per distinct window. The entries do not depend on row order."""

    def __init__(self, shard: pa.Table, filter_pass: _WindowFilterPass, n_buckets: int):
        self.words = Words.split(shard["text"])
        self.firsts, self.owners = self.words.windows(filter_pass.length)
        hashes = self.words.hashes()
        fingerprints = [
            window_hashes(hashes, filter_pass.length, seed)[self.firsts]
            for seed in range(1 + filter_pass.exact)
        ]
        self.equal = _EquivalenceClasses(*fingerprints)
        self._doc_ids = shard["doc_id"].to_numpy()[self.owners]
        self._least_ids = self.equal.reduce(np.minimum, self._doc_ids)

        distinct = [column[self.equal.examples] for column in fingerprints]
        self.entries = np.empty(len(self._least_ids), filter_pass.entry)
        for name, column in zip(filter_pass.entry.names, [*distinct, self._least_ids]):
            self.entries[name] = column
        # The upper 32 bits of the hash select the bucket, so an approximate entry only needs the lower 32.
        bucket_ids = (
            (distinct[0] >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
        ).view(np.int64)
        bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
        self.buckets = bucket_ids[bucket_starts].astype(np.int32)
        self.bucket_sizes = np.diff(bucket_starts, append=len(bucket_ids))

    def repeated_here(self, later_only: bool) -> np.ndarray:
        """Flag windows that also occur in this shard under another doc_id (a smaller one if `later_only`)."""
        if later_only:
            return self._least_ids[self.equal.classes] < self._doc_ids
        return (self._least_ids < self.equal.reduce(np.maximum, self._doc_ids))[
            self.equal.classes
        ]


def _pack_bits(bits: np.ndarray | bool, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive groups of bits into one bitmap per group."""
    offsets = group_offsets((sizes + 7) // 8)
    padded_bits = np.zeros(offsets[-1] * 8, bool)
    padded_bits[concat_ranges(offsets[:-1] * 8, sizes)] = bits
    return (
        bytes_to_texts(np.packbits(padded_bits).tobytes(), offsets)
        .view(pa.large_binary())
        .cast(pa.binary())
    )


def _unpack_bits(bitmaps: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    content, offsets = texts_to_bytes(bitmaps)
    return np.unpackbits(np.frombuffer(content, np.uint8)).view(bool)[
        concat_ranges(offsets[:-1] * 8, sizes)
    ]
