"""Removing lines that repeat an earlier line up to a few edits, with built-in functions only.

This is a segment-partition join (Li, Deng, Wang and Feng, 2011). Of `max_edits + 1` disjoint segments of a
line, any line within `max_edits` holds at least one unchanged, and no further from its place than there are
segments between it and the nearer end. So lines are indexed by their segments and probe with a few substrings.
A segment's width follows the line's length in steps, so a probe visits one or two classes of length.
A line too short to be cut is its own single segment, so it meets its exact copies.

The first pass moves only hashes, and leaves the few lines that share a segment with any other. Among
those, copies are merged. Each remaining line is compared with the earliest line of each segment it
probes, which settles a crowd of variants of one line in linear time. What is still open is compared with
all earlier lines of the segment, in tiles of bounded size. Matching pairs are never written out.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    ltrim,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from feedcheck.functions.cells import pushdown_barrier
from feedcheck.llm.edit_distance import (
    bigram_parity,
    passes_parity_filter,
    within_edit_distance,
)
from feedcheck.llm.expressions import explode_range, hash_bucket
from feedcheck.llm.tasks import (
    document_key,
    materialize_and_free_shuffle,
    join_findings,
)
from feedcheck.operators.joins import join_lookup

TILE_LINES = 500

_WIDTH_STEP = 4
_WHITE_SPACE = " \t\v\f\r"


@dataclass(frozen=True)
class LineMatchConfig:
    """Lines of at least `min_length` characters are near each other if they are at most `max_edits` apart.

    The default is the shortest line that has three segments. Equal lines repeat each other at any length.
    """

    max_edits: int = 2
    min_length: int = 12

    def __post_init__(self):
        if self.max_edits < 0 or self.min_length < _WIDTH_STEP * (self.max_edits + 1):
            raise ValueError(
                f"max_edits must not be negative, and min_length at least {_WIDTH_STEP} per segment"
            )


def deduplicate_lines(
    documents: DataFrame,
    rule: LineMatchConfig = LineMatchConfig(),
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """For every row: doc_id, the remaining `text`, n_lines, and the numbers of its `exact_lines` and `near_lines`.

    Lines end at line feeds, count from 0 and are compared as they are. A line is removed if an earlier one, in
    a document with a smaller doc_id or further up in its own, is equal to it or else near it under `rule`. That
    earlier line may itself be removed. Blank lines, of ASCII white space at most, always stay and remove nothing.

    A null text has no lines and stays null; an empty one has one. Repeated rows count once and get the
    same result. Texts that share a doc_id are ordered by hash. Rows with a null doc_id take no part and stay.
    """
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    suspects = materialize_and_free_shuffle(
        _find_candidate_lines(texts.filter(col("doc_id").isNotNull()), rule)
    )
    firsts = materialize_and_free_shuffle(
        suspects.groupBy("line").agg(F.min("place").alias("place"))
    )
    exact = (
        suspects.select("place")
        .distinct()
        .join(firsts, "place", "left_anti")
        .withColumn("near", lit(False))
    )
    segmented = firsts.filter(F.length("line") >= rule.min_length)
    near = _find_near_duplicate_lines(segmented, rule, tile_lines).withColumn(
        "near", lit(True)
    )

    def numbers(wanted: Column) -> Column:
        return sort_array(collect_set(when(wanted, col("place.number"))))

    removed = (
        exact.union(near)
        .groupBy("place.key")
        .agg(numbers(~col("near")), numbers(col("near")))
    )
    names = ["exact_lines", "near_lines"]
    marked = join_findings(
        texts, materialize_and_free_shuffle(removed.toDF("key", *names))
    ).select(
        "row.doc_id",
        split("row.text", "\n").alias("lines"),
        *(coalesce(name, array().cast("array<int>")).alias(name) for name in names),
    )
    kept = array_except(sequence(lit(0), array_size("lines") - 1), concat(*names))
    text = array_join(transform(kept, lambda number: get("lines", number)), "\n")
    n_lines = zeroifnull(array_size("lines")).cast("bigint")
    return marked.select("doc_id", text.alias("text"), n_lines.alias("n_lines"), *names)


def _generate_probes(lines: DataFrame, rule: LineMatchConfig) -> DataFrame:
    """Replace each `line` by the substrings it probes with: their `segment` hash, and whether it is `indexed` so."""
    edits = rule.max_edits
    length = col("length")
    width = col("width")

    def width_at(size: Column) -> Column:
        return floor(size / (_WIDTH_STEP * (edits + 1))).cast("int") * _WIDTH_STEP

    def probe(segment: int, shift: int) -> Column:
        start = (
            segment * width
            if 2 * segment <= edits
            else length - (edits + 1 - segment) * width
        )
        hashed = xxhash64(
            width, lit(segment), substring("line", start + shift + 1, width)
        )
        return struct(
            hashed.alias("segment"),
            (lit(shift == 0) & (width == width_at(length))).alias("indexed"),
        )

    reach = [min(segment, edits - segment) for segment in range(edits + 1)]
    probes = [
        probe(segment, shift)
        for segment, most in enumerate(reach)
        for shift in range(-most, most + 1)
    ]
    shortest = greatest(length - edits, lit(rule.min_length))
    widths = sequence(width_at(shortest), width_at(length + edits), lit(_WIDTH_STEP))
    short = length < rule.min_length
    whole = struct(xxhash64("line").alias("segment"), lit(True).alias("indexed"))
    return (
        lines.withColumn("length", F.length("line"))
        .withColumn("width", explode(when(short, array(length)).otherwise(widths)))
        .select(
            *lines.drop("line").columns,
            inline(when(short, array(whole)).otherwise(array(*probes))),
        )
    )


def _find_shared_segments(probes: DataFrame) -> DataFrame:
    """The segments that some line is indexed under and another probes, with how many rows do each."""
    counts = probes.groupBy("segment").agg(
        F.count("*").alias("probing"), count_if("indexed").alias("holding")
    )
    return counts.filter((col("probing") > 1) & (col("holding") > 0))


def _find_candidate_lines(texts: DataFrame, rule: LineMatchConfig) -> DataFrame:
    """(place, line) of the lines that meet any other in the index. Places sort in the order of the corpus."""

    def pick(number: Column) -> Column:
        return struct(number.alias("number"), get("lines", number).alias("line"))

    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("number", "line")
    )
    probes = materialize_and_free_shuffle(
        _generate_probes(lines.filter(ltrim("line", lit(_WHITE_SPACE)) != ""), rule)
    )
    met = join_lookup(
        probes.drop("indexed"),
        materialize_and_free_shuffle(_find_shared_segments(probes).select("segment")),
        ["segment"],
    )
    wanted = materialize_and_free_shuffle(
        met.groupBy("doc_id").agg(collect_set("number").alias("numbers"))
    )
    return (
        texts.join(wanted.hint("shuffle_hash"), "doc_id")
        .select(
            document_key(),
            "numbers",
            pushdown_barrier(split("text", "\n")).alias("lines"),
        )
        .select("key", inline(transform("numbers", pick)))
        .select(struct("key", "number").alias("place"), "line")
    )


def _build_index_entries(lines: DataFrame, rule: LineMatchConfig) -> DataFrame:
    """Each probe of a shared segment, with the number of lines `holding` that segment and its own line as `later`."""
    probes = materialize_and_free_shuffle(_generate_probes(lines, rule))
    met = join_lookup(
        probes,
        materialize_and_free_shuffle(
            _find_shared_segments(probes).select("segment", "holding")
        ),
        ["segment"],
    )
    by_line = met.groupBy("place").agg(
        collect_list(struct("segment", "holding", "indexed")).alias("probes")
    )
    later = struct(
        "place",
        F.length("line").alias("length"),
        bigram_parity(col("line")).alias("parity"),
        "line",
    )
    return (
        lines.join(by_line, "place")
        .withColumn("later", later)
        .select(inline("probes"), "later")
    )


def _find_near_duplicate_lines(
    lines: DataFrame, rule: LineMatchConfig, tile_lines: int
) -> DataFrame:
    """The `place` of each of the distinct lines that is near an earlier one."""
    entries = materialize_and_free_shuffle(_build_index_entries(lines, rule))
    index = entries.filter("indexed").select(
        "segment", "holding", col("later").alias("earlier")
    )
    later, earlier = col("later"), col("earlier")
    plausible = (
        passes_parity_filter(later["parity"], earlier["parity"], rule.max_edits)
        & (F.abs(later["length"] - earlier["length"]) <= rule.max_edits)
        & (earlier["place"] < later["place"])
    )
    repeats = when(
        plausible, within_edit_distance(later["line"], earlier["line"], rule.max_edits)
    ).otherwise(False)

    earliest = materialize_and_free_shuffle(
        index.groupBy("segment").agg(F.min("earlier").alias("earlier"))
    )
    settled = materialize_and_free_shuffle(
        join_lookup(entries, earliest, ["segment"])
        .filter(repeats)
        .select("later.place")
        .distinct()
    )

    unsettled = materialize_and_free_shuffle(
        entries.filter(col("holding") > 1).join(
            settled, later["place"] == col("place"), "left_anti"
        )
    )
    asking = materialize_and_free_shuffle(
        unsettled.groupBy("segment").agg(F.count("*").alias("asking"))
    )
    rows, columns = (ceil(col(count) / tile_lines) for count in ("asking", "holding"))
    left = join_lookup(unsettled, asking, ["segment"]).select(
        "segment",
        hash_bucket(rows, "later.place").alias("row"),
        explode_range(columns).alias("column"),
        "later",
    )
    right = join_lookup(index, asking, ["segment"]).select(
        "segment",
        explode_range(rows).alias("row"),
        hash_bucket(columns, "earlier.place").alias("column"),
        "earlier",
    )
    same_tile = [
        col(f"left.{name}") == col(f"right.{name}")
        for name in ("segment", "row", "column")
    ]
    rest = left.alias("left").join(
        right.alias("right"), [*same_tile, repeats], "left_semi"
    )
    return settled.union(rest.select("later.place"))
