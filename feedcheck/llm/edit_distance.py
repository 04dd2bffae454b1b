"""Whether two texts are within a few edits of each other, in built-in expressions only."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    call_function,
    get,
    getbit,
    greatest,
    least,
    length,
    lit,
    log2,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from feedcheck.llm.expressions import let

# The band of 2 * edits + 1 diagonals, and a carry, have to fit a positive 64-bit integer.
MAX_SUPPORTED_EDITS = 30


def within_edit_distance(first: Column, second: Column, max_edits: int) -> Column:
    """Whether the Levenshtein distance, in characters, is at most `max_edits`."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_SUPPORTED_EDITS}")

    def without_common_start(left: Column, right: Column, then) -> Column:
        def cut(skipped: Column) -> Column:
            return let(then, substr(left, skipped + 1), substr(right, skipped + 1))

        return let(cut, _common_prefix_length(left, right))

    # Equal ends cost nothing and distance is the same backwards, so only the reversed middles are compared.
    def trim_other_end(left: Column, right: Column) -> Column:
        return let(
            lambda *turned: without_common_start(*turned, compare),
            reverse(left),
            reverse(right),
        )

    def compare(left: Column, right: Column) -> Column:
        return let(
            lambda *sides: _banded_distance(*sides, max_edits),
            _split_characters(left),
            _split_characters(right),
        )

    reachable = F.abs(length(first) - length(second)) <= max_edits
    return when(
        reachable, without_common_start(first, second, trim_other_end) <= max_edits
    ).otherwise(False)


def bigram_parity(text: Column) -> Column:
    """64 bits, of which every pair of neighbouring characters flips one. An edit changes at most four of them."""

    def fold(characters: Column) -> Column:
        bits = transform(
            characters,
            lambda character, place: call_function(
                "shiftleft",
                _long_literal(1),
                F.hash(character, get(characters, place + 1)).bitwiseAND(63),
            ),
        )
        return aggregate(
            bits, _long_literal(0), lambda parity, bit: parity.bitwiseXOR(bit)
        )

    return let(fold, _split_characters(text))


def passes_parity_filter(first: Column, second: Column, max_edits: int) -> Column:
    """False only if texts with these values of `bigram_parity` are more than `max_edits` apart."""
    return bit_count(first.bitwiseXOR(second)) <= 4 * max_edits


def _banded_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """The distance of two arrays of characters, or some number above `max_edits` if it is.

    This is Myers' bit-vector algorithm on a diagonal band (Hyyrö, 2003). Bit b stands for the diagonal on
    which row - column = b - max_edits. `rises` and `falls` mark where a cell is one more or one less than
    the cell above it, and `distance` follows the diagonal that ends in the last cell, along which it never falls.
    """
    width = 2 * max_edits + 1
    band = _long_literal((1 << width) - 1)
    surplus = size(rows) - size(columns)

    def state(column: Column, rises: Column, falls: Column, distance: Column) -> Column:
        return struct(
            column.alias("column"),
            rises.alias("rises"),
            falls.alias("falls"),
            distance.alias("distance"),
        )

    def advance(before: Column, character: Column) -> Column:
        rises, falls = before["rises"], before["falls"]
        matches = _bitwise_or_all(
            *(
                when(
                    get(rows, before["column"] + (bit - max_edits)) == character,
                    _long_literal(1 << bit),
                ).otherwise(0)
                for bit in range(width)
            )
        )

        def level_cells(matched: Column) -> Column:
            """Where a cell equals the one before it on its diagonal."""
            return _bitwise_or_all(
                (matched.bitwiseAND(rises) + rises).bitwiseXOR(rises), matched, falls
            ).bitwiseAND(band)

        def following(level: Column) -> Column:
            grows = _bitwise_or_all(falls, bitwise_not(_bitwise_or_all(level, rises)))
            lower = shiftright(level, 1)
            return state(
                before["column"] + 1,
                _bitwise_or_all(
                    level.bitwiseAND(rises), bitwise_not(_bitwise_or_all(lower, grows))
                ).bitwiseAND(band),
                lower.bitwiseAND(grows),
                before["distance"] + 1 - getbit(level, surplus + max_edits),
            )

        return when(before["distance"] > max_edits, before).otherwise(
            let(following, let(level_cells, matches))
        )

    # The band starts partly above the table, in imagined rows that all equal the first.
    start = state(
        lit(0),
        _long_literal((1 << width) - (1 << max_edits)),
        _long_literal(0),
        greatest(surplus, lit(0)),
    )
    return aggregate(columns, start, advance)["distance"]


def _common_prefix_length(first: Column, second: Column) -> Column:
    """By binary search, so that the characters are compared in long stretches."""

    def search(limit: Column) -> Column:
        def extend(known: Column, power: Column) -> Column:
            step = call_function("shiftleft", lit(1), power)
            equal = substring(first, known + 1, step) == substring(
                second, known + 1, step
            )
            return when((step <= limit - known) & equal, known + step).otherwise(known)

        return aggregate(
            sequence(log2(limit + 1).cast("int"), lit(0), lit(-1)), lit(0), extend
        )

    return let(search, least(length(first), length(second)))


def _split_characters(text: Column) -> Column:
    return when(text != "", split(text, "")).otherwise(array().cast("array<string>"))


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda first, second: first.bitwiseOR(second), masks)


def _long_literal(value: int) -> Column:
    return lit(value).cast("bigint")
