"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    sequence,
    struct,
    transform,
    trim,
    xxhash64,
    zeroifnull,
)


def let(body: Callable[..., Column], *values: Column) -> Column:
    """Return `body(*values)`, evaluating each value once. In a lambda, Spark would re-evaluate it per reference."""
    names = [f"value{index}" for index in range(len(values))]
    bindings = array(struct(*(value.alias(name) for value, name in zip(values, names))))
    return transform(bindings, lambda fields: body(*(fields[name] for name in names)))[
        0
    ]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse ASCII whitespace to single spaces and trim the text. Returns an empty string for null."""
    return coalesce(
        trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")), lit("")
    )


def explode_range(count: Column) -> Column:
    """Generate one row for each integer from 0 to `count - 1`. `count` must be positive."""
    return explode(sequence(lit(0).cast("bigint"), count - 1))


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic bucket from 0 to `num_buckets - 1`."""
    return pmod(xxhash64(*columns), lit(num_buckets))
