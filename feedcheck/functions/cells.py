"""Row-level column expressions for missing-value checks, hashing, labelling and string formatting."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    isnan,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType


def is_floating(df: DataFrame, column: str) -> bool:
    """Return whether the column has a floating-point type and can therefore contain NaN."""
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def is_missing(df: DataFrame, column: str) -> Column:
    """Check whether a value is null or NaN. Empty strings do not count as missing."""
    value = col(column)
    return value.isNull() | isnan(value) if is_floating(df, column) else value.isNull()


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the missing values across `columns` in each row."""
    return total(is_missing(df, column).cast("int") for column in columns)


def row_hash(columns: Sequence[str]) -> Column:
    """Return a null-aware 64-bit row hash. Plain `xxhash64` skips nulls, so (x, null) and (null, x) would collide."""
    return xxhash64(*columns, *(isnull(column) for column in columns))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def format_template(template: str, **values: Column) -> Column:
    """Build a string column, filling each `{name}` from `values` or, by default, the column of that name.

    Several times faster than `format_string`, which reparses its pattern for every row.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(values.get(name, col(name)).cast("string"))
    return concat(*parts)


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` for use in a `select` so that downstream filters on it cannot be pushed down.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference in the predicate. For JSON parsing, this multiplies the cost of the whole query.
    """
    return explode(array(value))
