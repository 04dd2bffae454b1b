"""Validate records against the data contract: exactly six columns, castable values and a non-null payload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    timestamp_micros,
    to_json,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from feedcheck.functions import json_text
from feedcheck.functions.cells import pushdown_barrier, first_matching_label
from feedcheck.functions.times import MINUTE_MICROS
from feedcheck.operators.admission import record_error_conditions
from feedcheck.tables import BATCH_KEY, FEED_LINES, RECORD_TYPES, Table

LINE_KEY = ("line_id", *BATCH_KEY)
RECORD = Table("records", RECORD_TYPES)

_LOCAL_TIME = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


class ValidationError(ValueError):
    """Raised when records violate the contract. `failures` is a DataFrame of all validation failures."""

    def __init__(self, message: str, failures: DataFrame):
        super().__init__(message)
        self.failures = failures


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse each feed line once, adding the six typed record columns and a `failures` array.

    Nearly all lines are valid and share the same format. A regex fast path handles those, and only
    the rest fall back to the JSON parser. Also supports streaming DataFrames.
    """
    fast_path_record = col("usual")
    raw_values = {name: col(f"found_{name}") for name in RECORD_TYPES}
    converters = {
        "event_ts": _to_time,
        "amount": _to_amount,
        "payload": json_text.as_json,
    }
    converted = {
        name: converters.get(name, json_text.scalar_text)(value)
        for name, value in raw_values.items()
    }
    failures = when(fast_path_record.isNull(), _line_failures(raw_values)).otherwise(
        array()
    )
    return (
        json_text.with_json_members(
            _parse_fast_path(lines), when(fast_path_record.isNull(), col("line_text"))
        )
        .withColumns(
            {
                f"found_{name}": json_text.get_json_member(json_text.marked(name))
                for name in raw_values
            }
        )
        .withColumns(
            {
                name: coalesce(fast_path_record[name], value)
                for name, value in converted.items()
            }
        )
        .select(
            *FEED_LINES.columns,
            *RECORD_TYPES,
            pushdown_barrier(failures).alias("failures"),
        )
    )


def check_frame(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Cast tabular records, such as a CSV file read as strings, and add a `failures` array to each row.

    Raises `SchemaError` unless the columns, excluding `passthrough_columns`, are exactly the contract's six.
    Values are converted with Spark's `try_cast`, and a nested payload is serialized to JSON.
    """
    RECORD.require_columns(set(records.columns) - set(passthrough_columns))
    if isinstance(records.schema["payload"].dataType, (StructType, MapType, ArrayType)):
        records = records.withColumn("payload", to_json("payload"))
    converted = {
        name: col(name).try_cast(data_type) for name, data_type in RECORD_TYPES.items()
    }
    failures = [
        when(
            isnotnull(name) & value.isNull(),
            _failure("bad_type", name, col(name).cast("string")),
        )
        for name, value in converted.items()
    ]
    failures.append(when(isnull("payload"), _failure("null_value", "payload", "null")))
    return records.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in converted.items()),
        array_compact(array(*failures)).alias("failures"),
    )


def with_range_failures(checked_rows: DataFrame) -> DataFrame:
    """Append an entry to `failures` where the amount casts successfully but is too large to store."""
    failure = _failure("out_of_range", "amount", col("amount").cast("string"))
    updated_failures = when(
        record_error_conditions()["amount_out_of_range"],
        array_append("failures", failure),
    )
    return checked_rows.withColumn("failures", coalesce(updated_failures, "failures"))


def is_valid() -> Column:
    """Return whether a checked row has no validation failures."""
    return size("failures") == 0


def conform_records(lines: DataFrame) -> DataFrame:
    """Return the valid feed lines as typed records."""
    return check_lines(lines).filter(is_valid()).select(*LINE_KEY, *RECORD_TYPES)


def validation_failures(lines: DataFrame) -> DataFrame:
    """Return one row per contract violation in each feed line."""
    failures = check_lines(lines).select(*LINE_KEY, inline("failures"))
    return failures.select(
        "line_id", "check_name", "column_name", *BATCH_KEY, "failure_value"
    )


def raise_on_failures(failures: DataFrame) -> None:
    """If there are failures, raise a single `ValidationError` with counts by check and contract column.

    Extra column names are unbounded, so they are counted together. The error's `failures` table lists them.
    """
    contract_column = when(col("column_name").isin(*RECORD_TYPES), col("column_name"))
    counts = (
        failures.groupBy(concat_ws(" in ", "check_name", contract_column))
        .count()
        .collect()
    )
    if counts:
        summary = ", ".join(
            f"{count} x {label}"
            for label, count in sorted(counts, key=lambda row: (-row[1], row[0]))
        )
        raise ValidationError(
            f"{sum(count for _, count in counts)} validation failures: {summary}",
            failures,
        )


def _parse_fast_path(lines: DataFrame) -> DataFrame:
    """Add a `usual` column with the parsed record for valid lines in the common format, otherwise null."""
    # Keep a string's opening quote for now, to distinguish the empty string from null.
    text_pattern = (
        rf'("{json_text.UNESCAPED_TEXT_PATTERN})"|({json_text.NUMBER_PATTERN})|null'
    )
    record_pattern = json_text.object_pattern(
        {
            "external_record_id": text_pattern,
            "event_ts": rf'"({_LOCAL_TIME})(Z|{_OFFSET})?"|null',
            "customer_id": text_pattern,
            "amount": rf'"({json_text.NUMBER_PATTERN})"|({json_text.NUMBER_PATTERN})|null',
            "status": text_pattern,
            "payload": f"({json_text.FLAT_OBJECT_PATTERN})",
        }
    )
    # The capture groups become seven tab-separated parts. Any other line matches the empty alternative,
    # which leaves all parts empty.
    parts = regexp_replace(
        "line_text", rf"{record_pattern}|\A", "$1$2\t$3\t$4\t$5$6\t$7$8\t$9$10\t$11\t"
    )
    record_id, local_time, zone, customer, amount, status, payload = (
        nullif(col("parts")[index], lit("")) for index in range(7)
    )
    event_ts = concat(local_time, coalesce(zone, lit("Z"))).try_cast("timestamp")

    def unquote(part: Column) -> Column:
        return substring_index(part, '"', -1)

    values = (
        unquote(record_id),
        event_ts,
        unquote(customer),
        amount.cast("double"),
        unquote(status),
        payload,
    )
    record = struct(
        *(value.alias(name) for name, value in zip(RECORD_TYPES, values, strict=True))
    )
    is_parsed = payload.isNotNull() & (
        local_time.isNull() | isnotnull("usual.event_ts")
    )
    return (
        lines.withColumn("parts", pushdown_barrier(split(parts, "\t")))
        .withColumn("usual", pushdown_barrier(record))
        .withColumn("usual", when(is_parsed, col("usual")))
    )


def _to_time(value: Column) -> Column:
    # Apply the UTC offset manually: a cast rejects large offsets and uses the session time zone if there is none.
    sign = substring(value, -6, 1)
    has_offset = sign.isin("+", "-")
    zone_length = (
        when(has_offset, len("+00:00")).when(value.endswith("Z"), 1).otherwise(0)
    )
    local_time = concat(substring(value, 2, length(value) - 1 - zone_length), lit("Z"))
    hours = substring(value, -6, 3)
    minutes = concat(sign, substring(value, -2, 2))
    offset = when(
        has_offset, hours.try_cast("int") * 60 + minutes.try_cast("int")
    ).otherwise(0)
    micros = (
        unix_micros(local_time.try_cast("timestamp"))
        - offset.cast("bigint") * MINUTE_MICROS
    )
    return when(
        value.rlike(rf"\A:{_LOCAL_TIME}(?:Z|{_OFFSET})?\z"), timestamp_micros(micros)
    )


def _to_amount(value: Column) -> Column:
    is_number = value.endswith(":") & ~value.startswith(":")
    is_numeric_text = value.rlike(rf"\A:{json_text.NUMBER_PATTERN}\z")
    return when(
        is_number | is_numeric_text, json_text.scalar_text(value).cast("double")
    )


def _failure(check: Column | str, column: Column | str, value: Column | str) -> Column:
    return struct(
        lit(check).alias("check_name"),
        lit(column).alias("column_name"),
        lit(value).alias("failure_value"),
    )


def _conversion_failed(name: str, raw_value: Column) -> Column:
    # The string "NaN" counts as a missing amount, not a type error.
    is_present = (
        raw_value != json_text.marked("NaN")
        if name == "amount"
        else raw_value.isNotNull()
    )
    return is_present & isnull(name)


def _line_failures(raw_values: dict[str, Column]) -> Column:
    contract_keys = lit(list(map(json_text.marked, RECORD_TYPES)))

    def check_key(key: Column, index: Column) -> Column:
        checks = {
            "extra_column": index >= len(RECORD_TYPES),
            "missing_column": ~array_contains("keys", key),
            "null_value": (key == json_text.marked("payload")) & isnull("payload"),
            "bad_type": get(
                array(
                    *(
                        _conversion_failed(name, value)
                        for name, value in raw_values.items()
                    )
                ),
                index,
            ),
        }
        failure_value = coalesce(
            json_text.as_json(json_text.get_json_member(key)), lit("null")
        )
        return _failure(
            first_matching_label(checks), json_text.string_text(key), failure_value
        )

    key_results = transform(array_union(contract_keys, "keys"), check_key)
    object_failures = F.filter(
        key_results, lambda failure: failure["check_name"].isNotNull()
    )
    non_object_failures = array(_failure("not_an_object", "*", col("line_text")))
    return when(isnull("keys"), non_object_failures).otherwise(object_failures)
