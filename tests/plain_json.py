"""Reference implementation of the record contract using Python's JSON parser, for testing the Spark expressions."""

import json
import re
from datetime import UTC, datetime

from feedcheck.tables import RECORD_TYPES

_TIME = re.compile(
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?",
    re.ASCII,
)
_NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", re.ASCII)


class Number(str):
    """A JSON number that preserves its original text representation."""

    def __eq__(self, other):
        return isinstance(other, Number) and str(self) == str(other)

    __hash__ = str.__hash__


def load(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text, parse_int=Number, parse_float=Number, parse_constant=reject_constant
    )


def load_object(text: str | None) -> dict | None:
    try:
        value = load(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def type_name(value) -> str:
    names = {
        type(None): "null",
        bool: "boolean",
        Number: "number",
        str: "string",
        list: "array",
        dict: "object",
    }
    return names[type(value)]


def validate_line(text: str) -> tuple[dict, set[tuple[str, str]]]:
    """Validate a JSON line and return the typed record and its failures as (check, column) pairs."""
    fields = load_object(text)
    if fields is None:
        return {}, {("not_an_object", "*")}
    failures = {("extra_column", key) for key in fields.keys() - RECORD_TYPES.keys()}
    failures |= {("missing_column", key) for key in RECORD_TYPES.keys() - fields.keys()}
    if fields.get("payload", "absent") is None:
        failures.add(("null_value", "payload"))
    record = {}
    for key in fields.keys() & RECORD_TYPES.keys():
        try:
            record[key] = _convert(key, fields[key])
        except ValueError:
            failures.add(("bad_type", key))
    return record, failures


def _convert(key: str, value):
    json_type = type_name(value)
    if value is None or key == "payload":
        return value
    if key == "event_ts" and json_type == "string" and _TIME.fullmatch(value):
        timestamp = datetime.fromisoformat(value)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if (
        key == "amount"
        and json_type in ("string", "number")
        and (value == "NaN" or _NUMBER.fullmatch(value))
    ):
        return None if value == "NaN" else float(value)
    if RECORD_TYPES[key] == "string" and json_type in ("string", "number", "boolean"):
        return json.dumps(value) if json_type == "boolean" else str(value)
    raise ValueError(value)
