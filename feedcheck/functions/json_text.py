"""Strict, lossless parsing of JSON objects using built-in Spark functions.

`from_json` alone is too lossy for validation: it ignores trailing text, does not distinguish
`"7"` from `7`, and normalizes `1.50` to `1.5`. Each literal is therefore *tagged* first: the string
`"abc"` becomes `":abc"` and the number `1.50` becomes `"1.50:"`. Spark then parses the tagged text,
preserving the type and original representation of every key and value.
"""

import json
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    reverse,
    substr,
    substring_index,
    to_json,
    when,
)

from feedcheck.functions.cells import pushdown_barrier

# Java regex fragments for the JSON grammar. Possessive quantifiers avoid backtracking and stack
# growth on long inputs. "Unescaped text" is a string body with no escape sequences.
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
UNESCAPED_TEXT_PATTERN = r'[^"\\\x00-\x1f]*+'
_SCALAR_MEMBER_PATTERN = rf'"{UNESCAPED_TEXT_PATTERN}": ?(?:"{UNESCAPED_TEXT_PATTERN}"|{NUMBER_PATTERN}|true|false|null)'
FLAT_OBJECT_PATTERN = (
    rf"\{{(?:{_SCALAR_MEMBER_PATTERN}(?:, ?{_SCALAR_MEMBER_PATTERN})*+)?\}}"
)
_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_VALUE_END_PATTERN = r"(?=[\s,\]}])"

# Matches a string (group 1) or a number in a value position (group 2). Tagging a number anywhere
# else could turn malformed JSON into valid JSON.
_LITERAL_PATTERN = rf'"({_STRING_BODY_PATTERN})"|(?=[-\d])(?<=[\s,:\[])({NUMBER_PATTERN}){_VALUE_END_PATTERN}'

# Matches a tagged string (groups 1 and 2) or number (group 3). The groups exclude the tag.
_TAGGED_LITERAL_PATTERN = rf'("):({_STRING_BODY_PATTERN}")|"([^":]++):"'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def with_json_members(df: DataFrame, raw_json: Column) -> DataFrame:
    """Add tagged `keys` and `values` columns; both are null unless `raw_json` is exactly one valid JSON object.

    For duplicate keys, the last value is listed first.
    """
    # Append a sentinel object. It is parsed as the second element only if the input was exactly
    # one object, and the input cannot spoof it because all input keys are tagged.
    tagged_json = regexp_replace(raw_json, _LITERAL_PATTERN, '"$2:$1"')
    wrapped = concat(lit('{"objects":['), tagged_json, lit(',{"end":""}]}'))
    parsed = from_json(
        wrapped,
        "objects array<map<string,string>>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = isnull("parsed.broken") & get("parsed.objects", 1)["end"].isNotNull()
    member_map = when(is_valid, get("parsed.objects", 0))
    member_columns = {
        "keys": reverse(map_keys(member_map)),
        "values": reverse(map_values(member_map)),
    }
    return (
        df.withColumn("parsed", pushdown_barrier(parsed))
        .withColumns(member_columns)
        .drop("parsed")
    )


def marked(string: str) -> str:
    """Tag a key or string value to match the output of `with_json_members`."""
    return f":{string}"


def get_json_member(key: Column | str) -> Column:
    """Return the tagged value for a tagged key, or null if absent or JSON null. Requires `with_json_members`."""
    return get("values", array_position("keys", key).cast("int") - 1)


def value_type(value: Column) -> Column:
    """Return the JSON type of a tagged value: 'null', 'string', 'number', 'object', 'array' or 'boolean'."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(":"), "string")
        .when(value.endswith(":"), "number")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("boolean")
    )


def string_text(value: Column) -> Column:
    """Return the content of a tagged string or key, or null for other types."""
    return when(value.startswith(":"), substr(value, lit(2)))


def scalar_text(value: Column) -> Column:
    """Return a tagged string's content or the original text of a number or boolean; null for other types."""
    return (
        string_text(value)
        .when(value.endswith(":"), substring_index(value, ":", 1))
        .when(value.isin("true", "false"), value)
    )


def as_json(value: Column) -> Column:
    """Serialize a tagged value as plain JSON, preserving every digit of its numbers."""
    quoted = regexp_extract(to_json(array(string_text(value))), r"(?s)\[(.*)\]", 1)
    return (
        when(value.startswith(":"), quoted)
        .when(value.endswith(":"), substring_index(value, ":", 1))
        .otherwise(regexp_replace(value, _TAGGED_LITERAL_PATTERN, "$1$2$3"))
    )


def json_skeleton(raw_json: Column) -> Column:
    """Replace unescaped string values with "0" and numbers with 0 in raw JSON.

    Keys, value types and validity are preserved. Millions of records share the same skeleton, so
    aggregating by skeleton first leaves very few strings to parse.
    """
    prefix_pattern = rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}"\s*+:)*+)'
    value = rf'(?:("){UNESCAPED_TEXT_PATTERN}"|{NUMBER_PATTERN}){_VALUE_END_PATTERN}'
    # Group 2 captures a string's opening quote and is empty for a number.
    return regexp_replace(raw_json, prefix_pattern + value, r"$1$2\0$2")


def object_pattern(value_patterns: Mapping[str, str]) -> str:
    """Build a regex for a JSON object with these keys in order and at most one space after each separator."""
    members = (
        f"{re.escape(json.dumps(key))}: ?(?:{pattern})"
        for key, pattern in value_patterns.items()
    )
    return r"\A\{" + ", ?".join(members) + r"\}\r?\z"


def matches_example_schema(raw_json: Column, example: Mapping[str, Any]) -> Column:
    """Run a cheap regex check that passes only for a valid JSON object with the example's keys and value types."""
    type_patterns = {
        str: f'"{UNESCAPED_TEXT_PATTERN}"',
        int: NUMBER_PATTERN,
        float: NUMBER_PATTERN,
    }
    return raw_json.rlike(
        object_pattern(
            {
                key: type_patterns.get(type(value), "(?!)")
                for key, value in example.items()
            }
        )
    )
