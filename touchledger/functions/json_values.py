"""Strict JSON parsing.

Spark's JSON functions stop after the first value, so they accept trailing garbage. Both parsers here wrap
the input in an array followed by a sentinel, which is the second element only if the input is a single value.
The sentinel is random, so the input cannot spoof it.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_STRING_PREFIX = "s"


def parse_wrapped_variant(text: Column) -> Column:
    """Parse `text` into a wrapped variant for `unwrap_object`. Input without an opening brace is not parsed."""
    return F.when(text.contains("{"), F.try_parse_json(_wrap_with_sentinel(text)))


def unwrap_object(wrapped_variant: Column, target_type: str) -> Column:
    """Extract the value as a struct or map; null unless it is a single JSON object with no duplicate keys."""
    is_single_value = (
        F.try_variant_get(wrapped_variant, "$[1]", "string") == _END_SENTINEL
    )
    return F.when(
        is_single_value, F.try_variant_get(wrapped_variant, "$[0]", target_type)
    )


def node(text: Column) -> Column:
    """Parse `text` into a JSON node for the accessors below, or return null if it is not strict JSON.

    Unlike a variant, a node allows duplicate keys and uses the last value. `from_json` returns both strings
    and nested JSON as text, so each string is prefixed to distinguish the two.
    """
    prefixed_json = F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_PREFIX}$1"')
    values = F.from_json(
        _wrap_with_sentinel(prefixed_json), "array<string>", _STRICT_JSON_OPTIONS
    )
    return F.when(F.get(values, 1) == _END_SENTINEL, F.get(values, 0))


def get_member(parent: Column, key: str) -> Column:
    """Return the node at `key`, or null if it is JSON null or missing, or `parent` is not an object."""
    field = _STRING_PREFIX + key
    return F.when(
        parent.startswith("{"),
        F.from_json(parent, f"`{field}` string", _STRICT_JSON_OPTIONS)[field],
    )


def elements(parent: Column) -> Column:
    """Return the element nodes of a JSON array, or null if `parent` is not an array."""
    return F.when(
        parent.startswith("["),
        F.from_json(parent, "array<string>", _STRICT_JSON_OPTIONS),
    )


def as_string(value: Column) -> Column:
    return F.when(value.startswith(_STRING_PREFIX), F.substr(value, F.lit(2)))


def as_integer(value: Column) -> Column:
    return F.when(value.rlike(r"\A-?\d+\z"), value.try_cast("long"))


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
