"""Strict, lossless parsing of JSON with dynamic keys.

Objects are parsed as ``map<string,variant>``. This preserves key order, distinguishes a missing key
from a null value, and keeps full decimal precision, whereas a string map would round decimals to doubles.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_from_entries,
    reverse,
    size,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from meterbook.functions.money import BASE_DECIMAL, cast_or_zero

JSON_OBJECT_TYPE = "map<string,variant>"
JSON_ARRAY_TYPE = "array<variant>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]{1,4})?\z"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def parse_json_strict(text: Column | str, schema: str) -> Column:
    """Parse the text as the DDL type ``schema``, returning null unless all of it is valid JSON of that type.

    Spark's parser stops after the first complete value and returns partial results for malformed input. The text is
    therefore wrapped in an envelope and accepted only if it is a single value and the parser reaches the end marker.
    """
    envelope = from_json(
        concat(lit('{"values":['), text, lit('],"closed":true}')),
        f"struct<values: array<{schema}>, closed: boolean, fault: string>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = (
            parsed["closed"] & parsed["fault"].isNull() & (size(parsed["values"]) == 1)
        )
        return when(is_valid, get(parsed["values"], 0))

    return _evaluate_once(envelope, unwrap_if_valid)


def build_deduplicated_map(entries: Column | str, key: str = "key") -> Column:
    """Build a map that keeps the last entry for each key, since Spark would fail on duplicate keys."""

    def keep_first_per_key(items: Column) -> Column:
        return F.filter(
            items,
            lambda entry, index: array_position(items[key], entry[key]) == index + 1,
        )

    return map_from_entries(
        reverse(_evaluate_once(reverse(entries), keep_first_per_key))
    )


def get_json_field(json_object: Column | str, key: Column | str) -> Column:
    """Return a JSON object's value for ``key``, or null. A string ``key`` is a literal, not a column name."""
    return try_element_at(json_object, lit(key))


def try_cast_variant(value: Column | str, data_type: str) -> Column:
    """Cast a variant to ``data_type``, returning null if the cast fails."""
    return try_variant_get(value, "$", data_type)


def figure(value: Column | str) -> Column:
    """Parse a quoted or unquoted JSON number as ``BASE_DECIMAL``, returning null for any other value."""
    return _evaluate_once(
        try_cast_variant(value, "string"),
        lambda text: when(text.rlike(_JSON_NUMBER), text.try_cast(BASE_DECIMAL)),
    )


def effective_total(costs: Column | str) -> Column:
    """Return the billable total of a JSON cost object.

    The result is 0 if ``total_cost`` is missing. Otherwise the discounted total takes precedence whenever
    its key exists, even if its value is not numeric, in which case it is treated as 0.
    """
    discounted_key = "total_cost_with_discount"
    key = when(map_contains_key(costs, discounted_key), discounted_key).otherwise(
        "total_cost"
    )
    return cast_or_zero(
        when(map_contains_key(costs, "total_cost"), figure(get_json_field(costs, key)))
    )
