"""Parsers for the billing system's string columns. Malformed values are treated as missing and never fail a job."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    col,
    lit,
    map_from_arrays,
    nullif,
    try_element_at,
    when,
)

# Characters trimmed from both ends of customer-entered names: space, tab, CR, LF, VT and NUL.
NAME_PADDING = " \t\r\n\x0b\x00"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_true(condition: Column | str) -> Column:
    """Return whether the condition is true, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def is_flag_set(flag: Column | str) -> Column:
    """Return whether the flag is exactly 'on' or '1'."""
    return is_true(as_column(flag).isin("on", "1"))


def has_text(text: Column | str) -> Column:
    """Return whether the string is neither null nor empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def day_count(text: Column | str) -> Column:
    """Parse a string of one to four ASCII digits as an integer, returning null for anything else."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]{1,4}\z"), text.try_cast("int"))


def date_text(text: Column | str) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, returning null for anything else."""
    text = as_column(text)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def trim_name(text: Column | str) -> Column:
    """Trim ASCII padding from both ends of a name. Other Unicode whitespace is preserved."""
    return btrim(text, lit(NAME_PADDING))


def map_lookup(key: Column | str, mapping: Mapping[str, Any]) -> Column:
    """Look up ``key`` in a small Python mapping, returning null if it is missing."""
    if not mapping:
        return lit(None)
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def first_matching_case(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, with ``cases`` given in order of precedence."""
    (name, condition), *remaining_cases = cases.items()
    case_expr = when(condition, name)
    for name, condition in remaining_cases:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def all_matching_cases(cases: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in the order given."""
    return array_compact(
        array(*[when(condition, name) for name, condition in cases.items()])
    )
