"""Missing-value checks and conversions between arrays and SQL array literals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    concat,
    expr,
    format_string,
    lit,
    regexp_extract_all,
    transform,
    when,
)

_ARRAY_TEXT_PATTERN = r'\A\{(?:"[^"\\]*+"(?:,"[^"\\]*+")*+)?\}\z'


def all_non_empty_sql(columns: Iterable[str]) -> str:
    return " and ".join(
        f"coalesce(cast({name} as string), '') != ''" for name in columns
    )


def all_non_empty(columns: Iterable[str]) -> Column:
    """Return true where no column is null or an empty string. Whitespace counts as non-empty."""
    return expr(all_non_empty_sql(columns))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"case when abs({column}) < double('inf') then {column} end")


def all_finite(columns: Iterable[str]) -> Column:
    """Return a predicate matching rows where none of the columns is null, NaN or infinite."""
    return expr(" and ".join(f"abs({name}) < double('inf')" for name in columns))


def to_array_text(items: Column | str) -> Column:
    """Format an array as a SQL array literal, ``{"a","b"}``, dropping nulls and not escaping."""
    quoted = transform(array_compact(items), lambda item: format_string('"%s"', item))
    return concat(lit("{"), array_join(quoted, ","), lit("}"))


def from_array_text(text: Column) -> Column:
    """Parse a SQL array literal. Return null if it is malformed or an element needs escaping."""
    return when(
        text.rlike(_ARRAY_TEXT_PATTERN), regexp_extract_all(text, lit('"([^"]*)"'), 1)
    )
