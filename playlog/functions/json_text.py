"""Strict JSON parsing with an explicit schema."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    json_object_keys,
    lit,
    size,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Last field of the envelope. The random name stops input from forging it to end the envelope early.
_END_SENTINEL = f"end_{uuid4().hex}"


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse a JSON string column, returning null unless the entire string is valid JSON.

    Plain ``from_json`` ignores trailing content, returns partial results for truncated input and
    coerces an object to a single-element array. To prevent this, the input is wrapped in an
    envelope whose sentinel field is only reached after exactly one complete value. Input that
    injects extra fields into the envelope is also rejected.

    A type mismatch nulls only the affected field. Only records flagged as corrupt are parsed a
    second time, to distinguish type mismatches from syntax errors.
    """
    wrapped = concat(lit('{"value":['), text, lit(f'],"{_END_SENTINEL}":true}}'))
    parsed = from_json(
        wrapped,
        f"value array<{schema}>, {_END_SENTINEL} boolean, fault string",
        _STRICT_JSON_OPTIONS,
    )
    is_well_formed = from_json(
        wrapped, f"{_END_SENTINEL} boolean", _STRICT_JSON_OPTIONS
    )[_END_SENTINEL]
    has_no_extra_keys = size(json_object_keys(wrapped)) == 2

    def unwrap(envelope: Column) -> Column:
        is_single_value = (
            envelope[_END_SENTINEL] & (size(envelope["value"]) == 1) & has_no_extra_keys
        )
        return when(
            is_single_value & (envelope["fault"].isNull() | is_well_formed),
            envelope["value"][0],
        )

    # Bind the envelope to a lambda argument so it is parsed once rather than on each field access.
    return transform(array(parsed), unwrap)[0]
