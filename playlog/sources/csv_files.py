"""CSV readers and writers for exchanging data with tasks and tools that do not support Parquet."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from playlog.files import FileSystemClient
from playlog.functions.json_text import parse_json
from playlog.functions.times import parse_timestamp
from playlog.functions.values import from_array_text
from playlog.schemas import ARTIST, IMAGES_TYPE, TableSpec

# Escape quotes by doubling them, treat backslashes as literals and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Possessive quantifiers avoid backtracking and stack overflows on long fields.
_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'


def _get_array_columns(spec: TableSpec) -> dict[str, str]:
    return {
        name: dtype for name, dtype in spec.columns.items() if dtype.startswith("array")
    }


def write_csv(df: DataFrame, spec: TableSpec, folder: str) -> None:
    """Write a table's rows to a new folder of CSV files, serializing array columns as JSON."""
    csv_df = spec.conform(df).withColumns(
        {name: to_json(name) for name in _get_array_columns(spec)}
    )
    csv_df.write.options(
        **_CSV_OPTIONS, quoteAll=True, timestampFormat=_TIMESTAMP_FORMAT
    ).csv(folder)


def _parse_array_column(name: str, dtype: str) -> Column:
    json_array = from_json(name, dtype, {"mode": "FAILFAST"})
    if dtype != "array<string>":
        return json_array
    return coalesce(from_array_text(col(name)), json_array)


def read_csv(spark: SparkSession, spec: TableSpec, folder: str) -> DataFrame:
    """Read CSV files with the table's declared schema, so ``NA`` and ``007`` remain strings.

    Empty fields are read as null. Arrays may be JSON (single- or double-quoted) or SQL array
    literals. The read fails if a header or value does not match the schema.
    """
    array_columns = _get_array_columns(spec)
    schema = ", ".join(
        f"`{name}` {'string' if name in array_columns else dtype}"
        for name, dtype in spec.columns.items()
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    parsed_columns = {
        name: _parse_array_column(name, dtype) for name, dtype in array_columns.items()
    }
    return reader.schema(schema).csv(folder).withColumns(parsed_columns)


def split_record(record: Column, field_count: int) -> Column:
    """Split a CSV record into an array of fields, converting empty fields to null.

    Return null if the quoting is malformed or the field count is wrong. ``from_csv`` would silently
    repair malformed quoting, which is not acceptable for staged values.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    terminated = concat(record, lit(","))
    fields = regexp_extract_all(terminated, lit(f"({_CELL_PATTERN}),"), 1)
    is_valid = terminated.rlike(rf"\A(?:(?:{_CELL_PATTERN}),){{{field_count}}}\z")
    return when(is_valid, transform(fields, unquote))


def _try_cast_cell(text: Column, dtype: str) -> Column:
    """Strictly cast a CSV field to ``dtype``, returning null if it is not valid for that type."""
    if dtype in ("int", "bigint"):
        return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(dtype))
    if dtype == "timestamp":
        return parse_timestamp(text)
    if dtype == "array<string>":
        return coalesce(from_array_text(text), parse_json(text, dtype))
    return (
        parse_json(text, dtype) if dtype.startswith("array") else text.try_cast(dtype)
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the header fields of a CSV file or folder, or ``[]`` if it is missing or empty."""
    if not FileSystemClient(spark, path).exists(path):
        return []
    return next(csv.reader(line.value for line in spark.read.text(path).take(1)), [])


def read_records(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read CSV files in permissive mode. Headers must match the table's columns.

    Malformed rows get a ``reason`` (``bad_record`` or ``bad_<column>``) and keep their raw content
    in ``record``.
    """
    schema = ", ".join(
        f"`{name}` string" for name in [*spec.columns, "_corrupt_record"]
    )
    options_without_line_sep = {
        name: value for name, value in _CSV_OPTIONS.items() if name != "lineSep"
    }
    reader = spark.read.options(
        **options_without_line_sep, multiLine=True, enforceSchema=False
    )
    typed_columns = [
        _try_cast_cell(col(name), dtype).alias(name)
        for name, dtype in spec.columns.items()
    ]
    records = (
        reader.schema(schema).csv(path).withColumn("typed", struct(*typed_columns))
    )
    cast_checks = [
        f"when `{n}` is not null and typed.`{n}` is null then 'bad_{n}'"
        for n in spec.columns
    ]
    reason = expr(
        f"case when _corrupt_record is not null then 'bad_record' {' '.join(cast_checks)} end"
    )
    raw_record = coalesce("_corrupt_record", to_json(struct(*spec.columns)))
    return records.withColumn("reason", reason).select(
        "typed.*", "reason", when(isnotnull("reason"), raw_record).alias("record")
    )


def parse_artist_records(records: DataFrame) -> DataFrame:
    """Parse CSV records, adding the typed artist columns and a ``status``.

    The status is ``ok`` or the first validation error, in which case all typed columns are null.
    """
    columns = list(ARTIST.staging.columns)
    raw_fields = {name: col("cells")[index] for index, name in enumerate(columns)}
    typed_df = records.withColumn(
        "cells", split_record(col("csv_text"), len(columns))
    ).withColumns(
        raw_fields
        | {
            "followers": _try_cast_cell(raw_fields["followers"], "int"),
            "genres": from_array_text(raw_fields["genres"]),
            "popularity": _try_cast_cell(raw_fields["popularity"], "int"),
            "images": parse_json(raw_fields["images"], IMAGES_TYPE),
        }
    )

    def has_cast_error(name: str) -> Column:
        return raw_fields[name].isNotNull() & isnull(name)

    status = (
        when(isnull("cells"), "bad_record")
        .when(has_cast_error("followers") | has_cast_error("popularity"), "bad_number")
        .when(has_cast_error("genres"), "bad_genres")
        .when(has_cast_error("images"), "bad_images")
        .otherwise("ok")
    )
    return typed_df.withColumn("status", status).selectExpr(
        *records.columns,
        "status",
        *[f"if(status = 'ok', {n}, null) as {n}" for n in columns],
    )
