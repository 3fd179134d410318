"""Checks for primary key, required value and foreign key constraints, which Parquet lacks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from playlog.operators.joins import union_all
from playlog.schemas import TableSpec


def row_key_sql(spec: TableSpec) -> str:
    """Build a SQL expression that concatenates the primary key columns, separated by colons."""
    return f"concat_ws(':', {', '.join(f'string({name})' for name in spec.key)})"


def find_duplicate_keys(
    df: DataFrame, spec: TableSpec, value_cols: Iterable[str]
) -> DataFrame:
    """Return each duplicate key with its row count and number of distinct ``value_cols`` tuples."""
    variant_counts = df.groupBy(*spec.key, *value_cols).count()
    return (
        variant_counts.groupBy(*spec.key)
        .agg(expr("sum(count) as row_count"), expr("count(*) as variants"))
        .filter("row_count > 1")
        .selectExpr(
            f"'{spec.name}' as table_name",
            f"{row_key_sql(spec)} as row_key",
            "row_count",
            "variants",
        )
    )


def count_missing_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count nulls and empty strings in a single pass, returning one row per required column."""
    counts_sql = ", ".join(
        f"""struct('{name}' as column_name, count(*) as checked_rows,
                   count_if({name} is null) as null_rows,
                   count_if(string({name}) = '') as empty_rows)"""
        for name in spec.required
    )
    totals = df.selectExpr(f"array({counts_sql}) as counts")
    return totals.selectExpr(f"'{spec.name}' as table_name", "inline(counts)")


def foreign_key_columns(
    tables: Mapping[TableSpec, DataFrame],
) -> dict[TableSpec, dict[str, DataFrame]]:
    """Group foreign key columns by the table they reference, keyed by ``table.column`` name."""
    sources: dict[TableSpec, dict[str, DataFrame]] = {}
    for spec, df in tables.items():
        for column, target in spec.foreign_keys.items():
            sources.setdefault(target, {})[f"{spec.name}.{column}"] = df.select(column)
    return sources


def find_orphan_ids(sources: dict[str, DataFrame], target: DataFrame) -> DataFrame:
    """Find ids in the single-column ``sources`` that are missing from ``target.id``.

    Ids are aggregated before the join, so a hot key contributes only one row per source.
    """
    references = union_all(
        ids.toDF("missing_id").withColumn("source_column", lit(name))
        for name, ids in sources.items()
    )
    return (
        references.filter("missing_id is not null")
        .groupBy("source_column", "missing_id")
        .agg(expr("count(*) as row_count"))
        .join(target.selectExpr("id as missing_id"), "missing_id", "left_anti")
        .select("source_column", "missing_id", "row_count")
    )
