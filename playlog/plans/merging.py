"""Validate staged rows and merge them into a table atomically."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from playlog.operators.checks import find_orphan_ids, foreign_key_columns
from playlog.operators.joins import union_all
from playlog.operators.merge import get_rows_to_insert, get_rows_to_upsert
from playlog.plans.run import Run, observe_row_counts
from playlog.schemas import TableSpec
from playlog.sources.store import Store, Table, Version

_MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when staged rows violate a unique key, not-null or foreign key constraint."""


def _find_key_and_null_violations(staged: Mapping[TableSpec, DataFrame]) -> DataFrame:
    staged_keys = union_all(
        df.selectExpr(
            f"'{spec.name}' as table_name",
            *spec.key,
            f"{' or '.join(f'{name} is null' for name in spec.required)} as incomplete",
        )
        for spec, df in staged.items()
    )
    key_columns = sorted({name for spec in staged for name in spec.key})
    key_sql = f"to_json(struct({', '.join(key_columns)}))"
    message_sql = "if(incomplete, 'lacks a required value', 'is repeated')"
    return (
        staged_keys.groupBy("table_name", *key_columns)
        .agg(expr("bool_or(incomplete) as incomplete"), expr("count(*) as copies"))
        .filter("incomplete or copies > 1")
        .selectExpr(f"concat_ws(' ', table_name, {key_sql}, {message_sql}) as fault")
    )


def _find_foreign_key_violations(
    staged: Mapping[TableSpec, DataFrame], store: Store
) -> list[DataFrame]:
    violations = []
    for parent, columns in foreign_key_columns(staged).items():
        parent_ids = store.read(parent).select("id")
        if parent in staged:
            parent_ids = parent_ids.union(staged[parent].select("id"))
        message_sql = (
            "concat(source_column, ' ', missing_id, ' does not exist') as fault"
        )
        violations.append(find_orphan_ids(columns, parent_ids).selectExpr(message_sql))
    return violations


def require_valid(
    staged: Mapping[TableSpec, DataFrame], store: Store | None = None
) -> None:
    """Validate unique key and not-null constraints.

    If ``store`` is given, also validate foreign keys against stored and staged rows.
    """
    violations = [
        _find_key_and_null_violations(staged),
        *(_find_foreign_key_violations(staged, store) if store else []),
    ]
    examples = union_all(violations).orderBy("fault").take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintError("; ".join(row.fault for row in examples))


@dataclass(frozen=True)
class Merge:
    """A prepared merge. Its files are written but invisible to readers until :meth:`publish`."""

    table: Table
    base: Version
    changed_folders: list[str]
    inserted: int
    updated: int

    def publish(self) -> Merge:
        if self.changed_folders or self.base.number == 0:
            self.table.versions.add(
                self.base, [*self.base.folders, *self.changed_folders]
            )
            self.table.compact_if_due()
        return self

    def rows_before(self) -> DataFrame:
        return self.table.read(self.base.folders)

    def changed_rows(self) -> DataFrame:
        """Return new and changed rows, with ``action`` set to ``inserted`` or ``updated``."""
        table = self.table
        if not (table.spec.updatable and self.changed_folders):
            return table.read(self.changed_folders).withColumn(
                "action", lit("inserted")
            )
        reader = table.spark.read.schema(f"{table.spec.ddl}, action string")
        return reader.parquet(*table.paths(self.changed_folders))

    def rows_after(self, untouched: str = "unchanged") -> DataFrame:
        """Return the full merged table, with ``action`` set to ``untouched`` on unchanged rows."""
        unchanged = self.rows_before()
        changed = self.changed_rows()
        if self.updated:
            unchanged = unchanged.join(changed, list(self.table.spec.key), "left_anti")
        return unchanged.withColumn("action", lit(untouched)).unionByName(changed)


def prepare_merge(
    table: Table,
    staged: DataFrame,
    run_time: datetime,
    doubtful: DataFrame | None = None,
) -> Merge:
    """Write the files for an upsert, or for an insert-only merge if there are no audit columns.

    Only new and changed rows are written. The staged keys must be unique.
    ``doubtful`` holds the keys that may already be stored; see
    :func:`playlog.operators.merge.get_rows_to_insert`.
    """
    spec, base = table.spec, table.versions.latest()
    stored = table.read(base.folders)
    staged = spec.staging.conform(staged)
    if not spec.updatable:
        inserts = (
            get_rows_to_insert(stored, staged, spec, doubtful)
            if base.folders
            else staged
        )
        return Merge(table, base, *table.write(inserts), updated=0)

    changes, observation = observe_row_counts(
        get_rows_to_upsert(stored, staged, spec, run_time), updated="action = 'updated'"
    )
    changed_folders, row_count = table.write_patch(changes, base)
    updated_count = observation.get["updated"]
    return Merge(table, base, changed_folders, row_count - updated_count, updated_count)


def merge_staged(store: Store, spec: TableSpec, run_time: datetime) -> Merge:
    """Validate one staging table's unique key and not-null constraints, then merge it."""
    staged = store.read(spec.staging)
    with Run(store.spark, f"merge {spec.name}") as run:
        run.start(require_valid, {spec: staged})
        merge = prepare_merge(store.table(spec), staged, run_time)
        run.wait()
        run.counts |= {"inserted": merge.inserted, "updated": merge.updated}
        return merge.publish()


def stage_and_merge(
    store: Store, spec: TableSpec, df: DataFrame, run_time: datetime
) -> Merge:
    """Overwrite the staging table with ``df`` and merge it into the target table."""
    store.table(spec.staging).replace(df)
    return merge_staged(store, spec, run_time)
