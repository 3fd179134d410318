"""Stage the four tables of a load from CSV files, using each header to select the columns."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playlog.plans.load import MERGE_ORDER, Load, LoadResult, initialize_and_recover
from playlog.plans.quarantine import REJECTED_CSV_RECORDS
from playlog.schemas import TableSpec
from playlog.sources.csv_files import read_header, read_records
from playlog.sources.store import Store

log = logging.getLogger(__name__)


def _build_staging_spec(spec: TableSpec, header: list[str]) -> TableSpec:
    """Build a staging table spec with the header's columns, in header order."""
    if len(set(header)) < len(header) or not set(header) <= set(spec.columns):
        raise ValueError(
            f"The header {header} repeats a column, or has one not in {spec.name}."
        )
    columns = {name: spec.columns[name] for name in header}
    return replace(spec.staging, columns=columns, time_key=None)


def _stage(load: Load, spec: TableSpec, path: str) -> int:
    metric_name = f"faulty_{spec.name}"
    is_invalid = "reason is not null"
    records_df = load.keep(
        read_records(load.store.spark, spec, path), **{metric_name: is_invalid}
    )
    if load.counts[metric_name]:
        rejected_df = records_df.filter(is_invalid).selectExpr(
            "*", f"'{spec.name}' as table_name"
        )
        load.set_aside(REJECTED_CSV_RECORDS, rejected_df)
    return load.store.table(spec).replace(records_df.filter("reason is null"))


def stage_csv(
    spark: SparkSession, input_folder: str, store_folder: str, run_time: datetime
) -> dict[str, DataFrame]:
    """Overwrite the staging tables from ``<table>.csv`` inputs, and return them by table name.

    Each input is a file, or a folder of files with the same header. An invalid header raises before
    anything is overwritten, and a table without input keeps its staged rows. Records that do not
    match the column types are quarantined. Duplicate keys remain until pre-merge validation.
    """
    inputs = {}
    for spec in MERGE_ORDER:
        path = f"{input_folder}/{spec.name}.csv"
        if header := read_header(spark, path):
            inputs[_build_staging_spec(spec, header)] = path
        else:
            log.warning("There is no input %s; its staging table stays as it is.", path)

    store = Store(spark, store_folder)
    initialize_and_recover(store)
    with Load(store, "stage CSV files", run_time) as load:
        load.begin_staging()
        for spec, path in inputs.items():
            load.counts[f"staged_{spec.name}"] = _stage(load, spec, path)
            load.wait()
    return {spec.name: store.read(spec) for spec in inputs}


def load_csv(
    spark: SparkSession, input_folder: str, store_folder: str, run_time: datetime
) -> LoadResult:
    """Stage CSV files, then validate and merge the staging tables. Omitted columns are null."""
    stage_csv(spark, input_folder, store_folder, run_time)
    with Load(Store(spark, store_folder), "load CSV files", run_time) as load:
        return load.merge()
