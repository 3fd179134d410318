"""Build, refresh and query the monthly aggregate of listening time per listener and artist."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from playlog.analytics.credits import (
    MONTHLY_KEY,
    lead_credits,
    monthly_totals,
    top_artists,
)
from playlog.functions.times import UTC, as_utc
from playlog.operators.joins import find_hot_keys, sample_for_skew, salted_join
from playlog.plans.merging import require_valid
from playlog.plans.run import Run, observe_row_counts, materialize_and_log_counts
from playlog.schemas import (
    ARTIST,
    PLAYED,
    AUDIT_COLUMNS,
    TRACK,
    TRACK_ARTIST,
    TableSpec,
)
from playlog.scratch import materialize
from playlog.sources.store import Store, Table, Version

log = logging.getLogger(__name__)

# Store exact milliseconds alongside seconds so incremental updates don't compound rounding errors.
ARTIST_MONTHLY = TableSpec(
    "artist_monthly",
    {
        "listener_id": "bigint",
        "year_played": "int",
        "month_played": "int",
        "artist_id": "string",
        "plays": "bigint",
        "ms_listened": "bigint",
        "sec_listened": "bigint",
        **AUDIT_COLUMNS,
    },
    key=MONTHLY_KEY,
    not_null=("sec_listened",),
    foreign_keys={"artist_id": ARTIST},
    partition_by=("year_played", "month_played"),
    area="stats",
)

UNKNOWN_ARTISTS = TableSpec(
    "unknown_monthly_artists",
    {"missing_id": "string", "row_count": "bigint"},
    key=("missing_id",),
    area="reports",
)

# The source table versions used to compute a snapshot of the monthly table.
SourceVersions = Mapping[TableSpec, Version]


def _get_source_versions(store: Store) -> SourceVersions:
    return {
        spec: store.table(spec).versions.latest()
        for spec in (PLAYED, TRACK, TRACK_ARTIST)
    }


def _serialize_source_versions(versions: SourceVersions) -> dict[str, int]:
    return {spec.name: version.number for spec, version in versions.items()}


def _read_source_snapshot(
    store: Store, versions: SourceVersions, spec: TableSpec
) -> DataFrame:
    return store.table(spec).read(versions[spec].folders)


def _read_lead_credits(store: Store, versions: SourceVersions) -> DataFrame:
    return lead_credits(
        _read_source_snapshot(store, versions, TRACK),
        _read_source_snapshot(store, versions, TRACK_ARTIST),
    )


def _validate_monthly(store: Store, monthly: DataFrame) -> int:
    """Validate the primary key and report unknown artists in one pass; return their count."""
    invalid_key_sql = " or ".join(
        ["count > 1", *(f"{name} is null" for name in MONTHLY_KEY)]
    )
    artists = (
        monthly.groupBy(*MONTHLY_KEY)
        .count()
        .groupBy(col("artist_id").alias("missing_id"))
        .agg(
            expr("sum(count) as row_count"),
            expr(f"bool_or({invalid_key_sql}) as faulty"),
        )
    )
    stored = store.read(ARTIST).selectExpr("id as missing_id", "true as stored")
    violations = artists.join(stored, "missing_id", "left").filter(
        "faulty or stored is null"
    )
    violations, observation = observe_row_counts(violations, faults="faulty")
    report = store.table(UNKNOWN_ARTISTS)
    folders, unknown_count = report.write(violations)
    if observation.get["faults"]:
        require_valid({ARTIST_MONTHLY: monthly})
    report.versions.add(report.versions.latest(), folders)
    return unknown_count


def rebuild_monthly(
    spark: SparkSession, store_folder: str, run_time: datetime, zone: str = UTC
) -> DataFrame:
    """Rebuild and return the monthly table, using time zone ``zone`` for month boundaries.

    Artists missing from the artist table are reported, but their rows are retained.
    """
    return write_monthly(Store.existing(spark, store_folder), run_time, zone)


def write_monthly(store: Store, run_time: datetime, zone: str = UTC) -> DataFrame:
    """Like :func:`rebuild_monthly`, but take an open store for use within a larger job."""
    table = store.table(ARTIST_MONTHLY)
    versions = _get_source_versions(store)
    base = table.versions.latest()
    run_ts = lit(as_utc(run_time))
    totals = monthly_totals(
        _read_source_snapshot(store, versions, PLAYED),
        _read_lead_credits(store, versions),
        zone,
    )
    monthly = totals.withColumns(
        {
            "sec_listened": expr("ms_listened div 1000"),
            "created": run_ts,
            "updated": run_ts,
        }
    )
    with Run(store.spark, "rebuild monthly table") as run:
        folders, run.counts["rows"] = table.write(monthly)
        written = table.read(folders)
        run.counts["unknown_artists"] = _validate_monthly(store, written)
        table.versions.add(
            base, folders, sources=_serialize_source_versions(versions), zone=zone
        )
    if unknown_count := run.counts["unknown_artists"]:
        log.warning(
            "%d credited artists are not stored; see %s.",
            unknown_count,
            UNKNOWN_ARTISTS.name,
        )
    return written


def add_to_monthly(
    table: Table, delta: DataFrame, run_time: datetime, **metadata: Any
) -> DataFrame:
    """Apply ``plays`` and ``ms_listened`` deltas per key, rewriting only the affected partitions.

    Rows with unchanged ``sec_listened`` keep their audit timestamps. Returns the other rows, with
    the previous value in ``sec_before``.
    """
    key_columns = list(MONTHLY_KEY)
    partitions = table.partitions_of(delta)
    stored = table.read(partitions)
    previous = stored.join(delta, key_columns, "left_semi").withColumnsRenamed(
        {
            "plays": "plays_before",
            "ms_listened": "ms_before",
            "sec_listened": "sec_before",
        }
    )
    totals = delta.join(previous, key_columns, "left").withColumns(
        {
            "plays": expr("plays + coalesce(plays_before, 0)"),
            "ms_listened": expr("ms_listened + coalesce(ms_before, 0)"),
            "run_time": lit(as_utc(run_time)),
        }
    )
    merged = totals.withColumns(
        {
            "sec_listened": expr("ms_listened div 1000"),
            "created": expr("coalesce(created, run_time)"),
            "updated": expr("if(sec_before = ms_listened div 1000, updated, run_time)"),
        }
    )
    merged = materialize(table.spec.conform(merged, "sec_before"))
    unchanged = stored.join(delta, key_columns, "left_anti")
    upserts = table.spec.conform(merged.filter("plays > 0"))
    table.replace(unchanged.unionByName(upserts), only=partitions, **metadata)
    changed = merged.filter("sec_before is distinct from sec_listened")
    return changed.select(*key_columns, "sec_before", "sec_listened")


def _diff_totals(
    left: DataFrame, right: DataFrame, key_columns: Sequence[str], *measures: str
) -> DataFrame:
    """Return ``left`` minus ``right`` for each measure, omitting keys with no difference."""
    negated = right.selectExpr(
        *key_columns, *[f"-bigint({name}) as {name}" for name in measures]
    )
    return (
        left.select(*key_columns, *measures)
        .unionByName(negated)
        .groupBy(*key_columns)
        .agg(*[expr(f"sum({name}) as {name}") for name in measures])
        .filter(" or ".join(f"{name} != 0" for name in measures))
    )


def _compute_delta_since(
    run: Run,
    store: Store,
    recorded_versions: Mapping[str, int],
    current: SourceVersions,
    zone: str,
) -> DataFrame | None:
    """Return the delta since the recorded source versions, or None if they are no longer readable.

    Aggregate appended plays using the previous credits, then correct all plays of tracks whose
    duration or lead artists changed. If no such tracks exist, historical plays are not scanned.
    """
    previous = {
        spec: store.table(spec).versions.at(recorded_versions[spec.name])
        for spec in current
    }
    appended = store.table(PLAYED).read_appended(
        previous[PLAYED].number, current[PLAYED].number
    )
    readable = (
        store.table(spec).can_read(previous[spec].folders)
        for spec in (TRACK, TRACK_ARTIST)
    )
    if appended is None or not all(readable):
        return None

    previous_credits = _read_lead_credits(store, previous)
    appended_totals = monthly_totals(appended, previous_credits, zone)
    credit_key = ["track_id", "artist_id"]
    credit_diff = _diff_totals(
        previous_credits,
        _read_lead_credits(store, current),
        credit_key,
        "weight",
        "duration_ms",
    )
    credit_diff = run.keep(credit_diff, changed_credits="true")
    if not run.counts["changed_credits"]:
        return appended_totals
    played = _read_source_snapshot(store, current, PLAYED)
    # Reuse the hot keys for both joins. Sampling for the second would compute the first twice.
    hot_keys = find_hot_keys(sample_for_skew(played), "track_id")
    affected = salted_join(
        played, credit_diff, "track_id", "left_semi", hot_keys, spread_by="played_at"
    )
    overcount = monthly_totals(affected, credit_diff, zone, hot_keys)
    return _diff_totals(appended_totals, overcount, MONTHLY_KEY, "plays", "ms_listened")


def refresh_monthly(
    spark: SparkSession, store_folder: str, run_time: datetime
) -> DataFrame:
    """Incrementally update the monthly table with all loads since its last build or refresh.

    Returns rows that are new or whose ``sec_listened`` changed. If the recorded source versions
    have expired, falls back to diffing the table against fully recomputed totals.
    """
    store = Store.existing(spark, store_folder)
    table = store.table(ARTIST_MONTHLY)
    current = _get_source_versions(store)
    metadata = table.versions.latest().notes
    zone = metadata.get("zone", UTC)
    recorded_versions = metadata.get("sources")
    with Run(spark, "refresh monthly table") as run:
        delta = (
            _compute_delta_since(run, store, recorded_versions, current, zone)
            if recorded_versions
            else None
        )
        if delta is None:
            totals = monthly_totals(
                _read_source_snapshot(store, current, PLAYED),
                _read_lead_credits(store, current),
                zone,
            )
            delta = _diff_totals(
                totals, table.read(), MONTHLY_KEY, "plays", "ms_listened"
            )
        delta = materialize_and_log_counts(
            "refresh monthly table", delta, rows_touched="true"
        )
        return add_to_monthly(
            table,
            delta,
            run_time,
            sources=_serialize_source_versions(current),
            zone=zone,
        )


def get_top_artist(
    spark: SparkSession,
    store_folder: str,
    year: int | None = None,
    month: int | None = None,
    listener_id: int | None = None,
) -> DataFrame:
    """Return each listener's top artist for a month, defaulting to the current month.

    Only that month's partition is read. The result is empty if the month has no plays.
    """
    store = Store.existing(spark, store_folder)
    table = store.table(ARTIST_MONTHLY)
    if not table.exists():
        raise FileNotFoundError(
            f"The monthly table has not been built in {store.folder}."
        )
    if year is None or month is None:
        today = datetime.now(ZoneInfo(table.versions.latest().notes["zone"]))
        year = today.year if year is None else year
        month = today.month if month is None else month
    monthly = table.read().filter(
        (col("year_played") == year) & (col("month_played") == month)
    )
    if listener_id is not None:
        monthly = monthly.filter(col("listener_id") == listener_id)
    return top_artists(monthly, store.read(ARTIST))
