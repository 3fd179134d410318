"""Stage artists from CSV records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from playlog.plans.load import Load, initialize_and_recover
from playlog.plans.quarantine import REJECTED_ARTIST_RECORDS
from playlog.schemas import ARTIST
from playlog.scratch import materialize
from playlog.sources.csv_files import parse_artist_records
from playlog.sources.store import Store


def stage_artist_records(
    store: Store, records_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the artist staging table with records that match its schema; quarantine the rest.

    Staging has no constraints, so duplicate artists and null values remain until pre-merge
    validation. Returns every record with its status and typed values.
    """
    initialize_and_recover(store)
    parsed_df = materialize(parse_artist_records(records_df))
    with Load(store, "stage artist records", run_time) as load:
        load.begin_staging()
        invalid_df = parsed_df.filter("status != 'ok'").withColumnRenamed(
            "status", "reason"
        )
        load.set_aside(REJECTED_ARTIST_RECORDS, invalid_df)
        staging_table = store.table(ARTIST.staging)
        load.start_counted(
            "staged_artist", staging_table.replace, parsed_df.filter("status = 'ok'")
        )
    return parsed_df.drop("csv_text")
