"""Import history exports in multiple formats into a single deduplicated plays table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playlog.plans.run import Run
from playlog.schemas import TableSpec
from playlog.sources.history import (
    ExportFormat,
    parse_history_entries,
    filter_history_plays,
)
from playlog.sources.store import Store

EXPORTED_PLAYS = TableSpec(
    "exported_plays",
    {
        "listener_id": "bigint",
        "unix_timestamp": "bigint",
        "track_id": "string",
        "entries": "bigint",
        "formats": "array<string>",
    },
    key=("listener_id", "unix_timestamp", "track_id"),
)


def import_exports(
    store: Store, files: DataFrame, formats: Sequence[ExportFormat]
) -> DataFrame:
    """Overwrite the exported plays table, recording each play's entry count and source formats.

    File formats are detected automatically. Valid entry counts are logged per format.
    """
    count_conditions = {
        f"kept_{fmt.name}": expr("outcome = 'play'") & (col("format") == fmt.name)
        for fmt in formats
    }
    with Run(store.spark, "import exports") as run:
        entries = run.keep(
            parse_history_entries(files, formats),
            **count_conditions,
            skipped="outcome != 'play'",
        )
        plays = (
            filter_history_plays(entries, "format")
            .groupBy(*EXPORTED_PLAYS.key)
            .agg(
                expr("count(*) entries"),
                expr("sort_array(collect_set(format)) formats"),
            )
        )
        run.counts["plays"] = store.table(EXPORTED_PLAYS).replace(plays)
    return store.read(EXPORTED_PLAYS)
