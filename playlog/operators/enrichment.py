"""Enrich ids with details from batched API lookups."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playlog.functions.values import all_non_empty
from playlog.operators.joins import skew_join
from playlog.operators.merge import get_rows_to_insert
from playlog.operators.ranking import assign_row_numbers
from playlog.schemas import ARTIST, TRACK_ARTIST, TableSpec
from playlog.scratch import Keep, materialize

# Maximum number of ids the API accepts per request.
BATCH_SIZE = 50


@dataclass(frozen=True)
class LookupSpec:
    """A lookup's response pages, the function that flattens them, and its target table."""

    pages: TableSpec
    flatten: Callable[[DataFrame], DataFrame]
    table: TableSpec

    @property
    def id_column(self) -> str:
        return self.table.key[0]


class Lookup(Protocol):
    def answer(self, requests: DataFrame, spec: LookupSpec, keep: Keep) -> DataFrame:
        """Resolve requests (``batch_no``, ``ids``) and return one flattened row per id found."""


def assign_id_batches(
    df: DataFrame, column: str, batch_size: int = BATCH_SIZE, keep: Keep = materialize
) -> DataFrame:
    """Assign each distinct id a ``batch_no`` and a ``slot``. Only the last batch may be partial."""
    if batch_size < 1:
        raise ValueError(f"A batch must hold at least one id, not {batch_size}.")
    ids = df.select(column).filter(f"{column} is not null").distinct()
    return assign_row_numbers(ids, "_number", keep).selectExpr(
        column,
        f"_number div {batch_size} as batch_no",
        f"int(_number % {batch_size}) as slot",
    )


def look_up_ids(
    df: DataFrame,
    column: str,
    spec: LookupSpec,
    lookup: Lookup,
    batch_size: int = BATCH_SIZE,
    keep: Keep = materialize,
) -> DataFrame:
    """Look up each distinct id in ``column`` once and return one result row per id.

    ``status`` is ``missing`` if the lookup returned nothing, ``incomplete`` if the result lacks a
    value required by the target table, and ``complete`` otherwise.
    """
    id_column = spec.id_column
    batches = assign_id_batches(df, column, batch_size, keep).withColumnRenamed(
        column, id_column
    )
    ids = batches.select(id_column)
    requests = batches.groupBy("batch_no").agg(
        expr(f"sort_array(collect_list({id_column})) as ids")
    )
    results = lookup.answer(requests, spec, keep)
    value_cols = [name for name in results.columns if name != id_column]
    validated = results.withColumn("_complete", all_non_empty(spec.table.required))
    status_sql = (
        "if(_complete is null, 'missing', if(_complete, 'complete', 'incomplete'))"
    )
    joined = ids.join(validated, id_column, "left")
    return joined.selectExpr(id_column, f"{status_sql} as status", *value_cols)


def failed_lookups(results: DataFrame) -> DataFrame:
    """Return missing or incomplete lookup results, with ``status`` renamed to ``reason``."""
    return results.filter("status != 'complete'").withColumnRenamed("status", "reason")


def split_links(
    links: DataFrame,
    artist_results: DataFrame,
    artists: DataFrame,
    stored_links: DataFrame,
    keep: Keep = materialize,
) -> tuple[DataFrame, DataFrame]:
    """Return valid links (artist stored or just fetched) and orphan links not already stored.

    Unknown artists and their links each feed several joins, so they are materialized. When they
    are small enough to broadcast, these joins shuffle neither ``links`` nor ``stored_links``.
    """
    unknown_artists = get_rows_to_insert(
        artists, failed_lookups(artist_results), ARTIST
    )
    unknown_artists = keep(unknown_artists.selectExpr("id as artist_id"))
    orphan_links = keep(skew_join(links, unknown_artists, "artist_id", "left_semi"))
    valid_links = skew_join(links, unknown_artists, "artist_id", "left_anti")
    return valid_links, get_rows_to_insert(stored_links, orphan_links, TRACK_ARTIST)
