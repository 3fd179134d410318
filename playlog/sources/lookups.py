"""ID lookups backed by recorded response pages or the live API."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from playlog.operators.enrichment import LookupSpec
from playlog.operators.ranking import first_per_group
from playlog.schemas import (
    ARTIST,
    ARTIST_PAGES,
    AUDIO_FEATURES,
    FEATURE_PAGES,
    TRACK,
    TRACK_PAGES,
    TableSpec,
)
from playlog.scratch import Keep
from playlog.sources.inputs import read_input
from playlog.sources.landing import commit_checkpoint, read_new_files
from playlog.sources.pages import (
    flatten_artists,
    flatten_audio_features,
    flatten_tracks,
)
from playlog.sources.service import Fetch, RateLimit, fetch_pages
from playlog.sources.store import Store

LATEST_RESPONSE_ORDER = "fetched_at desc, page_id desc, item_index"

TRACKS = LookupSpec(TRACK_PAGES, flatten_tracks, TRACK)
ARTISTS = LookupSpec(ARTIST_PAGES, flatten_artists, ARTIST)
FEATURES = LookupSpec(FEATURE_PAGES, flatten_audio_features, AUDIO_FEATURES)


def _get_latest_responses(
    requests: DataFrame, entries: DataFrame, spec: LookupSpec
) -> DataFrame:
    """Return the latest entry for each requested ID. Nulls are not filled from older entries."""
    requested_ids = requests.selectExpr(f"explode(ids) as {spec.id_column}")
    matched_entries = entries.join(requested_ids, spec.id_column, "left_semi")
    latest_entries = first_per_group(
        matched_entries, [spec.id_column], LATEST_RESPONSE_ORDER
    )
    return latest_entries.drop("page_id", "item_index", "fetched_at")


@dataclass(frozen=True)
class RecordedLookup:
    """Looks up IDs in the response pages present in a landing folder at call time."""

    folder: str

    def answer(
        self, requests: DataFrame, spec: LookupSpec, materialize: Keep
    ) -> DataFrame:
        pages = read_input(requests.sparkSession, self.folder, spec.pages)
        return _get_latest_responses(requests, spec.flatten(pages), spec)


@dataclass(frozen=True)
class IndexedLookup:
    """An incremental :class:`RecordedLookup` for recurring jobs that parses each file only once.

    The store holds an index of the latest entry per ID, which is updated only from new files.
    """

    folder: str
    store: Store

    def answer(
        self, requests: DataFrame, spec: LookupSpec, materialize: Keep
    ) -> DataFrame:
        return _get_latest_responses(requests, self.refresh(spec, materialize), spec)

    def refresh(self, spec: LookupSpec, materialize: Keep) -> DataFrame:
        """Upsert entries from new files into the index and return the latest entry for every ID."""
        batch = read_new_files(self.store, self.folder, spec.pages)
        key = spec.id_column
        entries = spec.flatten(batch.rows)
        index_name = f"newest_{spec.table.name}_answers"
        index = self.store.table(
            TableSpec(index_name, dict(entries.dtypes), (key,), area="state")
        )
        if batch.receipt:
            if index.is_empty():
                index.replace(first_per_group(entries, [key], LATEST_RESPONSE_ORDER))
            else:
                entries = materialize(entries)
                candidates = entries.unionByName(
                    index.read().join(entries, key, "left_semi")
                )
                latest_entries = first_per_group(
                    candidates, [key], LATEST_RESPONSE_ORDER
                )
                index.patch(latest_entries.selectExpr("*", "'updated' as action"))
                index.compact_if_due()
            commit_checkpoint(self.store, batch.receipt)
        return index.read()


@dataclass(frozen=True)
class ServiceLookup:
    """Looks up IDs through the live API.

    Responses are materialized immediately so that downstream failures do not repeat API calls.
    """

    fetch: Fetch
    limit: RateLimit = RateLimit()

    def answer(
        self, requests: DataFrame, spec: LookupSpec, materialize: Keep
    ) -> DataFrame:
        responses = materialize(fetch_pages(requests, self.fetch, self.limit))
        pages = responses.selectExpr("batch_no as page_id", "fetched_at", "body")
        return _get_latest_responses(responses, spec.flatten(pages), spec)
