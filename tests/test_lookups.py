from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
from uuid import uuid4

import pytest

from playlog.operators.enrichment import assign_id_batches, look_up_ids, split_links
from playlog.queries.preparation import lookup_id_batches
from playlog.schemas import ARTIST, TRACK_ARTIST
from playlog.sources import service
from playlog.sources.lookups import ARTISTS, RecordedLookup, ServiceLookup
from playlog.sources.service import HttpFetch, RateLimit, fetch_pages
from tests.helpers import (
    MONDAY,
    TUESDAY,
    make_artist_json,
    overwrite_table,
    make_df,
    make_lookup_page,
    run_sql,
    make_artist_row,
    to_sorted_tuples,
    values,
    write_tables,
)


@pytest.mark.parametrize(
    "count, size", [(0, 50), (1, 50), (50, 50), (51, 50), (101, 50), (7, 3)]
)
def test_distinct_ids_are_packed_into_fewest_batches(spark, count, size):
    duplicate_ids_df = spark.range(2 * count).selectExpr("string(id div 2) as id")
    batches = assign_id_batches(duplicate_ids_df, "id", size).toArrow()
    assert to_sorted_tuples(batches, "batch_no", "slot") == [
        divmod(n, size) for n in range(count)
    ]
    assert to_sorted_tuples(batches, "id") == sorted((str(n),) for n in range(count))


def test_all_played_tracks_are_assigned_a_batch_slot(spark, sample_dir):
    batches = lookup_id_batches(spark, sample_dir).toArrow()
    ids = to_sorted_tuples(run_sql(sample_dir, "SELECT DISTINCT track_id FROM played"))
    assert to_sorted_tuples(batches, "track_id") == ids
    assert to_sorted_tuples(batches, "batch_no", "slot") == [
        divmod(n, 50) for n in range(len(ids))
    ]


def test_recorded_lookup_uses_latest_response_even_if_incomplete(spark, tmp_path):
    recorded_pages = [
        make_lookup_page(
            9,
            "artists",
            [make_artist_json("a1", name="old"), make_artist_json("a2")],
            MONDAY,
        ),
        make_lookup_page(
            1, "artists", [make_artist_json("a1", name="lower page")], TUESDAY
        ),
        make_lookup_page(
            2,
            "artists",
            [make_artist_json("a1", name=n) for n in ("first", "next")],
            TUESDAY,
        ),
        make_lookup_page(
            3,
            "artists",
            [make_artist_json("a2", name=""), make_artist_json("unasked")],
            TUESDAY,
        ),
    ]
    lookup = RecordedLookup(write_tables(tmp_path, artist_pages=recorded_pages))
    ids_df = make_df(spark, "artist_id string", [("a1",), ("a1",), ("a2",), ("a3",)])
    assert to_sorted_tuples(
        look_up_ids(ids_df, "artist_id", ARTISTS, lookup), "id", "status", "name"
    ) == [
        ("a1", "complete", "first"),
        ("a2", "incomplete", ""),
        ("a3", "missing", None),
    ]


@pytest.mark.parametrize("count, call_sizes", [(0, []), (101, [1, 50, 50])])
def test_service_lookup_requests_each_id_once(spark, tmp_path, count, call_sizes):
    artist_template = make_artist_json("any")

    def fetch(request):
        (tmp_path / uuid4().hex).write_text(json.dumps(request["ids"]))
        artists = [
            artist_template | {"id": artist_id} if artist_id != "0" else None
            for artist_id in request["ids"]
        ]
        return json.dumps({"artists": artists})

    ids_df = spark.range(2 * count).selectExpr("string(id div 2) as artist_id")
    responses_df = look_up_ids(
        ids_df, "artist_id", ARTISTS, ServiceLookup(fetch, RateLimit(pause_sec=0))
    )
    expected = {str(n): "complete" if n else "missing" for n in range(count)}
    assert dict(to_sorted_tuples(responses_df, "id", "status")) == expected
    assert responses_df.count() == count
    calls = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert sorted(map(len, calls)) == call_sizes
    assert sorted(artist_id for call in calls for artist_id in call) == sorted(expected)


def test_fetch_pages_respects_rate_limit(spark):
    rate_limit = RateLimit(calls=2, pause_sec=0.5, workers=1)
    fetch_times = values(
        fetch_pages(spark.range(5), lambda request: "{}", rate_limit), "fetched_at"
    )
    paused = [
        (later - earlier).total_seconds() >= 0.5
        for earlier, later in zip(fetch_times, fetch_times[1:])
    ]
    assert paused == [False, True, False, True]


def test_http_client_runs_on_executors(spark, tmp_path):
    (tmp_path / "artists?ids=a1").write_text(
        json.dumps({"artists": [make_artist_json("a1")]})
    )
    # Stub the service with a local file and use a dummy token.
    fetch = HttpFetch(
        (tmp_path / "artists").as_uri(), ("ids",), lambda request: "made-up"
    )
    responses_df = look_up_ids(
        make_df(spark, "id string", [("a1",)]), "id", ARTISTS, ServiceLookup(fetch)
    )
    assert to_sorted_tuples(responses_df, "id", "status") == [("a1", "complete")]


@pytest.fixture
def fake_network(monkeypatch):
    """Mock HTTP calls with queued status codes and exceptions, recording requests and delays."""
    response_queue, requests, delays = [], [], []

    def fake_urlopen(request, timeout):
        requests.append(request)
        outcome = response_queue.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        body = io.BytesIO(f"status {outcome}".encode())
        if outcome != 200:
            raise urllib.error.HTTPError(
                request.full_url, outcome, "", {"Retry-After": "7"}, body
            )
        return body

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(service, "sleep", delays.append)
    return response_queue, requests, delays


# The URL and token are dummy test values.
FETCH = HttpFetch(
    "https://music.example/artists", ("ids", "after"), lambda request: "made-up"
)
REQUEST = {"ids": ["a1", "a2"], "after": None, "batch_no": 0}


def test_retries_on_throttling_and_connection_errors(fake_network):
    response_queue, requests, delays = fake_network
    response_queue += [429, ConnectionResetError(), 200]
    assert FETCH(REQUEST) == "status 200"
    assert delays == [7, 4]
    assert requests[0].full_url == "https://music.example/artists?ids=a1%2Ca2"
    assert requests[0].get_header("Authorization") == "Bearer made-up"


@pytest.mark.parametrize(
    "outcomes, body",
    [([401], "status 401"), ([503] * 4, "status 503"), ([TimeoutError()] * 4, None)],
)
def test_terminal_failure_is_returned_without_raising(fake_network, outcomes, body):
    response_queue, _, _ = fake_network
    response_queue += outcomes
    assert FETCH(REQUEST) == body
    assert not response_queue


def split_by_artist(store, links):
    """Split links into accepted and rejected rows when only the lookup of ``found`` succeeds.

    The store is seeded with artist ``stored`` and one link to artist ``gone``.
    """
    overwrite_table(store, ARTIST, [make_artist_row("stored")])
    overwrite_table(store, TRACK_ARTIST, [("old", "gone", 0)])
    failed_lookups = [
        (artist_id, "missing") for artist_id in ("stored", "gone", "gone", None)
    ]
    responses_df = make_df(
        store.spark,
        "id string, status string",
        [("found", "complete"), *failed_lookups],
    )
    links = make_df(store.spark, TRACK_ARTIST, links)
    return split_links(
        links, responses_df, store.read(ARTIST), store.read(TRACK_ARTIST)
    )


def test_split_links_outputs_do_not_rescan_stored_artists(store):
    for split_df in split_by_artist(store, [("t1", "found", 0), ("t1", "gone", 1)]):
        assert set(split_df.inputFiles()).isdisjoint(store.read(ARTIST).inputFiles())


def test_split_links_preserves_nulls_and_duplicates(store):
    valid_links = [
        ("t1", None, 2),
        ("t1", "found", 0),
        ("t1", "found", 0),
        ("t1", "stored", 1),
    ]
    orphan_links = [(None, "gone", 0), ("t2", "gone", 0), ("t2", "gone", 0)]
    accepted_df, rejected_df = split_by_artist(
        store, [*valid_links, *orphan_links, ("old", "gone", 0)]
    )
    assert to_sorted_tuples(accepted_df, *TRACK_ARTIST.columns) == valid_links
    assert to_sorted_tuples(rejected_df, *TRACK_ARTIST.columns) == orphan_links
    assert all(split_df.isEmpty() for split_df in split_by_artist(store, []))
