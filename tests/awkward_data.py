"""Small synthetic test tables with a high density of edge cases.

Low-cardinality IDs and timestamps make ties, duplicates and key collisions common. Plays cluster
around a year boundary, DST transitions and the boundaries of the replay window, session gap and
time buckets. Many payloads and fields are deliberately malformed.
"""

from __future__ import annotations

import json
from datetime import timedelta, timezone
from pathlib import Path
from random import Random

from playlog.schemas import AUDIO_MEASURE_COLUMNS
from tests.helpers import make_images, millis_to_datetime, iso_to_millis, write_tables

TRACK_IDS = [
    "hit",
    "Hit",
    "hit ",
    "t1",
    "t2",
    "t3",
    "t4",
    "t5",
    "ü",
    "ａ",
    "\U0001f3b5",
    "007",
]
ARTIST_IDS = ["star", "Star", "a1", "a2", "a3", "a4", "a5", "é", "ｚ", "\U0001f3b8"]
NAMES = [
    "None",
    "NA",
    "007",
    " ",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\r\nlines",
    "Ж",
    "null",
]
GENRES = [
    None,
    [],
    ["pop"],
    ["pop", "Pop", "pop"],
    [None, "rock"],
    ['a,"b"', ""],
    ["jazz", "rock"],
]
IMAGE_LISTS = [
    None,
    [],
    make_images("one"),
    make_images("one", "two"),
    [None, *make_images(None, "three")],
]
BASE_TIMESTAMPS_MS = [
    iso_to_millis(text)
    for text in (
        "2023-12-31T23:00:00Z",
        "2024-01-01T00:00:00Z",
        "2024-01-02T06:00:00Z",
        "2024-03-01T00:00:00Z",
        "2024-03-31T01:00:00Z",
        "2024-10-27T01:00:00Z",
        "2024-11-01T00:00:00Z",
        "2024-11-02T00:00:00Z",
    )
]
TIME_OFFSETS_MS = [
    -1_800_001,
    -1_800_000,
    -30_000,
    -29_999,
    -1,
    0,
    20_000,
    30_000,
    59_999,
    1_830_000,
]


class _EdgeCaseGenerator(Random):
    def moment(self, latest: int = len(BASE_TIMESTAMPS_MS)) -> int:
        return self.choice(BASE_TIMESTAMPS_MS[:latest]) + self.choice(TIME_OFFSETS_MS)

    def track_id(self) -> str:
        return "hit" if self.random() < 0.3 else self.choice(TRACK_IDS)

    def mostly(self, value, *edge_cases):
        return value if self.random() < 0.95 else self.choice(edge_cases or (None,))

    def text(self, value: str | None = None) -> str | None:
        return self.mostly(value or self.choice(NAMES), None, "")

    def time_text(self, millis: int) -> str | None:
        utc = millis_to_datetime(millis)
        valid_timestamps = [
            utc.isoformat(),
            utc.strftime("%Y-%m-%dT%H:%M:%S.%f999Z"),
            utc.strftime("%Y-%m-%d %H:%M:%S.%f"),
            utc.astimezone(timezone(timedelta(hours=-3, minutes=-30))).isoformat(),
        ]
        invalid_timestamps = [
            None,
            "",
            "2023-02-30T10:00:00Z",
            "2024-01-01",
            "2024-01-01T24:00:00Z",
        ]
        return self.mostly(self.choice(valid_timestamps), *invalid_timestamps)

    def track(self) -> dict:
        artists = [
            self.mostly({"id": self.text(self.choice(ARTIST_IDS)), "name": self.text()})
            for _ in range(self.choice([0, 1, 1, 2, 2, 4]))
        ]
        album = {
            "id": self.text("al"),
            "name": self.text(),
            "images": self.choice(IMAGE_LISTS),
        }
        return {
            "uri": self.text("uri"),
            "id": self.text(self.track_id()),
            "name": self.text(),
            "popularity": self.mostly(self.randrange(3)),
            "duration_ms": self.mostly(self.choice([0, 1999, 60_000, 2_000_000_000])),
            "artists": self.mostly(artists),
            "album": self.mostly(album),
            "Name": "not the name",
        }

    def artist(self) -> dict:
        return {
            "id": self.text(self.choice(ARTIST_IDS[:-1])),
            "name": self.text(self.choice(NAMES[:2])),
            "followers": self.mostly({"total": self.mostly(5)}),
            "genres": self.choice(GENRES),
            "popularity": self.mostly(self.randrange(2)),
            "uri": self.text("uri"),
            "images": self.choice(IMAGE_LISTS),
        }

    def sound(self, *edge_cases) -> dict:
        measures = {
            name: self.mostly(self.randrange(4) / 4, *edge_cases)
            for name in AUDIO_MEASURE_COLUMNS
        }
        return measures | {
            "key": 1,
            "mode": self.choice([0, 1, None]),
            "analysis_url": self.text(),
        }

    def play(self) -> dict:
        return {
            "played_at": self.time_text(self.moment()),
            "track": self.mostly(self.track()),
        }

    def history_entry(self) -> dict:
        non_track_uris = [None, "", "music:track:", "music:episode:e", "Music:track:t1"]
        return {
            "ts": self.time_text(self.moment()),
            "track_uri": self.mostly(f"music:track:{self.track_id()}", *non_track_uris),
            "ms_played": self.mostly(self.randrange(3000), None, -1),
            "platform": self.choice(["car", "web", None]),
            "skipped": self.choice([True, False, None]),
        }

    def body(self, list_key: str | None, make_entry) -> str | None:
        entries = [
            self.mostly(make_entry())
            for _ in range(self.choice([0, 1, 3, 8, 8, 12, 50]))
        ]
        payload = json.dumps({list_key: entries} if list_key else entries)
        malformed = [
            None,
            "",
            "null",
            "<html>",
            '{"error": {}}',
            payload[:-1],
            payload + "]",
            payload * 2,
        ]
        return payload if self.random() < 0.85 else self.choice(malformed)

    def pages(self, count: int, list_key: str | None, make_entry) -> list[dict]:
        pages = [
            {
                "page_id": page_id,
                "listener_id": self.randrange(2, 9),
                "fetched_at": millis_to_datetime(
                    self.choice(BASE_TIMESTAMPS_MS) + self.choice(TIME_OFFSETS_MS[4:7])
                ),
                "body": self.body(list_key, make_entry),
            }
            for page_id in self.sample(range(-5, 1000), count)
        ]
        return pages + pages[:3]

    def raw_play(self, row_id: int) -> dict:
        track, millis = self.track(), self.moment()
        artists = track["artists"] and [artist or {} for artist in track["artists"]]
        album = track["album"] or {}
        return {
            "row_id": row_id,
            "listener_id": self.randrange(2, 9),
            "unix_timestamp": millis,
            "played_at": millis_to_datetime(millis).isoformat(),
            "track_id": track["id"],
            "track_name": track["name"],
            "popularity": track["popularity"],
            "duration_ms": track["duration_ms"],
            "artist_ids": artists and [artist.get("id") for artist in artists],
            "artist_names": artists and [artist.get("name") for artist in artists],
            "album_id": album.get("id"),
            "album_name": album.get("name"),
            "album_images": self.mostly(
                json.dumps(album.get("images")), None, "", "{}", "[{"
            ),
            "track_uri": track["uri"],
        }

    def csv_record(self) -> str | None:
        fields = [
            self.text(self.choice(ARTIST_IDS)),
            self.text(),
            self.mostly(
                self.choice(["5", "-5", "005", ""]), "1.0", "+1", " 1", "2147483648"
            ),
            self.mostly(
                self.choice(["{}", '{"a,b",""}', ""]), "{a}", '{"a",}', '{"a\\b"}'
            ),
            self.mostly("-2147483648", "n/a"),
            self.text("uri"),
            self.mostly(json.dumps(self.choice(IMAGE_LISTS)), "", "{}", "[{", "[] []"),
        ]
        quoted_fields = [
            (
                '"' + field.replace('"', '""') + '"'
                if set(field) & set('",\n') or index == 5
                else field
            )
            for index, field in enumerate(field or "" for field in fields)
        ]
        record = ",".join(quoted_fields)
        return (
            record
            if self.random() < 0.8
            else self.choice([None, "", record + ",", '"' + record])
        )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    audit_values = {"created": millis_to_datetime(0), "updated": None}
    plays = {
        (listener_id, generator.moment(latest=8 - listener_id)): generator.track_id()
        for listener_id in range(6)
        for _ in range(60)
    }
    links = {
        (generator.track_id(), generator.choice(ARTIST_IDS)): generator.choice(
            [0, 0, 2]
        )
        for _ in range(22)
    }
    tracks = [
        {
            "id": track_id,
            "name": generator.choice(NAMES),
            "popularity": 1,
            "duration_ms": generator.choice([0, 1999, 60_000, 2_000_000_000]),
            "album_id": generator.choice(["al", "AL", "single" + track_id]),
            "album_name": generator.choice(NAMES),
            "album_images": generator.choice(IMAGE_LISTS),
            "uri": "uri",
            **audit_values,
        }
        for track_id in [*generator.sample(TRACK_IDS, 9), "unplayed"]
    ]
    artists = [
        generator.artist()
        | {
            "id": artist_id,
            "name": "NA",
            "followers": 4 + index,
            "popularity": 1,
            "uri": "uri",
        }
        | audit_values
        for index, artist_id in enumerate([*generator.sample(ARTIST_IDS, 6), "idle"])
    ]
    file_name = "Streaming_History_Audio_2024.json"
    name_variants = [
        f"old/{file_name}",
        file_name.lower(),
        file_name + "\n",
        file_name + ".bak",
    ]
    files = [
        (n, generator.randrange(7), generator.mostly(file_name, *name_variants), body)
        for n in range(40)
        for body in [generator.body(None, generator.history_entry)]
    ]
    return write_tables(
        output_dir,
        played=[
            (*key, generator.mostly(millis_to_datetime(key[1])), track_id)
            for key, track_id in plays.items()
        ],
        track=tracks,
        artist=artists,
        track_artist=[(*pair, position) for pair, position in links.items()],
        audio_features=[
            {
                "track_id": track_id,
                **generator.sound(None, float("nan"), float("-inf")),
                **audit_values,
            }
            for track_id in generator.sample(TRACK_IDS, 10)
        ],
        play_pages=generator.pages(50, "items", generator.play),
        track_pages=generator.pages(8, "tracks", generator.track),
        artist_pages=generator.pages(20, "artists", generator.artist),
        feature_pages=generator.pages(
            4, None, lambda: {"id": generator.track_id(), **generator.sound()}
        ),
        history_files=files,
        played_raw=[
            generator.raw_play(row_id) for row_id in generator.sample(range(1000), 300)
        ],
        artist_csv=[(record_id, generator.csv_record()) for record_id in range(200)],
    )
