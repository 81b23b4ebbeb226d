"""Small test tables covering the edge cases that can occur in the real tables.

All data is synthetic, including the corrupt JSON and the malformed id lists.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from segue.sources.tables import TEXT_FIELDS

START_TIME = datetime(2023, 1, 1)
HOT_PID = 2**40
URIS = [f"t{index}" for index in range(70)] + [
    "T1",
    "",
    " t1",
    'say "hi", twice',
    "é\nè",
    "\\",
    "😀",
    "～",
]
NAMES = [
    "Intro",
    "intro",
    " Intro",
    "",
    "null",
    "17",
    'a,"b"\\\r\n\tc',
    "Ünï",
    None,
    *"ABCDEFGH",
]
MALFORMED_ID_LISTS = [
    "None",
    "-1",
    "12.0",
    "1,,2",
    "1,",
    " 1",
    "1\n",
    "1\r",
    "٣",
    "1234567890",
    '"1"',
]

_ENTRY_FIELDS = [("pos", pa.int64()), *((name, pa.string()) for name in TEXT_FIELDS)]
_COLUMN_TYPES = {
    **dict(_ENTRY_FIELDS),
    **dict.fromkeys(
        ["file_name", "json_text", "title", "remark", "track_ids"], pa.string()
    ),
    **dict.fromkeys(
        ["added_at", "delivered_at", "modified_at", "o_orderdate"], pa.timestamp("us")
    ),
    "tracks": pa.list_(pa.struct(_ENTRY_FIELDS)),
    "l_linenumber": pa.int32(),
}


class _DataGenerator(random.Random):
    def sometimes_null(self, value):
        return None if self.random() < 0.06 else value

    def moment(self, days: int = 90) -> datetime:
        return START_TIME + timedelta(hours=self.randrange(24 * days))

    def entry(self, pos: int, uris: list[str]) -> dict:
        uri_index = 0 if self.random() < 0.25 else int(len(uris) * self.random() ** 1.5)
        fields = {
            "pos": pos,
            "track_uri": uris[uri_index],
            "track_name": self.choice(NAMES),
            "artist_uri": f"artist {(uri_index + (self.random() < 0.05)) % 13}",
            "artist_name": self.choice(NAMES),
            "album_uri": f"album,{uri_index // 3}",
            "album_name": self.choice(NAMES),
        }
        return {name: self.sometimes_null(value) for name, value in fields.items()}

    def tracks(self, length: int, uris: list[str] = URIS) -> list[dict]:
        tracks, pos = [], 0
        for _ in range(length):
            tracks += [self.entry(pos, uris)] * self.choice([1] * 9 + [2])
            pos += self.choice([1] * 8 + [0, 4])
        self.shuffle(tracks)
        return tracks

    def nested_tracks(self) -> list[dict | None] | None:
        tracks = self.tracks(
            self.choice([0, 1, 5, 10, 25]), URIS + ["new b", "new a", "new c"] * 5
        )
        return self.sometimes_null(tracks + [None] * (self.random() < 0.2))

    def id_list(self, length: int, beyond: int = 0) -> str:
        return ",".join(f"{self.randrange(70 + beyond):02d}" for _ in range(length))


def _generate_archive(generator: _DataGenerator) -> list[dict]:
    playlists = {
        pid: generator.tracks(generator.choice([1, 2, 3, 8, 15, 25]))
        for pid in range(-2, 58)
    }
    playlists[HOT_PID] = generator.tracks(250)
    null_fields = dict.fromkeys(TEXT_FIELDS)
    playlists[90] = [
        {**null_fields, "pos": pos, "track_uri": f"island {pos}"} for pos in range(30)
    ]
    playlists[91] = [
        {**null_fields, "pos": None, "track_uri": "never placed", "artist_uri": "loner"}
    ] * 5
    rows = []
    for pid, tracks in playlists.items():
        for track in tracks:
            added_at = generator.moment()
            delivered_at = added_at + timedelta(
                hours=generator.choice([1, 20, 168, 169, 900])
            )
            rows.append(
                {
                    "pid": pid,
                    **track,
                    "added_at": generator.sometimes_null(added_at),
                    "delivered_at": delivered_at,
                }
            )
    generator.shuffle(rows)
    return rows


def _generate_slices(generator: _DataGenerator) -> list[dict]:
    def build_slice_json(pids) -> str:
        playlists = [
            {"pid": pid, "tracks": generator.nested_tracks(), "extra": [1]}
            for pid in pids
        ]
        return json.dumps({"info": {"track_name": 5}, "playlists": playlists}, indent=1)

    valid_json = build_slice_json(range(10))
    files = {
        "mpd.slice.0-9.json": valid_json,
        "mpd.slice.0-9 resent+%20[1].json": valid_json,
        "MPD.Slice.10-19.JSON": build_slice_json([*range(8, 20), None, HOT_PID]),
        "mpd.slice.json": build_slice_json([2, 2, 30]),
        "mpd.slice.10.json": valid_json[:-40],
        "mpd.slice.2.json": "",
        "mpd.slice.3.json": "<html>",
        "mpd.slice.4.json": valid_json + valid_json,
        "mpd.slice.5.json": f"[{valid_json}]",
        "mpd.slice.6.json": '{"playlists": []}',
        "mpd.slice.7.json": '{"playlists": [null, {}, {"pid": 3}]}',
        "mpd.slice.8.json": '{"playlists": [{"pid": "7", "tracks": [{"pos": 0, "track_uri": "x"}]}]}',
        "mpd.slice.9.json": '{"playlists": [{"pid": 7, "tracks": [{"pos": 0, "track_uri": 17}]}]}',
        "mpd.slice.é 12:30.json": build_slice_json([40, 41]),
        "old.mpd.slice.1.json": valid_json,
        "mpd.slice.1.json.tmp": valid_json,
    }
    return [
        {"file_name": name, "delivered_at": generator.moment(), "json_text": text}
        for name, text in files.items()
    ]


def _generate_updates(generator: _DataGenerator) -> list[dict]:
    updates = [
        {
            "update_no": 2**33 + 3 * index,
            "pid": generator.choice([5, 5, 5, HOT_PID, *range(50, 66)]),
            "title": None,
            "modified_at": generator.choice(
                [None, *(START_TIME + timedelta(days) for days in range(4))]
            ),
            "delivered_at": START_TIME + timedelta(days=index),
            "tracks": generator.nested_tracks(),
        }
        for index in range(40)
    ]
    return updates + updates[::7]


def _generate_purchases(generator: _DataGenerator) -> tuple[list[dict], list[dict]]:
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": generator.sometimes_null(
                generator.choice([1] * 5 + list(range(12)))
            ),
            "o_orderdate": generator.sometimes_null(
                START_TIME + timedelta(generator.randrange(5))
            ),
        }
        for key in range(60)
    ]
    line_items = [
        {
            "l_orderkey": generator.randrange(65),
            "l_partkey": generator.sometimes_null(generator.randrange(80) * 2**31),
            "l_linenumber": generator.sometimes_null(generator.randrange(3)),
        }
        for _ in range(250)
    ]
    return orders, line_items + line_items[::10]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    generator = _DataGenerator(seed)
    requests = [
        generator.id_list(generator.choice([1, 4, 6, 30]), beyond=60) for _ in range(12)
    ]
    predictions = [
        generator.id_list(length) for length in [1, 3, 20, 60, 499, 500, 500, 501] * 3
    ]
    orders, line_items = _generate_purchases(generator)
    return {
        "playlist_tracks": _generate_archive(generator),
        "slice_files": _generate_slices(generator),
        "playlist_updates": _generate_updates(generator),
        "challenge_playlists": [
            {
                "pid": pid,
                "title": NAMES[pid % len(NAMES)],
                "tracks": generator.nested_tracks(),
            }
            for pid in [-3, *range(100, 124)]
        ],
        "withheld_tracks": [
            {"pid": pid, "pos": track["pos"], "track_uri": track["track_uri"]}
            for pid in [-3, *range(103, 126)]
            for track in generator.tracks(
                generator.choice([1, 6, 30]), [*URIS, "new a"]
            )
        ],
        "request_lines": [
            {
                "line_no": 2**32 + 5 * n,
                "pid": 200 + n % 9,
                "remark": generator.choice(NAMES),
                "track_ids": ids,
            }
            for n, ids in enumerate(
                generator.sample([*requests, *MALFORMED_ID_LISTS, None, "", None], k=26)
            )
        ],
        "prediction_lines": [
            {"line_no": 7 * n, "pid": generator.randrange(102, 127), "track_ids": ids}
            for n, ids in enumerate(
                generator.sample(
                    [*predictions, *MALFORMED_ID_LISTS, None, "", "3,999"], k=38
                )
            )
        ],
        "orders": orders,
        "lineitem": line_items,
    }


def write_edge_case_tables(output_dir: Path, seed: int = 7, empty: bool = False) -> str:
    """Write the tables to ``output_dir`` as Parquet, or only their schemas if ``empty`` is set."""
    for name, rows in generate_edge_case_tables(seed).items():
        schema = pa.schema(
            (column, _COLUMN_TYPES.get(column, pa.int64())) for column in rows[0]
        )
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
