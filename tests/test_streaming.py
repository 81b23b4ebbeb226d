from __future__ import annotations

import json
import time
from pathlib import Path

import pytest
from segue.operators.versions import extract_recent_tracks
from segue.sources.store import Store
from segue.sources.tables import SCHEMAS
from segue.streaming.popularity import read_pool, stream_pool
from tests.support import entry, playlist, rows


class StreamSource:
    """A streaming file source backed by a directory that tests write JSON records to."""

    def __init__(self, spark, input_dir: Path, table: str = "playlist_tracks"):
        input_dir.mkdir()
        self.folder = input_dir
        self.stream = spark.readStream.schema(SCHEMAS[table]).json(str(input_dir))

    def deliver(self, *records: dict) -> None:
        file_name = f"{len(list(self.folder.iterdir()))}.json"
        (self.folder / file_name).write_text("\n".join(map(json.dumps, records)))

    def deliver_tracks(self, tracks: str) -> None:
        self.deliver(*({"pid": 1, **track} for track in playlist(1, tracks)["tracks"]))


def test_counts_persist_across_batches_for_items_outside_pool(spark, tmp_path):
    source = StreamSource(spark, tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for tracks, expected_top_item in (("a a a b b", ("a", 3)), ("b b c", ("b", 4))):
        source.deliver_tracks(tracks)
        stream_pool(source.stream, output_dir, size=1).awaitTermination()
        assert rows(
            read_pool(Store(spark, output_dir)).where("entity = 'track'"),
            "item_uri",
            "freq",
        ) == [expected_top_item]


def test_extract_recent_tracks_processes_long_version_without_truncation(spark):
    tracks_expr = "transform(sequence(id, 199999), n -> struct(n DIV 2 AS pos, string(n DIV 2) AS track_uri))"
    assert rows(
        extract_recent_tracks(spark.range(1).selectExpr(f"{tracks_expr} AS tracks"), 2)
    ) == [(100_000, ["99999", "99998"])]
