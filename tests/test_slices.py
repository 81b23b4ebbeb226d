from __future__ import annotations

import pytest

from segue.operators.entries import flatten_slices
from segue.sources.landing import land_slices
from segue.queries.slices import slice_file_audit
from segue.sources.slices import parse_slices, read_slices, sample_slices
from tests.support import playlist, rows, write_slice

VALID_SLICE = '{"playlists": [{"pid": 7, "tracks": [{"pos": 0, "track_uri": "a"}]}]}'

# Synthetic inputs that are invalid JSON or violate the slice schema.
MALFORMED_SLICES = [
    "",
    " \n",
    "null",
    "{}",
    '{"playlists": null}',
    '{"playlists": {}}',
    '{"playlists": [7]}',
    '{"playlists": [{"pid": 7, "tracks": {"pos": 0}}]}',
    f"[{VALID_SLICE}]",
    VALID_SLICE[:-1],
    *(
        VALID_SLICE + suffix
        for suffix in ("x", ",", "]}", VALID_SLICE, f",{VALID_SLICE}")
    ),
    *(
        VALID_SLICE + suffix
        for suffix in (
            '],"x":[1',
            '],"complete":true} junk',
            f'],"documents":[{VALID_SLICE}',
        )
    ),
    VALID_SLICE.replace('"', "'"),
    *(
        VALID_SLICE.replace("7", pid)
        for pid in ('"7"', '""', "7.0", "7e1", "07", "NaN", "true", "9" * 20)
    ),
    *(VALID_SLICE.replace("0", pos) for pos in ('"0"', "0.5", "[0]")),
    *(VALID_SLICE.replace('"a"', uri) for uri in ("17", "true", '["a"]', "{}")),
]
ACCEPTED_SLICES = [
    f" \r\n{VALID_SLICE}\n\n",
    '{"playlists": []}',
    '{"playlists": [null, {}, {"tracks": [null, {}]}]}',
    VALID_SLICE.replace('"a"', "null"),
    VALID_SLICE.replace('"a"', r'"say \"track_uri\": 5"'),
    VALID_SLICE.replace(
        '"pos"', '"label_name": 5, "more": {"album_uri": 1}, "track_name": null, "pos"'
    ),
    VALID_SLICE.replace(
        '"playlists"', '"damage": "none", "complete": false, "playlists"'
    ),
]


def test_parse_slices_requires_single_object_matching_schema(spark):
    files_df = spark.createDataFrame(
        [(text, text) for text in MALFORMED_SLICES + ACCEPTED_SLICES],
        ["file_name", "json_text"],
    )
    is_valid_by_file = {
        row.file_name: row.playlists is not None
        for row in parse_slices(files_df).collect()
    }
    assert is_valid_by_file == {
        **dict.fromkeys(MALFORMED_SLICES, False),
        **dict.fromkeys(ACCEPTED_SLICES, True),
    }


def test_read_slices_matches_names_case_insensitively_and_ignores_subdirectories(
    spark, tmp_path
):
    write_slice(tmp_path, "MPD.Slice.2-3.JSON", playlist(2, ""), playlist(3, "b"))
    write_slice(tmp_path, "other.json", playlist(8, "x"))
    write_slice(tmp_path / "older", "mpd.slice.9.json", playlist(9, "x"))
    entries = flatten_slices(read_slices(spark, str(tmp_path)))
    assert rows(entries, "file_name", "pid", "track_uri") == [
        ("MPD.Slice.2-3.JSON", 3, "b")
    ]


def test_sample_slices_sorts_names_by_byte_order_and_includes_empty_files(
    spark, tmp_path
):
    for name in ("mpd.slice.2.json", "mpd.slice.10.json", "MPD.slice.9.json"):
        write_slice(tmp_path, name)
    (tmp_path / "mpd.slice.0.json").touch()
    assert rows(sample_slices(spark, str(tmp_path), 3)) == [
        ("MPD.slice.9.json", []),
        ("mpd.slice.0.json", None),
        ("mpd.slice.10.json", []),
    ]


def test_read_slices_raises_when_no_files_match(spark, tmp_path):
    write_slice(tmp_path, "other.json")
    with pytest.raises(FileNotFoundError, match=r"is named mpd.slice\*.json"):
        read_slices(spark, str(tmp_path))


def test_land_slices_rejects_path_traversal(spark, tmp_path):
    files_df = spark.sql("SELECT '../mpd.slice.json' AS file_name, '{}' AS json_text")
    with pytest.raises(Exception, match="not a plain file name"):
        land_slices(files_df, str(tmp_path))


def test_slice_file_audit_reports_status_and_counts(spark, tmp_path):
    files = {
        "mpd.slice.1.json": '{"playlists": [{"pid": 7, "tracks": [{"pos": 0, "track_uri": "a"}, {}]}, {}]}',
        "MPD.slice.2.json": '{"playlists": [{"pid": 7}, {"tracks": [{"pos": 0, "track_uri": "a"}]}]}',
        "mpd.slice.3.json": '{"playlists": []}',
        "mpd.slice.4.json": "{",
        "notes.json": VALID_SLICE,
    }
    files_df = spark.createDataFrame(list(files.items()), ["file_name", "json_text"])
    files_df.write.parquet(f"{tmp_path}/slice_files.parquet")
    assert rows(slice_file_audit(spark, str(tmp_path))) == [
        ("MPD.slice.2.json", "ok", 2, 1, 1, 1, 1),
        ("mpd.slice.1.json", "ok", 2, 1, 2, 1, 1),
        ("mpd.slice.3.json", "ok", 0, 0, 0, 0, 0),
        ("mpd.slice.4.json", "broken", *[None] * 5),
        ("notes.json", "ignored", *[None] * 5),
    ]
