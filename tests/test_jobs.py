"""Tests for the operational guarantees of jobs: quarantine, reruns, restarts and the CLI."""

from __future__ import annotations

from pathlib import Path

import pytest

from segue.cli import main
from segue.jobs.build import build_matrices
from segue.jobs.ingest import (
    QUARANTINED_SLICES_TABLE,
    ENTRIES_TABLE,
    ENTRIES_SCHEMA,
    FILE_SCHEMA,
    QUARANTINED_ENTRIES_TABLE,
    ingest_slices,
)
from segue.jobs.requests import (
    QUARANTINED_PLAYLISTS_TABLE,
    QUARANTINED_PLAYLISTS_SCHEMA,
    read_intake,
)
from segue.queries.seeds import shuffled_pools
from segue.sources.id_marks import IdMismatchError
from segue.sources.lookups import read_lookup
from segue.sources.matrix import SavedMatrix
from segue.sources.store import Store
from segue.sources.tables import SCHEMAS
from tests.support import (
    entry,
    playlist,
    read_records,
    rows,
    read_part_files,
    write_slice,
)

TEAM_ARGS = ("--team", "t", "--email", "t@example.com")
PAIR_BATCH_ARGS = ("--length", 4, "--window", 2, "--batch", 2)


def run(*args) -> None:
    main([str(arg) for arg in args])


def write_corpus(folder: Path) -> Path:
    write_slice(
        folder,
        "mpd.slice.0-1.json",
        playlist(0, "a b c d e f"),
        playlist(1, "c@9 c@0 a@5"),
    )
    write_slice(
        folder,
        "MPD.Slice.2-3.JSON",
        {"pid": 2, "tracks": [entry(None, 0)]},
        playlist(3, "b"),
    )
    (folder / "mpd.slice.4.json").touch()
    return folder


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory) -> Path:
    """Save the lookups and matrix of the small corpus, in which tracks c a b d e f have ids 0 to 5."""
    data = write_corpus(tmp_path_factory.mktemp("data"))
    output = tmp_path_factory.mktemp("model")
    run("lookups", data, output, "--entities", "track")
    run("matrix", data, output, "--entities", "track")
    return output


def test_builds_quarantine_corrupt_slices_and_incomplete_entries(spark, model):
    store = Store(spark, str(model))
    assert rows(store.read(QUARANTINED_SLICES_TABLE, FILE_SCHEMA)) == [
        ("mpd.slice.4.json",)
    ]
    assert rows(
        store.read(QUARANTINED_ENTRIES_TABLE, "file_name string, pid bigint")
    ) == [("MPD.Slice.2-3.JSON", 2)]


def test_read_lookup_returns_only_requested_mapping(spark, model):
    lookup = read_lookup(Store(spark, str(model)), "track", "uri2index")
    assert dict(rows(lookup)) == dict(zip("cabdef", "012345"))


def test_rerun_overwrites_matrix(spark, tmp_path):
    data = str(write_corpus(tmp_path / "data"))
    output = str(tmp_path / "out")
    build_matrices(spark, data, output, ["album"])
    matrix = SavedMatrix(
        build_matrices(spark, data, output, ["album"], weights=[0, 0, 0, 0, 9]), "album"
    )
    assert (rows(matrix.read_edges()), matrix.n_items) == ([(1, 5, 9)], 6)


def test_rerun_does_not_duplicate_shard_lines(spark, tmp_path):
    data = write_corpus(tmp_path / "data")
    output = tmp_path / "out"
    for _ in range(2):
        run("shards", data, output, "--entities", "track", "--rows-per-shard", 2)
    [folder] = Store(spark, str(output)).folders("track.shards")
    assert {
        shard.name: read_part_files([shard]) for shard in Path(folder).glob("shard=*")
    } == {
        "shard=pp.slice.0-1": "0,1,2,0,3,4,5\n1,0,1,0\n",
        "shard=pp.slice.2-3": "3,2\n",
    }


def test_ingest_loads_each_file_once_and_retries_corrupt_files(spark, tmp_path):
    data = write_corpus(tmp_path / "data")
    output = str(tmp_path / "out")
    for _ in range(2):
        store = ingest_slices(spark, str(data), output)
        assert store.read(ENTRIES_TABLE, ENTRIES_SCHEMA).count() == 11
        assert rows(store.read(QUARANTINED_SLICES_TABLE, FILE_SCHEMA)) == [
            ("mpd.slice.4.json",)
        ]
    write_slice(data, "mpd.slice.4.json", playlist(4, "g"))
    store = ingest_slices(spark, str(data), output)
    assert store.read(ENTRIES_TABLE, ENTRIES_SCHEMA).count() == 12
    assert store.read(QUARANTINED_SLICES_TABLE, FILE_SCHEMA).count() == 0


def test_jobs_reject_datasets_with_mismatched_ids(spark, tmp_path, model):
    data = write_corpus(tmp_path / "data")
    other_model = tmp_path / "other"
    output = tmp_path / "out"
    challenge = write_slice(tmp_path, "challenge.json", playlist(5, "a"))
    (tmp_path / "requests.csv").write_text("5,,0\n")
    run("matrix", data, other_model, "--entities", "track", "--max-files", 1)
    run("encode", challenge, model, output)
    run("predict", other_model, tmp_path / "requests.csv", output)
    for job_args in (
        ("predict", other_model, output, output),
        ("submit", output, model, output, *TEAM_ARGS),
    ):
        with pytest.raises(IdMismatchError):
            run(*job_args)
    run("lookups", data, other_model, "--entities", "track")
    with pytest.raises(IdMismatchError):
        run("encode", challenge, other_model, output)


def test_track_added_by_update_appears_in_submission(spark, tmp_path):
    tables = {
        "playlist_tracks": [
            {"pid": 1, **track} for track in playlist(1, "a b")["tracks"]
        ],
        "playlist_updates": [{"update_no": 1, **playlist(2, "a new")}],
    }
    for name, table in tables.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.parquet(str(tmp_path / name))
    challenge = write_slice(tmp_path, "challenge.json", playlist(5, "a"))
    out = tmp_path / "out"
    run("save-matrix", tmp_path / "playlist_tracks", out)
    run("encode", challenge, out, out)
    run("merge-matrix", tmp_path / "playlist_updates", out)
    run("predict", out, out, out)
    run("submit", out, out, out, *TEAM_ARGS, "--length", 3, "--line-end", "crlf")
    assert read_part_files(Store(spark, str(out)).folders("submission-v1")).endswith(
        "\r\n5,b,new,\r\n"
    )

    merged_store = Store(spark, str(out))
    run("merge-lookups", tmp_path / "playlist_updates", out, "--entities", "track")
    run("compact-matrix", out)
    assert Store(spark, str(out)).number == merged_store.number + 1
    refresh_out = tmp_path / "at_once"
    run(
        "refresh",
        *(tmp_path / name for name in tables),
        challenge,
        refresh_out,
        *TEAM_ARGS,
        "--length",
        3,
    )
    assert read_part_files(
        Store(spark, str(refresh_out)).folders("submission-v1")
    ).endswith("\n5,b,new,\n")


def test_intake_quarantines_only_malformed_playlists(spark, tmp_path, model):
    # Synthetic malformed playlist elements, each mapped to the pid that can still be parsed from it.
    malformed = {
        '{"title": "no pid", "tracks": []}': None,
        '{"pid": oops}': None,
        '{"pid": 3, "tracks": "none"}': 3,
        '{"pid": 4, "tracks": [{"pos": "first", "track_uri": "a"}]}': 4,
        '[{"pid": 5}]': None,
        "null": None,
        '"text"': None,
    }
    valid_json = '{"pid": 7, "tracks": [{"pos": 0, "track_uri": "a"}]}'
    requests = tmp_path / "requests.csv"
    challenge = tmp_path / "challenge.json"
    output = tmp_path / "out"
    requests.write_text("9,,1\n")
    challenge.write_text(
        '{"playlists": [%s]}' % ", ".join(f"{text}, {valid_json}" for text in malformed)
    )
    run("intake", requests, challenge, model, output)
    store = Store(spark, str(output))
    playlists = [
        row for pid in malformed.values() for row in ((pid, "", None), (7, "", [1]))
    ]
    expected = [("challenge", index, *row) for index, row in enumerate(playlists)]
    assert rows(read_intake(store)) == [*expected, ("request", 0, 9, "", [1])]
    quarantined = rows(
        store.read(QUARANTINED_PLAYLISTS_TABLE, QUARANTINED_PLAYLISTS_SCHEMA)
    )
    assert quarantined == [
        (2 * index, pid, text) for index, (text, pid) in enumerate(malformed.items())
    ]


def test_cli_saves_query_result(spark, odd_dir, tmp_path):
    run("query", "archive_artists", odd_dir, tmp_path)
    saved = Store(spark, str(tmp_path)).read("archive_artists", "pid bigint")
    assert saved.count() == len(read_records(odd_dir, "playlist_tracks"))
