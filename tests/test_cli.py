"""Tests for the CLI dispatch of jobs that read Parquet tables. Job results are tested elsewhere."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from segue.cli import main
from segue.plans.staging import run_concurrently
from segue.sources.store import Store


def test_table_jobs_publish_their_datasets(spark, odd_dir, tmp_path):
    def create_input_dir(table: str) -> Path:
        (tmp_path / table).mkdir()
        shutil.copy(f"{odd_dir}/{table}.parquet", tmp_path / table)
        return tmp_path / table

    def run(output: str, *args) -> set[str]:
        main([*map(str, args), str(tmp_path / output)])
        return set(Store(spark, str(tmp_path / output)).datasets)

    entries_dir, updates_dir, requests_dir = map(
        create_input_dir, ["playlist_tracks", "playlist_updates", "request_lines"]
    )

    def check_archive_jobs() -> None:
        assert run("archive", "save-archive", entries_dir) == {"archive"}
        assert run("archive", "merge-archive", updates_dir) == {
            "archive",
            "archive.versions",
        }
        assert run("versions", "watch-versions", updates_dir) == {"latest_versions"}

    def check_matrix_jobs() -> None:
        datasets = run("model", "save-matrix", entries_dir)
        assert datasets == {
            "archive",
            "track.edges",
            "track.lookups",
            "track.vocabulary",
        }
        assert run("model", "merge-matrix", updates_dir) >= {
            "archive.versions",
            "track.counted_updates",
        }
        assert "recommendations" in run(
            "answers", "watch-requests", tmp_path / "model", requests_dir
        )

    def check_entry_streams() -> None:
        assert run("pool", "watch-pool", entries_dir) == {"popular_pool"}
        assert run("live", "watch-matrix", entries_dir) == {"live_edges", "positions"}
        assert run("weeks", "watch-artists", entries_dir) == {"weekly_artists"}

    run_concurrently(spark, check_archive_jobs, check_matrix_jobs, check_entry_streams)


def test_unknown_query_exits_and_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "tables", "output"])
    assert "recommend_tracks" in capsys.readouterr().err
