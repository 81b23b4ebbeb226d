"""Test that merges are idempotent and independent of update order and batching."""

from __future__ import annotations

import csv
import io

import pytest

from segue.jobs import maintenance
from segue.jobs.build import build_from_corpus, save_lookups, save_vocabulary
from segue.operators.vocabulary import decode_edges
from segue.queries.inputs import archive, build_archive_store
from segue.queries.maintenance import (
    COOCCURRENCE_MERGE_SQL,
    PLAYLIST_UPSERT_SQL,
    VOCABULARY_EXTEND_SQL,
)
from segue.sources.matrix import SavedMatrix
from segue.sources.store import Store
from segue.sources.tables import read_table
from tests.brute_force import archive_model
from tests.support import assert_matches_sql, connect_duckdb, rows


@pytest.fixture
def updates(spark, odd_dir):
    return read_table(spark, odd_dir, "playlist_updates")


def test_archive_upserts(spark, odd_dir, updates, tmp_path, monkeypatch):
    monkeypatch.setattr("segue.sources.store.MOST_PARTS", 2)
    columns = ["pid", "pos", "track_uri", "artist_uri", "album_uri"]
    maintenance.save_archive(
        read_table(spark, odd_dir, "playlist_tracks").select(columns), str(tmp_path)
    )
    for remainder in (2, 0, 1):
        batch = updates.where(f"update_no DIV 3 % 3 = {remainder}")
        store = maintenance.upsert_playlists(batch, str(tmp_path))
    assert len(store.folders(maintenance.ARCHIVE)) == 2
    assert_matches_sql(maintenance.read_archive(store), PLAYLIST_UPSERT_SQL, odd_dir)
    assert maintenance.upsert_playlists(updates, str(tmp_path)).number == store.number


def test_stale_update_does_not_restore_deleted_playlist(spark, tmp_path):
    entries = spark.sql("SELECT * FROM VALUES (1L, 0L), (2L, 0L) AS t(pid, pos)")
    maintenance.save_archive(entries, str(tmp_path))
    change_feed = spark.sql(
        """SELECT * FROM VALUES (1L, 1L, timestamp_ntz'2024-01-09', NULL),
                                (2L, 1L, timestamp_ntz'2024-01-08', array(named_struct('pos', 5L)))
           AS t(update_no, pid, modified_at, tracks)"""
    )
    for update_no in (1, 2):
        store = maintenance.upsert_playlists(
            change_feed.where(f"update_no = {update_no}"), str(tmp_path)
        )
    assert rows(maintenance.read_archive(store)) == [(2, 0, None)]


def test_vocabulary_extensions(spark, odd_dir, updates):
    output = build_archive_store(spark, odd_dir, save_vocabulary).path
    previous_ids = archive_model(odd_dir).ids
    for batch in (updates.where("update_no % 11 = 0"), updates):
        saved = SavedMatrix(maintenance.extend_vocabulary(batch, output))
        vocabulary = rows(saved.read_vocabulary().table, "item_uri", "item_id", "freq")
        ids = {uri: item_id for uri, item_id, _ in vocabulary}
        assert previous_ids.items() <= ids.items() and sorted(ids.values()) == list(
            range(saved.n_items)
        )
        previous_ids = ids
    expected = connect_duckdb(odd_dir).sql(VOCABULARY_EXTEND_SQL).fetchall()
    assert {uri: freq for uri, _, freq in vocabulary} == {
        uri: freq for uri, _, freq, _ in expected
    }
    assert maintenance.extend_vocabulary(updates, output).number == saved.store.number


def test_rebuilding_and_extending_vocabulary_is_idempotent(
    spark, odd_dir, updates, tmp_path
):
    corpus = archive(spark, odd_dir, ordered=False)
    for _ in range(2):
        build_from_corpus(corpus, str(tmp_path), [save_vocabulary])
        saved = SavedMatrix(maintenance.extend_vocabulary(updates, str(tmp_path)))
    expected = connect_duckdb(odd_dir).sql(VOCABULARY_EXTEND_SQL).fetchall()
    assert rows(saved.read_vocabulary().table) == sorted(row[:3] for row in expected)


def test_merge_lookups_is_idempotent(spark, odd_dir, updates):
    output = build_archive_store(spark, odd_dir, save_lookups).path
    assert [
        maintenance.merge_lookups(updates, output, ["track"]).number for _ in range(2)
    ] == [2, 2]


def test_matrix_merges(spark, odd_dir, updates, tmp_path):
    maintenance.save_mergeable_matrix(archive(spark, odd_dir), str(tmp_path))
    for remainder in (1, 0):
        maintenance.merge_matrix(
            updates.where(f"update_no % 2 = {remainder}"), str(tmp_path)
        )
    saved = SavedMatrix(Store(spark, str(tmp_path)))
    assert maintenance.merge_matrix(updates, str(tmp_path)).count() == 0
    assert Store(spark, str(tmp_path)).number == saved.store.number

    model = archive_model(odd_dir)
    expected = {
        (model.uris[src], model.uris[dst]): weight
        for (src, dst), weight in model.edges.items()
    }
    for src, dst, _, weight in (
        connect_duckdb(odd_dir).sql(COOCCURRENCE_MERGE_SQL).fetchall()
    ):
        expected[src, dst] = weight
    merged = decode_edges(saved.read_edges(), saved.read_vocabulary())
    assert rows(merged, "src_uri", "dst_uri", "weight") == sorted(
        (*edge, weight) for edge, weight in expected.items() if weight
    )
    [compacted_dir] = maintenance.compact_matrix(spark, str(tmp_path)).folders(
        "track.edges"
    )
    assert rows(spark.read.parquet(compacted_dir), "src", "dst", "weight") == rows(
        saved.read_edges()
    )
