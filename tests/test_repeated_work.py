"""Test that shared intermediate results are computed only once, using synthetic playlists."""

from __future__ import annotations

import pytest

from segue.jobs import maintenance
from segue.kernels.turns import Rules
from segue.operators import long_requests
from segue.operators.corpus import fit_corpus
from segue.operators.recommender import continue_sequences, recommend
from segue.operators.sequences import order_playlist_items
from segue.plans.limits import BLOCK_IDS, REQUEST_SEEDS
from segue.plans.staging import checkpoint
from segue.sources.matrix import SavedMatrix
from segue.sources.store import MergeOnReadTable, Store
from segue.sources.tables import SCHEMAS
from tests.brute_force import recommend_items, rank_followers
from tests.support import playlist, rows, settings
from tests.test_scaling import counted


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory) -> SavedMatrix:
    output = str(tmp_path_factory.mktemp("matrix"))
    track_uri_expr = "string(pmod(xxhash64(id), 400)) AS track_uri"
    entries = spark.range(600).selectExpr(
        "id DIV 20 AS pid", "id AS pos", track_uri_expr
    )
    maintenance.save_mergeable_matrix(fit_corpus(entries), output)
    updates = [
        (1, 3, None, None, None, playlist(3, "7 new 8 7")["tracks"]),
        (2, 4, None, None, None, None),
    ]
    maintenance.merge_matrix(
        spark.createDataFrame(updates, SCHEMAS["playlist_updates"]), output
    )
    return SavedMatrix(Store(spark, output))


def test_large_batch_scans_merged_matrix_once(spark, merged, monkeypatch):
    seeds = [[(7 * n + 11 * k) % merged.n_items for k in range(30)] for n in range(80)]
    edge_cases = [[], [5, 5, 5], [merged.n_items + 9]]
    requests = spark.createDataFrame(
        list(enumerate(seeds + edge_cases)), "request_id bigint, seeds array<int>"
    )
    rules = Rules(length=60)
    columns = ("request_id", "picks", "via")
    expected = rows(
        recommend(requests, merged.read_edges(), merged.n_items, rules, 1), *columns
    )
    scan_df, row_counter = counted(merged.edge_table.parts(merged.store))
    monkeypatch.setattr(MergeOnReadTable, "_scan", lambda *_: scan_df)
    with settings(spark, {BLOCK_IDS.key: 20_000}):
        assert (
            rows(recommend(requests, merged, merged.n_items, rules, 1), *columns)
            == expected
        )
    monkeypatch.undo()
    assert 0 < row_counter.value <= merged.edge_table.parts(merged.store).count()


def test_edge_count_upper_bound_includes_merged_updates(merged):
    assert (
        merged.most_edges_from(10_000) >= merged.edge_table.parts(merged.store).count()
    )
    assert merged.most_edges_from(10_000) > 4 * 600
    assert merged.most_edges_from(10) == 0


def test_long_sequences_are_computed_once_and_fetch_recent_seeds_first(
    spark, monkeypatch
):
    sequences = {
        1: list(range(20)),
        2: [*range(30, 44), 30, 30, 90],
        3: [4, 4],
        4: list(range(7)),
    }
    entries = [
        (pid, 3 * pos, item)
        for pid, items in sequences.items()
        for pos, item in enumerate(items)
    ]
    edge_cases = [entries[0], (None, 0, 1), (1, None, 2), (5, 0, None)]
    ordered = order_playlist_items(
        spark.createDataFrame(
            entries + edge_cases, "pid bigint, pos bigint, item_id int"
        )
    )
    positions, row_counter = counted(checkpoint(ordered.numbered()))
    # The last seeds of playlist 2 have no outgoing edges, so only that playlist needs its interior seeds.
    weights = {
        (src, 100 + src + step): step
        for src in [*range(20), 37, 41]
        for step in (1, 2, 3)
    }
    edges = spark.createDataFrame(
        [(*e, w) for e, w in weights.items()], "src int, dst int, weight bigint"
    )
    fetched_seeds = []
    original_fetch = long_requests.unseen_followers

    def fetch_spy(seeds, *args):
        fetched_seeds.append({src for (src,) in rows(seeds, "src")})
        return original_fetch(seeds, *args)

    monkeypatch.setattr(long_requests, "unseen_followers", fetch_spy)
    rules = Rules(length=4, window=2, batch=2, pool_size=1)
    with settings(spark, {REQUEST_SEEDS.key: 7}):
        actual = rows(
            continue_sequences(positions, edges, 200, rules), "request_id", "picks"
        )
    neighbors = rank_followers(weights)
    assert actual == [
        (pid, recommend_items(seeds, neighbors, [0], rules))
        for pid, seeds in sequences.items()
    ]
    assert row_counter.value == len(entries)
    assert fetched_seeds == [{18, 19, 30, 90}, set(sequences[2])]
