"""Tests that approximate results stay within their documented error bounds of the exact counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segue.jobs.training import merge_monthly_sketches
from segue.kernels.heavy_keys import summarise_heavy_hitters
from segue.operators.cooccurrence import build_forward_pairs
from segue.operators.sketches import find_heavy_hitter_edges, estimate_vocabulary_growth
from segue.queries.baskets import approx_similar_tracks
from segue.queries.inputs import archive
from segue.queries.sketches import (
    approx_artist_reach,
    approx_heavy_edges,
    approx_size_quantiles,
    approx_vocabulary_growth,
)
from segue.sources.tables import read_table
from tests.brute_force import archive_model
from tests.support import connect_duckdb, read_records, rows


@pytest.fixture(params=["odd_dir", "sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.03)


def test_vocabulary_growth(spark, folder):
    expected = []
    for entity in ("album", "artist", "track"):
        uris_by_month = defaultdict(list)
        seen_uris = set()
        for row in read_records(folder, "playlist_tracks"):
            if (uri := row[f"{entity}_uri"]) is not None:
                uris_by_month[row["delivered_at"].date().replace(day=1)].append(uri)
        for month, uris in sorted(uris_by_month.items()):
            seen_uris.update(uris)
            expected.append(
                (
                    entity,
                    month,
                    len(uris),
                    approx_count(len(set(uris))),
                    approx_count(len(seen_uris)),
                )
            )
    assert rows(approx_vocabulary_growth(spark, folder)) == expected


def test_sketch_merge_is_idempotent_per_load(spark, odd_dir, tmp_path):
    entries = read_table(spark, odd_dir, "playlist_tracks")
    for load_filter in ("pid < 30", "pid >= 30", "pid < 30"):
        sketches = merge_monthly_sketches(
            entries.where(load_filter), str(tmp_path), load_filter
        )
    assert rows(estimate_vocabulary_growth(sketches)) == rows(
        approx_vocabulary_growth(spark, odd_dir)
    )


def test_artist_reach(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT artist_uri, count(*), count(DISTINCT pid), count(DISTINCT track_uri)
           FROM playlist_tracks WHERE artist_uri IS NOT NULL GROUP BY ALL"""
    )
    assert rows(approx_artist_reach(spark, folder)) == [
        (uri, n_rows, approx_count(n_playlists), approx_count(n_tracks))
        for uri, n_rows, n_playlists, n_tracks in sorted(exact.fetchall())
    ]


def assert_heavy_hitters(actual, edges: Counter, one_in: int) -> None:
    max_error = edges.total() / one_in / 2
    assert {edge for edge, weight in edges.items() if weight >= 2 * max_error} <= {
        row[:2] for row in actual
    }
    for src, dst, weight, total in actual:
        assert total == edges.total()
        assert (
            max_error <= edges[src, dst] and 0 <= edges[src, dst] - weight <= max_error
        )


def test_heavy_edges(spark, odd_dir):
    assert_heavy_hitters(
        rows(approx_heavy_edges(spark, odd_dir)), archive_model(odd_dir).edges, 20_000
    )


def test_heavy_edges_when_summaries_overflow(spark, odd_dir):
    actual = rows(
        find_heavy_hitter_edges(
            build_forward_pairs(archive(spark, odd_dir).places), one_in=40
        )
    )
    assert actual
    assert_heavy_hitters(actual, archive_model(odd_dir).edges, 40)


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(1, 9)), max_size=150),
    st.integers(1, 8),
)
def test_heavy_hitter_summary_has_bounded_size_and_error(pairs, capacity):
    batches = [
        pa.record_batch({"key": [key], "weight": [weight]}) for key, weight in pairs
    ]
    summary = {
        row["key"]: row["weight"]
        for batch in summarise_heavy_hitters(batches, capacity)
        for row in batch.to_pylist()
    }
    exact = sum((Counter({key: weight}) for key, weight in pairs), Counter())
    assert len(summary) <= capacity + 1 and summary[None] == exact.total()
    for key, weight in exact.items():
        assert 0 <= weight - summary.get(key, 0) <= exact.total() / (capacity + 1)


def test_size_quantiles(spark, folder):
    model = archive_model(folder)
    measures = {
        "sequence_length": map(len, model.sequences.values()),
        "track_freq": model.freq.values(),
        "out_degree": map(len, model.followers.values()),
        "edge_weight": model.edges.values(),
    }
    measures = {name: sorted(values) for name, values in measures.items()}
    actual = rows(approx_size_quantiles(spark, folder))
    assert [row[:2] for row in actual] == list(
        product(sorted(measures), (500, 900, 990, 999))
    )
    for measure, permille, n, estimate in actual:
        assert n == len(measures[measure])
        ranks = [
            rank for rank, value in enumerate(measures[measure], 1) if value == estimate
        ]
        assert min(abs(rank - n * permille / 1000) for rank in ranks) <= 0.0005 * n + 1


def test_similar_tracks_have_exact_scores_and_high_recall(spark, folder):
    model = archive_model(folder)
    item_counts = Counter(item for basket in model.baskets.values() for item in basket)
    pair_counts = Counter(
        pair
        for basket in model.baskets.values()
        for pair in combinations(
            sorted(item for item in basket if item_counts[item] >= 5), 2
        )
    )
    expected = {
        (*sorted([model.uris[a], model.uris[b]]), n, jaccard)
        for (a, b), n in pair_counts.items()
        if (jaccard := n / (item_counts[a] + item_counts[b] - n)) >= 0.4
    }
    actual = rows(approx_similar_tracks(spark, folder))
    assert (
        expected
        and set(actual) <= expected
        and len(set(actual)) == len(actual) >= 0.95 * len(expected)
    )
