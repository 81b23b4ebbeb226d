"""Test that work is not recomputed, quadratic in group size or proportional to the full history."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from segue.kernels.turns import TruncatedFollowersError, Rules, pick_round_robin
from segue.models.factors import choose_cells, fit_factors, assign_item_cells
from segue.operators import recommender
from segue.operators.baskets import generate_candidate_pairs, find_similar_items
from segue.operators.corpus import fit_corpus
from segue.operators.vocabulary import build_vocabulary, decode_edges, encode_items
from segue.plans.limits import BROADCAST_BYTES
from segue.plans.staging import stage
from tests.brute_force import recommend_items, rank_followers
from tests.support import rows, settings


def counted(df):
    """Return an instrumented ``df`` and an accumulator that counts the rows computed from it."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def count_scanned_rows(df) -> int:
    """Execute ``df`` and return the row count of its first plan leaf, which must be a file scan."""
    df.collect()
    scan = (
        df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("has_head", [True, False], ids=["popular head", "salted"])
def test_input_is_computed_once_above_broadcast_limit(spark, has_head):
    vocabulary = build_vocabulary(
        spark.range(100, 200).selectExpr("string(id) AS item_uri")
    )
    edges, row_counter = counted(
        spark.range(300).selectExpr("int(id % 100) AS src", "int(id DIV 3) AS dst")
    )
    uris = spark.createDataFrame(
        [(None,), ("0",), ("100",), ("199",)], "item_uri string"
    )
    with settings(
        spark, {BROADCAST_BYTES.key: vocabulary.n_bytes - 1 if has_head else -1}
    ):
        decoded = rows(decode_edges(edges, vocabulary), "src_uri", "dst_uri")
        encoded = rows(encode_items(uris, vocabulary, on_unknown="null"))
    assert decoded == sorted(
        (str(100 + n % 100), str(100 + n // 3)) for n in range(300)
    )
    assert encoded == [(None, None), ("0", None), ("100", 0), ("199", 99)]
    assert row_counter.value == 300


@given(
    st.lists(st.integers(0, 20), max_size=12),
    st.dictionaries(st.integers(0, 20), st.lists(st.integers(0, 20), unique=True)),
    st.builds(
        Rules,
        length=st.integers(1, 12),
        window=st.integers(1, 3),
        batch=st.integers(1, 3),
    ),
    st.integers(1, 8),
)
def test_truncated_neighbor_lists_match_reference_or_raise(
    seeds, neighbors, rules, limit
):
    fetched = {
        seed: neighbors.get(seed, [])[:limit]
        for seed in seeds[: rules.window] + seeds[-rules.window :]
    }
    try:
        picks, _ = pick_round_robin(seeds, fetched, range(10), rules, limit)
    except TruncatedFollowersError:
        return
    assert picks == recommend_items(seeds, neighbors, range(10), rules)


def test_interior_seeds_are_fetched_only_for_incomplete_requests(spark, monkeypatch):
    fetch_calls = []
    original_fetch = recommender.follower_lists

    def fetch_spy(edges, depth):
        fetch_calls.append(({src for (src,) in rows(edges, "src")}, depth))
        return original_fetch(edges, depth)

    monkeypatch.setattr(recommender, "follower_lists", fetch_spy)
    edges = {(src, 5000 + step): 1 for src in range(3000) for step in range(3)}
    seed_lists = [list(range(3000)), [9000, 7, 9001]]
    rules = Rules(length=3, window=1, batch=3, pool_size=1)
    recommendations = recommender.recommend(
        spark.createDataFrame(
            list(enumerate(seed_lists)), "request_id bigint, seeds array<int>"
        ),
        spark.createDataFrame(
            [(*edge, 1) for edge in edges], "src int, dst int, weight bigint"
        ),
        10_000,
        rules,
    )
    expected = [
        recommend_items(seeds, rank_followers(edges), [0], rules)
        for seeds in seed_lists
    ]
    assert rows(recommendations, "request_id", "picks") == list(enumerate(expected))
    assert fetch_calls == [({0, 2999}, 3 + recommender.SKIPPED_SEEDS), ({7}, 6)]


def create_duplicate_and_unique_playlists(
    spark, n_tracks: int, n_copies: int, n_unique: int
):
    pid_expr = f"explode(concat(sequence(-1L, -{n_copies}), sequence({n_unique} * id, {n_unique} * (id + 1) - 1)))"
    return spark.range(n_tracks).selectExpr("int(id) AS item_id", f"{pid_expr} AS pid")


@pytest.mark.parametrize("n_copies", [2, 3])
def test_large_duplicate_playlists_generate_few_candidate_pairs(spark, n_copies):
    memberships = create_duplicate_and_unique_playlists(
        spark, 8000, n_copies, 3
    ).selectExpr("*", f"{n_copies + 3}L AS n")
    assert generate_candidate_pairs(stage(memberships), 20, 0.4, 5).count() < 8000


def test_tracks_sharing_one_playlist_generate_few_candidate_pairs(spark):
    pid_expr = (
        "explode(array_append(sequence(4 * id, 4 * id + 3), -1 - id DIV 100)) AS pid"
    )
    memberships = spark.range(2000).selectExpr(
        "int(id) AS item_id", pid_expr, "5L AS n"
    )
    assert generate_candidate_pairs(stage(memberships), 83, 0.4, 5).count() < 500


def test_large_bucket_of_similar_tracks_returns_all_pairs(spark):
    assert (
        find_similar_items(
            create_duplicate_and_unique_playlists(spark, 150, 3, 2)
        ).count()
        == 150 * 149 // 2
    )


def test_pid_hash_collisions_do_not_merge_playlists_in_training(spark):
    pids = spark.range(300_000).selectExpr("xxhash64(id) AS pid")
    collisions = (
        pids.groupBy(F.hash("pid"))
        .agg(collect_list("pid").alias("pids"))
        .where("size(pids) = 2")
    )
    first_pid, second_pid = collisions.first().pids
    entries = [
        (first_pid, 0, "a"),
        (first_pid, 1, "b"),
        (second_pid, 0, "c"),
        (second_pid, 1, "d"),
    ]
    corpus = fit_corpus(
        spark.createDataFrame(entries, "pid bigint, pos bigint, track_uri string")
    )
    empty_requests = spark.createDataFrame([], "request_id bigint, shown array<int>")
    a, b, c, _ = (
        np.array(vector)
        for _, vector in rows(fit_factors(corpus, empty_requests, 2, 3)[0])
    )
    assert abs(a @ c) < 0.9 * (a @ b)


def test_items_scored_per_request_stay_bounded_as_catalog_grows(spark):
    rng = np.random.default_rng(0)

    def create_vectors(id_col: str, n: int):
        features = (rng.normal(size=(n, 8)) * rng.random((n, 1))).astype("float32")
        return spark.createDataFrame(
            pa.table({id_col: np.arange(n, dtype="int32"), "features": list(features)})
        )

    requests = create_vectors("request_id", 20).selectExpr("*", "array(0) AS shown")
    for n_items in (2000, 50_000):
        items = assign_item_cells(create_vectors("item_id", n_items))
        cell_sizes = dict(rows(items.table.groupBy("cell").count()))
        scored_counts = [
            sum(map(cell_sizes.get, cells))
            for (cells,) in rows(choose_cells(requests, items, 300), "cells")
        ]
        assert (
            sum(cell_sizes.values()) == n_items
            and 300 < min(scored_counts) <= max(scored_counts) < 500
        )
