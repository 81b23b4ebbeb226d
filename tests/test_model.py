"""Test IDs, sequences and edges of a small corpus against hand-computed values."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from segue.operators.corpus import fit_corpus
from segue.operators.dictionary import build_lookup_maps
from segue.operators.entries import group_stats, select_entity, union_batches
from segue.operators.neighbors import prune_edges_by_source, top_neighbors
from segue.operators.sequences import assign_shards, build_sequences
from segue.operators.vocabulary import decode_items, encode_items
from segue.plans.limits import BROADCAST_BYTES
from segue.plans.staging import checkpoint
from segue.queries.matrix import strongest_followers, track_cooccurrence
from segue.sources.tables import ENTRY_SCHEMA
from tests.support import get_executed_plan, playlist, rows, settings


@pytest.fixture(scope="module")
def corpus(spark):
    playlists = [
        playlist(0, "a b c d e f"),
        playlist(1, "c@9 c@0 a@5"),
        playlist(2, ""),
        playlist(3, "b"),
    ]
    names = {"a": "Intro", "d": "Intro", "b": ""}
    entries = [
        {"pid": record["pid"], **track, "track_name": names.get(track["track_uri"])}
        for record in playlists
        for track in record["tracks"]
    ]
    return fit_corpus(
        checkpoint(spark.createDataFrame(entries, f"pid bigint, {ENTRY_SCHEMA}"))
    )


def test_ids_are_ordered_by_frequency_then_uri(corpus):
    assert rows(corpus.vocabulary.table, "item_id", "item_uri", "freq") == list(
        zip(range(6), "cabdef", [3, 2, 2, 1, 1, 1])
    )


def test_shards_are_assigned_by_row_number_not_pid(corpus):
    assert rows(assign_shards(build_sequences(corpus.places), 2)) == [
        (0, [1, 2, 0, 3, 4, 5], "pp.slice.0-1"),
        (1, [0, 1, 0], "pp.slice.0-1"),
        (3, [2], "pp.slice.2-3"),
    ]


def test_neighbors_are_ranked_by_weight_then_id(corpus):
    neighbors = {}
    for src, _, dst, weight in rows(
        top_neighbors(corpus.edges(), 9), "src", "rank", "dst", "weight"
    ):
        neighbors[src] = f"{neighbors.get(src, '')} {dst}:{weight}".strip()
    assert neighbors == {
        0: "1:4 3:4 0:3 4:3 5:2",
        1: "0:7 2:4 3:2 4:1",
        2: "0:4 3:3 4:2 5:1",
        3: "4:4 5:3",
        4: "5:4",
    }


def test_distance_weights_determine_window_size(corpus):
    assert rows(corpus.edges([0, 7])) == [
        (0, 0, 7),
        (0, 4, 7),
        (1, 0, 7),
        (2, 3, 7),
        (3, 5, 7),
    ]
    with pytest.raises(ValueError, match="at least one distance"):
        corpus.edges([])


def test_large_vocabulary_broadcasts_only_most_frequent_items(spark, corpus):
    expected = rows(corpus.encoded())
    broadcast_limit = corpus.vocabulary.n_bytes - 1
    with settings(
        spark,
        {
            BROADCAST_BYTES.key: broadcast_limit,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        encoded = corpus.encoded()
        assert "BroadcastHashJoin" in get_executed_plan(
            encoded
        ) and "SortMergeJoin" in get_executed_plan(encoded)
        assert rows(encoded) == expected


def test_duplicate_title_maps_to_max_id(corpus):
    maps = build_lookup_maps(corpus.dictionary(), corpus.vocabulary)
    assert rows(maps.where("kind = 'title2index'"), "map_key", "map_value") == [
        ("", "2"),
        ("Intro", "3"),
    ]


def test_encode_items_applies_on_unknown_policy(spark, corpus):
    items = spark.sql("SELECT * FROM VALUES ('a'), ('zz'), (NULL) AS items(item_uri)")
    assert rows(encode_items(items, corpus.vocabulary, on_unknown="drop")) == [("a", 1)]
    assert rows(encode_items(items, corpus.vocabulary, on_unknown="null")) == [
        (None, None),
        ("a", 1),
        ("zz", None),
    ]
    with pytest.raises(PySparkException, match="lacks the item_uri zz"):
        encode_items(items, corpus.vocabulary).collect()


def test_decode_items_raises_on_unknown_id(spark, corpus):
    with pytest.raises(PySparkException, match="lacks the item_id 99"):
        decode_items(spark.sql("SELECT 99 AS item_id"), corpus.vocabulary).collect()


def test_group_stats_counts_null_as_a_value_and_orders_groups(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (2, 'x'), (2, 'x'), (2, NULL), (1, 'y'), (9, 'z') AS t(g, v)"
    )
    assert group_stats(df, ["v"], ["g"], "g < 9").collect() == [(1, 1, 1), (2, 3, 2)]
    assert group_stats(df, ["v"], ["g"], col("g") > 1, distinct=False).collect() == [
        (2, 3),
        (9, 1),
    ]
    assert group_stats(df, ["g", "v"], []).collect() == [(5, 4)]


def test_rejects_invalid_arguments(corpus):
    with pytest.raises(ValueError, match="Unknown entity"):
        select_entity(corpus.entries, "genre")
    with pytest.raises(ValueError, match="no batch"):
        union_batches()


def test_cooccurrence_uses_two_shuffles_and_reads_three_columns(spark, odd_dir):
    plan = get_executed_plan(track_cooccurrence(spark, odd_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_sum" in plan
    assert "ReadSchema: struct<pid:bigint,pos:bigint,track_uri:string>" in plan


def test_source_filter_is_pushed_below_aggregation(spark, corpus):
    plan = get_executed_plan(
        top_neighbors(
            prune_edges_by_source(corpus.edges(), spark.sql("SELECT 1 AS src"), 1), 5
        )
    )
    assert plan.index("partial_sum") < plan.index("LeftSemi")


def test_neighbor_limit_is_applied_before_shuffle(spark, odd_dir):
    assert "100, Partial" in get_executed_plan(strongest_followers(spark, odd_dir))
