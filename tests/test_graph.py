from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from segue.graph.communities import detect_communities
from segue.graph.connectivity import connected_components, compute_hops_from_pool
from segue.graph.pagerank import pagerank
from segue.plans.limits import BROADCAST_BYTES, TASK_EDGES
from segue.plans.staging import stage
from segue.queries.graph import artist_communities, track_pagerank
from tests.brute_force import archive_model
from tests.support import rows, settings


def create_graph(spark, edge_list, n_items):
    edges = spark.createDataFrame(
        [(*edge, 1) for edge in edge_list], "src int, dst int, weight bigint"
    )
    return edges, stage(spark.range(n_items).selectExpr("int(id) AS item_id"))


def test_pagerank_is_within_one_percent_of_exact_solution(spark, odd_dir):
    model = archive_model(odd_dir)
    n = len(model.ids)
    weights = np.zeros((n, n))
    for (src, dst), weight in model.edges.items():
        weights[dst, src] = weight
    exact = np.linalg.solve(
        np.eye(n) - 0.85 * weights / np.maximum(weights.sum(axis=0), 1), np.ones(n)
    )
    ids, uris, scores = zip(*rows(track_pagerank(spark, odd_dir)))
    assert (list(ids), list(uris)) == (list(range(n)), model.uris)
    assert scores == pytest.approx(exact / exact.sum(), rel=0.01)
    assert sum(scores) == pytest.approx(1, abs=1e-9)


def test_scores_within_broadcast_limit_are_not_broadcast_every_iteration(
    spark, monkeypatch
):
    edges, items = create_graph(
        spark, [(a, b) for a in range(29) for b in range(30) if a * b % 7 < 3], 31
    )
    expected = [
        (item, pytest.approx(score, rel=1e-12))
        for item, score in rows(pagerank(edges, items))
    ]
    broadcasts = []
    monkeypatch.setattr(F, "broadcast", lambda df: broadcasts.append(df.columns) or df)
    with settings(spark, {BROADCAST_BYTES.key: 2000}):
        assert rows(pagerank(edges, items)) == expected
    assert broadcasts == []


def test_connected_components_handles_long_chains(spark):
    chain = [(7 * step + 3) % 40 for step in range(40)]
    edge_list = [*pairwise(chain), (42, 41), (43, 43)]
    with settings(spark, {TASK_EDGES.key: 4}):
        actual = rows(connected_components(*create_graph(spark, edge_list, 44)))
    assert actual == [
        *((i, 0, 40) for i in range(40)),
        (40, 40, 1),
        (41, 41, 2),
        (42, 41, 2),
        (43, 43, 1),
    ]


@pytest.mark.parametrize(
    "task_edges", [0, 100], ids=["joins only", "finished in one task"]
)
def test_hops_use_shortest_path_and_break_ties_by_lowest_source_id(spark, task_edges):
    edge_list = [
        (1, 2),
        (0, 3),
        (3, 2),
        (2, 4),
        (3, 4),
        (4, 5),
        (5, 3),
        (5, 0),
        (6, 5),
        (6, 7),
        (2, 8),
    ]
    with settings(spark, {TASK_EDGES.key: task_edges}):
        actual = {
            item: rest
            for item, *rest in rows(
                compute_hops_from_pool(*create_graph(spark, edge_list, 9), pool_size=2)
            )
        }
    unreachable = dict.fromkeys([6, 7], [None, None])
    assert actual == {
        0: [0, 0],
        1: [0, 1],
        2: [1, 1],
        3: [1, 0],
        4: [2, 0],
        5: [3, 0],
        8: [2, 1],
        **unreachable,
    }


def test_loosely_connected_cliques_form_separate_communities(spark):
    cliques = [range(0, 12, 3), range(1, 12, 3), range(2, 12, 3)]
    edge_list = [
        *(edge for clique in cliques for edge in combinations(clique, 2)),
        (9, 10),
        (13, 12),
        (14, 14),
    ]
    actual = rows(
        detect_communities(*create_graph(spark, edge_list, 16)), "item_id", "group_id"
    )
    assert [group_id for _, group_id in actual] == [0, 1, 2] * 4 + [12, 12, 14, 15]


def test_artist_communities_have_high_modularity(spark, sample_dir):
    model = archive_model(sample_dir, "artist")
    community = dict(
        rows(artist_communities(spark, sample_dir), "artist_id", "community_id")
    )
    assert len(community) == len(model.ids)
    assert all(
        community[label] == label <= artist for artist, label in community.items()
    )
    internal_weight, volumes = 0, Counter()
    for (src, dst), weight in model.edges.items():
        if src != dst:
            internal_weight += 2 * weight * (community[src] == community[dst])
            volumes[community[src]] += weight
            volumes[community[dst]] += weight
    total_volume = volumes.total()
    assert (
        internal_weight / total_volume
        - sum((volume / total_volume) ** 2 for volume in volumes.values())
        > 0.35
    )
