from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segue.kernels.turns import FROM_POOL, Rules, pick_round_robin
from segue.operators.profiles import seed_coverage
from segue.operators.recommender import recommend
from segue.operators.seeds import popular_pool, select_seed_window
from segue.queries.recommendations import recommend_random_walk
from segue.queries.seeds import cold_start_draws, shuffled_pools
from tests.brute_force import archive_model, recommend_items, rank_followers
from tests.support import read_records, rows

EDGE_SCHEMA = "src int, dst int, weight bigint"
REQUEST_SCHEMA = "request_id bigint, seeds array<int>"
PAIR_BATCH_RULES = Rules(window=2, batch=2, cold_seeds=2, pool_size=10)


def run_recommender(
    spark, graph: dict[int, str], seed_lists, n_items, rules
) -> list[list[int]]:
    edges = [
        (src, *map(int, edge.split(":")))
        for src, text in graph.items()
        for edge in text.split()
    ]
    requests = spark.createDataFrame(list(enumerate(seed_lists)), REQUEST_SCHEMA)
    recommendations = recommend(
        requests, spark.createDataFrame(edges, EDGE_SCHEMA), n_items, rules
    )
    return [picks for _, picks in rows(recommendations, "request_id", "picks")]


def test_recommendations_match_hand_computed_examples(spark):
    graph = {
        0: "1:4 3:4 0:3 4:3 5:2",
        1: "0:7 2:4 3:2 4:1",
        2: "0:4 3:3 4:2 5:1",
        3: "4:4 5:3",
        4: "5:4",
    }
    cases = {
        "one seed over two visits": ([1], [0, 2, 3, 4]),
        "the newest seed goes first": ([1, 3], [4, 5, 0, 2]),
        "no edges": ([5], [0, 1, 2, 3]),
        "the last batch is cut": ([4], [5, 0, 1, 2]),
        "cold-start seeds are not picked": ([], [2, 3, 4, 5]),
        "the pool runs out": ([0, 1, 2, 3, 4], [5]),
    }
    picks = run_recommender(
        spark,
        graph,
        [seeds for seeds, _ in cases.values()],
        6,
        replace(PAIR_BATCH_RULES, length=4),
    )
    assert dict(zip(cases, picks)) == {
        name: expected for name, (_, expected) in cases.items()
    }


def test_falls_back_to_pool_mid_list_and_visits_duplicate_seed_twice(spark):
    graph = {12: "20:3 21:2 22:1 23:0", 13: "30:3 31:2 32:1", 14: "40:3 41:2 42:1"}
    assert run_recommender(
        spark,
        graph,
        [[10, 11, 12, 13, 14], [12, 14, 14]],
        43,
        replace(PAIR_BATCH_RULES, length=10),
    ) == [
        [40, 41, 30, 31, 0, 1, 20, 21, 32, 42],
        [40, 41, 42, 20, 21, 22, 0, 1, 2, 3],
    ]


ITEM_IDS = st.integers(0, 25)
SMALL_INTS = st.integers(1, 4)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(ITEM_IDS, max_size=12),
    st.dictionaries(ITEM_IDS, st.lists(ITEM_IDS, unique=True)),
    st.lists(ITEM_IDS, unique=True),
    st.builds(
        Rules,
        length=st.integers(1, 30),
        window=SMALL_INTS,
        batch=SMALL_INTS,
        single_round=st.booleans(),
    ),
)
def test_round_robin_matches_reference(seeds, neighbors, pool, rules):
    picks, sources = pick_round_robin(seeds, neighbors, pool, rules)
    assert picks == recommend_items(seeds, neighbors, pool, rules)
    assert all(
        pick in (pool if seed == FROM_POOL else neighbors[seed])
        for pick, seed in zip(picks, sources)
    )
    assert (
        pick_round_robin(seeds, neighbors, pool, replace(rules, length=99))[0][
            : rules.length
        ]
        == picks
    )


@pytest.mark.parametrize(
    "rules",
    [Rules(4, 1, 2, 6), Rules(30, 3, 2, 25), Rules(5, 2, 3, single_round=True)],
    ids=["short lists", "long lists", "single visit"],
)
def test_pruning_long_requests_preserves_recommendations(spark, tight_limits, rules):
    rng = random.Random(rules.length)
    edges = {
        (rng.randrange(25), rng.randrange(45)): rng.randrange(1, 4) for _ in range(160)
    }
    isolated_seeds = [50, 51, 52]
    seed_lists = [
        padding
        + rng.choices(range(rng.choice([3, 20, 50])), k=rng.choice([0, 2, 9, 40, 150]))
        + padding
        for padding in [[], isolated_seeds] * 30
    ]
    requests = spark.createDataFrame(list(enumerate(seed_lists)), REQUEST_SCHEMA)
    matrix = spark.createDataFrame(
        [(*edge, weight) for edge, weight in edges.items()], EDGE_SCHEMA
    )
    pools = dict(
        rows(popular_pool(requests, min(rules.pool_size, 53), 5), "request_id", "pool")
    )
    expected = []
    for request_id, request_seeds in enumerate(seed_lists):
        seeds = request_seeds or pools[request_id][:5]
        picks, sources = pick_round_robin(
            seeds, rank_followers(edges), pools[request_id], rules
        )
        expected.append((request_id, seeds, picks, sources))
    assert (
        rows(
            recommend(requests, matrix, 53, rules, 5),
            "request_id",
            "seeds",
            "picks",
            "via",
        )
        == expected
    )


def test_rules_reject_zero_batch_size():
    with pytest.raises(ValueError, match="at least 1"):
        Rules(batch=0)


@pytest.mark.parametrize(
    ("which", "seeds"), [("recent", [9, 8]), ("head", [7, 8]), ("all", [7, 8, 9])]
)
def test_seed_windows(spark, which, seeds):
    requests = spark.sql("SELECT 1 AS request_id, array(7, 8, 9) AS seeds")
    assert rows(select_seed_window(requests, which, 2), "seed_order", "src") == list(
        enumerate(seeds, 1)
    )


def test_pool_permutations_are_uniform_and_deterministic_per_seed_and_request(spark):
    requests = spark.range(6000).toDF("request_id")
    pools = rows(popular_pool(requests, 4))
    permutation_counts = Counter(tuple(pool) for _, pool in pools)
    assert len(permutation_counts) == 24 and all(
        190 < n < 310 for n in permutation_counts.values()
    )
    assert (
        pools
        == rows(popular_pool(requests.repartition(3), 4))
        != rows(popular_pool(requests, 4, seed=1))
    )


def test_cold_start_requests_use_first_pool_items_as_seeds(spark, odd_dir):
    pools = dict(rows(shuffled_pools(spark, odd_dir), "line_no", "pool"))
    assert all(
        sorted(pool) == list(range(len(archive_model(odd_dir).ids)))
        for pool in pools.values()
    )
    assert rows(cold_start_draws(spark, odd_dir)) == sorted(
        (line["line_no"], seed_no, line["pid"], track_id)
        for line in read_records(odd_dir, "request_lines")
        if not line["track_ids"]
        for seed_no, track_id in enumerate(pools[line["line_no"]][:5], 1)
    )


def test_seed_coverage_is_exact_with_and_without_shortfall(spark):
    edges = spark.sql(
        "SELECT * FROM VALUES (0, 1), (0, 2), (0, 3), (0, 4), (1, 2), (1, 5) AS e(src, dst)"
    )
    requests = spark.createDataFrame(
        list(enumerate([[0], [0, 2, 3], [0, 1, 2, 0], [9], []])), REQUEST_SCHEMA
    )
    coverage = seed_coverage(requests, edges, length=3)
    assert rows(coverage, "request_id", "n_seeds", "n_dead_ends", "shortfall") == [
        (0, 1, 0, 0),
        (1, 3, 2, 1),
        (2, 3, 1, 0),
        (3, 1, 1, 3),
        (4, 0, 0, 3),
    ]


def test_random_walk_scores_equal_expected_visit_counts(spark, odd_dir):
    model = archive_model(odd_dir)
    expected = Counter()
    for challenge in read_records(odd_dir, "challenge_playlists"):
        seeds = set(model.seeds(challenge["tracks"]))
        probs = {seed: 1 / len(seeds) for seed in seeds}
        for _ in range(3):
            next_probs = Counter()
            for src, mass in probs.items():
                neighbors = model.followers.get(src, [])[:10]
                for dst in neighbors:
                    next_probs[dst] += (
                        mass
                        * model.edges[src, dst]
                        / sum(model.edges[src, d] for d in neighbors)
                    )
            probs = next_probs
            expected.update(
                {
                    (challenge["pid"], dst): next_probs[dst]
                    for dst in next_probs.keys() - seeds
                }
            )
    ranked = rows(recommend_random_walk(spark, odd_dir))
    assert {(pid, track): score for pid, _, track, score in ranked} == pytest.approx(
        expected
    )
    assert ranked == sorted(ranked, key=lambda row: (row[0], -row[3]))
