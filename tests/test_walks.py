"""Test block-based random walks on a synthetic graph."""

from __future__ import annotations

import pytest

from segue.operators.alternatives import recommend_by_random_walk
from segue.plans.limits import BLOCK_IDS, REQUEST_SEEDS
from tests.support import rows, settings, count_shuffled_rows


def test_block_random_walk_avoids_shuffling_state_and_matches_join_results(spark):
    endpoints = spark.range(2000).selectExpr(
        "int(id % 200) AS src", "int(pmod(xxhash64(id), 220)) AS dst"
    )
    edges = endpoints.distinct().selectExpr("*", "1L + (src + dst) % 5 AS weight")
    requests = spark.range(220).selectExpr(
        "id AS request_id", "slice(array(int(id), 7, 219, 7), 1, int(id % 5)) AS seeds"
    )
    results = []

    def run_random_walk() -> None:
        results.append(
            rows(
                recommend_by_random_walk(requests, edges),
                "request_id",
                "item_id",
                "score",
            )
        )

    assert count_shuffled_rows(spark, run_random_walk) < len(results[0]) / 2
    with settings(spark, {REQUEST_SEEDS.key: 1, BLOCK_IDS.key: 2000}):
        run_random_walk()
    block_rows, join_rows = results
    assert [row[:2] for row in block_rows] == [row[:2] for row in join_rows]
    assert [row[2] for row in block_rows] == pytest.approx(
        [row[2] for row in join_rows], rel=1e-12
    )
