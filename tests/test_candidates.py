"""Tests for reranker candidate generation on synthetic playlists."""

from __future__ import annotations

import pytest

from segue.jobs.training import train_reranker
from segue.models.reranker import build_candidate_features
from segue.operators.corpus import fit_corpus
from segue.plans.limits import REQUEST_SEEDS
from tests.support import rows, settings, count_shuffled_rows


@pytest.fixture(scope="module")
def corpus(spark):
    entries = spark.range(600).selectExpr(
        "id DIV 20 AS pid",
        "id AS pos",
        "string(1000 + id) AS track_uri",
        "string(id % 2) AS artist_uri",
        "string(id % 6) AS album_uri",
    )
    return fit_corpus(entries)


def test_training_does_not_shuffle_one_row_per_candidate(spark, corpus, tmp_path):
    requests = spark.range(200).selectExpr(
        "id AS request_id", "array(int(id)) AS seeds"
    )
    withheld = spark.createDataFrame([(0, "unknown")], "pid bigint, track_uri string")

    def train() -> None:
        assert (
            len(train_reranker(corpus, requests, withheld, str(tmp_path)).toArrow())
            == 200 * 500
        )

    assert count_shuffled_rows(spark, train) < 200 * 500 / 4


def test_features_are_summed_across_chunks_of_long_request(spark, corpus):
    seeds = [0, 1, 2, 6, 19]
    requests = spark.createDataFrame(
        [(1, [*seeds, 1])], "request_id bigint, seeds array<int>"
    )
    weights = {(src, dst): weight for src, dst, weight in rows(corpus.edges())}
    with settings(spark, {REQUEST_SEEDS.key: 2}):
        [features] = build_candidate_features(corpus, requests).collect()
    assert (features.n_seeds, len(features.picks)) == (5, 500)
    assert features.affinity == [
        sum(weights.get((seed, pick), 0) for seed in seeds) for pick in features.picks
    ]
    assert features.n_linked == [
        sum((seed, pick) in weights for seed in seeds) for pick in features.picks
    ]
    assert features.n_same_artist == [
        sum(seed % 2 == pick % 2 for seed in seeds) for pick in features.picks
    ]
    assert features.n_same_album == [
        sum(seed % 6 == pick % 6 for seed in seeds) for pick in features.picks
    ]
