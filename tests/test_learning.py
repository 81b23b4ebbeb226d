"""Evaluate trained models on held-out playlists or tracks."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from segue.jobs.training import train_reranker
from segue.models import distance_weights
from segue.models.distance_weights import fit_mixture
from segue.models.factors import fit_factors, recommend_by_factors
from segue.queries import learning
from segue.queries.inputs import archive, load_challenge_requests
from segue.sources.store import Store
from segue.sources.tables import read_table
from tests.brute_force import archive_model, recommend_items, mean_ndcg
from tests.support import collect_ranked_lists, read_records, rows, settings


def collect_embeddings(spark, data_dir) -> np.ndarray:
    model = archive_model(data_dir)
    actual = rows(
        learning.track_embeddings(spark, data_dir), "track_id", "track_uri", "embedding"
    )
    assert [row[:2] for row in actual] == list(
        enumerate(uri for uri in model.uris if model.freq[uri] >= 5)
    )
    vectors = np.array([row[2] for row in actual])
    assert vectors.shape[1] == 32 and np.linalg.norm(vectors, axis=1) == pytest.approx(
        1, abs=1e-5
    )
    return vectors


def test_tracks_without_edges_get_embeddings(spark, odd_dir):
    assert archive_model(odd_dir).ids["never placed"] < len(
        collect_embeddings(spark, odd_dir)
    )


def test_consecutive_tracks_have_similar_embeddings(spark, sample_dir):
    vectors = collect_embeddings(spark, sample_dir)
    model = archive_model(sample_dir)
    cosines = vectors @ vectors.T
    top_k_hits = [
        (cosines[a] >= cosines[a, b]).sum() - 1 <= 50
        for challenge in read_records(sample_dir, "challenge_playlists")
        for a, b in pairwise(model.seeds(challenge["tracks"]))
        if a != b and max(a, b) < len(vectors)
    ]
    assert np.mean(top_k_hits) > 0.25


def collect_factor_recommendations(spark, data_dir) -> tuple[dict, dict]:
    """Validate the factor model's recommendations and return them with a popularity baseline."""
    model = archive_model(data_dir)
    predicted = collect_ranked_lists(
        learning.factor_recommendations(spark, data_dir), "pid", "rank", "track_uri"
    )
    baseline = {}
    for challenge in read_records(data_dir, "challenge_playlists"):
        pid, shown = challenge["pid"], model.shown(challenge["tracks"])
        eligible = [uri for item, uri in enumerate(model.uris) if item not in shown]
        baseline[pid] = eligible[:500]
        assert (
            len(predicted[pid])
            == len(set(predicted[pid]) & set(eligible))
            == len(baseline[pid])
        )
        assert shown or predicted[pid] == baseline[pid]
    return predicted, baseline


def test_factor_recommendations_are_limited_to_eligible_tracks(spark, odd_dir):
    predicted, _ = collect_factor_recommendations(spark, odd_dir)
    assert max(map(len, predicted.values())) == len(archive_model(odd_dir).ids)


def test_factor_model_outperforms_popularity_baseline(spark, sample_dir):
    predicted, baseline = collect_factor_recommendations(spark, sample_dir)
    assert mean_ndcg(predicted, sample_dir) > 1.25 * mean_ndcg(baseline, sample_dir)


def test_ann_search_reaches_90_percent_recall_per_request_on_trained_factors(
    spark, sample_dir
):
    corpus = archive(spark, sample_dir, ordered=False)
    requests = load_challenge_requests(spark, sample_dir, corpus)
    items, users = fit_factors(corpus, requests)
    approximate = collect_ranked_lists(
        recommend_by_factors(requests, items, users), "request_id", "rank", "item_id"
    )
    vectors = np.array([vector for _, vector in rows(items)])
    shown = dict(rows(requests, "request_id", "shown"))
    for request_id, vector in rows(users):
        exact = [
            item
            for item in np.argsort(-vectors @ vector)
            if item not in shown[request_id]
        ][:500]
        assert len(set(exact) & set(approximate[request_id])) >= 450


def test_ann_search_over_a_third_of_items_returns_exact_top_k(spark):
    rng = np.random.default_rng(3)
    items = (rng.normal(size=(200, 4)) * rng.random((200, 1)) ** 2).astype("float32")
    users = rng.normal(size=(15, 4)).astype("float32")
    scores = users @ items.T
    shown = np.argsort(-scores)[:, ::3][:, :4].tolist()
    ranked = recommend_by_factors(
        spark.createDataFrame(
            list(enumerate(shown)), "request_id bigint, shown array<int>"
        ),
        spark.createDataFrame(
            list(enumerate(items.tolist())), "item_id int, features array<float>"
        ),
        spark.createDataFrame(
            list(enumerate(users.tolist())), "request_id bigint, features array<float>"
        ),
        length=6,
        effort=10,
    )
    assert collect_ranked_lists(ranked, "request_id", "rank", "item_id") == {
        user: [item for item in np.argsort(-user_scores) if item not in shown[user]][:6]
        for user, user_scores in enumerate(scores)
    }


def test_reranking_improves_ndcg_on_held_out_tracks(spark, sample_dir):
    model = archive_model(sample_dir)
    result = learning.learned_reranker(spark, sample_dir)
    before, after = (
        collect_ranked_lists(result, "pid", rank_col, "track_uri")
        for rank_col in ("base_rank", "rank")
    )
    for challenge in read_records(sample_dir, "challenge_playlists"):
        picks = recommend_items(
            model.seeds(challenge["tracks"]) or range(5), model.followers, range(1000)
        )
        assert before[challenge["pid"]] == [model.uris[item] for item in picks]
    assert mean_ndcg(after, sample_dir) > 1.02 * mean_ndcg(before, sample_dir)


def test_reranker_has_no_label_leakage(spark, odd_dir, tmp_path):
    corpus = archive(spark, odd_dir)
    requests = load_challenge_requests(spark, odd_dir, corpus)
    withheld = read_table(spark, odd_dir, "withheld_tracks")
    with_all_labels, with_odd_labels = (
        train_reranker(corpus, requests, labels, str(tmp_path)).select(
            "request_id", "base_rank", "rank"
        )
        for labels in (withheld, withheld.where("pid % 2 != 0"))
    )
    assert rows(with_all_labels.where("request_id % 2 = 0")) == rows(
        with_odd_labels.where("request_id % 2 = 0")
    )
    assert {
        pid % 2 for pid, _, _ in rows(with_odd_labels.where("rank != base_rank"))
    } == {0}
    [model_path] = Store(spark, str(tmp_path)).folders("reranker.fold-0")
    assert LogisticRegressionModel.load(model_path).coefficients.norm(2) > 0


def collect_clusters(spark, data_dir) -> tuple[list[tuple], float]:
    """Validate centroid similarities and return the assignments and the single-cluster baseline."""
    model = archive_model(data_dir, "artist")
    assignments = rows(learning.playlist_taste_clusters(spark, data_dir))
    assert [row[:2] for row in assignments] == sorted(
        (pid, len(artists)) for pid, artists in model.baskets.items()
    )
    vectors = np.zeros((len(assignments), len(model.ids)))
    for vector, (pid, n_artists, _, _) in zip(vectors, assignments):
        vector[list(model.baskets[pid])] = n_artists**-0.5
    labels = np.array([row[2] for row in assignments])
    centroids = np.array([vectors[labels == label].sum(axis=0) for label in range(20)])[
        labels
    ]
    cosines = (vectors * centroids).sum(axis=1) / np.linalg.norm(centroids, axis=1)
    assert [row[3] for row in assignments] == pytest.approx(cosines, abs=1e-9)
    return assignments, np.linalg.norm(vectors.mean(axis=0))


def test_cluster_similarity_exceeds_single_cluster_baseline(spark, sample_dir):
    assignments, baseline_similarity = collect_clusters(spark, sample_dir)
    assert np.mean([row[3] for row in assignments]) > 1.75 * baseline_similarity


def test_clusters_do_not_depend_on_partitioning(spark, odd_dir):
    expected, _ = collect_clusters(spark, odd_dir)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual, _ = collect_clusters(spark, odd_dir)
    assert [row[:3] for row in expected] == [row[:3] for row in actual]


def reference_em_weights(likelihoods: np.ndarray) -> np.ndarray:
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(20_000):
        weights *= likelihoods.T @ (1 / (likelihoods @ weights)) / len(likelihoods)
    return weights


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_distance_weights_maximize_likelihood(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    model = archive_model(data_dir)
    distances = range(1, 5)
    pair_counts = Counter(
        (d, a, b)
        for items in model.sequences.values()
        for d in distances
        for a, b in zip(items, items[d:])
    )
    totals = Counter(pair[:2] for pair in pair_counts.elements())
    likelihoods = [
        [model.freq[model.uris[b]] / model.freq.total()]
        + [
            pair_counts[d, seeds[pos - d], b] / (totals[d, seeds[pos - d]] or 1)
            for d in distances
        ]
        for seeds in (
            model.seeds(row["tracks"])
            for row in read_records(data_dir, "challenge_playlists")
        )
        for pos, b in enumerate(seeds[4:], 4)
    ]
    weights = reference_em_weights(np.array(likelihoods))
    assert rows(learning.learned_distance_weights(spark, data_dir)) == [
        (distance, pytest.approx(weight, abs=0.002), len(likelihoods))
        for distance, weight in enumerate(weights)
    ]


def test_dominated_mixture_components_get_zero_weight(spark):
    likelihoods = np.array([[1e-6, 0.5, 0.2, 0.0]] * 97 + [[1e-6, 0.0, 0.0, 0.0]] * 3)
    df = spark.createDataFrame(
        pa.table(list(likelihoods.T), names=["p0", "p1", "p2", "p3"])
    )
    assert fit_mixture(df) == pytest.approx([0.03, 0.97, 0, 0], abs=0.001)


def test_fit_mixture_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(distance_weights, "MOST_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_mixture(
            spark.createDataFrame(
                [(0.9, 0.1), (0.8, 0.1), (0.1, 0.5)], "p0 double, p1 double"
            )
        )
