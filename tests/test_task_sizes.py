"""Check that aggregation task sizes stay bounded as the archive grows, using synthetic playlists."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from segue.jobs import maintenance
from segue.jobs.build import build_from_corpus, save_edges, save_vocabulary
from segue.kernels.turns import Rules
from segue.models import distance_weights
from segue.operators import alternatives, recommender
from segue.operators.cooccurrence import add_association_metrics
from segue.operators.corpus import fit_corpus
from segue.operators.neighbors import prefilter_top_edges, top_neighbors
from segue.operators.sequences import find_frequent_ngrams
from segue.operators.vocabulary import decode_edges
from segue.plans.limits import BROADCAST_BYTES, GROUP_ROWS, REQUEST_SEEDS, TASK_ROWS
from segue.plans.staging import checkpoint
from segue.sources.matrix import SavedMatrix
from segue.sources.tables import SCHEMAS
from tests.support import sort_rows, rows, settings

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
SMALL_TASK_CONF = {
    TASK_ROWS.key: 1000,
    GROUP_ROWS.key: 100,
    BROADCAST_BYTES.key: 40_000,
}


def create_corpus(spark):
    """Create a 3000-entry corpus: one playlist of 200, the rest of 20. The last 500 tracks repeat the first 500."""
    track_uri_expr = "string(pmod(xxhash64(id % 2500), 500)) AS track_uri"
    return fit_corpus(
        spark.range(3000).selectExpr(
            "greatest(id DIV 20, 9) AS pid", "id AS pos", track_uri_expr
        )
    )


def max_partition_rows(df) -> int:
    return max(n for _, n in rows(df.groupBy(spark_partition_id()).count()))


def test_ngram_counting_bounds_partition_size(spark):
    expected = rows(find_frequent_ngrams(create_corpus(spark).places, min_playlists=1))
    with settings(spark, SMALL_TASK_CONF):
        ngrams = find_frequent_ngrams(create_corpus(spark).places, min_playlists=1)
        assert rows(ngrams) == expected
        assert max_partition_rows(ngrams) <= 1100


def test_pair_counting_by_distance_bounds_partition_size(spark, monkeypatch):
    requests = spark.range(1).selectExpr(
        "id AS request_id", "sequence(0, 300) AS seeds"
    )
    expected = rows(
        distance_weights.compute_component_probabilities(
            create_corpus(spark), requests, 4
        )
    )
    staged_tables = []
    original_stage = distance_weights.stage
    monkeypatch.setattr(
        distance_weights,
        "stage",
        lambda df: staged_tables.append(original_stage(df)) or staged_tables[-1],
    )
    with settings(spark, SMALL_TASK_CONF):
        assert (
            rows(
                distance_weights.compute_component_probabilities(
                    create_corpus(spark), requests, 4
                )
            )
            == expected
        )
    [pair_counts] = [
        staged.table for staged in staged_tables if "n" in staged.table.columns
    ]
    assert max_partition_rows(pair_counts) <= 1100


def test_edge_aggregation_bounds_partition_size(spark):
    expected = rows(create_corpus(spark).edges())
    with settings(spark, SMALL_TASK_CONF):
        edges = create_corpus(spark).edges()
        assert rows(edges) == expected
        assert max_partition_rows(edges) <= 1100


def test_rare_uri_encoding_bounds_partition_size(spark):
    track_uri_expr = "CASE id % 5 WHEN 0 THEN 'hit' WHEN 1 THEN NULL ELSE string(id % 5000) END AS track_uri"
    corpus = fit_corpus(
        spark.range(20_000).selectExpr("id DIV 20 AS pid", "id AS pos", track_uri_expr)
    )
    expected = rows(corpus.encoded())
    with settings(
        spark, {**SMALL_TASK_CONF, BROADCAST_BYTES.key: 2000, **NO_AUTO_BROADCAST_CONF}
    ):
        encoded_df = checkpoint(corpus.encoded())
    assert rows(encoded_df) == expected
    assert max_partition_rows(encoded_df.where("item_id > 0")) <= 1100


def create_skewed_edges(spark):
    """Create 12,000 edges in one partition. Item 0 has out-degree 3000; every other source has 10."""
    column_exprs = (
        "int(greatest(id DIV 10 - 299, 0)) AS src",
        "int(id) AS dst",
        "1 + id % 7 AS weight",
    )
    return spark.range(12_000, numPartitions=1).selectExpr(*column_exprs)


def test_top_neighbors_bounds_partition_size(spark):
    for k in (20, 6000):
        expected = rows(top_neighbors(create_skewed_edges(spark), k))
        with settings(spark, SMALL_TASK_CONF):
            ranked_df = top_neighbors(create_skewed_edges(spark), k, 12_000)
            assert rows(ranked_df) == expected
            assert (
                k > 20
                or max_partition_rows(
                    prefilter_top_edges(create_skewed_edges(spark), k, 12_000)
                )
                <= 1100
            )
            assert max_partition_rows(ranked_df.where("src > 0")) <= 1500


def test_top_neighbors_bounds_partition_size_for_hot_keys_with_large_k(spark):
    edges = spark.range(14_000).selectExpr(
        "int(id % 2) AS src", "int(id) AS dst", "1 + id % 7 AS weight"
    )
    neighbor_lists = [
        sorted(range(src, 14_000, 2), key=lambda dst: -(dst % 7))[:6000]
        for src in (0, 1)
    ]
    expected = [
        (src, rank, dst)
        for src in (0, 1)
        for rank, dst in enumerate(neighbor_lists[src], 1)
    ]
    with settings(spark, SMALL_TASK_CONF):
        ranked_df = checkpoint(top_neighbors(edges, 6000))
    assert rows(ranked_df, "src", "rank", "dst") == expected
    assert max_partition_rows(ranked_df) <= 1500


def build_saved_matrix(spark, output_dir) -> SavedMatrix:
    return SavedMatrix(
        build_from_corpus(
            create_corpus(spark), str(output_dir), [save_vocabulary, save_edges]
        )
    )


def test_saving_and_decoding_edges_bounds_partition_size(spark, tmp_path):
    corpus = create_corpus(spark)
    columns = "src_uri", "dst_uri", "weight"
    expected = rows(decode_edges(corpus.edges(), corpus.vocabulary), *columns)
    with settings(
        spark, {**SMALL_TASK_CONF, BROADCAST_BYTES.key: 2000, **NO_AUTO_BROADCAST_CONF}
    ):
        edges = build_saved_matrix(spark, tmp_path).read_edges()
        assert (
            max(n for _, n in rows(edges.groupBy("_metadata.file_name").count()))
            <= 1100
        )
        decoded_df = decode_edges(edges, corpus.vocabulary, stored=True)
        assert rows(decoded_df, *columns) == expected
        assert max_partition_rows(checkpoint(decoded_df).where("dst >= 30")) <= 1200


def spy_on_max_edges_per_task(monkeypatch, module) -> list[int]:
    """Patch ``module.follower_lists`` and return a list that records each call's max edges per partition."""
    max_edge_counts = []
    original_follower_lists = module.follower_lists

    def follower_lists_spy(*args):
        neighbor_lists = checkpoint(original_follower_lists(*args))
        max_edge_counts.append(
            max_partition_rows(neighbor_lists.selectExpr("explode(followers)"))
        )
        return neighbor_lists

    monkeypatch.setattr(module, "follower_lists", follower_lists_spy)
    return max_edge_counts


def create_requests_for_all_items(spark):
    requests = [(n, list(range(5 * n, 5 * n + 5))) for n in range(100)]
    return spark.createDataFrame(requests, "request_id bigint, seeds array<int>")


def test_ranking_saved_edges_bounds_partition_size(spark, tmp_path, monkeypatch):
    matrix = build_saved_matrix(spark, tmp_path)
    requests = create_requests_for_all_items(spark)
    expected = rows(
        recommender.recommend(requests, matrix, matrix.n_items), "request_id", "picks"
    )
    max_edge_counts = spy_on_max_edges_per_task(monkeypatch, recommender)
    with settings(spark, SMALL_TASK_CONF):
        assert (
            rows(
                recommender.recommend(requests, matrix, matrix.n_items),
                "request_id",
                "picks",
            )
            == expected
        )
    assert max(max_edge_counts) <= 1500


def test_ranking_edges_for_hops_bounds_partition_size(spark, monkeypatch):
    corpus = create_corpus(spark)
    requests = create_requests_for_all_items(spark)
    rules = Rules(length=10)
    expected = rows(alternatives.recommend_by_hops(requests, corpus.edges(), rules))
    max_edge_counts = spy_on_max_edges_per_task(monkeypatch, alternatives)
    with settings(spark, SMALL_TASK_CONF):
        recommendations = alternatives.recommend_by_hops(
            requests, corpus.edges(), rules, corpus.most_edges()
        )
        assert rows(recommendations) == expected
    assert max(max_edge_counts) <= 1500


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, -1], ids=["broadcast lists", "shuffled lists"]
)
def test_candidate_score_aggregation_bounds_partition_size(spark, broadcast_bytes):
    weights = {
        (src, (src + 7 * step) % 500): 1 + step % 3
        for src in range(500)
        for step in range(20)
    }
    edges = spark.createDataFrame(
        [(*e, w) for e, w in weights.items()], "src int, dst int, weight bigint"
    )
    edge_cases = [
        (None, [1, 8]),
        (-1, []),
        (-2, None),
        (-3, [900, None, 4, 4]),
        (-4, list(range(60))),
        (-4, [70]),
    ]
    seed_lists = [(n, list(range(5 * n, 5 * n + 5))) for n in range(100)] + edge_cases
    scores = Counter()
    seed_pairs = {
        (request_id, src) for request_id, seeds in seed_lists for src in seeds or ()
    }
    for request_id, seeds in seed_lists:
        for (src, dst), weight in weights.items():
            if src in (seeds or ()) and (request_id, dst) not in seed_pairs:
                scores[request_id, dst] += weight
    ranks, expected = Counter(), []
    for request_id, dst in sorted(scores, key=lambda pair: (-scores[pair], pair[1])):
        ranks[request_id] += 1
        expected.append((request_id, ranks[request_id], dst, scores[request_id, dst]))

    requests = spark.createDataFrame(seed_lists, "request_id bigint, seeds array<int>")
    limits = {
        TASK_ROWS.key: 2000,
        REQUEST_SEEDS.key: 50,
        BROADCAST_BYTES.key: broadcast_bytes,
    }
    with settings(spark, {**limits, **NO_AUTO_BROADCAST_CONF}):
        ranked_df = checkpoint(
            alternatives.recommend_by_summed_weights(requests, edges, edges_per_seed=20)
        )
    assert rows(ranked_df, "request_id", "rank", "item_id", "score") == sort_rows(
        expected
    )
    assert max_partition_rows(ranked_df) <= 2400


def test_association_metrics_join_bounds_partition_size(spark):
    edges = checkpoint(create_corpus(spark).edges())
    columns = ("src", "dst", "probability", "lift")
    expected = rows(add_association_metrics(edges), *columns)
    with settings(
        spark, {**SMALL_TASK_CONF, BROADCAST_BYTES.key: -1, **NO_AUTO_BROADCAST_CONF}
    ):
        joined_df = checkpoint(add_association_metrics(edges))
    assert rows(joined_df, *columns) == expected
    assert max_partition_rows(joined_df) <= 1500


def test_matching_saved_edges_to_changes_bounds_partition_size(
    spark, tmp_path, monkeypatch
):
    corpus = create_corpus(spark)
    matched_dfs = []
    original_sum_edges = maintenance.sum_edges
    expected = rows(
        decode_edges(corpus.edges(), corpus.vocabulary), "src_uri", "dst_uri", "weight"
    )
    maintenance.save_mergeable_matrix(corpus, str(tmp_path))
    empty_versions = [(pid, pid, None, None, None, []) for pid in range(150)]
    updates = spark.createDataFrame(empty_versions, SCHEMAS["playlist_updates"])
    monkeypatch.setattr(
        maintenance,
        "sum_edges",
        lambda edges: matched_dfs.append(edges) or original_sum_edges(edges),
    )
    with settings(
        spark,
        {TASK_ROWS.key: 1000, BROADCAST_BYTES.key: 40_000, **NO_AUTO_BROADCAST_CONF},
    ):
        changes = maintenance.merge_matrix(updates, str(tmp_path))
        assert rows(changes) == [(*edge, 0) for edge in expected]
        assert max_partition_rows(*matched_dfs) <= 1100
