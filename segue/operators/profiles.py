"""Summary statistics for a corpus, its requests and the resulting recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segue.operators.corpus import Corpus
from segue.operators.neighbors import prune_edges_by_source
from segue.operators.seeds import explode_distinct_seeds
from segue.plans.joins import lookup
from segue.plans.staging import SizedFrame, checkpoint, stage


def corpus_stats(corpus: Corpus, pool_size: int = 1000) -> DataFrame:
    """Return one row of size statistics for the vocabulary, the sequences and the matrix."""
    item_counts = corpus.vocabulary.table.selectExpr(
        "freq AS n_rows",
        "1 AS n_ids",
        "int(freq = 1) AS n_singletons",
        f"if(item_id < {pool_size}, freq, 0) AS n_pooled",
    )
    sequence_counts = corpus.sequence_ids().selectExpr("1 AS n_sequences")
    edge_counts = corpus.edges().selectExpr("1 AS n_edges", "weight AS total_weight")
    counts = item_counts.unionByName(
        sequence_counts, allowMissingColumns=True
    ).unionByName(edge_counts, allowMissingColumns=True)
    sum_exprs = [
        expr(f"coalesce(sum({c}), 0) AS {c}") for c in counts.columns if c != "n_pooled"
    ]
    return counts.agg(*sum_exprs, expr("sum(n_pooled) / sum(n_rows) AS pool_share"))


def seed_coverage(
    requests: DataFrame, edges: DataFrame, length: int = 500
) -> DataFrame:
    """Add metrics for how much of each request's list can be filled from the followers of its seeds.

    ``n_seeds`` counts distinct seeds, ``n_dead_ends`` those without followers, and ``shortfall`` the
    picks that need a fallback. One seed with a high enough out-degree guarantees a full list, so
    distinct followers are counted only for requests whose seeds all have a low out-degree.
    """
    requests = stage(requests, n_seeds="coalesce(sum(size(seeds)), 0)")
    seeds = explode_distinct_seeds(requests.table)
    seed_edges = stage(
        prune_edges_by_source(edges, seeds, requests.metrics["n_seeds"]).select(
            "src", "dst"
        )
    )
    out_degrees = seed_edges.table.groupBy("src").agg(expr("count(*) AS degree"))
    coverage = checkpoint(
        lookup(seeds, out_degrees, "src", "left")
        .groupBy("request_id", "n_seeds")
        .agg(
            expr("int(count_if(degree IS NULL)) AS n_dead_ends"),
            expr(f"max(degree) >= n_seeds + {length} AS is_covered"),
        )
    )
    low_degree_seeds = seeds.join(
        coverage.where("NOT is_covered"), "request_id", "left_semi"
    )
    followers = lookup(low_degree_seeds, seed_edges, "src").selectExpr(
        "request_id", "dst", "true AS is_new"
    )
    candidate_counts = (
        followers.union(low_degree_seeds.selectExpr("request_id", "src", "false"))
        .groupBy("request_id", "dst")
        .agg(expr("bool_and(is_new) AS is_new"))
        .groupBy("request_id")
        .agg(expr("count_if(is_new) AS supply"))
    )
    shortfall_sql = f"int(if(is_covered, 0, greatest({length} - coalesce(supply, 0), 0))) AS shortfall"
    return (
        requests.table.join(coverage, "request_id", "left")
        .join(candidate_counts, "request_id", "left")
        .fillna(0, ["n_seeds", "n_dead_ends"])
        .selectExpr("* EXCEPT (is_covered, supply)", shortfall_sql)
    )


def prediction_exposure(predictions: DataFrame, vocabulary: SizedFrame) -> DataFrame:
    """For each item, count the prediction lists (``pid``, ``picks``) containing it and find its best rank.

    ``exposure`` is the item's share of all recommendations divided by its share of all corpus rows.
    A value above 1 means it is over-recommended relative to its popularity.
    """
    item_stats = (
        predictions.selectExpr("pid", "posexplode(picks) AS (place, item_id)")
        .groupBy("pid", "item_id")
        .agg(expr("min(place) + 1 AS rank"))
        .groupBy("item_id")
        .agg(expr("count(*) AS n_lists"), expr("min(rank) AS best_rank"))
    )
    items = stage(
        vocabulary.table.drop("item_uri")
        .join(item_stats, "item_id", "left")
        .fillna(0, "n_lists"),
        all_lists="coalesce(sum(n_lists), 0)",
        all_rows="coalesce(sum(freq), 0)",
    )
    exposure_sql = "try_divide(n_lists, {all_lists}L) / (freq / {all_rows}L)".format(
        **items.metrics
    )
    return items.table.selectExpr("*", f"{exposure_sql} AS exposure")
