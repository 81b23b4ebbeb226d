"""Offline evaluation of recommendations against held-out tracks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from segue.operators.neighbors import prune_edges_by_source
from segue.operators.vocabulary import encode_items
from segue.plans.joins import lookup
from segue.plans.ranking import OrderedGroups, top_per_group
from segue.plans.staging import SizedFrame, stage


def encode_targets(holdout: DataFrame, vocabulary: SizedFrame) -> DataFrame:
    """Return one row per ``pid`` and distinct held-out track, with a null ``item_id`` if out of vocabulary."""
    distinct_tracks = (
        holdout.where("track_uri IS NOT NULL").select("pid", "track_uri").distinct()
    )
    return encode_items(
        distinct_tracks, vocabulary, "track_uri", on_unknown="null"
    ).drop("track_uri")


def recommend_popular(
    requests: DataFrame, n_items: int, length: int = 500
) -> DataFrame:
    """Add ``picks``: the most popular items that are not among a request's ``seeds``."""
    n_candidates = f"least({length} + size(seeds), {n_items})"
    popular_ids = f"slice(sequence(0, {n_candidates}), 1, {n_candidates})"
    return requests.selectExpr(
        "*", f"slice(array_except({popular_ids}, seeds), 1, {length}) AS picks"
    )


def score_lists(
    predictions: DataFrame,
    targets: DataFrame,
    length: int = 500,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ranking metrics over the first ``length`` ``picks`` of each ``pid`` that has targets.

    A pid without predictions scores zero. With ``by``, a pid may have one list per value of these
    columns. Returns ``n_targets``, ``n_hits``, ``first_hit``, ``recall``, ``r_precision`` (the
    fraction of targets found in the top ``n_targets`` ranks) and ``ndcg``.
    """
    truncated = predictions.selectExpr(
        "pid", *by, f"slice(picks, 1, {length}) AS picks"
    )
    target_ranks = lookup(targets, truncated, "pid", "left").selectExpr(
        "pid", *by, "int(nullif(array_position(picks, item_id), 0)) AS rank"
    )
    # Hits have distinct ranks, so at most ``length`` of them are collected.
    hits = target_ranks.groupBy("pid", *by).agg(
        expr("int(count(*)) AS n_targets"),
        expr("sort_array(collect_list(rank)) AS hits"),
    )

    def dcg_sql(ranks: str) -> str:
        return f"aggregate({ranks}, 0D, (total, rank) -> total + 1 / log2(rank + 1))"

    return hits.selectExpr(
        "* EXCEPT (hits)",
        "size(hits) AS n_hits",
        "get(hits, 0) AS first_hit",
        "size(hits) / n_targets AS recall",
        "size(filter(hits, rank -> rank <= n_targets)) / n_targets AS r_precision",
        f"{dcg_sql('hits')} / {dcg_sql(f'sequence(1, least(n_targets, {length}))')} AS ndcg",
    )


def backtest_weights(
    sequences: OrderedGroups, schemes: Sequence[Sequence[int]], k: int = 10
) -> DataFrame:
    """Evaluate each weight scheme by predicting every sequence's held-out last item from its predecessor.

    The top ``k`` predictions are scored, and all schemes share one pass over the pairs. Returns
    ``scheme``, ``n_cases``, ``n_hits`` and the mean reciprocal rank ``mrr``.
    """
    max_distance = max(map(len, schemes))
    windows = sequences.lookahead("item_id", max_distance + 1).selectExpr(
        "item_id AS src", "ahead"
    )
    test_cases = stage(
        windows.where("ahead[0] IS NOT NULL AND ahead[1] IS NULL")
        .groupBy("src", expr("ahead[0] AS dst"))
        .agg(expr("count(*) AS n")),
        n_cases="coalesce(sum(n), 0)",
    )
    # Exclude the held-out item from training: it is the only one without a successor.
    train_pairs = windows.selectExpr(
        "*", f"posexplode(slice(ahead, 1, {max_distance})) AS (step, dst)"
    ).where("ahead[step + 1] IS NOT NULL AND dst != src")
    labels = [",".join(map(str, scheme)) for scheme in schemes]
    weight_sums = ", ".join(f"sum(get(array({label}), step))" for label in labels)
    edges = (
        prune_edges_by_source(train_pairs, test_cases.table, test_cases.n_rows)
        .groupBy("src", "dst")
        .agg(expr(f"array({weight_sums}) AS weights"))
        .selectExpr("src", "dst", "posexplode(weights) AS (scheme_no, weight)")
        .where("weight > 0")
    )
    predictions = top_per_group(edges, ["src", "scheme_no"], [desc("weight"), "dst"], k)
    n_cases = f"{test_cases.metrics['n_cases']}L"
    metric_structs = ", ".join(
        f"""struct('{label}' AS scheme, {n_cases} AS n_cases,
                   coalesce(sum(n) FILTER (WHERE scheme_no = {scheme_no}), 0) AS n_hits,
                   try_divide(coalesce(sum(n / rank) FILTER (WHERE scheme_no = {scheme_no}), 0),
                              {n_cases}) AS mrr)"""
        for scheme_no, label in enumerate(labels)
    )
    hits = lookup(predictions, test_cases, ["src", "dst"])
    return hits.selectExpr(f"array({metric_structs}) AS schemes").selectExpr(
        "inline(schemes)"
    )
