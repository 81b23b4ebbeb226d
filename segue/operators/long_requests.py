"""Compact requests with very many seeds into small requests that produce identical recommendations.

Seeds are processed as rows (``request_id``, ``place``, ``src``, ``n_seeds``), using only joins and
top-k filters. A *candidate* is a follower of the seed at a given position that is not itself a seed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, coalesce, col, expr

from segue.functions.arrays import collect_ids_in_order, top_item_ids
from segue.kernels.turns import FROM_POOL, Rules
from segue.operators.neighbors import Matrix, unseen_followers
from segue.plans.ranking import top_per_group
from segue.plans.staging import checkpoint


def compact_long_requests(
    requests: DataFrame, seed_rows: DataFrame, edges: Matrix, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return the requests with new ``turns`` and ``pool``, and the follower lists that ``turns`` references.

    Each request gets its own block and one dedicated list per relevant seed position. The lists and
    the pool already exclude its seeds. List keys are negative to avoid collisions with item ids.
    """
    turn_sql = f"{FROM_POOL} - row_number() OVER (PARTITION BY request_id ORDER BY place) AS turn"
    neighbor_lists = checkpoint(
        _prune_candidates(seed_rows, edges, rules)
        .repartition("request_id")
        .groupBy("request_id", "place", "src")
        .agg(collect_ids_in_order("dst", by="rank").alias("followers"))
        .selectExpr("request_id AS block", turn_sql, "src", "followers")
    )
    turns = neighbor_lists.groupBy(expr("block AS request_id")).agg(
        expr("sort_array(collect_list(turn), false) AS turns")
    )
    seeds_in_pool = seed_rows.groupBy("request_id").agg(
        expr(f"collect_set(src) FILTER (WHERE src < {rules.pool_size}) AS in_pool")
    )
    pool = array_except(coalesce("pool", top_item_ids(rules.pool_size)), "in_pool")
    compacted = (
        requests.drop("turns")
        .join(turns, "request_id")
        .join(seeds_in_pool, "request_id")
        .withColumns({"pool": pool, "block": col("request_id")})
        .drop("in_pool")
    )
    return compacted, neighbor_lists


def _prune_candidates(seed_rows: DataFrame, edges: Matrix, rules: Rules) -> DataFrame:
    """Return the candidates (``place``, ``src``, ``rank``, ``dst``) that can be recommended.

    Positions in the head and recent windows keep all their candidates, and keep a row even if they
    have none. Interior positions are only visited in order, by rounds over all seeds. Each such
    visit either picks a full batch (``max_visits`` of which fill the list) or exhausts the
    position's candidates. Therefore:

    * an item has been picked once ``max_visits`` positions have proposed it, so its later
      occurrences can be dropped;
    * fewer than ``2 * length * max_visits`` of the remaining candidates are scanned before the
      list is full.
    """
    in_window = f"place >= n_seeds - {rules.window}"
    if not rules.single_round:
        in_window += f" OR place < {rules.window}"
    window_seeds = seed_rows.where(in_window)
    visited_seeds = (
        (window_seeds if rules.single_round else seed_rows).drop("place").distinct()
    )
    seen = seed_rows.select("request_id", "src").distinct()
    candidates = checkpoint(
        unseen_followers(visited_seeds, seen, edges, rules.length).drop("weight")
    )
    window_candidates = window_seeds.drop("n_seeds").join(
        candidates, ["request_id", "src"], "left"
    )
    if rules.single_round:
        return window_candidates

    def take_first_k(
        df: DataFrame, keys: list[str], order_by: list[str], k: int
    ) -> DataFrame:
        return top_per_group(df, ["request_id", *keys], order_by, k, "_nth").drop(
            "_nth"
        )

    max_visits = math.ceil(rules.length / rules.batch)
    interior = take_first_k(
        seed_rows.where(f"NOT ({in_window})").drop("n_seeds"),
        ["src"],
        ["place"],
        max_visits,
    )
    eligible = take_first_k(
        interior.join(candidates, ["request_id", "src"]), ["dst"], ["place"], max_visits
    )
    return window_candidates.unionByName(
        take_first_k(eligible, [], ["place", "rank"], 2 * rules.length * max_visits)
    )
