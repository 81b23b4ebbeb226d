"""Alternative recommenders that use the same co-occurrence matrix. None has a popularity fallback."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from segue.kernels.hops import expand_frontier_block
from segue.kernels.turns import Rules
from segue.kernels.walks import run_random_walk_block
from segue.operators.blocks import RequestBlocks
from segue.operators.entries import union_batches
from segue.operators.neighbors import (
    prune_edges_by_source,
    follower_lists,
    top_neighbors,
)
from segue.operators.seeds import explode_distinct_seeds
from segue.plans.joins import SkewedRows, fits_broadcast, broadcast_if_small, lookup
from segue.plans.limits import BLOCK_IDS, REQUEST_SEEDS
from segue.plans.partitioning import repartition_fixed
from segue.plans.ranking import top_per_group
from segue.plans.staging import SizedFrame, checkpoint, stage


def recommend_by_summed_weights(
    requests: DataFrame, edges: DataFrame, length: int = 500, edges_per_seed: int = 100
) -> DataFrame:
    """Rank items by their total weight across each seed's top outgoing edges.

    Each request is aggregated and ranked within one task, and the number of tasks scales with the
    number of candidates. Candidates are shuffled as individual rows only for very long requests.

    :return: ``request_id``, ``rank``, ``item_id`` and ``score``
    """
    is_long = f"n_seeds > {REQUEST_SEEDS.of(requests)}"
    seeds = stage(explode_distinct_seeds(requests), n_long=f"count_if({is_long})")
    top_edges = top_neighbors(
        prune_edges_by_source(edges, seeds.table, seeds.n_rows), edges_per_seed
    )
    packed_edges = _packed(top_edges, "weight")
    adjacency = stage(
        packed_edges.selectExpr(
            "src", "targets.dst AS items", "targets.weight AS scores"
        )
    )
    n_candidates = seeds.n_rows * (edges_per_seed + 1)
    # A task holds each sum twice: once for Spark's partial aggregation and once for the final one.
    n_agg_rows = 2 * n_candidates

    def join_neighbors(df: DataFrame) -> DataFrame:
        return lookup(df, adjacency, "src", "left", stored=True, n_rows=n_candidates)

    short_seeds, ranked_dfs = seeds.table, []
    if seeds.metrics["n_long"]:
        long_ids = stage(seeds.table.where(is_long).select("request_id").distinct())
        by_request = SkewedRows(seeds.table, "request_id", stored=True)
        short_seeds = by_request.join(long_ids, "left_anti")
        long_seeds = by_request.join(long_ids, "left_semi")
        candidates = repartition_fixed(
            _explode_candidates(join_neighbors(long_seeds)),
            "request_id",
            "item_id",
            n_rows=n_agg_rows,
        )
        ranked_dfs.append(_top_unseen_items(_sum_scores(candidates), length))
    # Repartition before a broadcast join. Otherwise join first and shuffle the lists before exploding them.
    if fits_broadcast(adjacency):
        seed_neighbors = join_neighbors(
            repartition_fixed(short_seeds, "request_id", n_rows=n_agg_rows)
        )
    else:
        seed_neighbors = repartition_fixed(
            join_neighbors(short_seeds), "request_id", n_rows=n_agg_rows
        )
    return union_batches(
        _top_unseen_items(_sum_scores(_explode_candidates(seed_neighbors)), length),
        *ranked_dfs,
    )


def _explode_candidates(seed_neighbors: DataFrame) -> DataFrame:
    """Explode each seed's ``items``, adding a row for the seed itself that is marked by a null score."""
    zipped = "arrays_zip(array_append(coalesce(items, array()), src), coalesce(scores, array()))"
    return seed_neighbors.selectExpr(
        "request_id", f"inline({zipped}) AS (item_id, score)"
    )


def _sum_scores(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("request_id", "item_id").agg(
        expr("sum(score) AS score"), expr("bool_or(score IS NULL) AS is_seed")
    )


def recommend_by_random_walk(
    requests: DataFrame,
    edges: DataFrame,
    length: int = 500,
    steps: int = 3,
    edges_per_item: int = 10,
) -> DataFrame:
    """Rank items by their expected number of visits in a short random walk from a random seed.

    The walk follows each item's top edges with probability proportional to their weight. The
    distribution is computed exactly, summing the probability mass per item after every step.
    Requests are processed in blocks, and reachable edges are shuffled once per block. Only very
    long requests use the join-based implementation.

    :return: ``request_id``, ``rank``, ``item_id`` and ``score``
    """
    probability_sql = "weight / sum(weight) OVER (PARTITION BY src) AS chance"
    transitions = stage(
        _packed(
            top_neighbors(edges, edges_per_item).selectExpr("*", probability_sql),
            "chance",
        )
    )
    is_short = f"size(seeds) <= {REQUEST_SEEDS.of(requests)}"
    staged = stage(
        requests.selectExpr("request_id", "array_distinct(seeds) AS seeds").where(
            "size(seeds) > 0"
        ),
        n_seeds=f"coalesce(sum(if({is_short}, size(seeds), 0)), 0)",
        n_long=f"count_if(NOT {is_short})",
    )
    short_requests = staged.table.where(is_short)
    n_seeds = staged.metrics["n_seeds"]
    blocks, reachable = _plan_walk_blocks(
        short_requests, n_seeds, transitions, steps, edges_per_item
    )
    block_transitions = reachable.join(
        broadcast_if_small(transitions), "src"
    ).selectExpr("block", "src", "targets.dst AS targets", "targets.chance AS chances")
    recommendations = blocks.apply(
        block_transitions,
        lambda request_table, transition_table: run_random_walk_block(
            request_table, transition_table, steps, length
        ),
        "request_id bigint, picks array<int>, scores array<double>",
    )
    ranked = recommendations.selectExpr(
        "*", "posexplode(picks) AS (place, item_id)"
    ).selectExpr("request_id", "item_id", "scores[place] AS score", "place + 1 AS rank")
    if not staged.metrics["n_long"]:
        return ranked
    return ranked.unionByName(
        _walk_by_joins(
            staged.table.where(f"NOT {is_short}"), transitions, steps, length
        )
    )


def _plan_walk_blocks(
    requests: DataFrame,
    n_seeds: int,
    transitions: SizedFrame,
    steps: int,
    edges_per_item: int,
) -> tuple[RequestBlocks, DataFrame]:
    """Return the request blocks and, per ``block``, every ``src`` that its walks can step from.

    Walks overlap heavily, so blocks are first sized for a fraction of the worst-case edge count.
    If they reach too many edges, they are resized for the worst case.
    """
    max_reachable = n_seeds * sum(edges_per_item**step for step in range(steps))
    for n_ids in (max_reachable, max_reachable * edges_per_item):
        blocks = RequestBlocks.of(requests, n_ids)
        items = blocks.requests.selectExpr("block", "explode(seeds) AS src").distinct()
        for _ in range(steps - 1):
            expand_sql = (
                "explode(array_prepend(coalesce(targets.dst, array()), src)) AS src"
            )
            items = (
                items.join(broadcast_if_small(transitions), "src", "left")
                .selectExpr("block", expand_sql)
                .distinct()
            )
        reachable = stage(items)
        if reachable.n_rows * edges_per_item <= blocks.n_blocks * BLOCK_IDS.of(
            requests
        ):
            break
    return blocks, reachable.table


def _walk_by_joins(
    requests: DataFrame, transitions: SizedFrame, steps: int, length: int
) -> DataFrame:
    """Run the walk with one row per request and item, so no task holds a request's entire state."""
    items = checkpoint(explode_distinct_seeds(requests)).selectExpr(
        "request_id", "src", "1 / n_seeds AS mass", "0D AS score", "true AS is_seed"
    )
    # A self-loop with a null probability carries each item's score and seed flag to the next step.
    self_loop_sql = "struct(src AS dst, double(NULL) AS chance)"
    transitions_sql = f"array_prepend(coalesce(if(mass > 0, targets, NULL), array()), {self_loop_sql})"
    for _ in range(steps):
        items = (
            lookup(items, transitions, "src", "left")
            .selectExpr(
                "request_id", "mass", "score", "is_seed", f"inline({transitions_sql})"
            )
            .groupBy("request_id", expr("dst AS src"))
            .agg(
                expr("sum(mass * chance) AS mass"),
                expr("sum(coalesce(mass * chance, score)) AS score"),
                expr("bool_or(is_seed AND chance IS NULL) AS is_seed"),
            )
        )
    return _top_unseen_items(
        items.selectExpr("request_id", "src AS item_id", "score", "is_seed"), length
    )


def recommend_by_hops(
    requests: DataFrame, edges: DataFrame, rules: Rules = Rules(), n_edges: int = 0
) -> DataFrame:
    """Recommend items by breadth-first search over follower lists, starting from the latest seeds.

    All requests advance one hop per Spark job, and completed requests are filtered out.

    :param n_edges: an upper bound on the edge count, if known. Keeps tasks small as the graph grows.
    :return: ``request_id``, ``rank``, ``item_id`` and ``hop``
    """
    depth_sql = f"size(seen) + least(room, {rules.batch}L * size(frontier))"
    is_active = "room > 0 AND size(frontier) > 0"
    size_metrics = {
        "n_ids": f"sum(if({is_active}, (size(frontier) + 1) * ({depth_sql}), 0))"
    }
    state = stage(
        requests.selectExpr(
            "request_id",
            "array_distinct(seeds) AS seen",
            f"slice(reverse(seeds), 1, {rules.window}) AS frontier",
            f"{rules.length} AS room",
        ),
        deepest="coalesce(max(size(seen) + room), 1)",
        **size_metrics,
    )
    adjacency = checkpoint(follower_lists(edges, state.metrics["deepest"], n_edges))
    hop_dfs = []
    for hop in count(1):
        active_blocks = RequestBlocks.of(
            state.table.where(is_active), state.metrics["n_ids"] or 0
        )
        expanded = active_blocks.apply(
            active_blocks.lists(adjacency, "frontier", depth_sql),
            lambda request_table, follower_table: expand_frontier_block(
                request_table, follower_table, rules.batch
            ),
            "request_id bigint, seen array<int>, room int, reached array<int>",
        )
        state = stage(
            expanded.selectExpr(
                "request_id",
                "concat(seen, reached) AS seen",
                "reached AS frontier",
                "room - size(reached) AS room",
            ),
            **size_metrics,
        )
        new_items = state.table.selectExpr(
            "*", "posexplode(frontier) AS (place, item_id)"
        )
        rank_sql = f"{rules.length} - room - size(frontier) + place + 1 AS rank"
        hop_dfs.append(
            new_items.selectExpr("request_id", rank_sql, "item_id", f"{hop} AS hop")
        )
        if not state.metrics["n_ids"]:
            return union_batches(*hop_dfs)


def _packed(top_edges: DataFrame, value_col: str) -> DataFrame:
    """Collect the top edges of each ``src`` into a small ``targets`` array."""
    return top_edges.groupBy("src").agg(
        expr(f"collect_list(struct(dst, {value_col})) AS targets")
    )


def _top_unseen_items(scores: DataFrame, length: int) -> DataFrame:
    candidates = scores.where("NOT is_seed").drop("is_seed")
    return top_per_group(candidates, ["request_id"], [desc("score"), "item_id"], length)
