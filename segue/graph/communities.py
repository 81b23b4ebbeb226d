"""Community detection using a parallel variant of Louvain modularity optimization.

See Blondel, Guillaume, Lambiotte and Lefebvre, "Fast unfolding of communities in large networks",
2008. All sums that determine a move are integer sums, so the result is deterministic.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segue.graph.connectivity import (
    compose_root_mappings,
    assign_group_ids,
    relabel_edges,
)
from segue.operators.cooccurrence import sum_edges, to_undirected
from segue.plans.joins import SkewedRows, lookup
from segue.plans.staging import SizedFrame, as_scratch_table, stage, stage_step

# A level has converged once this many sweeps, each moving fewer nodes, fail to improve modularity.
MAX_FAILED_SWEEPS = 3


def detect_communities(
    edges: DataFrame, vocabulary: SizedFrame, min_gain: float = 0.01
) -> DataFrame:
    """Return each ``item_id`` with its community's ``group_id`` (lowest item id) and ``group_size``.

    Alternates between moving nodes to neighbouring communities and coarsening the graph to one node
    per community, while modularity improves by more than ``min_gain``. Edge direction and self-loops
    are ignored.
    """
    level_edges = as_scratch_table(to_undirected(edges))
    degrees = level_edges.groupBy(expr("src AS node")).agg(
        expr("sum(weight) AS degree")
    )
    nodes = stage(degrees, total="coalesce(sum(degree), 1)")
    total_degree = nodes.metrics["total"]
    roots = None
    while True:
        assignments, gain = _run_local_moving(
            level_edges, nodes, total_degree, min_gain
        )
        level_roots = assignments.select("node", "community AS leader")
        roots = (
            level_roots if roots is None else compose_root_mappings(roots, level_roots)
        )
        if gain <= min_gain:
            break
        level_edges = as_scratch_table(
            sum_edges(relabel_edges(level_edges, level_roots).where("src != dst"))
        )
        by_community = assignments.table.groupBy(expr("community AS node"))
        nodes = stage(by_community.agg(expr("sum(degree) AS degree")), as_scratch_table)
    return assign_group_ids(roots, vocabulary)


def _run_local_moving(
    edges: DataFrame, nodes: SizedFrame, total_degree: int, min_gain: float
) -> tuple[SizedFrame, float]:
    """Return the best ``community`` found for each node, and the resulting modularity gain.

    All nodes move simultaneously, which can overshoot. A sweep that fails to improve modularity is
    rolled back and retried with half as many nodes moving.
    """
    modularity_expr = f"sum(inside) / {total_degree}L - sum(degree / {total_degree}L * volume / {total_degree}L)"
    assignments = nodes.select("node", "degree", "node AS community")
    best = None
    initial_modularity = 0.0
    failed_sweeps = 0
    with SkewedRows(edges, "dst", stored=True) as edges_by_dst:
        for sweep in count():
            # The first sweep only allows moves to lower ids, so that two nodes cannot swap communities.
            scored = stage_step(
                _score_moves(
                    edges_by_dst, assignments, total_degree, downwards=sweep == 0
                ),
                sweep,
                quality=f"coalesce(round({modularity_expr}, 9), 0)",
                n_restless="count_if(wish != community)",
            )
            if best is None:
                best, initial_modularity = scored, scored.metrics["quality"]
            elif (gain := scored.metrics["quality"] - best.metrics["quality"]) > 0:
                best = scored
                if gain < min_gain:
                    break
            else:
                failed_sweeps += 1
            if failed_sweeps == MAX_FAILED_SWEEPS or not best.metrics["n_restless"]:
                break
            move_condition = f"pmod(xxhash64(node, {sweep}), {2**failed_sweeps}) = 0"
            assignments = best.select(
                "node", "degree", f"if({move_condition}, wish, community) AS community"
            )
    return best, best.metrics["quality"] - initial_modularity


def _score_moves(
    edges_by_dst: SkewedRows, nodes: SizedFrame, total_degree: int, downwards: bool
) -> DataFrame:
    """Score each node's candidate communities and select the best one as ``wish``.

    Also returns the node's edge weight within its current community (``inside``) and that community's
    total degree (``volume``).
    """
    neighbour_communities = edges_by_dst.join(
        nodes.select("node AS dst", "community AS choice")
    )
    own_communities = nodes.table.selectExpr(
        "node", "community AS choice", "0L AS weight", "true AS is_own"
    )
    candidates = (
        own_communities.union(
            neighbour_communities.selectExpr("src", "choice", "weight", "false")
        )
        .groupBy("node", "choice")
        .agg(expr("sum(weight) AS weight"), expr("bool_or(is_own) AS is_own"))
    )
    volumes = nodes.table.groupBy(expr("community AS choice")).agg(
        expr("sum(degree) AS volume")
    )
    enriched = lookup(
        candidates, SizedFrame(volumes, nodes.n_rows, nodes.n_bytes), "choice"
    )
    enriched = lookup(enriched, nodes, "node")
    gain_expr = f"weight / degree - (volume - if(is_own, degree, 0)) / {total_degree}L"
    # Packed sort key: prefer higher gain (always in [-1, 1]), then the current community, then the lower id.
    sort_key = (
        f"shiftleft(bigint(({gain_expr}) * {2**30}), 32) - if(is_own, -1, choice)"
    )
    candidate_filter = "choice <= community" if downwards else "true"
    return enriched.groupBy("node", "degree", "community").agg(
        expr("max(weight) FILTER (WHERE is_own) AS inside"),
        expr("max(volume) FILTER (WHERE is_own) AS volume"),
        expr(f"max_by(choice, {sort_key}) FILTER (WHERE {candidate_filter}) AS wish"),
    )
