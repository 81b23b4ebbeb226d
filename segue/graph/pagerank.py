"""Weighted PageRank with a guaranteed per-item error bound."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segue.plans.propagation import propagation
from segue.plans.staging import SizedFrame, as_scratch_table, stage, stage_step

# Scores converge in roughly the number of steps it takes the random walk to teleport this many times.
CONVERGENCE_JUMPS = 5


def pagerank(
    edges: DataFrame,
    vocabulary: SizedFrame,
    damping: float = 0.85,
    tolerance: float = 0.0098,
) -> DataFrame:
    """Return each ``item_id`` with its ``score``, the stationary probability of a random walk.

    With probability ``damping`` the walk follows an edge, chosen in proportion to its weight. Otherwise,
    and at dangling nodes, it teleports to a uniformly random item.

    Every score is a positive linear function of the teleport mass that items receive. So if no score
    changed by more than a fraction of that mass in the last iteration, that fraction bounds every
    score's relative error. Iteration stops when this bound, plus the error of the total, is within
    ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    n_items = max(vocabulary.n_rows, 1)
    staged_edges = stage(edges, as_scratch_table)
    out_weights = staged_edges.table.groupBy(expr("src AS item_id")).agg(
        expr("sum(weight) AS out_weight")
    )
    items = vocabulary.table.join(out_weights, "item_id", "left")
    non_dangling_mass = "coalesce(sum(if(out_weight > 0, score, 0)), 0)"
    scores = stage(
        items.selectExpr("item_id", "out_weight", f"1D / {n_items} AS score"),
        moving=non_dangling_mass,
    )
    with propagation(
        staged_edges, scores, 1, math.ceil(CONVERGENCE_JUMPS / (1 - damping))
    ) as propagate:
        for step in count():
            teleport_mass = (1 - damping * scores.metrics["moving"]) / n_items
            signal_expr = "array(if(out_weight > 0, score / out_weight, 0)) AS signal"
            messages = propagate(scores.select("item_id AS src", signal_expr))
            contributions = messages.selectExpr(
                "dst AS item_id", "weight * signal[0] AS flow"
            )
            updated_scores = (
                scores.table.select("item_id", "out_weight", "score")
                .unionByName(contributions, allowMissingColumns=True)
                .groupBy("item_id")
                .agg(
                    expr("max(out_weight) AS out_weight"),
                    expr("max(score) AS before"),
                    expr(
                        f"{teleport_mass}D + {damping}D * coalesce(sum(flow), 0) AS score"
                    ),
                )
            )
            scores = stage_step(
                updated_scores,
                step,
                moving=non_dangling_mass,
                largest_move="coalesce(max(abs(score - before)), 0)",
                all_moves="coalesce(sum(abs(score - before)), 0)",
            )
            error = scores.metrics["largest_move"] / teleport_mass + scores.metrics[
                "all_moves"
            ] / (1 - damping)
            if error <= tolerance:
                return scores.table.select("item_id", "score")
