"""The directed, distance-weighted co-occurrence matrix, stored as an edge list.

Each edge has ``src`` (the earlier item), ``dst`` (the later item) and ``weight``. Missing edges have weight zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segue.operators.sequences import order_playlist_items
from segue.plans.joins import lookup
from segue.plans.ranking import OrderedGroups
from segue.plans.staging import SizedFrame, stage

# Edge weight contributed by a pair of items at distance 1, 2, 3 and 4.
DISTANCE_WEIGHTS = (4, 3, 2, 1)


def build_forward_pairs(
    ordered_items: OrderedGroups,
    weights: Sequence[int] = DISTANCE_WEIGHTS,
    item_col: str = "item_id",
) -> DataFrame:
    """Pair each item with the next ``len(weights)`` items in its sequence.

    Adds ``distance``, ``src``, ``dst`` and ``weight`` to the columns of the earlier row.
    """
    return _explode_pairs(
        ordered_items.lookahead(item_col, len(weights)), weights, item_col
    )


def _explode_pairs(
    lookahead_df: DataFrame, weights: Sequence[int], item_col: str
) -> DataFrame:
    if not weights:
        raise ValueError("There must be a weight for at least one distance")
    if min(weights) < 0:
        raise ValueError("Weights must not be negative")
    weights_sql = ", ".join(f"{weight:d}" for weight in weights)
    return (
        lookahead_df.selectExpr("* EXCEPT (ahead)", "posexplode(ahead) AS (step, dst)")
        .where("dst IS NOT NULL")
        .selectExpr(
            "* EXCEPT (step)",
            "step + 1 AS distance",
            f"{item_col} AS src",
            f"array({weights_sql})[step] AS weight",
        )
    )


def cooccurrence(
    ordered_items: OrderedGroups,
    weights: Sequence[int] = DISTANCE_WEIGHTS,
    item_col: str = "item_id",
) -> DataFrame:
    """Aggregate the forward pairs of all sequences into weighted edges, including self-loops."""

    def build_weighted_pairs(lookahead_df: DataFrame) -> DataFrame:
        pairs = _explode_pairs(lookahead_df, weights, item_col)
        return pairs if all(weights) else pairs.where("weight > 0")

    # Keep the aggregation last so Spark can push a later filter on src below its shuffle.
    return ordered_items.sum_ahead(
        item_col, len(weights), build_weighted_pairs, ["src", "dst"], ["weight"]
    )


def count_pairs(
    ordered_items: OrderedGroups, max_distance: int, item_col: str = "item_id"
) -> DataFrame:
    """Count forward pairs up to ``max_distance`` apart as ``n``, per ``src``, ``distance`` and ``dst``."""

    def build_pairs(lookahead_df: DataFrame) -> DataFrame:
        return _explode_pairs(
            lookahead_df, [1] * max_distance, item_col
        ).withColumnRenamed("weight", "n")

    return ordered_items.sum_ahead(
        item_col, max_distance, build_pairs, ["src", "distance", "dst"], ["n"]
    )


def sum_edges(pairs: DataFrame) -> DataFrame:
    """Sum ``weight`` per ``src`` and ``dst``, and drop edges whose total is zero."""
    return (
        pairs.groupBy("src", "dst")
        .agg(expr("sum(weight) AS weight"))
        .where("weight != 0")
    )


def compute_edge_deltas(
    changes: DataFrame,
    item_cols: Sequence[str],
    weights: Sequence[int] = DISTANCE_WEIGHTS,
) -> DataFrame:
    """Compute the edge weight deltas caused by playlist changes.

    :param changes: ``pid``, ``pos`` and ``item_cols`` for all rows of the changed playlists: the
        old version with ``sign`` -1, and the new version with ``sign`` 1
    :param item_cols: the columns that break ties in ``pos``; the last one supplies ``src`` and ``dst``
    """
    pairs = build_forward_pairs(
        order_playlist_items(changes, item_cols, keys=["pid", "sign"]),
        weights,
        item_cols[-1],
    )
    return sum_edges(pairs.selectExpr("src", "dst", "sign * weight AS weight"))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Sum the weights of opposite edges and drop self-loops. Each edge is returned in both directions."""
    canonical_edges = edges.where("src != dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst", "weight"
    )
    return sum_edges(canonical_edges).selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )


def item_degrees(edges: DataFrame, vocabulary: SizedFrame) -> DataFrame:
    """Return each item's in- and out-degree, and its incoming, outgoing and self-loop weight."""
    return (
        vocabulary.table.drop("freq")
        .join(_edge_totals(edges), "item_id", "left")
        .fillna(0)
    )


def add_association_metrics(edges: DataFrame) -> DataFrame:
    """Add the conditional ``probability`` of ``dst`` given ``src``, and its ``lift`` over the marginal."""
    staged = stage(edges, total="coalesce(sum(weight), 0)")
    totals = stage(
        _edge_totals(staged.table).select("item_id", "out_weight", "in_weight")
    )
    src_totals = totals.select("item_id AS src", "out_weight")
    dst_totals = totals.select("item_id AS dst", "in_weight")
    with_out_weight = lookup(
        staged.table, src_totals, "src", stored=True, n_rows=staged.n_rows
    )
    return lookup(with_out_weight, dst_totals, "dst", n_rows=staged.n_rows).selectExpr(
        "src",
        "dst",
        "weight",
        "weight / out_weight AS probability",
        f"weight / out_weight / (in_weight / {staged.metrics['total']}D) AS lift",
    )


def _edge_totals(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, src, true, dst, false) AS (item_id, leaves)",
        "weight",
        "src = dst AS loops",
    )
    return endpoints.groupBy("item_id").agg(
        expr("count_if(leaves) AS out_degree"),
        expr("count_if(NOT leaves) AS in_degree"),
        expr("sum(if(leaves, weight, 0)) AS out_weight"),
        expr("sum(if(leaves, 0, weight)) AS in_weight"),
        expr("sum(if(leaves AND loops, weight, 0)) AS self_weight"),
    )
