"""Cluster playlists by their items using spherical k-means."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segue.plans.joins import SkewedRows, lookup
from segue.plans.staging import SizedFrame, checkpoint, stage, stage_step

# Vectors are stored as integer multiples of 1/FIXED_POINT_SCALE during clustering. Their sums are then
# exact, so the clusters are deterministic regardless of how the rows are partitioned.
FIXED_POINT_SCALE = 2**20


def cluster_playlists(
    members: DataFrame, n_clusters: int = 20, min_improvement: float = 0.02
) -> DataFrame:
    """Return ``pid``, ``n_items``, ``cluster_id`` and the cosine ``similarity`` to the cluster centroid.

    Each playlist is a unit vector with equal weight on each of its items. Playlists start in the
    cluster of their most popular item and are reassigned until the relative gain in mean similarity
    drops below ``min_improvement``. Centroids are stored as a table keyed by item and joined as usual.
    """
    members = checkpoint(members)
    playlists = stage(
        members.groupBy("pid").agg(
            expr("int(count(*)) AS n_items"),
            expr(f"min(item_id) % {n_clusters} AS cluster_id"),
        )
    )
    clusters = range(n_clusters)
    by_playlist, by_item = (
        SkewedRows(members, key, stored=True) for key in ("pid", "item_id")
    )
    with by_playlist, by_item:
        prev_objective = 0.0
        for step in count():
            sums = _cluster_sums(by_playlist.join(playlists), clusters)
            norms = [
                math.sqrt(squared_norm) for squared_norm in sums.metrics["squares"]
            ]
            playlists = stage_step(_assign_nearest_clusters(by_item, sums, norms), step)
            if sum(norms) <= prev_objective * (1 + min_improvement):
                break
            prev_objective = sum(norms)
    return _with_similarity(lookup(members, playlists, "pid", stored=True), clusters)


def _cluster_sums(assignments: DataFrame, clusters: range) -> SizedFrame:
    """Sum each cluster's vectors, one row per ``item_id``, and record the squared norms as a metric."""
    weighted = assignments.selectExpr(
        "item_id", "cluster_id", f"bigint({FIXED_POINT_SCALE} / sqrt(n_items)) AS value"
    )
    sums_sql = ", ".join(
        f"sum(if(cluster_id = {cluster}, value, 0))" for cluster in clusters
    )
    squared_norms_sql = ", ".join(
        f"coalesce(sum(CAST(sums[{cluster}] AS decimal(19)) * sums[{cluster}]), 0)"
        for cluster in clusters
    )
    return stage(
        weighted.groupBy("item_id").agg(expr(f"array({sums_sql}) AS sums")),
        squares=f"array({squared_norms_sql})",
    )


def _assign_nearest_clusters(
    by_item: SkewedRows, sums: SizedFrame, norms: list[float]
) -> DataFrame:
    centroids_sql = ", ".join(
        f"bigint(sums[{cluster}] * {FIXED_POINT_SCALE / (norm or 1)}D)"
        for cluster, norm in enumerate(norms)
    )
    scores_sql = ", ".join(f"sum(centres[{cluster}])" for cluster in range(len(norms)))
    return (
        by_item.join(sums.select("item_id", f"array({centroids_sql}) AS centres"))
        .groupBy("pid")
        .agg(
            expr("int(count(*)) AS n_items"), expr(f"array({scores_sql}) AS closeness")
        )
        .selectExpr(
            "pid",
            "n_items",
            "int(array_position(closeness, array_max(closeness))) - 1 AS cluster_id",
        )
    )


def _with_similarity(assignments: DataFrame, clusters: range) -> DataFrame:
    keys = ["cluster_id", "item_id"]
    squared_norms_sql = ", ".join(
        f"sum(if(cluster_id = {cluster}, value * value, 0))" for cluster in clusters
    )
    sums = stage(
        assignments.groupBy(keys).agg(expr("sum(1 / sqrt(n_items)) AS value")),
        squares=f"array({squared_norms_sql})",
    )
    norms_sql = ", ".join(
        f"{math.sqrt(squared_norm or 0)}D" for squared_norm in sums.metrics["squares"]
    )
    similarity_sql = (
        f"sum(value) / sqrt(n_items) / array({norms_sql})[cluster_id] AS similarity"
    )
    return (
        lookup(assignments, sums, keys)
        .groupBy("pid", "n_items", "cluster_id")
        .agg(expr(similarity_sql))
    )
