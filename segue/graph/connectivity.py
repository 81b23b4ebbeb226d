"""Connected components and multi-source breadth-first search."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segue.kernels.remainders import merge_linked, spread_out
from segue.operators.entries import union_batches
from segue.plans.joins import lookup
from segue.plans.limits import TASK_EDGES
from segue.plans.staging import SizedFrame, checkpoint, stage, stage_step


def connected_components(edges: DataFrame, vocabulary: SizedFrame) -> DataFrame:
    """Return each ``item_id`` with its component's ``group_id`` (lowest item id) and ``group_size``."""
    return assign_group_ids(find_component_roots(edges), vocabulary)


def find_component_roots(edges: DataFrame) -> SizedFrame:
    """Map every connected ``node``, of any data type, to the root (``leader``) of its component.

    The graph is contracted iteratively: each node merges into its lowest-ranked neighbour, ranked by
    value in the first iteration and by hash afterwards. This shrinks even a long chain by a
    constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    remaining_edges = checkpoint(_normalize_edges(edges))
    root_mappings = []
    for step in count():
        priority = f"xxhash64(other, {step})" if step else "other"
        neighbours = remaining_edges.selectExpr(
            "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, other)"
        )
        roots = stage(
            neighbours.groupBy("node").agg(expr(f"min_by(other, {priority}) AS leader"))
        )
        root_mappings.append(roots)
        contracted = stage_step(
            _normalize_edges(relabel_edges(remaining_edges, roots)), step
        )
        remaining_edges = contracted.table
        if contracted.n_rows <= TASK_EDGES.of(edges):
            break
    if contracted.n_rows:
        root_mappings.append(
            stage(
                remaining_edges.groupBy().applyInArrow(merge_linked, roots.table.schema)
            )
        )
    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        roots = compose_root_mappings(mapping, roots)
    return roots


def compute_hops_from_pool(
    edges: DataFrame, vocabulary: SizedFrame, pool_size: int = 1000
) -> DataFrame:
    """Return each ``item_id`` with its shortest distance (``hops``) from the ids below ``pool_size``.

    ``origin`` is the lowest pool id at that distance. Both columns are null for unreachable items.
    Edges into visited items are pruned after every hop, so the graph shrinks as the search proceeds.
    """
    pool = vocabulary.where(f"item_id < {pool_size}")
    visited_batches = [
        pool.table.selectExpr("item_id AS dst", "0 AS hops", "item_id AS origin")
    ]
    remaining_edges = checkpoint(
        edges.where(f"dst >= {pool_size}").select("src", "dst").distinct()
    )
    frontier_edges = remaining_edges.where(f"src < {pool_size}").selectExpr(
        "dst", "src AS origin"
    )
    for hops in count(1):
        newly_visited = stage_step(
            frontier_edges.groupBy("dst").agg(expr("min(origin) AS origin")), hops
        )
        if not newly_visited.n_rows:
            break
        visited_batches.append(
            newly_visited.table.selectExpr("dst", f"{hops} AS hops", "origin")
        )
        pruned_edges = stage(
            lookup(
                remaining_edges,
                newly_visited.select("dst"),
                "dst",
                "left_anti",
                stored=True,
            )
        )
        remaining_edges = pruned_edges.table
        frontier = newly_visited.select("dst AS src", "origin")
        if pruned_edges.n_rows <= TASK_EDGES.of(edges):
            grouped_edges = lookup(
                remaining_edges, frontier, "src", "left", stored=True
            ).groupBy()
            local_distances = grouped_edges.applyInArrow(
                spread_out, "dst int, hops int, origin int"
            )
            visited_batches.append(
                local_distances.selectExpr("dst", f"hops + {hops} AS hops", "origin")
            )
            break
        frontier_edges = lookup(remaining_edges, frontier, "src", stored=True)
    distances = union_batches(*visited_batches).withColumnRenamed("dst", "item_id")
    return vocabulary.table.select("item_id").join(distances, "item_id", "left")


def relabel_edges(edges: DataFrame, roots: SizedFrame) -> DataFrame:
    """Replace both endpoints of every edge with the root (``leader``) of that ``node``."""
    for endpoint in ("src", "dst"):
        joined = lookup(edges, roots.select(f"node AS {endpoint}", "leader"), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges


def compose_root_mappings(first: SizedFrame, second: SizedFrame) -> SizedFrame:
    """Compose two ``node`` to ``leader`` mappings. Roots missing from ``second`` are left unchanged."""
    next_roots = second.select("node AS leader", "leader AS last")
    joined = lookup(first.table, next_roots, "leader", "left", stored=True)
    return SizedFrame(
        joined.selectExpr("node", "coalesce(last, leader) AS leader"),
        first.n_rows,
        first.n_bytes,
    )


def assign_group_ids(roots: SizedFrame, vocabulary: SizedFrame) -> DataFrame:
    """Label each item with its group's lowest id and size. Items without a root form singleton groups."""
    items = vocabulary.table.selectExpr("item_id AS node")
    members = checkpoint(
        lookup(items, roots, "node", "left").selectExpr(
            "node", "coalesce(leader, node) AS leader"
        )
    )
    groups = members.groupBy("leader").agg(
        expr("min(node) AS group_id"), expr("count(*) AS group_size")
    )
    return lookup(members, groups, "leader").selectExpr(
        "node AS item_id", "group_id", "group_size"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("src != dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return canonical_edges.distinct()
