"""Finish graph algorithms in memory once the remaining graph is small, avoiding one Spark job per hop."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable

import pyarrow as pa


def merge_linked(edges: pa.Table) -> pa.Table:
    """Label each ``src`` and ``dst`` node with the ``leader`` of its connected component, using union-find."""
    parent: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
        parent[find_root(dst)] = find_root(src)
    nodes, node_type = list(parent), edges["src"].type
    return pa.table(
        {
            "node": pa.array(nodes, node_type),
            "leader": pa.array(map(find_root, nodes), node_type),
        }
    )


def spread_out(edges: pa.Table) -> pa.Table:
    """Run a multi-source breadth-first search, starting from the edges with a non-null ``origin``.

    :return: each reachable ``dst``, its distance in ``hops`` and the smallest ``origin`` at that distance
    """
    adjacency, frontier = defaultdict(list), {}
    for src, dst, origin in zip(
        *(edges[name].to_pylist() for name in ("src", "dst", "origin"))
    ):
        adjacency[src].append(dst)
        if origin is not None:
            frontier[src] = origin
    hops, origins, distance = {}, {}, 0
    while frontier:
        distance += 1
        next_frontier: dict[int, int] = {}
        for src, origin in frontier.items():
            for dst in adjacency[src]:
                if hops.setdefault(dst, distance) == distance:
                    next_frontier[dst] = min(origin, next_frontier.get(dst, origin))
        origins.update(next_frontier)
        frontier = next_frontier
    return _build_int32_table(
        dst=list(hops), hops=list(hops.values()), origin=[origins[dst] for dst in hops]
    )


def _build_int32_table(**columns: list[int]) -> pa.Table:
    return pa.table(
        {name: pa.array(values, pa.int32()) for name, values in columns.items()}
    )
