"""Top-k neighbor lookups: rank each item's followers in the matrix by descending edge weight."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from segue.functions.arrays import collect_ids_in_order
from segue.kernels.followers import prune_followers
from segue.plans.joins import fits_broadcast, lookup
from segue.plans.limits import WINDOW_GROUP_LIMIT_THRESHOLD, TASK_ROWS
from segue.plans.partitioning import required_partitions
from segue.plans.ranking import top_per_group
from segue.plans.staging import WORD_BYTES, SizedFrame, stage


class StoredMatrix(Protocol):
    """A persisted matrix that can read selected rows without a full scan."""

    def read_edges(self) -> DataFrame:
        """Read all edges."""

    def read_rows(self, sources: DataFrame) -> DataFrame:
        """Read the outgoing edges of each ``src`` in ``sources``."""

    def most_edges_from(self, n_sources: int) -> int:
        """Return an upper bound on the outgoing edges of ``n_sources`` sources, or 0 if they must be counted."""


Matrix = DataFrame | StoredMatrix


def prefilter_top_edges(edges: DataFrame, k: int, n_edges: int) -> DataFrame:
    """Return a superset of the top ``k`` edges per ``src``, in partitions small enough to rank.

    Edges are pruned map-side, so a high-degree source is never shuffled to one task in full.

    :param n_edges: an upper bound on the number of edges, whose endpoints must be ids. Small inputs
        are returned unchanged.
    """
    n_partitions = required_partitions(edges, n_edges)
    max_rows = TASK_ROWS.of(edges)
    # Above the threshold, the ranking plan splits large groups and repartitions the rest itself.
    if n_partitions is None or k > WINDOW_GROUP_LIMIT_THRESHOLD.of(edges):
        return edges
    pruned = edges.mapInArrow(
        lambda batches: prune_followers(batches, k, max_rows), edges.schema
    )
    return pruned.repartition(n_partitions, "src")


def top_neighbors(edges: DataFrame, k: int, n_edges: int = 0) -> DataFrame:
    """Return the top ``k`` positive-weight edges per ``src``, with ``rank``. Ties go to the lower id.

    :param n_edges: an upper bound on the number of edges, if known. Keeps tasks small on large inputs.
    """
    edges = prefilter_top_edges(edges, k, n_edges)
    return top_per_group(edges, ["src"], [desc("weight"), "dst"], k).where("weight > 0")


def follower_lists(edges: DataFrame, k: int, n_edges: int = 0) -> DataFrame:
    """Collect :func:`top_neighbors` into one row per ``src``, with its ranked ``dst`` ids in ``followers``."""
    followers = collect_ids_in_order("dst", by="rank").alias("followers")
    return top_neighbors(edges, k, n_edges).groupBy("src").agg(followers)


def prune_edges_by_source(
    edges: Matrix, sources: DataFrame, max_sources: int
) -> DataFrame:
    """Filter edges to those whose ``src`` is in ``sources``, if this can be done without a shuffle.

    A small batch of requests then touches only its own rows of a large matrix. ``max_sources`` bounds
    the number of distinct sources; if there are too many to broadcast, all edges are returned.
    """
    source_keys = SizedFrame(
        sources.select("src").distinct(), max_sources, max_sources * 2 * WORD_BYTES
    )
    if not isinstance(edges, DataFrame):
        return (
            edges.read_rows(sources)
            if fits_broadcast(source_keys)
            else edges.read_edges()
        )
    return (
        lookup(edges, source_keys, "src", "left_semi")
        if fits_broadcast(source_keys)
        else edges
    )


def join_seed_candidates(seeds: DataFrame, edges: Matrix, k: int) -> DataFrame:
    """Join each row to the top outgoing edges of its ``src``, adding ``dst`` and ``weight``.

    Fetches enough edges to include the top ``k`` that the request has not seen, if that many exist.

    :param seeds: rows with ``n_seeds``, an upper bound on the number of items their request has seen
    """
    return join_top_candidates(
        seeds.selectExpr("* EXCEPT (n_seeds)", f"n_seeds + {k} AS depth"), edges
    )


def join_top_candidates(seeds: DataFrame, edges: Matrix) -> DataFrame:
    """Join each row to the top ``depth`` outgoing edges of its ``src``, adding ``dst`` and ``weight``.

    Ranks are bucketed into exponentially growing tiers and each row joins only the tiers it needs,
    so one row with a large ``depth`` does not slow down the others.
    """
    staged = stage(seeds, deepest="coalesce(max(depth), 1)")
    ranked = top_neighbors(
        prune_edges_by_source(edges, staged.table, staged.n_rows),
        staged.metrics["deepest"],
    )
    tiered_seeds = staged.table.withColumn(
        "tier", expr(f"explode(sequence(1, {_tier_sql('depth')}))")
    )
    joined = lookup(
        tiered_seeds,
        ranked.withColumn("tier", expr(_tier_sql("rank"))),
        ["src", "tier"],
    )
    return joined.where("rank <= depth").drop("tier", "depth", "rank")


def _tier_sql(rank_col: str) -> str:
    """Return SQL for the tier of ``rank_col``: its number of octal digits."""
    return f"int(ceil(length(bin({rank_col})) / 3))"


def exclude_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop candidates whose ``dst`` appears as a ``src`` in ``seen`` for the same request."""
    return lookup(
        candidates,
        seen.selectExpr("request_id", "src AS dst"),
        ["request_id", "dst"],
        "left_anti",
    )


def unseen_followers(
    seeds: DataFrame, seen: DataFrame, edges: Matrix, k: int
) -> DataFrame:
    """For each row of ``seeds``, return the top ``k`` followers that its request has not seen.

    :param seeds: distinct rows with ``request_id`` and ``src``, as expected by :func:`join_seed_candidates`
    :param seen: rows with ``request_id`` and ``src``
    :return: the columns of ``seeds`` except ``n_seeds``, plus ``rank``, ``dst`` and ``weight``
    """
    unseen = exclude_seen(join_seed_candidates(seeds, edges, k), seen)
    return top_per_group(
        unseen, seeds.drop("n_seeds").columns, [desc("weight"), "dst"], k
    )
