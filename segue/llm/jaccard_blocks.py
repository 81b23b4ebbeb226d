"""Verify Jaccard similarity candidates in bounded-size tasks, without shuffling candidate pairs.

Overlapping candidate buckets are merged into a block, and each set is shuffled to that block once. A block
too large for one task is split into panels. The sets in a panel are similar, so they compress well together,
and panels are compared as a whole. Panels of the block's largest known group are not compared with each other.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, sort_array, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from segue.llm.kernels import overlaps
from segue.plans.joins import broadcast_if_small, lookup
from segue.plans.limits import SHUFFLE_PARTITIONS, IntSetting
from segue.plans.staging import SizedFrame, as_scratch_table, stage

# Target number of texts per block or panel. Each text counts once per 1,000 shingles, rounded up.
TEXTS_PER_TILE = IntSetting("spark.segue.tileTexts", 1000)
LOAD_EXPR = "ceil(n_shingles / 1000)"


def assign_blocks(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign each ``bucket`` to a block and return the distinct ``block``, ``unit`` pairs of its ``members``.

    A bucket's block is the minimum unit hash within two hops, so a cluster of near duplicates mostly
    shares one block, while incidental overlaps cannot chain the whole corpus together.

    Buckets whose members all have the same ``leader`` are dropped. A member is pruned from a bucket if its
    ``reach``, the upper bound on its overlap there, is too low for its ``n_shingles`` and the bucket's minimum.
    """
    hashed = members.withColumns(
        {"name": xxhash64("unit"), "group": xxhash64("leader")}
    )
    bucket_stats = hashed.groupBy("bucket").agg(
        F.min("name").alias("least"),
        F.min("n_shingles").alias("smallest"),
        (F.min("group") < F.max("group")).alias("is_mixed"),
    )
    candidates = as_scratch_table(
        lookup(
            hashed,
            bucket_stats.where("is_mixed").drop("is_mixed"),
            "bucket",
            stored=True,
        )
        .where(
            f"{100 + threshold_pct} * reach >= {threshold_pct} * (n_shingles + smallest)"
        )
        .select("bucket", "unit", "name", "least")
    )
    unit_blocks = stage(candidates.groupBy("name").agg(F.min("least").alias("block")))
    bucket_blocks = (
        candidates.join(broadcast_if_small(unit_blocks), "name")
        .groupBy("bucket")
        .agg(F.min("block").alias("block"))
    )
    return (
        lookup(candidates, bucket_blocks, "bucket", stored=True)
        .select("block", "unit")
        .distinct()
    )


def find_edges_in_blocks(
    block_assignments: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) between the leaders of nodes that share a block and meet the threshold.

    :param block_assignments: distinct rows of ``block``, ``node`` and the ``leader`` of the node's known group
    :param shingle_sets: the ``shingles`` and ``n_shingles`` of each ``node``
    """
    texts_per_task = TEXTS_PER_TILE.of(block_assignments)
    members = as_scratch_table(
        block_assignments.join(shingle_sets.select("node", "n_shingles"), "node")
    )
    group_loads = members.groupBy("block", "leader").agg(
        expr(f"sum({LOAD_EXPR}) AS load")
    )
    block_stats = group_loads.groupBy("block").agg(
        expr("max(struct(load, leader)).leader AS largest"),
        expr(f"ceil(max(load) / {texts_per_task}) AS n_inner"),
        expr(f"ceil((sum(load) - max(load)) / {texts_per_task}) AS n_outer"),
        expr(f"sum(load) > {texts_per_task} AS is_large"),
    )
    large_blocks = stage(block_stats.where("is_large"))
    with_stats = lookup(members, large_blocks, "block", "left", stored=True)
    with_shingles = with_stats.join(shingle_sets.select("node", "shingles"), "node")

    def find_edges(rows: pa.Table) -> pa.Table:
        return overlaps.find_block_edges(rows, threshold_pct)

    small_blocks = with_shingles.where("is_large IS NULL").select(
        "block", "leader", "shingles"
    )
    edges = small_blocks.groupBy("block").applyInArrow(
        find_edges, from_arrow_schema(overlaps.EDGE_SCHEMA)
    )
    if large_blocks.n_rows:
        edges = edges.union(
            _find_edges_across_panels(
                with_shingles.where("n_outer > 0"), large_blocks, threshold_pct
            )
        )
    return as_scratch_table(edges)


def pack_panels(shingle_sets: DataFrame) -> DataFrame:
    """Pack the sets into one row per ``block`` and ``panel``; see ``overlaps.PANEL_SCHEMA``."""
    projected = shingle_sets.select(
        "block", "panel", "node", "leader", "n_shingles", "shingles"
    )
    panels = projected.groupBy("block", "panel")
    return as_scratch_table(
        panels.applyInArrow(
            overlaps.pack_panel, from_arrow_schema(overlaps.PANEL_SCHEMA)
        )
    )


def _find_edges_across_panels(
    members: DataFrame, block_stats: SizedFrame, threshold_pct: int
) -> DataFrame:
    """Compare each of a block's ``n_outer`` panels with every panel in the block.

    The ``n_inner`` panels of the largest group are numbered last.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        return overlaps.find_panel_edges(tile, threshold_pct)

    panel_expr = "if(leader = largest, n_outer + pmod(hash(node), n_inner), pmod(hash(node), n_outer))"
    partners_expr = "sequence(0, if(panel < n_outer, n_outer + n_inner, n_outer) - 1)"
    panels = lookup(
        pack_panels(members.withColumn("panel", expr(panel_expr))),
        block_stats,
        "block",
        stored=True,
    )
    payload_columns = "members.leader AS leaders", "sizes", "shingles", "steps"
    return (
        panels.selectExpr(
            "block", "panel", *payload_columns, f"explode({partners_expr}) AS partner"
        )
        .withColumn("tile", sort_array(array("panel", "partner")))
        .repartition(SHUFFLE_PARTITIONS.of(members), "block", "tile")
        .groupBy("block", "tile")
        .applyInArrow(find_edges, from_arrow_schema(overlaps.EDGE_SCHEMA))
    )
