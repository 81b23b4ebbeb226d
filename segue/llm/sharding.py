"""Assign documents to shards through a weighted tree of regions, racks and shards.

At each level, every child of the current node draws an exponential arrival time from the document's
hash, with a rate equal to its weight, and the earliest is selected (Weil et al., "CRUSH", 2006).
Each draw is independent of the other children, so changing a weight moves documents only into, out
of or within the subtrees whose weights changed.

A shard may be vacant: planned but not yet active, or out of service. A subtree with vacancies is delayed
by the gap between its earliest child and its earliest active child. Exponential draws are memoryless,
so shares stay exactly proportional, and activating a vacant shard moves documents only into that shard.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    expr,
    floor,
    from_json,
    lit,
    log,
    map_from_entries,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from segue.llm.columns import (
    PassthroughColumns,
    content_hash,
    evaluate_once,
    deterministic_uniform,
)
from segue.plans.joins import SkewedRows, broadcast_if_small
from segue.plans.limits import SHUFFLE_PARTITIONS
from segue.plans.ranking import add_row_numbers
from segue.plans.staging import SizedFrame, stage

LEVELS = ("region", "rack", "shard")

# A shard's slots are split into sub-buckets (the "stretch" column). Each copy of a document is placed STRIDE
# sub-buckets after the previous one, wrapping around, so that copies use every sub-bucket before reusing any.
N_STRETCHES, STRIDE = 8, 3

# Ids with more rows than this are salted, so their rows are shuffled like unrelated documents.
MAX_ROWS_PER_ID = N_STRETCHES
BINS_PER_PARTITION = 32


@dataclass(frozen=True, order=True)
class ShardPlacement:
    """A shard's position in the tree and its weight relative to the other shards."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0
    vacant: bool = False


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[ShardPlacement]:
    """Build equally weighted shards numbered from 0, rack by rack, padding the last region with vacant shards.

    For any ``n_shards``, adding one shard moves documents only into the new shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        ShardPlacement(
            f"region{shard // shards_per_region}",
            f"rack{shard // shards_per_rack}",
            shard,
            1.0,
            shard >= n_shards,
        )
        for shard in range(math.ceil(n_shards / shards_per_region) * shards_per_region)
    ]


def shard_for_key(
    key: Column, layout: Sequence[ShardPlacement], seed: int = 0
) -> Column:
    """Return the shard for ``key``, which is cast to string. All null keys map to the same shard."""
    if all(placement.vacant for placement in layout) or any(
        placement.weight <= 0 for placement in layout
    ):
        raise ValueError(
            "A layout needs positive weights and at least one shard in use"
        )
    if len({placement.shard for placement in layout}) < len(layout):
        raise ValueError("A shard can stand in one place only")
    regions = from_json(
        lit(json.dumps(_build_tree_nodes(sorted(layout), 0))), _nodes_schema(0)
    )
    return evaluate_once(
        xxhash64(lit(seed), key.cast("string")),
        lambda key_hash: _select_shard(regions, key_hash, 0),
    )


def assign_shards(
    docs: DataFrame, layout: Sequence[ShardPlacement], seed: int = 0
) -> DataFrame:
    """Add each document's ``shard`` and ``slot``, its zero-based, contiguous position within that shard.

    The shard depends only on ``doc_id``, and texts may be null, empty or of any length. Slots give each
    shard a deterministic random order that is independent of partitioning. Rows with the same id, or a
    null id, share a shard but are spread out within it, so that training does not see upsampled copies
    consecutively. Existing ``shard`` and ``slot`` columns are overwritten, and empty input produces empty output.

    Rows are shuffled once, by shard and bin. A slot is the row's position in its bin plus an offset
    computed from the ids alone. Arbitrarily skewed ids are supported.
    """
    passthrough = PassthroughColumns(docs, "doc_id")
    key = col("doc_id").cast("string")
    row_hash = content_hash(passthrough.rows)
    shard = shard_for_key(key, layout, seed)
    weights = [placement.weight for placement in layout if not placement.vacant]
    n_bins = math.ceil(
        BINS_PER_PARTITION * SHUFFLE_PARTITIONS.of(docs) * max(weights) / sum(weights)
    )
    salted_df = _salt_hot_ids(
        passthrough.rows.withColumn("draw", deterministic_uniform(key, lit(seed))),
        row_hash,
    )
    binned_df = salted_df.withColumns(
        {"shard": shard, "bin": floor(col("draw") * n_bins)}
    )

    copy_number = row_number().over(
        Window.partitionBy("shard", "bin", "draw").orderBy(row_hash)
    )
    position = row_number().over(
        Window.partitionBy("shard", "bin", "stretch").orderBy("draw", "copy")
    )
    assigned_df = (
        binned_df.repartition("shard", "bin")
        .withColumn("copy", copy_number)
        .withColumn("stretch", _sub_bucket())
        .withColumn("place", position)
        .join(
            broadcast_if_small(_compute_slot_offsets(binned_df)),
            ["shard", "bin"],
            "left",
        )
        .withColumn("slot", expr("first_slots[stretch] + place - 1"))
    )
    return passthrough.restore(assigned_df, "shard", "slot")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of :func:`assign_shards` as Parquet to ``path``, which must not already exist.

    Each ``shard=<s>/part=<p>`` partition holds one file of ``rows_per_file`` consecutive slots, so a
    shard's files can be written in parallel. An existing ``part`` column is overwritten.
    """
    parts_df = sharded_df.withColumn("part", expr(f"slot DIV {rows_per_file}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def _salt_hot_ids(df: DataFrame, row_hash: Column) -> DataFrame:
    """Assign a separate ``draw`` to every row of an id that has more than ``MAX_ROWS_PER_ID`` rows."""
    hot_keys = stage(
        df.groupBy("draw").count().where(f"count > {MAX_ROWS_PER_ID}").select("draw")
    )
    if not hot_keys.n_rows:
        return df
    skewed_rows = SkewedRows(df, "draw")
    # Range partitioning cannot split identical rows, so use the input partition id as a tiebreaker.
    hot_df = skewed_rows.join(hot_keys, "left_semi").withColumn(
        "origin", spark_partition_id()
    )
    numbered_df = add_row_numbers(hot_df, ["draw", row_hash, "origin"], "number").table
    salted_df = numbered_df.withColumn(
        "draw", deterministic_uniform("draw", "number")
    ).drop("origin", "number")
    return skewed_rows.join(hot_keys, "left_anti").unionByName(salted_df)


def _sub_bucket() -> Column:
    return pmod(pmod(F.hash("draw"), N_STRETCHES) + STRIDE * col("copy"), N_STRETCHES)


def _compute_slot_offsets(binned_df: DataFrame) -> SizedFrame:
    """For each ``shard`` and ``bin``, map every sub-bucket to the first slot of the bin's rows in it."""
    id_counts_df = binned_df.groupBy("shard", "bin", "draw").count()
    copies_df = id_counts_df.withColumn(
        "copy", expr("explode(sequence(1, int(count)))")
    )
    bucket_counts_df = copies_df.groupBy(
        "shard", "bin", _sub_bucket().alias("stretch")
    ).count()
    offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stretch", "bin")
    ) - col("count")
    offset_map = map_from_entries(collect_list(struct("stretch", "before")))
    grouped_by_bin = bucket_counts_df.withColumn("before", offset).groupBy(
        "shard", "bin"
    )
    return stage(grouped_by_bin.agg(offset_map.alias("first_slots")))


def _build_tree_nodes(placements: Sequence[ShardPlacement], level: int) -> list[dict]:
    nodes = []
    for _, group in groupby(
        placements, lambda placement: getattr(placement, LEVELS[level])
    ):
        leaves = list(group)
        node = {
            "path": "/".join(
                str(getattr(leaves[0], name)) for name in LEVELS[: level + 1]
            ),
            "weight": math.fsum(placement.weight for placement in leaves),
            "has_vacancy": any(placement.vacant for placement in leaves),
        }
        payload = (
            {"shard": leaves[0].shard}
            if _is_leaf(level)
            else {"children": _build_tree_nodes(leaves, level + 1)}
        )
        nodes.append(node | payload)
    return nodes


def _nodes_schema(level: int) -> str:
    payload_field = (
        "shard int" if _is_leaf(level) else f"children {_nodes_schema(level + 1)}"
    )
    return f"array<struct<path string, weight double, has_vacancy boolean, {payload_field}>>"


def _is_leaf(level: int) -> bool:
    return level == len(LEVELS) - 1


def _select_shard(nodes: Column, key_hash: Column, level: int) -> Column:
    arrivals = transform(
        nodes,
        lambda node, index: struct(
            _arrival_time(node, key_hash, level), index.alias("index")
        ),
    )
    selected_node = nodes[array_min(arrivals)["index"]]
    if _is_leaf(level):
        return selected_node["shard"]
    return evaluate_once(
        selected_node["children"],
        lambda children: _select_shard(children, key_hash, level + 1),
    )


def _exponential_draw(node: Column, key_hash: Column) -> Column:
    return -log(deterministic_uniform(key_hash, node["path"])) / node["weight"]


def _arrival_time(node: Column, key_hash: Column, level: int) -> Column:
    """Return the node's exponential draw plus the delay until the first active shard in its subtree arrives."""
    delay = lit(math.inf)
    if not _is_leaf(level):
        child_arrivals = transform(
            node["children"], lambda child: _arrival_time(child, key_hash, level + 1)
        )
        child_draws = transform(
            node["children"], lambda child: _exponential_draw(child, key_hash)
        )
        delay = array_min(child_arrivals) - array_min(child_draws)
    return _exponential_draw(node, key_hash) + when(
        node["has_vacancy"], delay
    ).otherwise(0.0)
