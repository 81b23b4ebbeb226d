"""Generate candidate buckets for the Jaccard join, such that every pair of similar sets shares a bucket.

Similar sets share a known minimum number of signatures. A set can therefore skip all but one of that many
matches, and it skips its most frequent signatures (prefix filtering). Some sets cannot avoid a *hot*
signature, called a ``crowd`` in column names: near duplicates of one text, or texts dominated by one passage.
Hot signatures are never used to generate pairs. Instead, these sets are pruned in three steps:

1. Each set is verified against a representative of its hot signature, which collapses a cluster of any
   size into a group. The group is then represented by *packs*, each the union of many members' shingles.
2. Packs are signed again with the finest partition, which prunes those with enough unique text.
3. Packs that still have hot signatures are bucketed by their rarest shingles.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, expr
from pyspark.sql.pandas.types import from_arrow_schema

from segue.llm.jaccard_blocks import LOAD_EXPR, TEXTS_PER_TILE, pack_panels
from segue.llm.kernels import overlaps, partenum
from segue.llm.kernels.partenum import SignatureFunction, SimilarityConfig
from segue.llm.mailboxes import ShuffleBuckets
from segue.plans.joins import broadcast_if_small, lookup
from segue.plans.staging import SizedFrame, as_scratch_table, stage

MEMBER_COLUMNS = ("bucket", "unit", "leader", "n_shingles", "reach")


def compute_signature_prefixes(
    df: DataFrame, sign: SignatureFunction, n_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``n_shingles``, once with a null ``n_holders`` and once per bucket in the node's prefix.

    Buckets are ordered by ascending frequency, and ``reach`` counts a node's matches from a given bucket
    onward. For two similar nodes, all required matches lie at or after the first bucket they share. Hot
    signatures sort last, collapsed into one row with a null ``bucket``, whose ``crowds`` identifies two of them.
    """
    # Sort so that a retried task assigns the same signer ids.
    shuffle_buckets = ShuffleBuckets(df.sortWithinPartitions("node"), n_bytes)
    hot_threshold = similarity.crowd
    relayed = shuffle_buckets.relayed
    emit_signatures = partial(
        partenum.post_signatures, sign=sign, similarity=similarity, relayed=relayed
    )

    def match_packets(packets: pa.Table) -> pa.Table:
        return partenum.match_signatures(packets, hot_threshold, relayed)

    grouped_packets = shuffle_buckets.deliver(
        emit_signatures,
        partial(partenum.forward_signatures, crowd=hot_threshold),
        partenum.PACKET_SCHEMA,
    )
    matches = grouped_packets.applyInArrow(
        match_packets, from_arrow_schema(partenum.MATCH_SCHEMA)
    )
    frequency_desc_window = Window.partitionBy("signer").orderBy(
        desc_nulls_last("n_holders"), "bucket"
    )
    full_window = frequency_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return as_scratch_table(
        matches.groupBy("signer", "node", "n_shingles", "needed", "n_holders", "bucket")
        .agg(
            *map(
                expr,
                [
                    "sum(count) AS count",
                    "min(first_crowd) AS low",
                    "max(last_crowd) AS high",
                ],
            )
        )
        .withColumns(
            {
                name: F.max(name).over(full_window)
                for name in ("node", "n_shingles", "needed")
            }
            | {
                "reach": F.sum("count").over(
                    frequency_desc_window.rowsBetween(Window.unboundedPreceding, 0)
                )
            }
        )
        .where("n_holders IS NULL OR reach >= needed")
        .selectExpr(
            "node",
            "n_shingles",
            "bucket",
            "reach",
            "if(low IS NULL, NULL, array(low, high)) AS crowds",
            "explode(if(n_holders IS NULL AND needed <= 0, array(NULL, 0), array(n_holders))) AS n_holders",
        )
    )


def link_to_representatives(
    prefixes: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return verified edges (``src``, ``dst``) from nodes to the representatives of their hot signatures.

    The representative is the node with the highest ratio of hot signature matches to shingles.
    """
    scores = prefixes.selectExpr(
        "node", "reach / n_shingles AS typical", "explode(crowds) AS crowd"
    )
    representatives = stage(
        scores.groupBy("crowd").agg(expr("max(struct(typical, node)).node AS head"))
    )
    pairs = lookup(scores, representatives, "crowd", stored=True).where("node != head")
    pairs = pairs.select("node", "head").distinct()
    representative_sets = shingle_sets.selectExpr(
        "node AS head", "shingles AS model"
    ).join(broadcast_if_small(representatives), "head", "left_semi")
    overlap_expr = "size(array_intersect(shingles, model))"
    return as_scratch_table(
        lookup(pairs.join(shingle_sets, "node"), representative_sets, "head")
        .where(
            f"{100 + threshold_pct}L * {overlap_expr} >= {threshold_pct} * (n_shingles + size(model))"
        )
        .selectExpr("node AS src", "head AS dst")
    )


def assign_packs(shingle_sets: DataFrame, leaders: SizedFrame) -> DataFrame:
    """Return each ``node`` with its ``leader`` and its ``pack``, a bounded-size hash partition of its group."""
    with_leaders = shingle_sets.select("node", "n_shingles").join(
        broadcast_if_small(leaders), "node", "left"
    )
    members = with_leaders.withColumn("leader", coalesce("leader", "node"))
    pack_counts = members.groupBy("leader").agg(
        expr(f"ceil(sum({LOAD_EXPR}) / {TEXTS_PER_TILE.of(shingle_sets)}) AS n_packs")
    )
    pack_expr = "concat(leader, binary(string(pmod(xxhash64(node), n_packs)))) AS pack"
    return as_scratch_table(
        lookup(members, pack_counts, "leader").selectExpr("node", "leader", pack_expr)
    )


def assign_packs_to_buckets(
    pack_assignments: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``MEMBER_COLUMNS`` rows such that any two packs with similar members share a bucket.

    The overlap of two packs includes any overlap between their members. A pack is therefore treated as
    the union of its members' shingles, but requires only as many matches as its smallest member.
    """
    unions = (
        pack_assignments.join(shingle_sets, "node")
        .groupBy(col("pack").alias("node"), "leader")
        .agg(
            expr("min(n_shingles) AS n_shingles"),
            expr(
                "sort_array(array_distinct(flatten(collect_list(shingles)))) AS shingles"
            ),
        )
    )
    packs = stage(unions, as_scratch_table)
    prefixes = compute_signature_prefixes(
        packs.table.drop("leader"), partenum.sign_singly, packs.n_bytes, similarity
    )
    hot_packs = prefixes.where("crowds IS NOT NULL").selectExpr(
        "node", "crowds[0] AS block"
    )
    rare_members = prefixes.where("bucket IS NOT NULL").join(
        packs.table.select("node", "leader"), "node"
    )
    member_dfs = rare_members, _bucket_by_rarest_shingles(
        as_scratch_table(packs.table.join(hot_packs, "node")), similarity.percent
    )
    by_signature, by_shingle = (
        members.withColumnRenamed("node", "unit").select(*MEMBER_COLUMNS)
        for members in member_dfs
    )
    return as_scratch_table(by_signature.union(by_shingle))


def _bucket_by_rarest_shingles(packs: DataFrame, threshold_pct: int) -> DataFrame:
    """Emit a ``bucket`` for each shingle that could be the rarest one a pack shares with a similar pack.

    Packs with the same hot signature (their ``block``) have mostly the same shingles. They are grouped into
    panels so that each shingle is shuffled for counting, and its count joined back, per panel instead of per pack.
    """

    def select_rarest(panel: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return overlaps.select_rarest_shingles(panel, shared_counts, threshold_pct)

    sizes_by_block = packs.selectExpr("block", "size(shingles) AS n_shingles").groupBy(
        "block"
    )
    panel_counts = sizes_by_block.agg(
        expr(f"ceil(sum({LOAD_EXPR}) / {TEXTS_PER_TILE.of(packs)}) AS n_panels")
    )
    with_panel_counts = lookup(packs, panel_counts, "block", stored=True)
    panels = pack_panels(
        with_panel_counts.withColumn("panel", expr("pmod(hash(node), n_panels)"))
    )
    panel_shingles = panels.selectExpr(
        "block", "panel", "inline(arrays_zip(shingles, n_holders)) AS (bucket, n)"
    )
    shingle_counts = (
        panel_shingles.groupBy("bucket")
        .agg(F.sum("n").alias("count"))
        .where("count > 1")
    )
    shared_counts = lookup(panel_shingles, shingle_counts, "bucket", stored=True)
    # Both sides derive from the same table, so re-alias the columns to avoid ambiguity in the cogroup.
    left, right = (
        side.toDF(*side.columns).groupBy("block", "panel")
        for side in (panels, shared_counts)
    )
    return left.cogroup(right).applyInArrow(
        select_rarest, from_arrow_schema(overlaps.RAREST_SHINGLE_SCHEMA)
    )
