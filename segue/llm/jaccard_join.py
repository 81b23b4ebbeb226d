"""Group documents by the Jaccard similarity of their word shingles, with no false negatives.

1. Identical texts are deduplicated into one node. Each node is signed with PartEnum, which guarantees that
   two similar sets share a known number of signatures in the size band of the larger one.
2. Signatures are matched, which leaves most nodes without a candidate bucket. Nodes with a hot (very frequent)
   signature are grouped around representatives and signed again; see :mod:`segue.llm.jaccard_buckets`.
3. Nodes that share a bucket are compared exactly; see :mod:`segue.llm.jaccard_blocks`.
4. The connected components of the resulting edges form the groups.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    octet_length,
    struct,
)

from segue.graph.connectivity import find_component_roots
from segue.llm.columns import PassthroughColumns, digest
from segue.llm.jaccard_blocks import assign_blocks, find_edges_in_blocks
from segue.llm.jaccard_buckets import (
    MEMBER_COLUMNS,
    assign_packs_to_buckets,
    link_to_representatives,
    assign_packs,
    compute_signature_prefixes,
)
from segue.llm.kernels import partenum
from segue.llm.kernels.partenum import SimilarityConfig
from segue.plans.joins import broadcast_if_small, lookup
from segue.plans.staging import SizedFrame, as_scratch_table, stage

_stage_to_scratch = partial(stage, using=as_scratch_table)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``node`` (the text digest), ``n_shingles``, ``component_id`` and ``is_first`` per row.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the shingle
    size forms a single shingle. ``component_id`` is the minimum id in the connected component, and
    ``is_first`` marks the group's representative document.

    A null, empty or blank text has no shingles and forms its own group; long texts are not truncated.
    Edges depend only on the text, so ids may be null or duplicated. Null ids sort last, and a group with
    only null ids has a null ``component_id``. Duplicate rows get identical results, other columns are not
    read, and empty input produces empty output.
    """
    texts = docs.select("doc_id", digest("text").alias("node"), "text")
    rows = _stage_to_scratch(
        texts.select("doc_id", "node", octet_length("text").alias("size")),
        size="sum(size)",
    )
    sort_key = struct(isnull("doc_id").alias("is_last"), "doc_id", "node")
    nodes = as_scratch_table(
        rows.table.groupBy("node").agg(
            F.min(sort_key).alias("first"), expr("count(*) AS n")
        )
    )
    duplicated_rows = lookup(rows.table, nodes.where("n > 1"), "node", stored=True)
    duplicate_keys = _stage_to_scratch(
        _add_row_key(duplicated_rows.where("NOT doc_id <=> first.doc_id")).select("row")
    )
    deduplicated = (
        _add_row_key(texts)
        .join(broadcast_if_small(duplicate_keys), "row", "left_anti")
        .select("node", "text")
    )

    prefixes = compute_signature_prefixes(
        deduplicated, partenum.sign_texts, rows.metrics["size"] or 0, similarity
    )
    candidates = prefixes.where("n_holders IS NOT NULL")
    leaders = find_component_roots(
        _find_similarity_edges(
            candidates,
            _build_candidate_sets(candidates, nodes, texts, similarity),
            similarity,
        )
    )
    groups = (
        nodes.join(broadcast_if_small(leaders), "node")
        .groupBy("leader")
        .agg(F.min("first").alias("group_first"))
    )
    shingle_counts = (
        prefixes.where("n_holders IS NULL")
        .groupBy("node")
        .agg(F.max("n_shingles").alias("n_shingles"))
    )
    node_attributes = (
        nodes.join(shingle_counts, "node")
        .join(lookup(leaders.table, groups, "leader", stored=True), "node", "left")
        .selectExpr("node", "n_shingles", "coalesce(group_first, first) AS first")
    )
    representative = coalesce("first", sort_key)
    return lookup(rows.table, node_attributes, "node", "left", stored=True).select(
        "doc_id",
        "node",
        coalesce("n_shingles", lit(0)).alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`."""
    key_counts = (
        _add_row_key(find_near_duplicate_groups(docs, similarity))
        .groupBy("row", "is_first")
        .count()
    )
    duplicate_keys = stage(
        key_counts.where("count > 1 OR NOT is_first").drop("count"),
        repeats="bool_or(is_first)",
    )
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed = _add_row_key(passthrough.rows.withColumn("node", digest("text")))
    flagged = keyed.join(broadcast_if_small(duplicate_keys), "row", "left")
    deduplicated = flagged.where("is_first IS NULL")
    if duplicate_keys.metrics["repeats"]:
        deduplicated = deduplicated.unionByName(
            flagged.where("is_first").dropDuplicates(["row"])
        )
    return passthrough.restore(deduplicated)


def _add_row_key(df: DataFrame) -> DataFrame:
    return df.withColumn("row", struct("doc_id", "node"))


def _build_candidate_sets(
    prefixes: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> SizedFrame:
    """Return ``shingles``, ``n_shingles`` and ``crowded`` for each ``node`` with a bucket or a hot signature.

    Texts are joined on the key of their first row, so that duplicates do not create a hot key.
    """

    @arrow_udf("array<bigint>")
    def compute_shingles(text: pa.Array) -> pa.Array:
        return partenum.list_shingles(text, similarity)

    candidates = prefixes.groupBy("node", "n_shingles").agg(
        expr("bool_or(bucket IS NULL) AS crowded")
    )
    first_rows = _add_row_key(
        candidates.join(nodes, "node").select("first.doc_id", *candidates.columns)
    )
    candidate_texts = _add_row_key(texts).join(
        broadcast_if_small(_stage_to_scratch(first_rows.drop("doc_id", "node"))), "row"
    )
    distinct_texts = candidate_texts.select(*candidates.columns, "text").dropDuplicates(
        ["node"]
    )
    shingle_sets = distinct_texts.select(
        *candidates.columns, compute_shingles("text").alias("shingles")
    )
    return _stage_to_scratch(shingle_sets, crowds="bool_or(crowded)")


def _find_similarity_edges(
    prefixes: DataFrame, shingle_sets: SizedFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges (``src``, ``dst``) to put all similar nodes in the same connected component."""
    threshold_pct = similarity.percent
    members = prefixes.where("bucket IS NOT NULL").withColumns(
        {"unit": col("node"), "leader": col("node"), "reach": col("n_shingles")}
    )
    if not shingle_sets.metrics["crowds"]:
        block_assignments = assign_blocks(members, threshold_pct).selectExpr(
            "block", "unit AS node", "unit AS leader"
        )
        return find_edges_in_blocks(
            block_assignments, shingle_sets.table, threshold_pct
        )

    hot_sets = shingle_sets.table.where("crowded")
    star_edges = link_to_representatives(prefixes, hot_sets, threshold_pct)
    pack_assignments = assign_packs(hot_sets, find_component_roots(star_edges))
    # Nodes with hot signatures are paired through their packs, so as individual nodes they count as one group.
    node_members = members.join(
        pack_assignments.drop("leader"), "node", "left"
    ).withColumn("leader", expr("if(pack IS NULL, node, X'')"))
    units = as_scratch_table(node_members.select(*MEMBER_COLUMNS)).union(
        assign_packs_to_buckets(pack_assignments, hot_sets, similarity)
    )
    unit_nodes = pack_assignments.selectExpr(
        "explode(array(node, pack)) AS unit", "node", "leader"
    )
    block_assignments = (
        assign_blocks(units, threshold_pct)
        .join(unit_nodes, "unit", "left")
        .selectExpr(
            "block", "coalesce(node, unit) AS node", "coalesce(leader, unit) AS leader"
        )
    )
    return star_edges.union(
        find_edges_in_blocks(
            block_assignments.distinct(), shingle_sets.table, threshold_pct
        )
    )
