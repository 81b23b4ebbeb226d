"""Mine hard negatives for contrastive training: rows with a different label that score close to a positive.

1. Blocks of anchors are paired with blocks of rows in bounded-size tiles, where every pair is scored
   exactly. A tile emits only candidates that could be in the result: first each anchor's top same-label
   rows, then, once the positives are known, the top other-label rows in each positive's score window.
2. Each candidate is packed into a sort key of anchor, descending score and id. A single shuffle
   partitions the keys by anchor and sorts them.
3. A scan over the sorted keys opens a score window at each positive and emits the negatives within it.

Rows are assigned to blocks by a hash of the id, so frequent labels or vectors do not cause task skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import bool_or, col, collect_set, desc, expr
from pyspark.sql.pandas.types import from_arrow_schema

from segue.llm.kernels import negatives
from segue.llm.kernels.negatives import CANDIDATE_SCHEMA, MiningConfig
from segue.plans.limits import SHUFFLE_PARTITIONS, IntSetting
from segue.plans.ranking import top_per_group
from segue.plans.staging import SizedFrame, as_scratch_table, stage

# Number of vector components per block of anchors or rows.
BLOCK_COMPONENTS = IntSetting("spark.segue.blockComponents", 1 << 22)

TRIPLET_SCHEMA = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
    "positive_score bigint, negative_score bigint"
)

CandidateGenerator = Callable[
    [pa.Table, pa.Table, MiningConfig], Iterator[pa.RecordBatch]
]


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets (``TRIPLET_SCHEMA``, ranked from 1) from rows of ``vec_id``, ``embedding`` and ``label``.

    The score is the inner product of the quantised vectors. Results are ranked by descending score, then
    by ascending id. An anchor is never its own positive, and positives scoring below zero get no negatives.

    Rows with a null id, label, vector or component, or with a non-finite component, are excluded. Shorter
    vectors are zero-padded, and components and scores saturate at the 64-bit limits. Rows are deduplicated
    by id, keeping the smallest (label, vector) pair. Other columns are read only by ``is_anchor``, and
    input without anchors yields no rows.
    """
    corpus = stage(
        _quantise_vectors(vectors, is_anchor, config.scale),
        as_scratch_table,
        n_anchors="count_if(is_anchor)",
        width="greatest(max(size(vector)), 1)",
    )
    anchors = corpus.table.where("is_anchor")
    positive_candidates = _score_tiles(
        anchors, corpus, negatives.offer_positives, config
    )
    top_positives = top_per_group(
        positive_candidates,
        ["anchor_id"],
        [desc("score"), "vec_id"],
        config.n_positives,
    )
    positives = as_scratch_table(top_positives.where("score >= 0"))
    positive_scores = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        collect_set("score").alias("levels")
    )
    negative_candidates = _score_tiles(
        anchors.join(positive_scores, "vec_id"),
        corpus,
        negatives.offer_negatives,
        config,
    )

    pairs = positives.selectExpr("anchor_id", "score", "false", "vec_id").union(
        negative_candidates.selectExpr("anchor_id", "score", "true", "vec_id")
    )
    triplets = (
        pairs.rdd.map(lambda pair: (negatives.pack_sort_key(*pair), None))
        .repartitionAndSortWithinPartitions(
            SHUFFLE_PARTITIONS.of(vectors), negatives.anchor_hash
        )
        .keys()
        .mapPartitions(lambda keys: negatives.emit_negatives(keys, config))
    )
    return vectors.sparkSession.createDataFrame(
        triplets, TRIPLET_SCHEMA, verifySchema=False
    )


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Return ``vec_id``, ``label``, integer ``vector`` and ``is_anchor`` for valid rows, deduplicated by id."""
    is_finite = "forall(embedding, x -> abs(x) < double('Infinity'))"
    content_sql = f"struct(label, transform(embedding, x -> floor({scale} * double(x))) AS vector)"
    return (
        vectors.where(f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}")
        .groupBy("vec_id")
        .agg(
            expr(f"min({content_sql}) AS content"),
            bool_or(is_anchor).alias("is_anchor"),
        )
        .select("vec_id", "content.*", "is_anchor")
    )


def _score_tiles(
    anchors: DataFrame,
    corpus: SizedFrame,
    generate_candidates: CandidateGenerator,
    config: MiningConfig,
) -> DataFrame:
    """Score each block of ``anchors`` against each block of ``corpus``, returning ``CANDIDATE_SCHEMA`` rows."""
    rows_per_block = max(BLOCK_COMPONENTS.of(anchors) // corpus.metrics["width"], 1)
    n_anchor_blocks = corpus.metrics["n_anchors"] // rows_per_block + 1
    parallelism = anchors.sparkSession.sparkContext.defaultParallelism
    n_corpus_blocks = max(
        corpus.n_rows // rows_per_block + 1, parallelism // n_anchor_blocks
    )
    n_partitions = min(
        n_anchor_blocks * n_corpus_blocks, SHUFFLE_PARTITIONS.of(anchors)
    )

    def replicate_to_tiles(
        df: DataFrame, first_tile: str, n_tiles: int, stride: int
    ) -> GroupedData:
        tiles_sql = f"explode(transform(sequence(0L, {n_tiles - 1}), nth -> {first_tile} + nth * {stride}))"
        # Both sides derive from the same table, so re-alias the columns to avoid ambiguity in the cogroup.
        tiled = df.toDF(*df.columns).withColumn("tile", expr(tiles_sql))
        return tiled.repartition(n_partitions, "tile").groupBy("tile")

    def score_tile(anchor_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            generate_candidates(anchor_block, corpus_block, config), CANDIDATE_SCHEMA
        )

    left = replicate_to_tiles(
        anchors,
        f"pmod(xxhash64(vec_id), {n_anchor_blocks}) * {n_corpus_blocks}",
        n_corpus_blocks,
        1,
    )
    right = replicate_to_tiles(
        corpus.table,
        f"pmod(xxhash64(vec_id), {n_corpus_blocks})",
        n_anchor_blocks,
        n_corpus_blocks,
    )
    return left.cogroup(right).applyInArrow(
        score_tile, from_arrow_schema(CANDIDATE_SCHEMA)
    )
