"""Factorise the playlist-item matrix and generate recommendations from the latent factors."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, count, desc, expr, size

from segue.kernels.products import (
    assign_cells,
    top_k_inner_products,
    fit_centroids,
    select_probe_cells,
)
from segue.models.least_squares import fit_als
from segue.operators.blocks import RequestBlocks
from segue.operators.corpus import Corpus
from segue.operators.evaluation import recommend_popular
from segue.plans.joins import lookup
from segue.plans.ranking import add_row_numbers
from segue.plans.staging import SizedFrame, checkpoint, stage

ENTRIES_PER_BLOCK = 5_000_000
MIN_ENTRIES_PER_TASK = 20_000
MAX_ROW_KEYS = 2**31
LENGTH_SQL = "sqrt(aggregate(features, 0D, (total, x) -> total + x * x))"

# Items are ranked by vector norm and split into tiers of doubling size. Ids are 32-bit, so there are at
# most 27 tiers, which bounds the size of the sample used to fit the cell centroids.
FIRST_TIER_SIZE = 32
MAX_CELLS_PER_TIER = 2048
SAMPLES_PER_CELL = 16


def fit_factors(
    corpus: Corpus,
    requests: DataFrame,
    rank: int = 32,
    iterations: int = 6,
    confidence: float = 10.0,
    regularisation: float = 0.1,
) -> tuple[DataFrame, DataFrame]:
    """Return the latent ``features`` of every ``item_id`` and of every ``request_id`` with ``shown`` items.

    Implicit-feedback ALS is trained on playlists and requests together. It requires 32-bit row keys, so
    requests get non-negative ids and playlists negative ids. More than 2**31 of either raises ValueError.
    """
    warm_requests = requests.where("size(shown) > 0").select("request_id", "shown")
    if not corpus.n_entries:
        null_features = "CAST(NULL AS array<float>) AS features"
        return corpus.vocabulary.table.selectExpr(
            "item_id", null_features
        ), warm_requests.selectExpr("request_id", null_features)
    members = checkpoint(corpus.members().where("pid IS NOT NULL"))
    indexed_requests = add_row_numbers(warm_requests, ["request_id"], "id")
    playlists = add_row_numbers(members.select("pid").distinct(), ["pid"], "id")
    if max(indexed_requests.n_rows, playlists.n_rows) > MAX_ROW_KEYS:
        raise ValueError(
            f"ALS cannot tell more than {MAX_ROW_KEYS} playlists or requests apart"
        )
    interactions = (
        lookup(members, playlists, "pid", stored=True)
        .selectExpr("int(-1 - id) AS id", "item_id")
        .union(indexed_requests.table.selectExpr("int(id)", "explode(shown)"))
    )
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, corpus.n_entries // ENTRIES_PER_BLOCK)
    user_ids = playlists.table.selectExpr("int(-1 - id) AS id").union(
        indexed_requests.table.selectExpr("int(id)")
    )
    initial_factors = _init_random_factors(user_ids, rank, n_blocks)
    n_tasks = min(n_blocks, math.ceil(corpus.n_entries / MIN_ENTRIES_PER_TASK))
    item_factors, user_factors = fit_als(
        interactions,
        initial_factors,
        n_tasks,
        rank,
        iterations,
        confidence,
        regularisation,
    )
    return (
        item_factors.withColumnRenamed("id", "item_id"),
        indexed_requests.table.join(user_factors.where("id >= 0"), "id").select(
            "request_id", "features"
        ),
    )


def _init_random_factors(user_ids: DataFrame, rank: int, n_blocks: int) -> DataFrame:
    """Return MLlib's initial ALS ``features`` for every ``id``: seeded random unit vectors."""
    als = ALS(
        rank=rank,
        maxIter=0,
        implicitPrefs=True,
        userCol="id",
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=1,
    )
    return als.fit(
        user_ids.selectExpr("id", f"pmod(id, {n_blocks}) AS item", "1 AS rating")
    ).userFactors


def recommend_by_factors(
    requests: DataFrame,
    item_factors: DataFrame,
    request_factors: DataFrame,
    length: int = 500,
    effort: int = 6,
) -> DataFrame:
    """Return ``request_id``, ``rank`` and ``item_id`` of each request's top items, excluding ``shown``.

    Items are indexed into cells by vector norm and direction. Each request is joined only with its most
    promising cells, any of which may contain rare items, so its cost barely grows with the catalogue.
    Lists are always full length. Requests with no ``shown`` items fall back to the most popular items.

    :param effort: number of candidates scored per recommended item
    """
    items = assign_item_cells(item_factors)
    cold_requests = requests.where("size(shown) = 0").selectExpr(
        "request_id", "shown AS seeds"
    )
    recommendations = recommend_popular(cold_requests, items.n_rows, length).select(
        "request_id", "picks"
    )
    if items.n_rows:
        warm_requests = requests.select("request_id", "shown").join(
            request_factors, "request_id"
        )
        queries = stage(choose_cells(warm_requests, items, effort * length))
        blocks = RequestBlocks.of(
            queries.table, queries.n_rows * effort * length * items.metrics["rank"]
        )
        probe_cells = blocks.requests.selectExpr(
            "block", "explode(cells) AS cell"
        ).distinct()

        def score_block(block_requests: pa.Table, block_items: pa.Table) -> pa.Table:
            return top_k_inner_products(block_requests, block_items, length)

        top_items = blocks.apply(
            lookup(probe_cells, items, "cell"),
            score_block,
            "request_id bigint, picks array<int>",
        )
        recommendations = recommendations.union(top_items)
    return recommendations.selectExpr("request_id", "posexplode(picks)").selectExpr(
        "request_id", "pos + 1 AS rank", "col AS item_id"
    )


def assign_item_cells(item_factors: DataFrame) -> SizedFrame:
    """Assign each item a ``cell``. High-norm vectors dominate most rankings and get the smallest cells."""
    with_norms = item_factors.selectExpr(
        "item_id", "features", f"{LENGTH_SQL} AS length"
    )
    ranked = add_row_numbers(with_norms, [desc("length"), "item_id"], "nth")
    tiered = ranked.table.withColumn(
        "tier", expr(f"length(bin(nth DIV {FIRST_TIER_SIZE} + 1)) - 1")
    )
    n_tiers = ((ranked.n_rows - 1) // FIRST_TIER_SIZE + 1).bit_length()
    stride_sql = f"ceil(sqrt({FIRST_TIER_SIZE}L << tier) / {2 * SAMPLES_PER_CELL})"
    min_stride_sql = (
        f"({FIRST_TIER_SIZE}L << tier) DIV {MAX_CELLS_PER_TIER * SAMPLES_PER_CELL}"
    )
    sample_filter = f"(nth + {FIRST_TIER_SIZE} - ({FIRST_TIER_SIZE}L << tier)) % greatest({stride_sql}, {min_stride_sql}) = 0"
    sample = (
        tiered.where(sample_filter)
        .select("nth", "tier", "features")
        .toArrow()
        .sort_by("nth")
    )
    centroids = [
        fit_centroids(
            sample.filter(pc.field("tier") == tier)["features"],
            min(2 * math.isqrt(FIRST_TIER_SIZE << tier), MAX_CELLS_PER_TIER),
        )
        for tier in range(n_tiers)
    ]

    @arrow_udf("int")
    def assign_cells_udf(features: pa.Array, tiers: pa.Array) -> pa.Array:
        return assign_cells(features, tiers, centroids)

    with_cells = tiered.select(
        "item_id", "features", assign_cells_udf("features", "tier").alias("cell")
    )
    return stage(with_cells, rank="max(size(features))")


def choose_cells(
    requests: DataFrame, items: SizedFrame, n_candidates: int
) -> DataFrame:
    """Add the ``cells`` each request must probe to get ``n_candidates`` items not already ``shown``."""

    def feature_moments(power: int) -> Column:
        # Decimal addition is order-independent, which keeps cell selection deterministic.
        terms = (
            F.pow(col("features")[i], power).cast("decimal(24, 12)")
            for i in range(items.metrics["rank"])
        )
        return array(*(avg(term).cast("float") for term in terms))

    aggregations = (
        count("*").alias("n_items"),
        feature_moments(1).alias("mean"),
        feature_moments(2).alias("mean_square"),
    )
    cell_stats = (
        items.table.groupBy("cell").agg(*aggregations).toArrow().sort_by("cell")
    )

    @arrow_udf("array<int>")
    def probe_cells_udf(features: pa.Array, budgets: pa.Array) -> pa.Array:
        return select_probe_cells(features, budgets, cell_stats)

    return requests.withColumn(
        "cells", probe_cells_udf("features", size("shown") + n_candidates)
    )
