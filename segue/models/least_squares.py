"""Implicit-feedback alternating least squares (ALS) with low factor replication.

Each side is solved in blocks. A playlist has items in most blocks, so a shuffle would write its factor
once for nearly every block in every step. Instead, blocks form groups of bounded size (the ``team``
column), and a factor is written once per group that needs it. Each block scans its group's files and
filters to the factors flagged for it. This reads more data than a shuffle but uses no more memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from segue.kernels.least_squares import FACTOR, LINKS, BlockSolver
from segue.plans.staging import run_concurrently, new_scratch_path

MIN_BLOCK_GROUPS = 2
BLOCKS_PER_GROUP = 20

# ``readers`` is a bitmask with one bit per block in the group. ``is_first`` flags one replica per factor.
FACTOR_REPLICAS_SCHEMA = (
    "team int, kind int, id int, readers bigint, is_first boolean, packed binary"
)


def fit_als(
    interactions: DataFrame,
    initial_factors: DataFrame,
    n_blocks: int,
    rank: int,
    iterations: int,
    confidence: float,
    regularisation: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the item and user factors (``id``, ``features``), using the same equations as MLlib's ALS.

    :param interactions: the ``int`` columns ``id`` (the user, i.e. a playlist or request) and ``item_id``
    :param initial_factors: ``features`` for exactly these users, ideally partitioned by ``id % n_blocks``
    """
    if iterations < 1:
        raise ValueError("There must be at least one iteration")
    n_groups = min(
        n_blocks, max(MIN_BLOCK_GROUPS, math.ceil(n_blocks / BLOCKS_PER_GROUP))
    )
    solver = BlockSolver(rank, confidence, regularisation, n_blocks, n_groups)

    @arrow_udf("binary")
    def pack(features: pa.Array) -> pa.Array:
        return solver.pack(features)

    @arrow_udf("array<float>")
    def unpack(packed: pa.Array) -> pa.Array:
        return solver.unpack(packed)

    def solve_factors(links: DataFrame, replicas: DataFrame) -> DataFrame:
        def replica_filter(block: int) -> str:
            return f"team = {block % n_groups} AND getbit(readers, {block // n_groups}) = 1"

        return _run_blocks(links, replicas, replica_filter, solver.solve, n_blocks)

    packed_links = interactions.mapInArrow(
        solver.pack_links, "by_item boolean, block int, packed binary"
    )
    packed_links = _write_partitioned(
        packed_links.repartitionById(n_blocks, "block"), "by_item", "block"
    )
    packed_links = packed_links.selectExpr("*", f"{LINKS} AS kind", "0 AS id")
    item_links = packed_links.where("by_item")
    user_links = packed_links.where("NOT by_item")
    initial_blocks = initial_factors.selectExpr(
        "*", f"{FACTOR} AS kind", f"pmod(id, {n_blocks}) AS block"
    )
    initial_blocks = _write_partitioned(
        initial_blocks.withColumn("packed", pack("features")).drop("features"), "block"
    )
    user_factors = _run_blocks(
        user_links, initial_blocks, "block = {}".format, solver.hand_out, n_blocks
    )
    for _ in range(iterations):
        item_factors = solve_factors(item_links, user_factors)
        user_factors = solve_factors(user_links, item_factors)
    features = unpack("packed").alias("features")
    return item_factors.where("is_first").select("id", features), user_factors.where(
        "is_first"
    ).select("id", features)


def _write_partitioned(df: DataFrame, *keys: str) -> DataFrame:
    """Write ``df`` to scratch Parquet files partitioned by ``keys`` and read it back."""
    path = new_scratch_path(df.sparkSession, "blocks")
    df.write.partitionBy(*keys).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _run_blocks(
    links: DataFrame,
    factors: DataFrame,
    factor_filter: Callable[[int], str],
    kernel: Callable,
    n_blocks: int,
) -> DataFrame:
    """Run ``kernel`` on each block's links and factors, one task per block, and write the factor replicas."""
    spark = links.sparkSession
    columns = ["kind", "id", "packed"]
    path = new_scratch_path(spark, "copies")
    n_workers = min(n_blocks, spark.sparkContext.defaultParallelism)

    def run_worker(worker_id: int) -> None:
        for block in range(worker_id, n_blocks, n_workers):
            block_links = links.where(f"block = {block}")
            block_factors = factors.where(factor_filter(block))
            block_input = (
                block_links.selectExpr(columns)
                .union(block_factors.selectExpr(columns))
                .coalesce(1)
            )
            replicas = block_input.mapInArrow(kernel, FACTOR_REPLICAS_SCHEMA)
            replicas.write.partitionBy("team").parquet(f"{path}/origin={block}")

    run_concurrently(
        spark, *(partial(run_worker, worker_id) for worker_id in range(n_workers))
    )
    return spark.read.schema(FACTOR_REPLICAS_SCHEMA).parquet(path)
