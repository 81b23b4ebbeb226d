"""Cogroup blocks of requests with the follower lists they need.

Requests are hashed into blocks of bounded size, and each list is shuffled once per block that needs
it rather than once per request. Even a popular item produces only one row per block, which avoids
join key skew, and the matrix itself is never broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from segue.plans.limits import BLOCK_IDS, SHUFFLE_PARTITIONS

GroupHandler = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class RequestBlocks:
    """Requests with a ``block`` from 0 to ``n_blocks - 1``."""

    requests: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, requests: DataFrame, n_ids: int) -> RequestBlocks:
        """Hash requests into blocks, given an upper bound ``n_ids`` on the total ids they read."""
        parallelism = requests.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(math.ceil(n_ids / BLOCK_IDS.of(requests)), parallelism)
        block_id = expr(f"int(pmod(xxhash64(request_id), {n_blocks}))")
        return cls(requests.withColumn("block", block_id), n_blocks)

    def lists(
        self, adjacency: DataFrame, sources_sql: str, depth_sql: str
    ) -> DataFrame:
        """Return ``followers`` per ``block`` and ``src``, truncated to the depth that the block needs.

        :param sources_sql: SQL for the array of items whose follower lists a request reads
        :param depth_sql: SQL for the maximum number of followers a request reads from each list
        """
        required_sources = self.requests.selectExpr(
            "block", f"explode({sources_sql}) AS src", f"{depth_sql} AS depth"
        )
        max_depths = required_sources.groupBy("block", "src").agg(
            expr("int(max(depth)) AS depth")
        )
        # Force a sort-merge join so neither side is broadcast, as Spark's size estimates are unreliable here.
        return max_depths.join(adjacency.hint("merge"), "src").selectExpr(
            "block", "src", "slice(followers, 1, depth) AS followers"
        )

    def apply(
        self, lookup_df: DataFrame, handler: GroupHandler, schema: StructType | str
    ) -> DataFrame:
        """Run :func:`apply_to_groups` per block. Partitions by block id, as hashing would be uneven."""
        n_partitions = min(self.n_blocks, SHUFFLE_PARTITIONS.of(lookup_df))
        requests, lookup_df = (
            df.repartitionById(n_partitions, "block")
            for df in (self.requests, lookup_df)
        )
        return apply_to_groups(requests, lookup_df, ["block"], handler, schema)


def apply_to_groups(
    requests: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    handler: GroupHandler,
    schema: StructType | str,
) -> DataFrame:
    """Cogroup ``requests`` and ``lookup_df`` by ``keys`` and call ``handler`` once per group."""
    # Both sides derive from the requests, so re-alias this side to avoid ambiguous column references.
    aliased_df = lookup_df.toDF(*lookup_df.columns)
    return (
        requests.groupBy(*keys)
        .cogroup(aliased_df.groupBy(*keys))
        .applyInArrow(handler, schema)
    )
