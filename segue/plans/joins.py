"""Joins between a large, possibly skewed table and a side table of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from segue.plans.limits import BROADCAST_BYTES, GROUP_ROWS, SHUFFLE_PARTITIONS
from segue.plans.partitioning import repartition_and_join
from segue.plans.staging import SizedFrame, as_scratch_table, stage

# Only the most frequent keys are salted. Any other key accounts for less than 1/HOT_KEYS of the rows.
HOT_KEYS = 10_000
MOST_LANES = 10_000


def fits_broadcast(side: SizedFrame) -> bool:
    """Return whether ``side`` is within the broadcast threshold."""
    return side.n_bytes <= BROADCAST_BYTES.of(side.table)


def broadcast_if_small(side: SizedFrame) -> DataFrame:
    """Add a broadcast hint to ``side`` if it fits. Use when the other table has no hot keys."""
    return broadcast(side.table) if fits_broadcast(side) else side.table


def row_hash(df: DataFrame) -> Column:
    """Return a hash for distributing the rows of ``df`` that is stable across task retries.

    Only integer and string columns are hashed, since float sums and collected arrays depend on row
    order. The partition id is included to spread exact duplicates.
    """
    stable_columns = [
        c.name for c in df.schema if isinstance(c.dataType, (IntegralType, StringType))
    ]
    return xxhash64(spark_partition_id(), *stable_columns)


class SkewedRows:
    """A table whose join keys may be arbitrarily skewed.

    Reuse one instance for repeated joins of the same table: hot keys are computed at most once.
    Inside a ``with`` block the table is also shuffled at most once, then cached with that partitioning.

    :param stored: whether ``df`` is a direct read of files or a checkpoint. If not, it is materialised
        before its keys are counted to avoid recomputing its lineage.
    :param n_rows: an upper bound on the row count, if known. Keeps tasks small as the data grows.
    """

    def __init__(
        self,
        df: DataFrame,
        on: str | Sequence[str],
        *,
        stored: bool = False,
        n_rows: int = 0,
    ):
        self._rows, self._n_rows = df, n_rows
        self._stored = stored
        self._keys = [on] if isinstance(on, str) else list(on)
        self._keep = False
        self._kept: DataFrame | None = None

    def __enter__(self) -> SkewedRows:
        self._keep = True
        return self

    def __exit__(self, *_: object) -> None:
        if self._kept is not None:
            self._kept.unpersist()
        self._keep, self._kept = False, None

    def join(self, side: SizedFrame, how: str = "inner") -> DataFrame:
        """Join to ``side`` with a broadcast join if it is small enough, or a salted shuffle join otherwise.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        """
        if fits_broadcast(side):
            return self._rows.join(broadcast(side.table), self._keys, how)
        if not self._stored:
            self._rows, self._stored = as_scratch_table(self._rows), True
        salted_keys = [*self._keys, "_lane"]
        if self._keep and self._kept is None:
            partitioned = self._spread().repartition(
                SHUFFLE_PARTITIONS.of(self._rows), *salted_keys
            )
            self._kept = partitioned.sortWithinPartitions(salted_keys).persist()
        salted = self._spread() if self._kept is None else self._kept
        n_rows = (
            self._n_rows + side.n_rows if self._n_rows and self._kept is None else 0
        )
        return repartition_and_join(
            salted, self._copy(side.table), salted_keys, how, n_rows
        ).drop("_lane")

    @cached_property
    def _hot_keys(self) -> DataFrame:
        """Up to ``HOT_KEYS`` of the most frequent keys, each with its salt bucket count ``_lanes``."""
        rows_per_bucket = GROUP_ROWS.of(self._rows)
        n_buckets = expr(
            f"least(ceil(count(*) / {rows_per_bucket}), {MOST_LANES}) AS _lanes"
        )
        hot_keys = self._rows.groupBy(self._keys).agg(n_buckets).where("_lanes > 1")
        return broadcast(stage(hot_keys.orderBy(desc("_lanes")).limit(HOT_KEYS)).table)

    def _spread(self) -> DataFrame:
        return (
            self._rows.join(self._hot_keys, self._keys, "left")
            .withColumn("_lane", pmod(row_hash(self._rows), expr(self._lanes_sql())))
            .drop("_lanes")
        )

    def _lanes_sql(self) -> str:
        """Return SQL for a row's salt bucket count. Null keys never match, so they can use any bucket."""
        has_null_key = " OR ".join(f"`{key}` IS NULL" for key in self._keys)
        return f"if({has_null_key}, {MOST_LANES}, coalesce(_lanes, 1))"

    def _copy(self, side: DataFrame) -> DataFrame:
        return (
            side.join(self._hot_keys, self._keys, "left")
            .withColumn("_lane", expr("explode(sequence(0L, coalesce(_lanes, 1) - 1))"))
            .drop("_lanes")
        )


def lookup(
    df: DataFrame,
    side: SizedFrame | DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    stored: bool = False,
    n_rows: int = 0,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``side``, staging ``side`` first if its size is unknown."""
    skewed = SkewedRows(df, on, stored=stored, n_rows=n_rows)
    return skewed.join(side if isinstance(side, SizedFrame) else stage(side), how)
