"""Partitioning for stages whose workload is much larger than their input.

Adaptive query execution (AQE) coalesces partitions by input size, which would leave cores idle in such
a stage. The partition count is therefore pinned, unless it is set so high that coalescing is intended.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

from segue.plans.limits import SHUFFLE_PARTITIONS, TASK_ROWS

MAX_TASK_WAVES = 4


def required_partitions(df: DataFrame, n_rows: int) -> int | None:
    """Return the partition count needed for ``n_rows`` rows, or ``None`` if any shuffle provides enough."""
    n_partitions = math.ceil(n_rows / TASK_ROWS.of(df))
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        n_partitions if n_partitions > min(cores, SHUFFLE_PARTITIONS.of(df)) else None
    )


def repartition_by_keys(
    df: DataFrame, *keys: Column | str, n_rows: int = 0
) -> DataFrame:
    """Hash-partition ``df`` before a fan-out step, sized for ``n_rows`` output rows if known."""
    if n_partitions := required_partitions(df, n_rows):
        return df.repartition(n_partitions, *keys)
    return df.repartition(*_partition_count_args(df), *keys)


def repartition_fixed(df: DataFrame, *keys: Column | str, n_rows: int) -> DataFrame:
    """Like :func:`repartition_by_keys`, but never coalesced by AQE.

    Use for a tiny input that expands to ``n_rows`` rows which the tasks must hold.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(SHUFFLE_PARTITIONS.of(df), MAX_TASK_WAVES * cores)
    return df.repartition(
        max(n_partitions, required_partitions(df, n_rows) or 0), *keys
    )


def repartition_and_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, n_rows: int
) -> DataFrame:
    """Join two tables that have no hot keys, using enough partitions to sort their ``n_rows`` rows."""
    if n_partitions := required_partitions(left, n_rows):
        left = left.repartition(n_partitions, *keys)
        right = right.repartition(n_partitions, *keys)
    return left.join(right, keys, how)


def repartition_by_range(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Range-partition ``df`` before a fan-out step."""
    return df.repartitionByRange(*_partition_count_args(df), *keys)


def _partition_count_args(df: DataFrame) -> list[int]:
    n_partitions = SHUFFLE_PARTITIONS.of(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return [n_partitions] if n_partitions <= MAX_TASK_WAVES * cores else []
