"""A mergeable quantile sketch stored as a plain DataFrame (Masson et al., "DDSketch", 2019).

Non-negative values are counted in logarithmic bins. A sketch has one row of ``bin`` and ``n`` per
non-empty bin: fewer than 4000 per key for values up to a billion, regardless of the input size.
Sketches merge by adding counts, so the result is independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, isnotnull, lit, log, when

RELATIVE_ERROR = 0.005
MIN_VALUE = 1e-6
GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of ``value_col`` per group of ``keys``, ignoring null values."""
    bin_index = ceil(log(greatest(value_col, lit(MIN_VALUE))) / math.log(GAMMA))
    return (
        df.where(isnotnull(value_col))
        .groupBy(*keys, bin_index.alias("bin"))
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example to roll up several days or finer-grained groups."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("n").alias("n"))


def scale_sketches(
    sketches: DataFrame, keys: Sequence[str], n_values: int
) -> DataFrame:
    """Resample each key's sketch to exactly ``n_values`` values at evenly spaced quantiles."""
    window = Window.partitionBy(*keys)
    cumulative = F.sum("n").over(window.orderBy("bin"))
    total = F.sum("n").over(window)
    upper, lower = (
        floor(count * n_values / total + 0.5)
        for count in (cumulative, cumulative - col("n"))
    )
    return merge_sketches(sketches, keys).withColumn("n", upper - lower).where("n > 0")


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], ranks: Mapping[str, float]
) -> DataFrame:
    """Return the count ``n`` and one quantile per entry of ``ranks`` for each key, within ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    ranked_df = merge_sketches(sketches, keys).withColumn(
        "rank", F.sum("n").over(window.orderBy("bin")) / F.sum("n").over(window)
    )
    bin_value = F.pow(lit(GAMMA), "bin") * (1 - RELATIVE_ERROR)
    quantiles = [
        F.min(when(col("rank") >= rank, bin_value)).alias(name)
        for name, rank in ranks.items()
    ]
    return ranked_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantiles)
