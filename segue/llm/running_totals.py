"""Running totals that scale to arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from segue.plans.joins import broadcast_if_small
from segue.plans.limits import SHUFFLE_PARTITIONS
from segue.plans.staging import stage

BINS_PER_PARTITION = 4


def add_running_total(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows with the same ``group_col``.

    The first ``order_by`` expression must be between 0 and 1. It is used to split each group into bins,
    so a task sorts one bin at a time and adds the total of the preceding bins. The input is scanned twice,
    and ``group_col`` must not contain nulls.
    """
    n_bins = BINS_PER_PARTITION * SHUFFLE_PARTITIONS.of(df)
    binned_df = df.withColumn("_bin", floor(order_by[0] * n_bins))
    bin_totals_df = binned_df.groupBy(group_col, "_bin").agg(F.sum(value).alias("_sum"))
    bin_offset = _exclusive_prefix_sum(col("_sum"), [group_col], ["_bin"])
    offsets = stage(
        bin_totals_df.select(group_col, "_bin", bin_offset.alias("_offset"))
    )
    return (
        binned_df.withColumn(
            output_col, _exclusive_prefix_sum(value, [group_col, "_bin"], order_by)
        )
        .join(broadcast_if_small(offsets), [group_col, "_bin"])
        .withColumn(output_col, col(output_col) + col("_offset"))
        .drop("_bin", "_offset")
    )


def _exclusive_prefix_sum(
    value: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - value
