"""Skew-resistant row numbering, lookahead and top-k that never put a large group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from segue.plans.joins import SkewedRows, lookup
from segue.plans.limits import GROUP_ROWS, WINDOW_GROUP_LIMIT_THRESHOLD
from segue.plans.partitioning import repartition_by_keys, required_partitions
from segue.plans.staging import SizedFrame, as_scratch_table, stage

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the partition id above this many low bits.
ROW_BITS = 33

# Name of a column whose value is constant within a task.
TASK_COLUMN = "_task"


def add_row_numbers(
    df: DataFrame, order: Order, name: str, n_rows: int = 0
) -> SizedFrame:
    """Add 0-based ``bigint`` row numbers in ``order`` as ``name``; see :func:`add_row_numbers_to_all`."""
    [numbered] = add_row_numbers_to_all([df], order, name, n_rows)
    return numbered


def add_row_numbers_to_all(
    dfs: Sequence[DataFrame], order: Order, name: str, n_rows: int = 0
) -> list[SizedFrame]:
    """Add 0-based row numbers to each of a few DataFrames with the same schema, using one shared sort.

    The rows are range-sorted and staged, which freezes the sampled range boundaries. Only per-partition
    row counts are collected; a row's number is its position in its partition plus the row counts
    of the preceding partitions.

    :param n_rows: an upper bound on the row count, if known. Keeps tasks small as the data grows.
    """
    tagged = [df.selectExpr("*", f"{index} AS _series") for index, df in enumerate(dfs)]
    combined = reduce(DataFrame.unionByName, tagged)
    sort_keys = ["_series", *order]
    if n_partitions := required_partitions(combined, n_rows):
        ordered = combined.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        ordered = combined.orderBy(*sort_keys)
    staged = stage(ordered.withColumn("_row", monotonically_increasing_id()))
    partition_stats = (
        staged.table.groupBy("_series", expr(f"shiftright(_row, {ROW_BITS}) AS part"))
        .agg(expr("min(_row) AS first_row"), expr("count(*) AS n_rows"))
        .collect()
    )
    numbered = []
    for index, df in enumerate(dfs):
        df_stats = sorted(
            (stats for stats in partition_stats if stats["_series"] == index),
            key=lambda s: s.part,
        )
        table = staged.table.where(f"_series = {index}").select(
            *df.columns, expr(_row_number_sql(df_stats)).alias(name)
        )
        numbered.append(
            SizedFrame(table, sum(stats.n_rows for stats in df_stats), staged.n_bytes)
        )
    return numbered


def _row_number_sql(partition_stats: Sequence[Row]) -> str:
    offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 1)
    for stats, rows_before in zip(
        partition_stats, accumulate((s.n_rows for s in partition_stats), initial=0)
    ):
        offsets[stats.part] = stats.first_row - rows_before
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return f"_row - get(array({offsets_sql}), int(shiftright(_row, {ROW_BITS})))"


def add_file_order_row_numbers(
    df: DataFrame, columns: Sequence[str], name: str, **metrics: str
) -> SizedFrame:
    """Select the SQL ``columns`` from a file scan and number rows from 0 by file path and position.

    The data is not sorted. Only one row per file split is collected to the driver, which is
    comparable in size to the scan's own file listing.
    """
    split_sql = "format_string('%s %020d', _metadata.file_path, _metadata.file_block_start) AS _split"
    staged = stage(
        df.selectExpr(*columns, split_sql, "monotonically_increasing_id() AS _row"),
        **metrics,
    )
    splits = sorted(
        staged.table.groupBy("_split").agg(F.min("_row"), count("*")).collect()
    )
    rows_before = accumulate((n_rows for _, _, n_rows in splits), initial=0)
    offsets = pa.table(
        {
            "_split": pa.array([split for split, _, _ in splits], pa.string()),
            "_shift": pa.array(
                [first - n for (_, first, _), n in zip(splits, rows_before)], pa.int64()
            ),
        }
    )
    offset_lookup = SizedFrame(
        df.sparkSession.createDataFrame(offsets), len(splits), 2 * offsets.nbytes
    )
    with_offsets = lookup(staged.table, offset_lookup, "_split", stored=True)
    return replace(
        staged,
        table=with_offsets.selectExpr(
            f"_row - _shift AS {name}", "* EXCEPT (_split, _row, _shift)"
        ),
    )


def find_large_groups(rows: DataFrame, keys: Sequence[str]) -> SizedFrame:
    """Return the keys of groups with more than ``GROUP_ROWS`` rows, too many for a single task."""
    group_sizes = rows.groupBy(*keys).agg(expr("count(*) AS _rows"))
    return stage(group_sizes.where(f"_rows > {GROUP_ROWS.of(rows)}").drop("_rows"))


class OrderedGroups:
    """Rows ordered within groups, where a group may be far too large for a single task.

    Regular groups use one shuffle and a window function. Large groups are range-sorted across the cluster
    instead. All rows get ``place``, their 0-based position in the group, and ``length``, the group size.

    :param keys: the grouping columns; must not contain nulls
    :param distinct: deduplicate rows and record the number of occurrences in ``copies``
    :param large: a precomputed :func:`find_large_groups` result for these rows or a superset
    :param n_rows: an upper bound on the row count, if known. Keeps tasks small as the data grows.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Order,
        *,
        distinct: bool = False,
        large: SizedFrame | None = None,
        n_rows: int = 0,
    ):
        self._keys = list(keys)
        self._order = order
        self._n_rows = n_rows
        large = large or find_large_groups(rows, keys)
        self._collapse = _count_duplicates if distinct else lambda df: df

        self._large = None
        if large.n_rows:
            skewed = SkewedRows(as_scratch_table(rows), keys, stored=True)
            self._large = self._number_large(
                self._collapse(skewed.join(large, "left_semi")), order
            )
            rows = skewed.join(large, "left_anti")
        self._unordered = rows
        self._ordinary = self._number_ordinary(
            repartition_by_keys(rows, *keys, n_rows=n_rows), keys
        )

    def numbered(self) -> DataFrame:
        """Return all rows with ``place`` and ``length`` added."""
        return reduce(DataFrame.unionByName, self.numbered_parts())

    def numbered_parts(self) -> list[DataFrame]:
        """Return :meth:`numbered` as DataFrames with disjoint groups.

        The first is still partitioned by the keys, so aggregating it by them needs no shuffle.
        """
        return (
            [self._ordinary] if self._large is None else [self._ordinary, self._large]
        )

    def lookahead(self, column: str, max_offset: int) -> DataFrame:
        """Add ``ahead``: the next ``max_offset`` values of ``column``, null past the end of the group."""
        return reduce(DataFrame.unionByName, self.lookahead_parts(column, max_offset))

    def lookahead_parts(self, column: str, max_offset: int) -> list[DataFrame]:
        """Return :meth:`lookahead`, split in the same way as :meth:`numbered_parts`."""
        window = Window.partitionBy(*self._keys).orderBy(*self._order)
        parts = [
            self._ordinary.withColumn("ahead", _lead_array(column, max_offset, window))
        ]
        if self._large is not None:
            parts.append(self._look_across_blocks(column, max_offset))
        return parts

    def sum_ahead(
        self,
        column: str,
        max_offset: int,
        expand: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        sum_columns: Sequence[str],
    ) -> DataFrame:
        """Apply ``expand`` to the result of :meth:`lookahead`, then sum ``sum_columns`` by ``keys``.

        With the session's partition count, aggregation state per partition would grow with the input.
        For large inputs the count is therefore derived from the row count, both before and after the
        shuffle. Each task pre-aggregates its rows, so a hot key is shuffled only once per task.

        :param expand: produces at most ``max_offset`` rows per input row and preserves ``TASK_COLUMN``
        """
        sums = [F.sum(name).alias(name) for name in sum_columns]
        n_partitions = required_partitions(self._unordered, self._n_rows * max_offset)
        if n_partitions is None:
            parts = [
                part.withColumn(TASK_COLUMN, lit(0))
                for part in self.lookahead_parts(column, max_offset)
            ]
            return (
                reduce(DataFrame.unionByName, map(expand, parts))
                .groupBy(*keys)
                .agg(*sums)
            )
        partitioned, group_keys = _partition_groups(
            self._unordered, self._keys, n_partitions
        )
        lead_values = _lead_array(
            column, max_offset, Window.partitionBy(*group_keys).orderBy(*self._order)
        )
        with_lookahead = self._number_ordinary(partitioned, group_keys).withColumn(
            "ahead", lead_values
        )
        partial_sums = (
            expand(with_lookahead)
            .groupBy(TASK_COLUMN, *keys)
            .agg(*sums)
            .drop(TASK_COLUMN)
        )
        if self._large is not None:
            with_lookahead = self._look_across_blocks(column, max_offset).withColumn(
                TASK_COLUMN, lit(0)
            )
            partial_sums = partial_sums.unionByName(
                expand(with_lookahead).groupBy(*keys).agg(*sums)
            )
        return partial_sums.repartition(n_partitions, *keys).groupBy(*keys).agg(*sums)

    def _number_ordinary(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys)
        return self._collapse(rows).withColumns(
            {
                "place": (row_number().over(window.orderBy(*self._order)) - 1).cast(
                    "bigint"
                ),
                "length": count("*").over(window),
            }
        )

    def _number_large(self, rows: DataFrame, order: Order) -> DataFrame:
        # Range partitioning cannot split equal keys, so use the source partition id as a tiebreaker.
        tagged = rows.withColumn("_origin", spark_partition_id())
        sort_keys = [*self._keys, *order, "_origin"]
        numbered = add_row_numbers(
            tagged, sort_keys, "_number", self._n_rows
        ).table.drop("_origin")
        group_ranges = numbered.groupBy(self._keys).agg(
            expr("min(_number) AS _start"), expr("count(*) AS _length")
        )
        return (
            lookup(numbered, group_ranges, self._keys, stored=True)
            .withColumns({"place": expr("_number - _start"), "length": col("_length")})
            .drop("_number", "_start", "_length")
        )

    def _look_across_blocks(self, column: str, max_offset: int) -> DataFrame:
        """Compute the lookahead for large groups in blocks that overlap the next by ``max_offset`` rows."""
        block_size = max(GROUP_ROWS.of(self._large) // 4, max_offset)
        own_block_sql = f"place DIV {block_size}"
        blocks_sql = f"explode(sequence(greatest(place - {max_offset}, 0) DIV {block_size}, {own_block_sql}))"
        window = Window.partitionBy(*self._keys, "_block").orderBy("place")
        return (
            self._large.withColumn("_block", expr(blocks_sql))
            .withColumn("ahead", _lead_array(column, max_offset, window))
            .where(f"_block = {own_block_sql}")
            .drop("_block")
        )


def _partition_groups(
    rows: DataFrame, keys: Sequence[str], n_partitions: int
) -> tuple[DataFrame, list[str]]:
    """Hash-partition whole groups; return the result and the grouping columns that avoid another shuffle."""
    partition_id = pmod(xxhash64(*keys), lit(n_partitions)).cast("int")
    return rows.withColumn(TASK_COLUMN, partition_id).repartitionById(
        n_partitions, TASK_COLUMN
    ), [TASK_COLUMN, *keys]


def _count_duplicates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(rows.columns).agg(expr("count(*) AS copies"))


def _lead_array(column: str, max_offset: int, window: WindowSpec) -> Column:
    return array(
        *(lead(column, offset).over(window) for offset in range(1, max_offset + 1))
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order``, with a 1-based rank in the column ``name``."""
    if k <= WINDOW_GROUP_LIMIT_THRESHOLD.of(rows):
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return rows.withColumn(name, rank).where(f"`{name}` <= {k}")
    backup_names = {"place": "_given_place", "length": "_given_length"}
    with_backups = rows.select(
        "*", *(col(c).alias(backup_names[c]) for c in rows.columns if c in backup_names)
    )
    staged = stage(with_backups)
    top_rows = (
        OrderedGroups(staged.table, keys, order, n_rows=staged.n_rows)
        .numbered()
        .where(f"place < {k}")
    )
    original_columns = [
        f"`{backup_names.get(column, column)}` AS `{column}`" for column in rows.columns
    ]
    return top_rows.selectExpr(*original_columns, f"int(place + 1) AS `{name}`")
