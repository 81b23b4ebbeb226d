"""Iterative message passing: propagate each item's vector along its outgoing edges.

A join shuffles a vector for nearly every edge, and a broadcast sends all vectors through the driver on
every iteration. Instead, edges are partitioned once into a 2D grid, by source slice and destination block,
and cached. Each iteration sends a vector once per block, and each task emits one partial sum per
destination item. Ids are assigned round-robin, which spreads the edges of popular items across the grid.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, flatten

from segue.functions.arrays import collect_in_order
from segue.kernels.signals import pack_links, sum_signals
from segue.plans.joins import SkewedRows, fits_broadcast
from segue.plans.limits import BLOCK_IDS, TASK_ROWS
from segue.plans.staging import SizedFrame

# Target number of edges, and of source vector elements, per grid cell. Each cell is a single row.
CELL_SIZE = 100_000


@contextmanager
def propagation(
    edges: SizedFrame,
    items: SizedFrame,
    width: int,
    n_steps: int,
    element_type: str = "double",
) -> Iterator[Callable[[SizedFrame], DataFrame]]:
    """Yield a function that runs one propagation step.

    It takes ``src`` and ``signal`` for every item and returns ``dst``, ``weight`` and ``signal``. An
    item's incoming total is the sum of ``weight * signal`` over its rows.

    :param edges: ``src``, ``dst`` and ``weight``; duplicate edges are allowed
    :param items: one row per item, with a size that includes its signal. Ids are contiguous from 0.
    :param width: the length of a signal vector, which must not contain nulls
    :param n_steps: the approximate number of calls. Signals are broadcast only if their total size fits.
    :param element_type: the SQL type of vector elements shuffled to and from the grid. Sums use doubles.
    """

    def scale_size_by_steps(signals: SizedFrame) -> SizedFrame:
        return replace(signals, n_bytes=signals.n_bytes * n_steps)

    grid = _Grid.of(edges, items.n_rows, width)
    join_shuffles_less = edges.n_rows <= grid.n_blocks * items.n_rows
    if fits_broadcast(scale_size_by_steps(items)) or join_shuffles_less:
        with SkewedRows(edges.table, "src", stored=True) as edges_by_src:
            yield lambda signals: edges_by_src.join(scale_size_by_steps(signals)).drop(
                "src"
            )
        return
    cells = grid.cells(edges.table).persist()
    try:
        # Spark only knows the partitioning of a cached DataFrame once it is materialised.
        cells.count()
        yield lambda signals: grid.send(cells, signals.table, element_type)
    finally:
        cells.unpersist()


@dataclass(frozen=True)
class _Grid:
    """A 2D edge partitioning with one cell per source slice and destination block.

    All cells in a task share the same block.
    """

    n_items: int
    width: int
    n_blocks: int
    n_slices: int
    n_tasks: int

    @classmethod
    def of(cls, edges: SizedFrame, n_items: int, width: int) -> _Grid:
        cores = edges.table.sparkSession.sparkContext.defaultParallelism
        n_blocks = math.ceil(
            max(math.sqrt(cores), n_items * width / BLOCK_IDS.of(edges.table))
        )
        tasks_per_block = math.ceil(cores / n_blocks)
        cells_per_block = max(edges.n_rows / n_blocks, n_items * width, 1) / CELL_SIZE
        n_slices = tasks_per_block * math.ceil(cells_per_block / tasks_per_block)
        return cls(n_items, width, n_blocks, n_slices, n_blocks * tasks_per_block)

    def cells(self, edges: DataFrame) -> DataFrame:
        cell_edges = edges.selectExpr(
            f"int(src % {self.n_slices} * {self.n_blocks} + dst % {self.n_blocks}) AS cell",
            f"int(src DIV {self.n_slices}) AS src",
            f"int(dst DIV {self.n_blocks}) AS dst",
            "double(weight) AS weight",
        )
        packed = cell_edges.mapInArrow(
            partial(pack_links, at_once=TASK_ROWS.of(edges)),
            "cell int, src array<int>, dst array<int>, weight array<double>",
        )
        return (
            packed.repartitionById(self.n_tasks, "cell")
            .groupBy("cell")
            .agg(expr("collect_list(struct(src, dst, weight)) AS parts"))
            .selectExpr(
                "cell",
                *(
                    f"flatten(parts.{name}) AS {name}"
                    for name in ("src", "dst", "weight")
                ),
            )
            .sortWithinPartitions("cell")
        )

    def send(
        self, cells: DataFrame, signals: DataFrame, element_type: str
    ) -> DataFrame:
        slices = (
            signals.withColumn("signal", col("signal").cast(f"array<{element_type}>"))
            .groupBy(expr(f"int(src % {self.n_slices} * {self.n_blocks}) AS first"))
            .agg(flatten(collect_in_order("signal", by="src")).alias("signals"))
            .selectExpr(
                f"explode(sequence(first, first + {self.n_blocks - 1})) AS cell",
                "signals",
            )
            .repartitionById(self.n_tasks, "cell")
        )
        partial_sums = cells.join(slices.hint("merge"), "cell").mapInArrow(
            partial(
                sum_signals,
                n_items=self.n_items,
                n_blocks=self.n_blocks,
                width=self.width,
            ),
            f"dst int, signal array<{element_type}>",
        )
        return partial_sums.selectExpr(
            "dst", "1L AS weight", "CAST(signal AS array<double>) AS signal"
        )
