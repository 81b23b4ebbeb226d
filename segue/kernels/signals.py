"""Weighted sums of vectors along links (sparse-dense matrix multiplication), one cell of links at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

ROWS_PER_BATCH = 10_000


def pack_links(
    batches: Iterable[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Group each chunk of about ``at_once`` links by ``cell``, collecting the other columns into lists."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= at_once:
            yield _group_by_cell(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _group_by_cell(pa.Table.from_batches(buffer))


def _group_by_cell(links: pa.Table) -> pa.RecordBatch:
    cells, *value_columns = (
        column.combine_chunks() for column in links.sort_by("cell").columns
    )
    starts = np.flatnonzero(np.diff(cells.to_numpy(), prepend=-1))
    offsets = pa.array(np.append(starts, len(cells)), pa.int32())
    list_columns = [
        pa.ListArray.from_arrays(offsets, column) for column in value_columns
    ]
    return pa.record_batch(
        [cells.take(starts), *list_columns], names=links.column_names
    )


def sum_signals(
    batches: Iterable[pa.RecordBatch], n_items: int, n_blocks: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Sum the weighted incoming ``signal`` per ``dst``, over consecutive cells with the same destination block.

    A cell's ``src`` values index into its ``signals``, and its ``dst`` values are local indices in its block.
    """
    columns = ["cell", "src", "dst", "weight", "signals"]
    cells = (row for batch in batches for row in zip(*batch.select(columns).columns))
    for block, block_cells in groupby(cells, lambda row: row[0].as_py() % n_blocks):
        sums = np.zeros((width, n_items // n_blocks + 1))
        for _, *lists in block_cells:
            src, dst, weight, signals = (values.values.to_numpy() for values in lists)
            src = src.astype(np.intp)
            dst = dst.astype(np.intp)
            for dst_sums, src_values in zip(
                sums, signals.reshape(-1, width).T.astype(float, order="C")
            ):
                np.add.at(dst_sums, dst, src_values[src] * weight)
        nonzero_indices = np.flatnonzero(sums.any(axis=0))
        for start in range(0, len(nonzero_indices), ROWS_PER_BATCH):
            indices = nonzero_indices[start : start + ROWS_PER_BATCH]
            offsets = np.arange(len(indices) + 1, dtype=np.int32) * width
            signal = pa.ListArray.from_arrays(
                offsets, sums[:, indices].T.ravel().astype(signals.dtype)
            )
            yield pa.record_batch(
                {
                    "dst": pa.array(indices * n_blocks + block, pa.int32()),
                    "signal": signal,
                }
            )
