"""Map-side top-k pruning of the edges in one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

EDGE_SORT_KEYS = [("src", "ascending"), ("weight", "descending"), ("dst", "ascending")]


def prune_followers(
    batches: Iterable[pa.RecordBatch], k: int, buffer_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` edges by weight per ``src`` within each chunk of about ``buffer_rows`` edges."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= buffer_rows:
            yield from _top_k_edges(buffer, k)
            buffer, n_buffered = [], 0
    if buffer:
        yield from _top_k_edges(buffer, k)


def _top_k_edges(batches: list[pa.RecordBatch], k: int) -> list[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches).combine_chunks().sort_by(EDGE_SORT_KEYS)
    sources = edges["src"].to_numpy()
    return edges.filter(
        np.arange(len(edges)) - np.searchsorted(sources, sources) < k
    ).to_batches()
