"""Zero-copy access to Arrow list columns."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

ID_LIST_TYPE = pa.list_(pa.int32())


def get_id_views(lists: pa.ChunkedArray) -> list[memoryview]:
    """Return one view per row of an id list column. Ids are converted to Python ints only on access."""
    column = lists.combine_chunks()
    ids = memoryview(column.values.to_numpy(zero_copy_only=False))
    return [ids[start:end] for start, end in pairwise(column.offsets.to_pylist())]


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets. Null lists are treated as empty."""
    column = lists.combine_chunks()
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), np.append(
        0, np.cumsum(sizes)
    )


def get_value_indices(
    offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values of ``rows`` in the :func:`flatten_lists` output, and each row's length."""
    sizes = offsets[rows + 1] - offsets[rows]
    return (
        np.repeat(offsets[rows + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum()),
        sizes,
    )
