"""Exact Jaccard similarity for a bounded number of shingle sets, and a compact encoding for shuffling them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from segue.llm.kernels.arrays import sizes_to_offsets, find_equal_runs, concat_ranges

EDGE_SCHEMA = pa.schema({"src": pa.binary(), "dst": pa.binary()})

# A panel is a dictionary-encoded group of sets: each distinct shingle is stored once, and each set is
# stored as delta-encoded indices into that dictionary.
_MEMBER_TYPE = pa.struct(
    {"node": pa.binary(), "leader": pa.binary(), "n_shingles": pa.int64()}
)
PANEL_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "panel": pa.int64(),
        "members": pa.list_(_MEMBER_TYPE),
        "sizes": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
        "n_holders": pa.list_(pa.int64()),
        "steps": pa.binary(),
    }
)
RAREST_SHINGLE_SCHEMA = pa.schema(
    [*_MEMBER_TYPE, ("bucket", pa.int64()), ("reach", pa.int64())]
)

CELLS_PER_BATCH = 1 << 22


def find_block_edges(rows: pa.Table, threshold_percent: int) -> pa.Table:
    """Return similarity edges (``EDGE_SCHEMA``) among rows with ``leader`` and ``shingles`` columns."""
    return _link_similar_sets(
        rows["leader"].to_numpy(),
        *_flatten_sets(rows["shingles"]),
        0,
        threshold_percent,
    )


def pack_panel(rows: pa.Table) -> pa.Table:
    """Encode rows with sorted ``shingles`` and the member fields as a single ``PANEL_SCHEMA`` row."""
    shingles, sizes = _flatten_sets(rows["shingles"])
    dictionary, indices, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    compressed_deltas = zstandard.compress(
        np.diff(indices, prepend=0).astype(np.int32).tobytes()
    )
    values = (
        rows.select(_MEMBER_TYPE.names).to_pylist(),
        sizes,
        dictionary,
        doc_freqs,
        compressed_deltas,
    )
    return pa.table(
        [rows["block"][:1], rows["panel"][:1], *([value] for value in values)],
        PANEL_SCHEMA,
    )


def select_rarest_shingles(
    panel: pa.Table, shared_shingles: pa.Table, threshold_percent: int
) -> pa.Table:
    """Apply prefix filtering: keep each member's shingles that could be the rarest one shared with a match.

    The result has ``RAREST_SHINGLE_SCHEMA``. ``reach`` is the shingle's 1-based rank within its member,
    counting from the most frequent.

    :param shared_shingles: the panel's shingles (``bucket``) whose ``count`` across all panels exceeds one
    """
    dictionary, sizes = (
        panel[name][0].values.to_numpy() for name in ("shingles", "sizes")
    )
    members = pa.Table.from_struct_array(panel["members"][0].values)
    indices = _places(panel["steps"][0])
    counts = np.zeros_like(dictionary)
    counts[np.searchsorted(dictionary, shared_shingles["bucket"].to_numpy())] = (
        shared_shingles["count"].to_numpy()
    )
    member_indices = np.repeat(np.arange(len(sizes)), sizes)
    ranks = concat_ranges(np.ones_like(sizes), sizes)
    indices = indices[np.lexsort((indices, -counts[indices], member_indices))]
    in_prefix = (counts[indices] > 0) & (
        100 * ranks
        >= threshold_percent * members["n_shingles"].to_numpy()[member_indices]
    )
    return pa.table(
        [
            *members.take(member_indices[in_prefix]).columns,
            dictionary[indices[in_prefix]],
            ranks[in_prefix],
        ],
        RAREST_SHINGLE_SCHEMA,
    )


def find_panel_edges(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Return similarity edges between the ``leaders`` of two panels, or within a panel that is its own ``partner``."""
    if len(tile) == 1 and tile["panel"][0] != tile["partner"][0]:
        return EDGE_SCHEMA.empty_table()
    shingles = [
        dictionary.values.to_numpy()[_places(deltas)]
        for dictionary, deltas in zip(tile["shingles"], tile["steps"])
    ]
    leaders, sizes = (
        np.concatenate(tile[name].to_numpy()) for name in ("leaders", "sizes")
    )
    return _link_similar_sets(
        leaders,
        np.concatenate(shingles),
        sizes,
        len(sizes) - len(tile["sizes"][-1]),
        threshold_percent,
    )


def _places(compressed_deltas: pa.Scalar) -> np.ndarray:
    return np.frombuffer(
        zstandard.decompress(compressed_deltas.as_py()), np.int32
    ).cumsum()


def _link_similar_sets(
    leaders: np.ndarray,
    shingles: np.ndarray,
    sizes: np.ndarray,
    split_index: int,
    threshold_percent: int,
) -> pa.Table:
    """Link sets whose Jaccard similarity is at least ``threshold_percent``.

    Sets before ``split_index`` are compared with the rest, or all pairs are compared if it is 0. Instead of
    one edge per matching pair, the result links each leader to the smallest leader in its connected component.
    """
    left = slice(0, split_index or None)
    right = slice(split_index, None)
    unique_leaders, leader_indices = np.unique(leaders, return_inverse=True)
    intersection_sizes = _compute_intersection_sizes(shingles, sizes, left, right)
    is_match = 100 * intersection_sizes >= threshold_percent * (
        sizes[left, None] + sizes[right] - intersection_sizes
    )
    is_match &= leader_indices[left, None] != leader_indices[right]
    components = np.arange(len(unique_leaders))
    for row in np.flatnonzero(is_match.any(axis=1)):
        components_to_merge = components[
            np.append(leader_indices[right][is_match[row]], leader_indices[row])
        ]
        components[np.isin(components, components_to_merge)] = components_to_merge.min()
    non_root_indices = np.flatnonzero(components != np.arange(len(unique_leaders)))
    return pa.table(
        [
            unique_leaders[non_root_indices].tolist(),
            unique_leaders[components[non_root_indices]].tolist(),
        ],
        EDGE_SCHEMA,
    )


def _compute_intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Count the shingles shared by each pair of sets by multiplying set-shingle incidence matrices."""
    order = np.argsort(shingles)
    _, doc_freqs = find_equal_runs(shingles[order])
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = sizes_to_offsets(doc_freqs)
    batch_size = CELLS_PER_BATCH // len(sizes) + 1
    intersection_sizes = np.zeros((len(sizes[left]), len(sizes[right])))
    for start in range(0, len(doc_freqs), batch_size):
        batch_freqs = doc_freqs[start : start + batch_size]
        incidence = np.zeros((len(sizes), len(batch_freqs)), np.float32)
        incidence[
            set_indices[offsets[start] : offsets[start + len(batch_freqs)]],
            np.repeat(np.arange(len(batch_freqs)), batch_freqs),
        ] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes


def _flatten_sets(sets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = sets.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
