"""Maximum inner product search between requests and items, over cells of clustered vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from segue.kernels.lists import ID_LIST_TYPE

# Cells only need to be roughly balanced, so a fixed number of iterations is enough.
KMEANS_ITERATIONS = 8
ROWS_PER_MATMUL = 512

# A cell's maximum score is estimated as this many standard deviations above its mean.
UPPER_BOUND_STDDEVS = 2

# Factors are single precision. Scores equal to this many decimals are ties, broken by the lower id.
SCORE_DECIMALS = 5


def fit_centroids(sample: pa.Array, n_cells: int) -> np.ndarray:
    """Fit at most ``n_cells`` unit-length centroids to ``sample`` using spherical k-means."""
    vectors = _l2_normalize(_to_matrix(sample))
    centroids = vectors[:n_cells]
    for _ in range(KMEANS_ITERATIONS):
        sums = centroids.copy()
        np.add.at(sums, _find_nearest_centroids(vectors, centroids), vectors)
        centroids = _l2_normalize(sums)
    return centroids


def assign_cells(
    features: pa.Array, tiers: pa.Array, centroids_by_tier: list[np.ndarray]
) -> pa.Array:
    """Assign each vector to the nearest centroid in its tier. Cell ids are consecutive across tiers."""
    vectors = _to_matrix(features)
    vector_tiers = tiers.to_numpy()
    cells = np.empty(len(vectors), np.int32)
    cell_offset = 0
    for tier, centroids in enumerate(centroids_by_tier):
        if (in_tier := vector_tiers == tier).any():
            cells[in_tier] = cell_offset + _find_nearest_centroids(
                vectors[in_tier], centroids
            )
        cell_offset += len(centroids)
    return pa.array(cells)


def select_probe_cells(
    features: pa.Array, budgets: pa.Array, cells: pa.Table
) -> pa.Array:
    """For each request, select cells by descending estimated maximum score until its item budget is met."""
    cell_ids = cells["cell"].to_numpy()
    sizes = cells["n_items"].to_numpy()
    means = _to_matrix(cells["mean"])
    variances = np.maximum(_to_matrix(cells["mean_square"]) - means**2, 0)
    probe_cells = []
    for vector, budget in zip(_to_matrix(features), budgets.to_pylist()):
        upper_bounds = means @ vector + UPPER_BOUND_STDDEVS * np.sqrt(
            variances @ vector**2
        )
        order = np.argsort(-upper_bounds, kind="stable")
        probe_cells.append(
            cell_ids[order[: np.searchsorted(np.cumsum(sizes[order]), budget) + 1]]
        )
    return pa.array(probe_cells, ID_LIST_TYPE)


def top_k_inner_products(requests: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return each request's ``picks``: the top ``k`` items in its ``cells``, excluding those in ``shown``."""
    items = items.sort_by("cell")
    cells = items["cell"].to_numpy()
    ids = items["item_id"].to_numpy()
    vectors = _to_matrix(items["features"])
    picks = []
    for vector, probe_cells, shown in zip(
        _to_matrix(requests["features"]), requests["cells"], requests["shown"]
    ):
        starts, stops = (
            np.searchsorted(cells, probe_cells.values, side)
            for side in ("left", "right")
        )
        rows = np.concatenate(list(map(np.arange, starts, stops)))
        rows = rows[~np.isin(ids[rows], shown.values)]
        scores = np.round(vectors[rows] @ vector.astype(float), SCORE_DECIMALS)
        picks.append(ids[rows[np.lexsort((ids[rows], -scores))[:k]]])
    return pa.table(
        {"request_id": requests["request_id"], "picks": pa.array(picks, ID_LIST_TYPE)}
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return array.flatten().to_numpy().reshape(len(array), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.split(vectors, range(ROWS_PER_MATMUL, len(vectors), ROWS_PER_MATMUL))
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])
