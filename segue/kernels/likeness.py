"""Similarity features between picks and seeds for a block of requests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from segue.kernels.lists import flatten_lists, get_id_views, get_value_indices

# Each feature is summed over the request's seeds.
SIMILARITY_FEATURES = ("affinity", "n_linked", "n_same_artist", "n_same_album")


def compute_similarity_features(requests: pa.Table, tracks: pa.Table) -> pa.Table:
    """Replace ``seeds`` with list columns for ``freq`` and ``SIMILARITY_FEATURES``, aligned with ``picks``.

    :param tracks: every seed and pick with its ``freq``, ``artist`` and ``album``; seeds also have
        ``followers`` and ``weights``
    """
    tracks = tracks.sort_by("item_id")
    ids = tracks["item_id"].to_numpy()
    freq = tracks["freq"].to_numpy()
    entity_keys = {entity: tracks[entity].to_numpy() for entity in ("artist", "album")}
    (followers, offsets), (weights, _) = flatten_lists(
        tracks["followers"]
    ), flatten_lists(tracks["weights"])
    features = {name: [] for name in ("freq", *SIMILARITY_FEATURES)}
    for seeds, picks in zip(
        get_id_views(requests["seeds"]), get_id_views(requests["picks"])
    ):
        start, stop = _find_equal_ranges(ids, seeds)
        seed_rows = start[start < stop]
        pick_rows = np.searchsorted(ids, picks)
        edge_indices, _ = get_value_indices(offsets, seed_rows)
        edge_indices = edge_indices[np.argsort(followers[edge_indices])]
        start, stop = _find_equal_ranges(followers[edge_indices], picks)
        prefix_sums = np.append(0, np.cumsum(weights[edge_indices]))
        features["freq"].append(freq[pick_rows])
        features["affinity"].append(prefix_sums[stop] - prefix_sums[start])
        features["n_linked"].append(stop - start)
        for entity, keys in entity_keys.items():
            start, stop = _find_equal_ranges(np.sort(keys[seed_rows]), keys[pick_rows])
            features[f"n_same_{entity}"].append(stop - start)
    result = requests.drop_columns(["request_id", "block", "seeds"])
    for name, values in features.items():
        result = result.append_column(name, pa.array(values, pa.list_(pa.int64())))
    return result


def _find_equal_ranges(
    sorted_values: np.ndarray, targets: np.ndarray | memoryview
) -> tuple[np.ndarray, np.ndarray]:
    return np.searchsorted(sorted_values, targets, "left"), np.searchsorted(
        sorted_values, targets, "right"
    )
