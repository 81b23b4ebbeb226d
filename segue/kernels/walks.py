"""Compute expected visit counts of short random walks for a block of requests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from segue.kernels.lists import (
    ID_LIST_TYPE,
    flatten_lists,
    get_id_views,
    get_value_indices,
)


def run_random_walk_block(
    requests: pa.Table, transitions: pa.Table, num_steps: int, length: int
) -> pa.Table:
    """Return the top ``length`` ``picks`` and their ``scores`` for each request, excluding its ``seeds``.

    :param transitions: the ``targets`` and transition probabilities (``chances``) of every ``src`` from
        which these walks can continue
    """
    transitions = transitions.sort_by("src")
    sources = np.append(transitions["src"].to_numpy(), np.iinfo(np.int64).max)
    (targets, offsets), (probs, _) = flatten_lists(
        transitions["targets"]
    ), flatten_lists(transitions["chances"])
    top_items, scores = [], []
    for seeds in map(np.asarray, get_id_views(requests["seeds"])):
        items = seeds
        mass = np.full(len(seeds), 1 / len(seeds))
        visits = [(seeds, np.zeros(len(seeds)))]
        for _ in range(num_steps):
            rows = np.searchsorted(sources, items)
            has_edges = sources[rows] == items
            edges, degrees = get_value_indices(offsets, rows[has_edges])
            items, mass = _sum_by_item(
                targets[edges], np.repeat(mass[has_edges], degrees) * probs[edges]
            )
            visits.append((items, mass))
        items, mass = _sum_by_item(*map(np.concatenate, zip(*visits)))
        non_seed_indices = np.delete(
            np.arange(len(items)), np.searchsorted(items, seeds)
        )
        top_indices = non_seed_indices[
            np.argsort(-mass[non_seed_indices], kind="stable")[:length]
        ]
        top_items.append(items[top_indices])
        scores.append(mass[top_indices])
    columns = {
        "picks": pa.array(top_items, ID_LIST_TYPE),
        "scores": pa.array(scores, pa.list_(pa.float64())),
    }
    return pa.table({"request_id": requests["request_id"], **columns})


def _sum_by_item(items: np.ndarray, mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_items, inverse = np.unique(items, return_inverse=True)
    return unique_items, np.bincount(inverse, mass, len(unique_items))
