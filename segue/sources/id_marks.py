"""Track each saved dataset's id mapping, so that datasets with incompatible ids are never combined.

A *fingerprint* is a hash of a vocabulary's (URI, id) pairs. A dataset records one when its vocabulary
is fitted and another after each extension. Extensions never change existing ids, so data built with an
earlier fingerprint stays valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from segue.sources.store import Commit, Store


class IdMismatchError(ValueError):
    """Raised when two datasets were built with incompatible id mappings."""


def compute_id_fingerprint(vocabulary: DataFrame) -> int:
    """Return an order-independent hash of the (``item_uri``, ``item_id``) pairs."""
    return vocabulary.selectExpr(
        "coalesce(bit_xor(xxhash64(item_uri, item_id)), 0)"
    ).first()[0]


def get_id_fingerprints(store: Store, dataset: str) -> list[int]:
    """Return a dataset's fingerprints, oldest first, or an empty list for externally produced files."""
    return store.state.get(f"{dataset}.ids", [])


def set_id_fingerprints(commit: Commit, dataset: str, fingerprints: list[int]) -> None:
    """Record the dataset's ``fingerprints`` in the commit state."""
    commit.state[f"{dataset}.ids"] = fingerprints


def append_id_fingerprint(commit: Commit, dataset: str, new_items: DataFrame) -> None:
    """Append the fingerprint of the vocabulary extended by ``new_items``, if the dataset has fingerprints."""
    if (fingerprints := get_id_fingerprints(commit.store, dataset)) and (
        delta := compute_id_fingerprint(new_items)
    ):
        set_id_fingerprints(commit, dataset, [*fingerprints, fingerprints[-1] ^ delta])


def require_compatible_ids(
    store: Store, dataset: str, model_store: Store, model_dataset: str
) -> None:
    """Raise if ``dataset`` was built with an id mapping that is not in the history of ``model_dataset``."""
    fingerprints = get_id_fingerprints(store, dataset)
    model_fingerprints = get_id_fingerprints(model_store, model_dataset)
    if (
        fingerprints
        and model_fingerprints
        and fingerprints[-1] not in model_fingerprints
    ):
        raise IdMismatchError(
            f"{store.path}/{dataset} does not use the ids of {model_store.path}/{model_dataset}; "
            "build both from the same input and merge the same updates into both"
        )
