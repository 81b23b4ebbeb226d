"""A persisted co-occurrence matrix and its vocabulary, stored as Parquet.

Edges are partitioned by ``src`` band into sorted files with non-overlapping key ranges. Merged deltas use
the same layout, so looking up an item's row reads only a page or two per part.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segue.operators.cooccurrence import sum_edges
from segue.operators.vocabulary import assign_ids
from segue.plans.joins import broadcast_if_small
from segue.plans.pruning import popularity_clustering
from segue.plans.staging import SizedFrame, stage
from segue.sources.id_marks import (
    append_id_fingerprint,
    compute_id_fingerprint,
    require_compatible_ids,
    set_id_fingerprints,
)
from segue.sources.lookups import get_lookup_dataset_name
from segue.sources.store import Commit, MergeOnReadTable, Store

EDGE_SCHEMA = "src int, dst int, weight bigint"


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("item_uri", "item_id").agg(expr("sum(freq) AS freq"))


@dataclass(frozen=True)
class SavedMatrix:
    """Reads and writes one entity's co-occurrence matrix in a store."""

    store: Store
    entity: str = "track"

    @property
    def edge_table(self) -> MergeOnReadTable:
        """The edge table. Merged deltas are added to the existing weights."""
        name = f"{self.entity}.edges"
        return MergeOnReadTable(
            name, EDGE_SCHEMA, sum_edges, ("src", "dst"), popularity_clustering("src")
        )

    @property
    def vocabulary_table(self) -> MergeOnReadTable:
        """The vocabulary table. Merged deltas are added to the existing counts."""
        schema = "item_uri string, item_id int, freq bigint"
        return MergeOnReadTable(f"{self.entity}.vocabulary", schema, _sum_counts)

    @property
    def counted_updates(self) -> MergeOnReadTable:
        """The table of ``update_no`` values already included in the vocabulary counts."""
        name = f"{self.entity}.counted_updates"
        return MergeOnReadTable(name, "update_no bigint", lambda df: df, ("update_no",))

    @property
    def n_items(self) -> int:
        """The number of ids in the vocabulary."""
        return self._sizes()["n_items"]

    @property
    def n_fitted(self) -> int:
        """The number of ids assigned by popularity at fit time; higher ids were appended later."""
        return self._sizes()["n_fitted"]

    def read_edges(self) -> DataFrame:
        """Read the current edges."""
        self.store.require(self.edge_table.name)
        return self.edge_table.read(self.store)

    def read_rows(self, sources: DataFrame) -> DataFrame:
        """Read the outgoing edges of each ``src`` in ``sources``. Duplicate and invalid ids are allowed."""
        self.store.require(self.edge_table.name)
        return self.edge_table.read(self.store, sources)

    def most_edges_from(self, n_sources: int) -> int:
        """Return a metadata-only upper bound on the outgoing edges of ``n_sources`` ids, or 0 if unknown.

        Large lookups read whole bands, so the matrix size is a reasonable bound. Small lookups return 0:
        that bound would be far too high, and their rows are cheap to count.
        """
        return (
            self._most_edges()
            if n_sources > self.edge_table.clustering.most_listed
            else 0
        )

    def read_vocabulary(self) -> SizedFrame:
        """Read and stage the current vocabulary."""
        self.store.require(self.vocabulary_table.name)
        return stage(self.vocabulary_table.read(self.store))

    def assign_ids(self, counts: DataFrame) -> SizedFrame:
        """Add ``item_id`` to ``counts``, using the existing id or the next free one. New ids are not saved.

        The vocabulary is scanned once, and only rows matching these URIs are shuffled or copied.
        """
        staged_counts = stage(counts)
        saved_ids = self.vocabulary_table.parts(self.store).select(
            "item_uri", "item_id"
        )
        matched_ids = saved_ids.join(
            broadcast_if_small(staged_counts.select("item_uri")),
            "item_uri",
            "left_semi",
        ).distinct()
        return assign_ids(staged_counts.table, stage(matched_ids), self.n_items)

    def write_edges(self, commit: Commit, edges: DataFrame, n_edges: int = 0) -> None:
        """Overwrite the edges. ``n_edges`` is an upper bound on the row count, used to size sort tasks."""
        self.edge_table.replace(commit, edges, n_edges)
        commit.state[f"{self.edge_table.name}.most_rows"] = n_edges

    def merge_edges(self, commit: Commit, changes: SizedFrame) -> None:
        """Add ``changes`` to the edge weights. Each edge must appear at most once."""
        self.edge_table.merge(commit, changes.table)
        if max_edges := self._most_edges():
            commit.state[f"{self.edge_table.name}.most_rows"] = (
                max_edges + changes.n_rows
            )

    def write_vocabulary(self, commit: Commit, vocabulary: SizedFrame) -> None:
        """Overwrite the vocabulary with a newly fitted one and reset the counted updates."""
        self.vocabulary_table.replace(commit, vocabulary.table)
        sizes = {"n_items": vocabulary.n_rows, "n_fitted": vocabulary.n_rows}
        commit.state[self.vocabulary_table.name] = sizes
        commit.datasets.pop(self.counted_updates.name, None)
        set_id_fingerprints(
            commit,
            self.vocabulary_table.name,
            [compute_id_fingerprint(vocabulary.table)],
        )

    def add_counts(self, commit: Commit, counts: DataFrame) -> None:
        """Upsert ``item_uri``, ``item_id`` and ``freq`` rows. New ids must continue the saved id sequence."""
        staged = stage(counts, n_items=f"greatest(max(item_id) + 1, {self.n_items})")
        self.vocabulary_table.merge(commit, staged.table)
        commit.state[self.vocabulary_table.name] = {**self._sizes(), **staged.metrics}
        append_id_fingerprint(
            commit,
            self.vocabulary_table.name,
            staged.table.where(f"item_id >= {self.n_items}"),
        )

    def require_matching_lookups(self) -> None:
        """Raise if the store contains lookup maps built with incompatible ids."""
        datasets = get_lookup_dataset_name(self.entity), self.vocabulary_table.name
        for left, right in permutations(datasets):
            require_compatible_ids(self.store, left, self.store, right)

    def _most_edges(self) -> int:
        """Return an upper bound on the row count across all parts, or 0 if none was saved."""
        return self.store.state.get(f"{self.edge_table.name}.most_rows", 0)

    def _sizes(self) -> dict[str, int]:
        self.store.require(self.vocabulary_table.name)
        return self.store.state[self.vocabulary_table.name]
