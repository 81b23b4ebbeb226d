"""Playlist entries and the derived datasets shared by all analyses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from segue.operators.cooccurrence import DISTANCE_WEIGHTS, cooccurrence
from segue.operators.dictionary import build_item_dictionary
from segue.operators.entries import ENTITIES, select_entity, uri_column
from segue.operators.sequences import (
    ROWS_PER_SHARD,
    assign_shards,
    build_sequences,
    order_playlist_items,
)
from segue.operators.vocabulary import build_vocabularies, encode_items
from segue.plans.ranking import OrderedGroups, find_large_groups
from segue.plans.staging import SizedFrame, run_concurrently


@dataclass(frozen=True)
class Corpus:
    """Entries at one entity level, with a vocabulary that is fitted once and reused downstream."""

    entries: DataFrame
    entity: str
    vocabulary: SizedFrame
    large_playlists: SizedFrame | None = None

    @cached_property
    def n_entries(self) -> int:
        """The number of entries that have a URI."""
        return self.vocabulary.table.selectExpr("coalesce(sum(freq), 0)").first()[0]

    def encoded(self) -> DataFrame:
        """Return ``pid``, ``pos`` and ``item_id`` for every entry that has a URI."""
        uri_col = uri_column(self.entity)
        entries = self.entries.select("pid", "pos", uri_col)
        encoded = encode_items(
            entries,
            self.vocabulary,
            uri_col,
            on_unknown="drop",
            stored=True,
            fitted=True,
        )
        return encoded.drop(uri_col)

    def members(self) -> DataFrame:
        """Return playlist memberships as distinct ``pid`` and ``item_id`` pairs, ignoring order."""
        return self.encoded().drop("pos").distinct()

    @cached_property
    def places(self) -> OrderedGroups:
        """The item ids, grouped by playlist and ordered by position."""
        return order_playlist_items(
            self.encoded(), large=self.large_playlists, n_rows=self.n_entries
        )

    def sequence_ids(self) -> DataFrame:
        """Return the ``pid`` of every sequence without building the sequences."""
        return (
            self.entries.select("pid", "pos", uri_column(self.entity))
            .dropna()
            .select("pid")
            .distinct()
        )

    def sharded_sequences(self, rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
        """Return ``pid``, ``items`` and ``shard``. Only the pids are globally sorted, not the sequences."""
        shards = assign_shards(self.sequence_ids(), rows_per_shard)
        return build_sequences(self.places).join(shards, "pid", "left")

    def edges(self, weights: Sequence[int] = DISTANCE_WEIGHTS) -> DataFrame:
        """Return the co-occurrence matrix as an edge list."""
        return cooccurrence(self.places, weights)

    def most_edges(self, weights: Sequence[int] = DISTANCE_WEIGHTS) -> int:
        """Return an upper bound on the number of :meth:`edges` without computing them."""
        return self.n_entries * len(weights)

    def dictionary(self) -> DataFrame:
        """Return every distinct URI and name pair with its item id."""
        return build_item_dictionary(
            select_entity(self.entries, self.entity), self.vocabulary
        )


def fit_corpora(
    entries: DataFrame, entities: Sequence[str] = ENTITIES, ordered: bool = True
) -> dict[str, Corpus]:
    """Fit one corpus per entity level, sharing the scans of ``entries``.

    :param ordered: whether sequences will be needed; if so, detect oversized playlists concurrently
    """
    uri_cols = [uri_column(entity) for entity in entities]
    vocabularies, large_playlists = run_concurrently(
        entries.sparkSession,
        lambda: build_vocabularies(entries, uri_cols),
        lambda: (
            find_large_groups(entries.where("pid IS NOT NULL"), ["pid"])
            if ordered
            else None
        ),
    )
    return {
        entity: Corpus(entries, entity, vocabulary, large_playlists)
        for entity, vocabulary in zip(entities, vocabularies)
    }


def fit_corpus(
    entries: DataFrame, entity: str = "track", ordered: bool = True
) -> Corpus:
    """Fit a corpus for one entity level of ``entries``; see :func:`fit_corpora`."""
    return fit_corpora(entries, [entity], ordered)[entity]
