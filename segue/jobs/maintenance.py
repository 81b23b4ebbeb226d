"""Incrementally update a stored archive, vocabulary, lookups and matrix from a feed of playlist versions.

Merges write only what changed. They are idempotent, and updates can be batched or reordered safely.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segue.jobs.build import (
    build_from_corpus,
    save_edges,
    save_lookups,
    save_vocabulary,
)
from segue.operators.cooccurrence import (
    DISTANCE_WEIGHTS,
    compute_edge_deltas,
    sum_edges,
)
from segue.operators.corpus import Corpus
from segue.operators.dictionary import (
    build_item_dictionary,
    build_lookup_maps,
    merge_maps,
)
from segue.operators.entries import (
    ENTITIES,
    flatten_playlists,
    select_entity,
    uri_column,
)
from segue.operators.versions import current_versions, filter_newer_versions
from segue.operators.vocabulary import (
    assign_ids,
    count_items,
    decode_edges,
    encode_items,
)
from segue.plans.joins import fits_broadcast, broadcast_if_small, lookup
from segue.plans.partitioning import repartition_and_join
from segue.plans.staging import (
    SizedFrame,
    as_scratch_table,
    checkpoint,
    run_concurrently,
    stage,
)
from segue.sources.id_marks import (
    append_id_fingerprint,
    get_id_fingerprints,
    require_compatible_ids,
    set_id_fingerprints,
)
from segue.sources.lookups import (
    read_encoding_vocabulary,
    get_lookup_dataset_name,
    read_lookups,
    write_lookups,
)
from segue.sources.matrix import SavedMatrix
from segue.sources.store import Commit, MergeOnReadTable, Store

ARCHIVE = "archive"

# The current version of every playlist that was ever updated. A deleted playlist keeps its row
# as a tombstone, which prevents an older version from restoring it.
VERSIONS = MergeOnReadTable(
    "archive.versions",
    "pid bigint, modified_at timestamp_ntz, update_no bigint",
    current_versions,
    ("pid",),
)


def save_archive(entries: DataFrame, output: str) -> Store:
    """Save ``pid`` and any entry columns as the base archive that updates are merged into."""
    store = Store(entries.sparkSession, output)
    with store.commit() as commit:
        _write_archive(entries, commit)
    return store


def read_archive(store: Store, pids: DataFrame | None = None) -> DataFrame:
    """Read the archive's current rows. ``update_no`` is null for rows that were never updated.

    :param pids: read only the playlists whose ``pid`` appears in this DataFrame
    """
    store.require(ARCHIVE)
    return _build_archive_table(
        store.state[ARCHIVE], lambda _: VERSIONS.read(store, pids)
    ).read(store, pids)


def upsert_playlists(updates: DataFrame, output: str) -> Store:
    """Replace, insert or delete whole playlists in the stored archive."""
    store = Store(updates.sparkSession, output)
    newer_updates = _select_newer_updates(updates, store)
    if newer_updates.n_rows:
        with store.commit() as commit:
            _write_versions(newer_updates, commit)
    return store


def extend_vocabulary(updates: DataFrame, output: str, entity: str = "track") -> Store:
    """Add the entries in ``updates`` to the saved counts, assigning the next free ids to new URIs.

    Superseded versions are counted too, but each ``update_no`` is counted only once across all runs.
    """
    matrix = SavedMatrix(Store(updates.sparkSession, output), entity)
    counted_updates = matrix.counted_updates
    new_updates = stage(
        updates.selectExpr("update_no", f"tracks.{uri_column(entity)} AS uris")
        .dropDuplicates(["update_no"])
        .join(counted_updates.read(matrix.store, updates), "update_no", "left_anti")
    )
    if new_updates.n_rows:
        counts = count_items(
            new_updates.table.selectExpr("explode(uris) AS uri"), "uri"
        )
        with matrix.store.commit() as commit:
            run_concurrently(
                updates.sparkSession,
                lambda: matrix.add_counts(commit, matrix.assign_ids(counts).table),
                lambda: counted_updates.merge(
                    commit, new_updates.table.select("update_no")
                ),
            )
    return matrix.store


def save_mergeable_matrix(
    corpus: Corpus,
    output: str,
    weights: Sequence[int] = DISTANCE_WEIGHTS,
    lookups: bool = False,
) -> Store:
    """Save a matrix with its vocabulary and source playlists, as required by :func:`merge_model`.

    :param lookups: also save the lookup maps, which are needed for encoding and submission
    """

    def save_matrix(source_corpus: Corpus, commit: Commit) -> None:
        commit.state["weights"] = list(weights)
        save_edges(source_corpus, commit, weights)

    def save_playlists(source_corpus: Corpus, commit: Commit) -> None:
        _write_archive(
            source_corpus.entries.select(
                "pid", "pos", uri_column(source_corpus.entity)
            ),
            commit,
        )

    writers = [save_vocabulary, save_matrix, save_playlists]
    return build_from_corpus(
        corpus, output, [*writers, save_lookups] if lookups else writers
    )


def merge_model(updates: DataFrame, output: str, entity: str = "track") -> Store:
    """Merge updates into the saved vocabulary, matrix and any lookups. Rerun to resume after a failure."""
    extend_vocabulary(updates, output, entity)
    merge_matrix(updates, output, entity)
    store = Store(updates.sparkSession, output)
    return (
        merge_lookups(updates, output, [entity])
        if store.folders(get_lookup_dataset_name(entity))
        else store
    )


def merge_lookups(
    updates: DataFrame, output: str, entities: Sequence[str] = ENTITIES
) -> Store:
    """Add the URIs and names from all versions to the saved maps. Ids are stable and nothing is removed.

    New URIs are assigned ids as in :func:`extend_vocabulary`, using the saved vocabulary if there is
    one. Changed maps are rewritten in full, so that each stays a plain JSON file with unique keys.
    """
    store = Store(updates.sparkSession, output)
    for entity in entities:
        if store.folders(SavedMatrix(store, entity).vocabulary_table.name):
            store = extend_vocabulary(updates, output, entity)
    entries = as_scratch_table(flatten_playlists(updates.dropDuplicates(["update_no"])))
    prepared_merges = run_concurrently(
        store.spark,
        *(
            partial(_prepare_lookup_merge, entries, store, entity)
            for entity in entities
        ),
    )
    if writers := [write for write in prepared_merges if write]:
        with store.commit() as commit:
            run_concurrently(
                store.spark, *(partial(write, commit) for write in writers)
            )
    return store


def _prepare_lookup_merge(
    entries: DataFrame, store: Store, entity: str
) -> Callable[[Commit], None] | None:
    """Compute an entity's merged maps and return a callback that writes them, or None if unchanged."""
    matrix = SavedMatrix(store, entity)
    dataset = get_lookup_dataset_name(entity)
    items = select_entity(entries, entity)
    existing_ids = read_encoding_vocabulary(store, entity)
    require_compatible_ids(store, dataset, store, matrix.vocabulary_table.name)
    has_vocabulary = bool(store.folders(matrix.vocabulary_table.name))
    ids = (
        matrix.read_vocabulary()
        if has_vocabulary
        else assign_ids(count_items(items, "item_uri"), existing_ids)
    )
    new_ids = ids.where(f"item_id >= {existing_ids.n_rows}")
    merged = stage(
        merge_maps(
            read_lookups(store, entity),
            build_lookup_maps(build_item_dictionary(items, ids), new_ids),
        ),
        n_changed="count_if(NOT map_value <=> old_value)",
    )

    def write(commit: Commit) -> None:
        write_lookups(merged.table.drop("old_value"), commit, entity)
        if has_vocabulary:
            set_id_fingerprints(
                commit,
                dataset,
                get_id_fingerprints(store, matrix.vocabulary_table.name),
            )
        else:
            append_id_fingerprint(commit, dataset, new_ids.table)

    return write if merged.metrics["n_changed"] else None


def compact_matrix(spark: SparkSession, output: str, entity: str = "track") -> Store:
    """Compact all merged deltas into the base edges, so that any Parquet reader sees the current matrix."""
    matrix = SavedMatrix(Store(spark, output), entity)
    if len(matrix.store.require(matrix.edge_table.name)) > 1:
        with matrix.store.commit() as commit:
            matrix.write_edges(
                commit,
                matrix.read_edges(),
                matrix.edge_table.parts(matrix.store).count(),
            )
    return matrix.store


def merge_matrix(updates: DataFrame, output: str, entity: str = "track") -> DataFrame:
    """Apply updates to the saved playlists and matrix, and return the edges that changed.

    Pairs are recomputed only for the updated playlists: their old pairs are subtracted and their new
    ones added. Existing ids are preserved, and new URIs are assigned the next free ones.

    :return: ``src_uri``, ``dst_uri``, ``old_weight`` and ``new_weight``
    """
    spark = updates.sparkSession
    matrix = SavedMatrix(Store(spark, output), entity)
    newer_updates = _select_newer_updates(updates, matrix.store)
    columns = ["pid", "pos", f"{uri_column(entity)} AS item_uri"]
    old_entries = read_archive(matrix.store, newer_updates.table)
    signed_entries = checkpoint(
        old_entries.selectExpr(*columns, "-1 AS sign").unionByName(
            flatten_playlists(newer_updates.table).selectExpr(*columns, "1 AS sign")
        )
    )
    ids = matrix.assign_ids(count_items(signed_entries, "item_uri"))
    # Break ties on position with fitted items first, by id, then later items by URI. Unlike the ids
    # of later items, this order does not depend on which batch introduced them.
    encoded_entries = encode_items(
        signed_entries, ids, on_unknown="drop", stored=True
    ).selectExpr("*", f"least(item_id, {matrix.n_fitted}) AS fitted_id")
    tie_breakers = ["fitted_id", "item_uri", "item_id"]
    deltas = stage(
        compute_edge_deltas(
            encoded_entries, tie_breakers, matrix.store.state["weights"]
        )
    )

    candidate_edges = matrix.edge_table.parts(matrix.store, deltas.table)
    n_rows = 0
    if not fits_broadcast(deltas):
        n_rows = (
            matrix.most_edges_from(deltas.n_rows) or candidate_edges.count()
        ) + deltas.n_rows
    # Edges are unique within each part, so there is no need to check for skewed join keys.
    affected_edges = repartition_and_join(
        candidate_edges, broadcast_if_small(deltas), ["src", "dst"], "left_semi", n_rows
    )
    old_weights = sum_edges(affected_edges).withColumnRenamed("weight", "old_weight")
    if newer_updates.n_rows:
        new_ids = ids.table.where(f"item_id >= {matrix.n_items}")
        with matrix.store.commit() as commit:
            run_concurrently(
                spark,
                lambda: _write_versions(newer_updates, commit),
                lambda: matrix.merge_edges(commit, deltas),
                lambda: matrix.add_counts(
                    commit, new_ids.selectExpr("* EXCEPT (freq)", "0L AS freq")
                ),
            )
    changed_edges = deltas.table.join(old_weights, ["src", "dst"], "left").fillna(
        0, "old_weight"
    )
    return decode_edges(changed_edges, ids).selectExpr(
        "src_uri", "dst_uri", "old_weight", "old_weight + weight AS new_weight"
    )


def _select_newer_updates(updates: DataFrame, store: Store) -> SizedFrame:
    """Return the updates newer than their playlist's stored version, reading only those playlists' versions."""
    return stage(filter_newer_versions(updates, VERSIONS.read(store, updates)))


def _build_archive_table(
    schema: str, get_versions: Callable[[DataFrame], DataFrame]
) -> MergeOnReadTable:
    """Build the archive table, sorted by playlist. Merging drops rows superseded by a later version.

    :param get_versions: returns the current versions of at least the playlists in the given stored rows
    """

    def filter_current_rows(stored_rows: DataFrame) -> DataFrame:
        versions = get_versions(stored_rows).selectExpr("pid", "update_no AS in_force")
        joined = lookup(stored_rows, versions, "pid", "left", stored=True)
        return joined.where("update_no <=> in_force").drop("in_force")

    sort_keys = (
        ("pid", "pos") if "pos" in StructType.fromDDL(schema).names else ("pid",)
    )
    return MergeOnReadTable(ARCHIVE, schema, filter_current_rows, sort_keys)


def _write_archive(entries: DataFrame, commit: Commit) -> None:
    rows = entries.selectExpr("*", "bigint(NULL) AS update_no")
    commit.state[ARCHIVE] = rows.schema.toNullable().toDDL()
    _build_archive_table(
        commit.state[ARCHIVE], partial(VERSIONS.read, commit.store)
    ).replace(commit, rows)
    commit.datasets.pop(VERSIONS.name, None)


def _write_versions(newer_updates: SizedFrame, commit: Commit) -> None:
    """Append the updates' entries to the archive and record their versions as current."""
    store = commit.store
    store.require(ARCHIVE)
    versions = newer_updates.table.select("pid", "modified_at", "update_no")
    archive = _build_archive_table(
        store.state[ARCHIVE],
        lambda stored_rows: current_versions(
            VERSIONS.parts(store, stored_rows).union(versions)
        ),
    )
    entries = flatten_playlists(newer_updates.table).select(
        StructType.fromDDL(archive.schema).names
    )
    run_concurrently(
        store.spark,
        lambda: archive.merge(commit, entries),
        lambda: VERSIONS.merge(commit, versions),
    )
