"""Build lookup maps, sequence shards and co-occurrence matrices.

An *artefact writer* is a function that saves a dataset derived from a corpus. Artefacts built in the
same call share a single input scan and id mapping, and are published in one commit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from segue.jobs.ingest import (
    QUARANTINED_SLICES_TABLE,
    QUARANTINED_ENTRIES_TABLE,
    find_corrupt_slices,
    find_incomplete_entries,
)
from segue.operators.cooccurrence import DISTANCE_WEIGHTS
from segue.operators.corpus import Corpus, fit_corpora
from segue.operators.dictionary import LOOKUP_KINDS, build_lookup_maps
from segue.operators.entries import ENTITIES, uri_column
from segue.operators.sequences import ROWS_PER_SHARD
from segue.plans.staging import run_concurrently
from segue.sources.id_marks import compute_id_fingerprint, set_id_fingerprints
from segue.sources.lookups import get_lookup_dataset_name, write_lookups
from segue.sources.matrix import SavedMatrix
from segue.sources.shards import write_sequence_shards
from segue.sources.slices import read_slices, sample_slices, unpack_slices
from segue.sources.store import Commit, Store

ArtefactWriter = Callable[[Corpus, Commit], None]


def save_lookups(
    corpus: Corpus, commit: Commit, kinds: Sequence[str] = LOOKUP_KINDS
) -> None:
    """Save the lookup maps listed in ``kinds`` as ``<entity>.lookups``."""
    lookup_maps = build_lookup_maps(corpus.dictionary(), corpus.vocabulary).where(
        col("kind").isin(*kinds)
    )
    write_lookups(lookup_maps, commit, corpus.entity)
    set_id_fingerprints(
        commit,
        get_lookup_dataset_name(corpus.entity),
        [compute_id_fingerprint(corpus.vocabulary.table)],
    )


def save_shards(
    corpus: Corpus, commit: Commit, rows_per_shard: int = ROWS_PER_SHARD
) -> None:
    """Save the id sequences as ``<entity>.shards``."""
    write_sequence_shards(
        corpus.sharded_sequences(rows_per_shard), commit, corpus.entity
    )


def save_vocabulary(corpus: Corpus, commit: Commit) -> None:
    """Save the id mapping as ``<entity>.vocabulary``."""
    SavedMatrix(commit.store, corpus.entity).write_vocabulary(commit, corpus.vocabulary)


def save_edges(
    corpus: Corpus, commit: Commit, weights: Sequence[int] = DISTANCE_WEIGHTS
) -> None:
    """Save the co-occurrence matrix as ``<entity>.edges``."""
    matrix = SavedMatrix(commit.store, corpus.entity)
    matrix.write_edges(commit, corpus.edges(weights), corpus.most_edges(weights))


def build_from_corpus(
    corpus: Corpus, output_dir: str, writers: Sequence[ArtefactWriter]
) -> Store:
    """Run the artefact ``writers`` on an already fitted corpus."""
    return build_from_corpora([corpus], output_dir, writers)


def build_from_corpora(
    corpora: Sequence[Corpus], output_dir: str, writers: Sequence[ArtefactWriter]
) -> Store:
    """Like :func:`build_from_corpus`, but for several entity levels in one commit."""
    store = Store(corpora[0].entries.sparkSession, output_dir)
    with store.commit() as commit:
        _save_artefacts(corpora, writers, commit)
    return store


def build_from_slices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    writers: Sequence[ArtefactWriter],
    entities: Sequence[str] = ENTITIES,
    *,
    ordered: bool = True,
    named: bool = False,
    max_files: int | None = None,
) -> Store:
    """Run ``writers`` for each entity of the slices in ``input_dir``, overwriting existing artefacts.

    Corrupt slices are listed in ``quarantine.slices``. Entries missing a required field are copied to
    ``quarantine.entries``; they are still included in computations that do not need that field.

    :param ordered: whether the writers need ``pid`` and ``pos``
    :param named: whether the writers need the entity name columns
    :param max_files: read at most this many files, in name order, for a quick trial run
    """
    uri_columns = [uri_column(entity) for entity in entities]
    name_columns = [f"{entity}_name" for entity in entities] if named else []
    slices = (
        read_slices(spark, input_dir)
        if max_files is None
        else sample_slices(spark, input_dir, max_files)
    )
    entries, files = unpack_slices(slices, ["pos", *uri_columns, *name_columns])
    incomplete_entries = find_incomplete_entries(
        entries, ["pid", "pos", *uri_columns] if ordered else uri_columns
    )
    store = Store(spark, output_dir)
    with store.commit() as commit:
        run_concurrently(
            spark,
            lambda: _save_artefacts(
                fit_corpora(entries, entities, ordered).values(), writers, commit
            ),
            lambda: find_corrupt_slices(files).write.parquet(
                commit.replace(QUARANTINED_SLICES_TABLE)
            ),
            lambda: incomplete_entries.write.parquet(
                commit.replace(QUARANTINED_ENTRIES_TABLE)
            ),
        )
    return store


def build_lookups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    entities: Sequence[str] = ENTITIES,
    max_files: int | None = None,
) -> Store:
    """Build the four lookup maps for each entity from slices."""
    return build_from_slices(
        spark,
        input_dir,
        output_dir,
        [save_lookups],
        entities,
        ordered=False,
        named=True,
        max_files=max_files,
    )


def build_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    entities: Sequence[str] = ENTITIES,
    max_files: int | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> Store:
    """Build CSV shards of id sequences for each entity from slices."""
    shard_writer = partial(save_shards, rows_per_shard=rows_per_shard)
    return build_from_slices(
        spark, input_dir, output_dir, [shard_writer], entities, max_files=max_files
    )


def build_matrices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    entities: Sequence[str] = ENTITIES,
    max_files: int | None = None,
    weights: Sequence[int] = DISTANCE_WEIGHTS,
) -> Store:
    """Build a co-occurrence matrix for each entity from slices and save it with its vocabulary."""
    writers = [save_vocabulary, partial(save_edges, weights=weights)]
    return build_from_slices(
        spark, input_dir, output_dir, writers, entities, max_files=max_files
    )


def _save_artefacts(
    corpora: Iterable[Corpus], writers: Sequence[ArtefactWriter], commit: Commit
) -> None:
    write_tasks = [
        partial(writer, corpus, commit) for corpus in corpora for writer in writers
    ]
    run_concurrently(commit.store.spark, *write_tasks)
