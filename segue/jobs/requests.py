"""Ingest requests from files of any size, and extract the matrix rows for their seeds.

Malformed request lines go to ``quarantine.requests``, and corrupt playlists to ``quarantine.playlists``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from segue.jobs.predict import MALFORMED_REQUESTS, REQUESTS
from segue.operators.request_lines import split_requests
from segue.operators.seeds import encode_requests
from segue.plans.staging import checkpoint, run_concurrently
from segue.sources.challenge import read_challenge_records
from segue.sources.id_csv import CsvLayout, read_requests
from segue.sources.id_marks import (
    get_id_fingerprints,
    require_compatible_ids,
    set_id_fingerprints,
)
from segue.sources.lookups import read_encoding_vocabulary, get_lookup_dataset_name
from segue.sources.matrix import EDGE_SCHEMA, SavedMatrix
from segue.sources.store import Store, resolve_dataset_paths

INTAKE_TABLE = "intake"
INTAKE_SCHEMA = (
    "source string, record_no bigint, pid bigint, label string, seeds array<int>"
)
QUARANTINED_PLAYLISTS_TABLE = "quarantine.playlists"
QUARANTINED_PLAYLISTS_SCHEMA = "record_no bigint, pid bigint, text string"
MATRIX_ROWS_TABLE = "matrix_rows"


def ingest_requests(
    spark: SparkSession,
    requests_path: str,
    challenge_path: str,
    lookup_path: str,
    output: str,
    *,
    entity: str = "track",
    layout: CsvLayout = CsvLayout(),
) -> Store:
    """Load a request CSV and a challenge document into the ``intake`` table, using the ids in ``lookup_path``.

    ``source`` is ``request`` or ``challenge``, ``record_no`` is the position in that file, and ``label`` is
    the remark or title, empty if missing. Duplicate pids are allowed. Malformed lines and corrupt
    playlists keep their rows, with null ``seeds``.

    :raises IdMismatch: if the requests were encoded with different ids than the lookup maps
    """
    model = SavedMatrix(Store(spark, lookup_path), entity)
    lookup_dataset = get_lookup_dataset_name(entity)
    model.require_matching_lookups()
    require_compatible_ids(
        Store(spark, requests_path), REQUESTS, model.store, lookup_dataset
    )
    lines, playlists, vocabulary = run_concurrently(
        spark,
        lambda: read_requests(
            spark, resolve_dataset_paths(spark, requests_path, REQUESTS), layout
        ),
        lambda: read_challenge_records(spark, challenge_path),
        lambda: read_encoding_vocabulary(model.store, entity),
    )
    keyed_playlists = playlists.selectExpr(
        "struct(record_no, pid, title, text) AS pid", "tracks"
    )
    encoded = checkpoint(
        encode_requests(keyed_playlists, vocabulary, entity).select(
            "request_id.*", "seeds"
        )
    )
    challenge_rows = encoded.selectExpr(
        "'challenge'", "record_no", "pid", "title", "if(text IS NULL, seeds, NULL)"
    )
    request_rows = lines.selectExpr(
        "'request' AS source", "line_no AS record_no", "pid", "remark AS label", "seeds"
    )
    tables = {
        INTAKE_TABLE: request_rows.union(challenge_rows).fillna("", "label"),
        MALFORMED_REQUESTS: split_requests(lines)[1],
        QUARANTINED_PLAYLISTS_TABLE: encoded.where("text IS NOT NULL").select(
            "record_no", "pid", "text"
        ),
    }
    return _commit_tables(
        Store(spark, output),
        tables,
        INTAKE_TABLE,
        get_id_fingerprints(model.store, lookup_dataset),
    )


def extract_matrix_rows(
    spark: SparkSession,
    matrix_path: str,
    requests_path: str,
    output: str,
    *,
    entity: str = "track",
    layout: CsvLayout = CsvLayout(),
) -> Store:
    """Write ``matrix_rows``: the distinct outgoing edges of all request seeds, with all merges applied.

    Only the parts of the saved matrix that contain these seeds are read. Unknown ids produce no rows.

    :raises IdMismatch: if the requests were encoded with different ids than the matrix
    """
    matrix = SavedMatrix(Store(spark, matrix_path), entity)
    vocabulary_name = matrix.vocabulary_table.name
    require_compatible_ids(
        Store(spark, requests_path), REQUESTS, matrix.store, vocabulary_name
    )
    lines = read_requests(
        spark, resolve_dataset_paths(spark, requests_path, REQUESTS), layout
    )
    edges = matrix.read_rows(lines.selectExpr("explode(seeds) AS src"))
    tables = {MATRIX_ROWS_TABLE: edges, MALFORMED_REQUESTS: split_requests(lines)[1]}
    return _commit_tables(
        Store(spark, output),
        tables,
        MATRIX_ROWS_TABLE,
        get_id_fingerprints(matrix.store, vocabulary_name),
    )


def read_intake(store: Store) -> DataFrame:
    """Read the table written by :func:`ingest_requests`."""
    return store.read(INTAKE_TABLE, INTAKE_SCHEMA)


def read_matrix_rows(store: Store) -> DataFrame:
    """Read the table written by :func:`extract_matrix_rows`."""
    return store.read(MATRIX_ROWS_TABLE, EDGE_SCHEMA)


def _commit_tables(
    store: Store,
    tables: Mapping[str, DataFrame],
    encoded_table: str,
    fingerprints: list[int],
) -> Store:
    """Atomically replace ``tables``, recording the latest id fingerprint for ``encoded_table``."""
    with store.commit() as commit:
        set_id_fingerprints(commit, encoded_table, fingerprints[-1:])
        writers = [
            partial(table.write.parquet, commit.replace(name))
            for name, table in tables.items()
        ]
        run_concurrently(store.spark, *writers)
    return store
