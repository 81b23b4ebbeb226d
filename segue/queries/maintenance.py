"""Queries that incrementally merge the playlist update feed into artefacts built from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segue.jobs.build import build_from_corpora, save_lookups, save_vocabulary
from segue.jobs.maintenance import (
    extend_vocabulary,
    merge_lookups,
    merge_matrix,
    merge_model,
    read_archive,
    save_archive,
    save_mergeable_matrix,
    upsert_playlists,
)
from segue.jobs.requests import extract_matrix_rows, read_matrix_rows
from segue.operators.entries import ENTITIES, union_per_entity
from segue.operators.versions import apply_versions
from segue.operators.vocabulary import build_vocabulary, refit_map, remap_id_lists
from segue.plans.staging import run_concurrently, new_scratch_path
from segue.queries import sql_parts as sql
from segue.queries.inputs import (
    archive,
    load_archive_corpora,
    load_line_requests,
    build_archive_store,
)
from segue.sources.landing import LANDING_CSV_LAYOUT, land_csv
from segue.sources.lookups import read_lookups
from segue.sources.matrix import SavedMatrix
from segue.sources.tables import read_table


def playlist_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the update feed into the stored archive: replace, insert or delete whole playlists."""
    entries = read_table(spark, sf_dir, "playlist_tracks")
    uri_entries = entries.select("pid", "pos", "track_uri", "artist_uri", "album_uri")
    store = save_archive(uri_entries, new_scratch_path(spark, "archive"))
    return read_archive(
        upsert_playlists(read_table(spark, sf_dir, "playlist_updates"), store.path)
    )


PLAYLIST_UPSERT_SQL = sql.build_statement(sql.CURRENT_VERSIONS, "FROM updated")


def vocabulary_extend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed's tracks into the saved vocabulary without changing any existing id."""
    store = build_archive_store(spark, sf_dir, save_vocabulary, ordered=False)
    matrix = SavedMatrix(
        extend_vocabulary(read_table(spark, sf_dir, "playlist_updates"), store.path)
    )
    return matrix.vocabulary_table.read(matrix.store).selectExpr(
        "item_uri AS track_uri",
        "item_id AS track_id",
        "freq",
        f"item_id >= {matrix.n_fitted} AS is_new",
    )


_EXTENDED_IDS_CTE = """
sent AS (
    SELECT t.track_uri AS uri, count(*) AS n
    FROM (SELECT unnest(tracks) AS t FROM (SELECT DISTINCT ON (update_no) * FROM playlist_updates))
    WHERE uri IS NOT NULL GROUP BY uri),
extended AS (
    SELECT uri AS track_uri, id AS track_id, freq + coalesce(n, 0) AS freq, false AS is_new
    FROM ids LEFT JOIN sent USING (uri)
    UNION ALL
    SELECT uri, ((SELECT count(*) FROM ids) + row_number() OVER (ORDER BY n DESC, uri) - 1)::INT, n, true
    FROM sent ANTI JOIN ids USING (uri))"""

VOCABULARY_EXTEND_SQL = sql.build_statement(
    sql.TRACK_MODEL, _EXTENDED_IDS_CTE, "FROM extended"
)


def lookup_merge_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the archive's lookup maps, merge in the feed's URIs and names, and return old and new values."""
    corpora = list(load_archive_corpora(spark, sf_dir, ordered=False).values())
    base_store = build_from_corpora(
        corpora, new_scratch_path(spark, "lookups"), [save_lookups]
    )
    merged_store = merge_lookups(
        read_table(spark, sf_dir, "playlist_updates"), base_store.path
    )

    def compare_lookups(entity: str) -> DataFrame:
        old_lookups = read_lookups(base_store, entity).withColumnRenamed(
            "map_value", "old_value"
        )
        return read_lookups(merged_store, entity).join(
            old_lookups, ["kind", "map_key"], "left"
        )

    return union_per_entity(compare_lookups)


def _item_names_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{entity}' AS entity, {entity}_uri AS uri, {entity}_name AS name FROM {table} WHERE uri IS NOT NULL"
        for entity in ENTITIES
    )


LOOKUP_MERGE_JOB_SQL = sql.build_statement(
    """sent AS (
        SELECT unnest(tracks, recursive := true)
        FROM (SELECT DISTINCT ON (update_no) * FROM playlist_updates))""",
    f"""named AS (
        SELECT *, true AS is_old FROM ({_item_names_sql("playlist_tracks")})
        UNION ALL SELECT *, false FROM ({_item_names_sql("sent")}))""",
    """numbered AS (
        SELECT entity, uri, row_number() OVER (
            PARTITION BY entity
            ORDER BY count(*) FILTER (is_old) DESC, if(bool_or(is_old), 0, count(*)) DESC, uri) - 1 AS id
        FROM named GROUP BY entity, uri)""",
    "entries AS (FROM named JOIN numbered USING (entity, uri))",
    " UNION ALL ".join(
        f"""SELECT entity, '{kind}' AS kind, {key}::VARCHAR AS map_key, max({value})::VARCHAR AS map_value,
                   (max({value}) FILTER (is_old))::VARCHAR AS old_value
            FROM entries WHERE {key} IS NOT NULL AND {value} IS NOT NULL GROUP BY entity, {key}"""
        for kind, key, value in [
            ("index2uri", "id", "uri"),
            ("uri2index", "uri", "id"),
            ("index2title", "id", "name"),
            ("title2index", "name", "id"),
        ]
    ),
)


def vocabulary_refit_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map old track ids to the ids refitted on the updated archive, for migrating stored files."""
    entries = read_table(spark, sf_dir, "playlist_tracks").select("pid", "track_uri")
    updates = read_table(spark, sf_dir, "playlist_updates")
    old_vocabulary, new_vocabulary = run_concurrently(
        spark,
        lambda: build_vocabulary(entries, "track_uri"),
        lambda: build_vocabulary(apply_versions(entries, updates), "track_uri"),
    )
    return refit_map(old_vocabulary, new_vocabulary).withColumnRenamed(
        "item_uri", "track_uri"
    )


_REFIT_MAP_CTE = f"""{sql.TRACK_MODEL}, {sql.CURRENT_VERSIONS},
refitted AS (
    SELECT track_uri AS uri, (row_number() OVER (ORDER BY count(*) DESC, track_uri) - 1)::INT AS new_id
    FROM updated WHERE track_uri IS NOT NULL GROUP BY track_uri),
refit_map AS (SELECT uri AS track_uri, id AS old_id, new_id FROM ids FULL JOIN refitted USING (uri))"""

VOCABULARY_REFIT_MAP_SQL = sql.build_statement(_REFIT_MAP_CTE, "FROM refit_map")


def request_translation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remap the seed ids of valid request lines so that they work with the refitted vocabulary."""
    requests = load_line_requests(spark, sf_dir).withColumnRenamed(
        "request_id", "line_no"
    )
    return remap_id_lists(requests, "seeds", vocabulary_refit_map(spark, sf_dir))


REQUEST_TRANSLATION_SQL = sql.build_statement(
    _REFIT_MAP_CTE,
    sql.REQUEST_LINES,
    """SELECT request_id AS line_no, pid,
              coalesce(list(new_id ORDER BY place) FILTER (new_id IS NOT NULL), []) AS seeds,
              (count(old_id) - count(new_id))::INT AS n_dropped
       FROM requests
       LEFT JOIN (SELECT request_id, generate_subscripts(seeds, 1) AS place, unnest(seeds) AS old_id
                  FROM requests) USING (request_id)
       LEFT JOIN refit_map USING (old_id)
       GROUP BY request_id, pid""",
)


def cooccurrence_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the saved track matrix and return the changed edges."""
    store = save_mergeable_matrix(
        archive(spark, sf_dir), new_scratch_path(spark, "matrix")
    )
    return merge_matrix(read_table(spark, sf_dir, "playlist_updates"), store.path)


_REBUILT_EDGES_CTE = sql.build_uri_edges_cte(
    "rebuilt",
    "SELECT pid, pos, track_uri, id FROM updated LEFT JOIN ids ON uri = track_uri",
    "id NULLS LAST, track_uri",
)

COOCCURRENCE_MERGE_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.CURRENT_VERSIONS,
    _REBUILT_EDGES_CTE,
    """SELECT src_uri, dst_uri, coalesce(edges.weight, 0) AS old_weight,
              coalesce(rebuilt.weight, 0) AS new_weight
       FROM edges FULL JOIN rebuilt USING (src_uri, dst_uri) WHERE old_weight != new_weight""",
)


def matrix_row_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the track matrix, merge in the updates, and return the full matrix row for each request seed."""
    store, requests_path = run_concurrently(
        spark,
        lambda: save_mergeable_matrix(
            archive(spark, sf_dir), new_scratch_path(spark, "matrix")
        ),
        lambda: land_csv(read_table(spark, sf_dir, "request_lines")),
    )
    merge_model(read_table(spark, sf_dir, "playlist_updates"), store.path)
    output_path = new_scratch_path(spark, "rows")
    return read_matrix_rows(
        extract_matrix_rows(
            spark, store.path, requests_path, output_path, layout=LANDING_CSV_LAYOUT
        )
    )


MATRIX_ROW_LOOKUP_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.CURRENT_VERSIONS,
    sql.REQUEST_LINES,
    _EXTENDED_IDS_CTE,
    _REBUILT_EDGES_CTE,
    """SELECT earlier.track_id AS src, later.track_id AS dst, weight
       FROM rebuilt
       JOIN extended earlier ON earlier.track_uri = src_uri JOIN extended later ON later.track_uri = dst_uri
       WHERE earlier.track_id IN (SELECT unnest(seeds) FROM requests)""",
)
