"""Queries over the JSON slices in the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segue.jobs.build import build_lookups, build_matrices, build_shards
from segue.jobs.end_to_end import run_full_pipeline
from segue.jobs.export import submission_name
from segue.jobs.ingest import ENTRIES_TABLE, ENTRIES_SCHEMA, ingest_slices
from segue.jobs.predict import read_answers
from segue.operators.audits import audit_slices
from segue.operators.entries import flatten_slices, union_per_entity
from segue.operators.vocabulary import decode_edges
from segue.plans.staging import run_concurrently, new_scratch_path
from segue.queries import sql_parts as sql
from segue.queries.predictions import EXAMPLE_TEAM
from segue.sources.landing import land_json, land_slices
from segue.sources.lookups import read_lookups
from segue.sources.matrix import SavedMatrix
from segue.sources.shards import read_sequence_shards
from segue.sources.slices import is_slice_name, parse_slices, read_slices, sample_slices
from segue.sources.submission import read_submission_picks
from segue.sources.tables import read_table

SAMPLE_FILES = 10


def _stage_slice_files(spark: SparkSession, sf_dir: str) -> str:
    return land_slices(read_table(spark, sf_dir, "slice_files"))


def _count_playlist_entries(slices: DataFrame) -> DataFrame:
    playlists = slices.selectExpr("file_name", "inline(playlists)")
    return playlists.selectExpr(
        "file_name", "pid", "greatest(size(tracks), 0) AS n_entries"
    )


_PLAYLIST_SIZES_SQL = (
    "SELECT file_name, pid, n_entries::INT AS n_entries FROM playlists"
)


def slice_playlists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the playlists of every valid slice in the landing folder, including empty playlists."""
    return _count_playlist_entries(
        read_slices(spark, _stage_slice_files(spark, sf_dir))
    )


SLICE_PLAYLISTS_SQL = sql.build_statement(sql.slices(), _PLAYLIST_SIZES_SQL)


def sampled_playlists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the playlists in the development sample: the first ten slices by file name."""
    return _count_playlist_entries(
        sample_slices(spark, _stage_slice_files(spark, sf_dir), SAMPLE_FILES)
    )


SAMPLED_PLAYLISTS_SQL = sql.build_statement(
    sql.slices(SAMPLE_FILES), _PLAYLIST_SIZES_SQL
)


def slice_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the slices into one row per entry, reading directly from the ``slice_files`` table."""
    files = read_table(spark, sf_dir, "slice_files")
    return flatten_slices(parse_slices(files.where(is_slice_name("file_name"))))


SLICE_ENTRIES_SQL = sql.build_statement(sql.slices(), "FROM entries")


def slice_ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all slices in the landing folder into one flat entries table."""
    store = ingest_slices(
        spark, _stage_slice_files(spark, sf_dir), new_scratch_path(spark, "entries")
    )
    return store.read(ENTRIES_TABLE, ENTRIES_SCHEMA)


SLICE_INGEST_JOB_SQL = SLICE_ENTRIES_SQL


def slice_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each input file's status (ignored, broken or ok) and its playlist and entry counts."""
    files = read_table(spark, sf_dir, "slice_files")
    is_slice = is_slice_name("file_name")
    return audit_slices(parse_slices(files.where(is_slice)), files.where(~is_slice))


SLICE_FILE_AUDIT_SQL = sql.build_statement(
    sql.slices(),
    "resent AS (SELECT pid FROM playlists GROUP BY pid HAVING count(DISTINCT file_name) > 1)",
    """counts AS (
        SELECT file_name, count(n_entries) AS n_playlists,
               count(*) FILTER (n_entries = 0) AS n_empty,
               coalesce(sum(n_entries), 0)::BIGINT AS n_entries,
               (SELECT count(*) FROM entries e WHERE e.file_name = slices.file_name
                AND (e.pid IS NULL OR pos IS NULL OR track_uri IS NULL)) AS n_unusable,
               count(DISTINCT pid) FILTER (pid IN (FROM resent)) AS n_shared_pids
        FROM slices LEFT JOIN playlists USING (file_name) GROUP BY slices.file_name)""",
    """SELECT file_name,
              CASE WHEN file_name NOT IN (SELECT file_name FROM named) THEN 'ignored'
                   WHEN n_playlists IS NULL THEN 'broken' ELSE 'ok' END AS status,
              counts.* EXCLUDE (file_name)
       FROM slice_files LEFT JOIN counts USING (file_name)""",
)


def lookup_dictionary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and save the four lookup maps for tracks, artists and albums from the slices."""
    store = build_lookups(
        spark, _stage_slice_files(spark, sf_dir), new_scratch_path(spark, "lookups")
    )
    return union_per_entity(lambda entity: read_lookups(store, entity))


LOOKUP_DICTIONARY_JOB_SQL = sql.build_statement(
    sql.slices(), sql.model(), sql.LOOKUP_MAPS
)


def sequence_shard_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the slices to CSV shards of 1000 id sequences for tracks, artists and albums."""
    store = build_shards(
        spark, _stage_slice_files(spark, sf_dir), new_scratch_path(spark, "shards")
    )
    return union_per_entity(lambda entity: read_sequence_shards(store, entity))


SEQUENCE_SHARD_JOB_SQL = sql.build_statement(
    sql.slices(), sql.model(), sql.SHARDS, "SELECT * EXCLUDE (item_ids) FROM shards"
)


def cooccurrence_matrix_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and save co-occurrence matrices for tracks, artists and albums from the slices."""
    store = build_matrices(
        spark, _stage_slice_files(spark, sf_dir), new_scratch_path(spark, "matrices")
    )
    return union_per_entity(lambda entity: SavedMatrix(store, entity).read_edges())


COOCCURRENCE_MATRIX_JOB_SQL = sql.build_statement(
    sql.slices(), sql.model(), "SELECT entity, src, dst, weight FROM edges"
)


def sampled_matrix_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and save the track matrix from the first ten slices, as a development run."""
    slices_path = _stage_slice_files(spark, sf_dir)
    output_path = new_scratch_path(spark, "matrix")
    matrix = SavedMatrix(
        build_matrices(spark, slices_path, output_path, ["track"], SAMPLE_FILES)
    )
    edges = decode_edges(matrix.read_edges(), matrix.read_vocabulary(), stored=True)
    return edges.select("src", "dst", "src_uri", "dst_uri", "weight")


SAMPLED_MATRIX_JOB_SQL = sql.build_statement(
    sql.slices(SAMPLE_FILES), sql.model("track"), "SELECT * EXCLUDE (entity) FROM edges"
)


def slices_to_submission(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline on the slices and challenge playlists, and read back the submission."""
    slices_path, challenge_path = run_concurrently(
        spark,
        lambda: _stage_slice_files(spark, sf_dir),
        lambda: land_json(read_table(spark, sf_dir, "challenge_playlists")),
    )
    output_path = new_scratch_path(spark, "run")
    store = run_full_pipeline(
        spark, slices_path, challenge_path, output_path, EXAMPLE_TEAM, json_lines=True
    )
    recommendations = read_submission_picks(
        spark, store.require(submission_name(1)), read_answers(store)
    )
    return recommendations.withColumnRenamed("item_uri", "track_uri")


SLICES_TO_SUBMISSION_SQL = sql.build_statement(
    sql.slices(),
    sql.model("track"),
    sql.challenge(),
    sql.build_round_robin_cte(500),
    "SELECT request_id AS pid, rank, uri AS track_uri FROM picks JOIN ids USING (id)",
)
