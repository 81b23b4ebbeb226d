"""Queries over playlists as ordered sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from segue.functions.id_lists import join_ids
from segue.jobs.build import save_shards
from segue.operators.audits import audit_order
from segue.operators.entries import select_entity
from segue.operators.sequences import assign_shards, find_frequent_ngrams
from segue.queries import sql_parts as sql
from segue.queries.inputs import archive, build_archive_store
from segue.sources.shards import read_sequence_shards
from segue.sources.tables import read_table


def track_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect each playlist's ordered track ids and assign it to a shard of 1000 playlists."""
    return (
        archive(spark, sf_dir)
        .sharded_sequences()
        .withColumnRenamed("items", "track_ids")
    )


TRACK_SEQUENCES_SQL = sql.build_statement(
    sql.TRACK_MODEL, sql.SHARDS, "SELECT pid, item_ids AS track_ids, shard FROM shards"
)


def shard_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each shard's pid range and size, since shard names only encode row numbers."""
    return (
        assign_shards(archive(spark, sf_dir).places.numbered().groupBy("pid").count())
        .groupBy("shard")
        .agg(
            expr("min(pid) AS first_pid"),
            expr("max(pid) AS last_pid"),
            expr("count(*) AS n_sequences"),
            expr("sum(count) AS n_places"),
        )
    )


SHARD_INDEX_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.SHARDS,
    """SELECT shard, min(pid) AS first_pid, max(pid) AS last_pid, count(*) AS n_sequences,
              sum(len(item_ids))::BIGINT AS n_places
       FROM shards GROUP BY shard""",
)


def saved_track_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the archive's track sequences as CSV shards and read the lines back."""
    return read_sequence_shards(
        build_archive_store(spark, sf_dir, save_shards), "track"
    )


SAVED_TRACK_SHARDS_SQL = sql.build_statement(
    sql.TRACK_MODEL, sql.SHARDS, "SELECT * EXCLUDE (entity, item_ids) FROM shards"
)


def playlist_order_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each playlist's incomplete rows, duplicates, position conflicts and gaps."""
    entries = read_table(spark, sf_dir, "playlist_tracks")
    return audit_order(select_entity(entries, "track", ["pid", "pos"]))


PLAYLIST_ORDER_AUDIT_SQL = sql.build_statement(
    """kept AS (SELECT DISTINCT pid, pos, track_uri FROM playlist_tracks
                WHERE pos IS NOT NULL AND track_uri IS NOT NULL)""",
    """positions AS (
        SELECT pid, count(*) AS n, pos - lag(pos) OVER (PARTITION BY pid ORDER BY pos) AS step
        FROM kept GROUP BY pid, pos)""",
    "tracks AS (SELECT pid, count(*) AS n FROM kept GROUP BY pid, track_uri)",
    """counts AS (
        SELECT pid, count(*) AS n_rows,
               count(*) FILTER (pos IS NULL OR track_uri IS NULL) AS n_unusable,
               count(*) FILTER (pos IS NOT NULL AND track_uri IS NOT NULL)
                   - (SELECT count(*) FROM kept WHERE pid = p.pid) AS n_repeats,
               (SELECT count(*) FROM positions WHERE pid = p.pid AND n > 1) AS n_clashes,
               (SELECT count(*) FROM positions WHERE pid = p.pid AND step > 1) AS n_gaps,
               (SELECT count(*) FROM tracks WHERE pid = p.pid AND n > 1) AS n_relisted
        FROM playlist_tracks p GROUP BY pid)""",
    "SELECT *, greatest(n_unusable, n_repeats, n_clashes, n_gaps) = 0 AS is_clean FROM counts",
)


def frequent_track_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find n-grams of two to five tracks that occur in at least three playlists."""
    return find_frequent_ngrams(archive(spark, sf_dir).places).select(
        join_ids("run").alias("track_ids"),
        size("run").alias("run_length"),
        "n_playlists",
        "n_occurrences",
    )


FREQUENT_TRACK_RUNS_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    """stretches AS (
        SELECT pid, unnest([2, 3, 4, 5]) AS run_length, stretch
        FROM (SELECT pid, list(id) OVER (PARTITION BY pid ORDER BY place
                  ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS stretch FROM places))""",
    """SELECT array_to_string(stretch[:run_length], ',') AS track_ids, run_length,
              count(DISTINCT pid) AS n_playlists, count(*) AS n_occurrences
       FROM stretches WHERE run_length <= len(stretch) GROUP BY ALL HAVING n_playlists >= 3""",
)
