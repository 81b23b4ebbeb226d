"""Queries for playlist entries, vocabularies and lookup maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segue.jobs.build import save_lookups
from segue.operators.dictionary import (
    build_lookup_maps,
    resolve_items,
    find_title_collisions,
)
from segue.operators.entries import (
    ENTITIES,
    flatten_playlists,
    group_stats,
    union_per_entity,
    select_entity,
    stack_entities,
    union_batches,
    uri_column,
)
from segue.operators.profiles import corpus_stats
from segue.operators.vocabulary import encode_items
from segue.plans.joins import fits_broadcast
from segue.queries import sql_parts as sql
from segue.queries.inputs import archive, load_archive_corpora, build_archive_store
from segue.sources.lookups import read_lookups
from segue.sources.tables import read_table


def update_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the update feed into one row per entry at track, artist and album level."""
    entries = flatten_playlists(read_table(spark, sf_dir, "playlist_updates"))
    items = stack_entities(entries, ["update_no", "pid", "pos"])
    return items.select("update_no", "pid", "entity", "pos", "item_uri", "item_name")


UPDATE_ENTRIES_SQL = """
SELECT update_no, pid, unnest(['track', 'artist', 'album']) AS entity, t.pos AS pos,
       unnest([t.track_uri, t.artist_uri, t.album_uri]) AS item_uri,
       unnest([t.track_name, t.artist_name, t.album_name]) AS item_name
FROM (SELECT update_no, pid, unnest(tracks) AS t FROM playlist_updates)"""


def archive_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the artist URI and name from the archive, keeping one row per track entry."""
    return select_entity(
        read_table(spark, sf_dir, "playlist_tracks"), "artist", ["pid", "pos"]
    )


ARCHIVE_ARTISTS_SQL = "SELECT pid, pos, artist_uri AS item_uri, artist_name AS item_name FROM playlist_tracks"


def whole_challenge_playlists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the seed and held-out entries to reconstruct the full challenge playlists."""
    seed_entries = flatten_playlists(read_table(spark, sf_dir, "challenge_playlists"))
    holdout_entries = read_table(spark, sf_dir, "withheld_tracks")
    return union_batches(
        seed_entries.selectExpr(*holdout_entries.columns, "true AS is_shown"),
        holdout_entries.selectExpr("*", "false AS is_shown"),
    )


WHOLE_CHALLENGE_PLAYLISTS_SQL = """
SELECT pid, t.pos AS pos, t.track_uri AS track_uri, true AS is_shown
FROM (SELECT pid, unnest(tracks) AS t FROM challenge_playlists)
UNION ALL SELECT pid, pos, track_uri, false FROM withheld_tracks"""


def artist_group_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows and distinct (album, track) pairs per artist, over rows with ``pos >= 0``."""
    entries = read_table(spark, sf_dir, "playlist_tracks")
    return group_stats(entries, ["album_uri", "track_uri"], ["artist_uri"], "pos >= 0")


ARTIST_GROUP_STATS_SQL = """
SELECT artist_uri, count(*) AS n_rows, count(DISTINCT [album_uri, track_uri]) AS n_distinct
FROM playlist_tracks WHERE pos >= 0 GROUP BY artist_uri"""


def vocabularies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every track, artist and album a dense id by descending frequency, starting at 0."""
    corpora = load_archive_corpora(spark, sf_dir, ordered=False)
    return union_per_entity(lambda entity: corpora[entity].vocabulary.table)


VOCABULARIES_SQL = sql.build_statement(
    sql.ALL_MODELS, "SELECT entity, uri AS item_uri, id AS item_id, freq FROM ids"
)


def dictionaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every distinct combination of URI, name and id for tracks, artists and albums."""
    corpora = load_archive_corpora(spark, sf_dir, ordered=False)
    return union_per_entity(lambda entity: corpora[entity].dictionary().drop("n_rows"))


DICTIONARIES_SQL = sql.build_statement(
    sql.ALL_MODELS,
    "SELECT DISTINCT entity, uri AS item_uri, title AS item_name, id AS item_id FROM encoded",
)


def encoded_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the track, artist and album URIs of every archive row with their ids."""
    entries = read_table(spark, sf_dir, "playlist_tracks").select(
        "pid", "pos", *map(uri_column, ENTITIES)
    )
    is_cheap_to_rescan = True
    # Join the smallest vocabulary first: after a broadcast join, the rows are still cheap to rescan.
    corpora = load_archive_corpora(spark, sf_dir, ordered=False).values()
    for corpus in sorted(corpora, key=lambda corpus: corpus.vocabulary.n_rows):
        uri_col = uri_column(corpus.entity)
        entries = encode_items(
            entries,
            corpus.vocabulary,
            uri_col,
            f"{corpus.entity}_id",
            stored=is_cheap_to_rescan,
        ).drop(uri_col)
        is_cheap_to_rescan &= fits_broadcast(corpus.vocabulary)
    return entries.select("pid", "pos", *(f"{entity}_id" for entity in ENTITIES))


ENCODED_ARCHIVE_SQL = sql.build_statement(
    sql.ALL_MODELS,
    """SELECT pid, pos,
              (SELECT id FROM ids WHERE entity = 'track' AND uri = track_uri) AS track_id,
              (SELECT id FROM ids WHERE entity = 'artist' AND uri = artist_uri) AS artist_id,
              (SELECT id FROM ids WHERE entity = 'album' AND uri = album_uri) AS album_id
       FROM entries""",
)


def archive_lookup_maps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the four lookup maps for the archive's tracks, artists and albums."""
    corpora = load_archive_corpora(spark, sf_dir, ordered=False)
    return union_per_entity(
        lambda entity: build_lookup_maps(
            corpora[entity].dictionary(), corpora[entity].vocabulary
        )
    )


ARCHIVE_LOOKUP_MAPS_SQL = sql.build_statement(sql.ALL_MODELS, sql.LOOKUP_MAPS)


def saved_track_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the archive's track lookup maps as JSON and read them back."""
    store = build_archive_store(spark, sf_dir, save_lookups, ordered=False)
    return union_per_entity(lambda entity: read_lookups(store, entity), ["track"])


SAVED_TRACK_LOOKUPS_SQL = sql.build_statement(sql.TRACK_MODEL, sql.LOOKUP_MAPS)


def seed_title_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve challenge entries to track ids by URI, falling back to title if the URI has no match."""
    corpus = archive(spark, sf_dir, ordered=False)
    seed_entries = flatten_playlists(read_table(spark, sf_dir, "challenge_playlists"))
    items = select_entity(seed_entries, "track", ["pid", "pos"])
    resolved = resolve_items(items, corpus.vocabulary, corpus.dictionary())
    return resolved.selectExpr("pid", "pos", "item_id AS track_id", "matched_by")


SEED_TITLE_LOOKUP_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.challenge(),
    """SELECT pid, pos, coalesce(id, title_id) AS track_id,
              CASE WHEN id IS NOT NULL THEN 'uri' WHEN title_id IS NOT NULL THEN 'title'
                   ELSE 'none' END AS matched_by
       FROM shown
       LEFT JOIN (SELECT title, max(id) AS title_id FROM encoded GROUP BY title) USING (title)""",
)


def shared_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find title collisions and count the rows that a title lookup would resolve to the wrong id."""
    corpora = load_archive_corpora(spark, sf_dir, ordered=False)
    return union_per_entity(
        lambda entity: find_title_collisions(corpora[entity].dictionary())
    )


SHARED_TITLES_SQL = sql.build_statement(
    sql.ALL_MODELS,
    """SELECT entity, title AS item_name, count(DISTINCT uri) AS n_uris, mapped_id,
              min(id) AS popular_id, count(*) FILTER (id != mapped_id) AS n_misled
       FROM (SELECT *, max(id) OVER (PARTITION BY entity, title) AS mapped_id FROM encoded)
       WHERE title IS NOT NULL GROUP BY ALL HAVING n_uris > 1""",
)


def archive_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each entity's model size and the fraction of rows covered by the popular-item pool."""
    corpora = load_archive_corpora(spark, sf_dir)
    return union_per_entity(lambda entity: corpus_stats(corpora[entity]))


ARCHIVE_STATS_SQL = sql.build_statement(
    sql.ALL_MODELS,
    """SELECT level AS entity,
              (SELECT count(*) FROM encoded WHERE entity = level) AS n_rows,
              (SELECT count(*) FROM ids WHERE entity = level) AS n_ids,
              (SELECT count(*) FROM ids WHERE entity = level AND freq = 1) AS n_singletons,
              (SELECT count(DISTINCT pid) FROM places WHERE entity = level) AS n_sequences,
              (SELECT count(*) FROM edges WHERE entity = level) AS n_edges,
              coalesce((SELECT sum(weight) FROM edges WHERE entity = level), 0)::BIGINT
                  AS total_weight,
              (SELECT avg((id < 1000)::INT) FROM encoded WHERE entity = level) AS pool_share
       FROM (SELECT unnest(['track', 'artist', 'album']) AS level)""",
)
