"""Queries that build and analyse the archive's co-occurrence matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segue.jobs.build import save_edges, save_vocabulary
from segue.operators.cooccurrence import (
    add_association_metrics,
    build_forward_pairs,
    item_degrees,
    to_undirected,
)
from segue.operators.dictionary import titles_by_id
from segue.operators.entries import union_per_entity
from segue.operators.neighbors import top_neighbors
from segue.operators.vocabulary import decode_edges
from segue.plans.joins import lookup
from segue.queries import sql_parts as sql
from segue.queries.inputs import archive, load_archive_corpora, build_archive_store
from segue.sources.matrix import SavedMatrix


def track_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair every track occurrence with up to four following tracks, weighted by distance."""
    pairs = build_forward_pairs(archive(spark, sf_dir).places)
    return pairs.selectExpr(
        "pid", "int(place) AS place", "distance", "src", "dst", "weight"
    )


TRACK_PAIRS_SQL = sql.build_statement(
    sql.TRACK_MODEL, "SELECT pid, place, distance, src, dst, weight FROM pairs"
)


def track_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the directed, distance-weighted track co-occurrence matrix."""
    return archive(spark, sf_dir).edges()


TRACK_COOCCURRENCE_SQL = sql.build_statement(
    sql.TRACK_MODEL, "SELECT src, dst, weight FROM edges"
)


def artist_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the artist co-occurrence matrix and decode its ids to URIs."""
    corpus = archive(spark, sf_dir, "artist")
    return decode_edges(corpus.edges(), corpus.vocabulary).select(
        "src_uri", "dst_uri", "weight"
    )


ARTIST_COOCCURRENCE_SQL = sql.build_statement(
    sql.ARCHIVE, sql.model("artist"), "SELECT src_uri, dst_uri, weight FROM edges"
)


def all_cooccurrences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and union the track, artist and album co-occurrence matrices."""
    corpora = load_archive_corpora(spark, sf_dir)
    return union_per_entity(lambda entity: corpora[entity].edges())


ALL_COOCCURRENCES_SQL = sql.build_statement(
    sql.ALL_MODELS, "SELECT entity, src, dst, weight FROM edges"
)


def saved_track_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the track matrix and vocabulary, read both back, and decode the edges to URIs."""
    matrix = SavedMatrix(
        build_archive_store(spark, sf_dir, save_vocabulary, save_edges)
    )
    edges = decode_edges(matrix.read_edges(), matrix.read_vocabulary(), stored=True)
    return edges.select("src_uri", "dst_uri", "weight")


SAVED_TRACK_MATRIX_SQL = sql.build_statement(
    sql.TRACK_MODEL, "SELECT src_uri, dst_uri, weight FROM edges"
)


def strongest_followers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each track's top 100 out-neighbours by weight, ranked in recommendation order."""
    corpus = archive(spark, sf_dir)
    return top_neighbors(corpus.edges(), 100, corpus.most_edges()).select(
        "src", "rank", "dst", "weight"
    )


STRONGEST_FOLLOWERS_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.NEIGHBORS,
    "SELECT src, rank, dst, weight FROM neighbors WHERE rank <= 100",
)


def related_albums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each album's top ten related albums by undirected co-occurrence weight, with their titles."""
    corpus = archive(spark, sf_dir, "album")
    neighbors = decode_edges(
        top_neighbors(to_undirected(corpus.edges()), 10), corpus.vocabulary
    )
    titles = titles_by_id(corpus.dictionary()).toDF("dst", "related_name")
    return lookup(neighbors, titles, "dst").selectExpr(
        "src_uri AS album_uri",
        "rank",
        "dst_uri AS related_uri",
        "weight AS strength",
        "related_name",
    )


RELATED_ALBUMS_SQL = sql.build_statement(
    sql.ARCHIVE,
    sql.model("album"),
    """links AS (
        SELECT src_uri, dst_uri, dst, weight FROM edges
        UNION ALL SELECT dst_uri, src_uri, src, weight FROM edges)""",
    """SELECT src_uri AS album_uri,
              row_number() OVER (PARTITION BY src_uri ORDER BY sum(weight) DESC, dst)::INT AS rank,
              dst_uri AS related_uri, sum(weight)::BIGINT AS strength,
              (SELECT max(title) FROM items WHERE uri = dst_uri) AS related_name
       FROM links WHERE src_uri != dst_uri GROUP BY src_uri, dst_uri, dst QUALIFY rank <= 10""",
)


def track_association(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add transition probability and lift to the track matrix, to separate affinity from popularity."""
    return add_association_metrics(archive(spark, sf_dir).edges())


TRACK_ASSOCIATION_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    """SELECT src, dst, weight, weight / sum(weight) OVER (PARTITION BY src) AS probability,
              probability / (sum(weight) OVER (PARTITION BY dst) / sum(weight) OVER ()) AS lift
       FROM edges""",
)


def track_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each track's in-degree, out-degree and edge weight totals, to find hubs and sinks."""
    corpus = archive(spark, sf_dir)
    degrees = item_degrees(corpus.edges(), corpus.vocabulary)
    return degrees.withColumnsRenamed({"item_id": "track_id", "item_uri": "track_uri"})


TRACK_DEGREES_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    """SELECT id AS track_id, uri AS track_uri,
              (SELECT count(*) FROM edges WHERE src = id) AS out_degree,
              (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
              coalesce((SELECT sum(weight) FROM edges WHERE src = id), 0)::BIGINT AS out_weight,
              coalesce((SELECT sum(weight) FROM edges WHERE dst = id), 0)::BIGINT AS in_weight,
              coalesce((SELECT weight FROM edges WHERE src = id AND dst = id), 0) AS self_weight
       FROM ids""",
)
