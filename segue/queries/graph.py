"""Queries that run graph algorithms on the archive's co-occurrence matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segue.graph.communities import detect_communities
from segue.graph.connectivity import connected_components, compute_hops_from_pool
from segue.graph.pagerank import pagerank
from segue.operators.cooccurrence import build_forward_pairs
from segue.operators.vocabulary import decode_items
from segue.queries import sql_parts as sql
from segue.queries.inputs import archive


def track_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank tracks by weighted PageRank, as an alternative to raw popularity for the fallback."""
    corpus = archive(spark, sf_dir)
    scores = decode_items(
        pagerank(corpus.edges(), corpus.vocabulary), corpus.vocabulary
    )
    return scores.selectExpr("item_id AS track_id", "item_uri AS track_uri", "score")


def graph_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the track graph. No recommendation path crosses components.

    Adjacent pairs are sufficient: tracks further apart in a playlist are connected transitively.
    """
    corpus = archive(spark, sf_dir)
    components = connected_components(
        build_forward_pairs(corpus.places, [1]), corpus.vocabulary
    )
    return components.toDF("track_id", "component_id", "component_size")


GRAPH_COMPONENTS_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    "links AS MATERIALIZED (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges)",
    """labels(id, least_id) USING KEY (id) AS (
        SELECT id, id FROM ids
        UNION ALL
        SELECT dst, min(changed.least_id)
        FROM labels changed JOIN links ON src = changed.id JOIN recurring.labels own ON own.id = dst
        WHERE changed.least_id < own.least_id GROUP BY dst)""",
    """SELECT id AS track_id, least_id AS component_id,
              count(*) OVER (PARTITION BY least_id) AS component_size
       FROM labels""",
)


def pool_reach_hops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each track's hop distance from the popular-item pool, or null if it is unreachable."""
    corpus = archive(spark, sf_dir)
    distances = compute_hops_from_pool(
        build_forward_pairs(corpus.places), corpus.vocabulary
    )
    return distances.toDF("track_id", "hops", "nearest_pool_id")


POOL_REACH_HOPS_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    "links AS MATERIALIZED (SELECT src, dst FROM edges)",
    """reached(id, hops, origin) USING KEY (id) AS (
        SELECT id, 0, id FROM ids WHERE id < 1000
        UNION ALL
        SELECT dst, min(hops) + 1, min(origin) FROM reached JOIN links ON src = id
        WHERE dst NOT IN (SELECT id FROM recurring.reached) GROUP BY dst)""",
    "SELECT id AS track_id, hops, origin AS nearest_pool_id FROM ids LEFT JOIN reached USING (id)",
)


def artist_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect communities in the artist co-occurrence graph."""
    corpus = archive(spark, sf_dir, "artist")
    communities = decode_items(
        detect_communities(corpus.edges(), corpus.vocabulary), corpus.vocabulary
    )
    return communities.selectExpr(
        "item_uri AS artist_uri", "item_id AS artist_id", "group_id AS community_id"
    )
