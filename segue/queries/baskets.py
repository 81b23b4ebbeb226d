"""Market basket queries on track co-occurrence in playlists, regardless of position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segue.functions.id_lists import join_ids
from segue.operators.baskets import mine_association_rules, find_similar_items
from segue.operators.vocabulary import decode_edges
from segue.queries import sql_parts as sql
from segue.queries.inputs import archive


def approx_similar_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find track pairs whose playlist sets have a Jaccard similarity of at least 0.4; may miss a few."""
    corpus = archive(spark, sf_dir, ordered=False)
    return decode_edges(
        find_similar_items(corpus.members()), corpus.vocabulary
    ).selectExpr(
        "least(src_uri, dst_uri) AS uri_a",
        "greatest(src_uri, dst_uri) AS uri_b",
        "n_shared",
        "jaccard",
    )


def track_association_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules from playlists, with one or two antecedent tracks and one consequent."""
    rules = mine_association_rules(archive(spark, sf_dir, ordered=False).members())
    formatted = rules.withColumn("given", join_ids("given"))
    return formatted.withColumnsRenamed({"given": "given_ids", "item_id": "track_id"})


TRACK_ASSOCIATION_RULES_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    "held AS (SELECT DISTINCT pid, id FROM encoded)",
    "totals AS (SELECT count(DISTINCT pid) AS n_all, greatest(10, n_all / 500) AS support FROM held)",
    """ones AS (
        SELECT pid, id, count(*) OVER (PARTITION BY id) AS n FROM held, totals QUALIFY n >= support)""",
    """twos AS (
        SELECT pid, a.id AS low, b.id AS high, count(*) OVER (PARTITION BY a.id, b.id) AS n
        FROM ones a JOIN ones b USING (pid), totals WHERE a.id < b.id
        QUALIFY count(*) OVER (PARTITION BY a.id, b.id) >= support)""",
    """itemsets AS (
        SELECT DISTINCT [id] AS members, n FROM ones
        UNION ALL SELECT DISTINCT [low, high], n FROM twos
        UNION ALL SELECT [low, a.high, b.high], count(*) FROM twos a JOIN twos b USING (pid, low)
                  WHERE a.high < b.high GROUP BY low, a.high, b.high
                  HAVING count(*) >= (SELECT support FROM totals))""",
    """SELECT array_to_string(given.members, ',') AS given_ids, id AS track_id, whole.n AS n_playlists,
              whole.n / given.n AS confidence, confidence / (alone.n / n_all) AS lift
       FROM (SELECT *, unnest(members) AS id FROM itemsets) whole
       JOIN itemsets given ON given.members = [other FOR other IN whole.members IF other != id]
       JOIN itemsets alone ON alone.members = [id], totals
       WHERE confidence >= 0.5""",
)
