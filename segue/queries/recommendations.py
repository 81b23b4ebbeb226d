"""Queries that generate recommendations from the co-occurrence matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segue.kernels.turns import Rules
from segue.operators.alternatives import (
    recommend_by_hops,
    recommend_by_random_walk,
    recommend_by_summed_weights,
)
from segue.operators.cooccurrence import cooccurrence
from segue.operators.entries import uri_column
from segue.operators.purchases import purchase_sequences
from segue.operators.recommender import (
    continue_sequences,
    expand_round,
    ranked_picks,
    recommend,
)
from segue.operators.vocabulary import decode_items
from segue.plans.staging import SizedFrame
from segue.queries import sql_parts as sql
from segue.queries.inputs import archive, load_challenge_requests, load_line_requests
from segue.sources.tables import read_table


def _decode_recommendations(
    recs: DataFrame, vocabulary: SizedFrame, key_col: str, item_col: str
) -> DataFrame:
    decoded = decode_items(ranked_picks(recs), vocabulary, into=item_col)
    return decoded.selectExpr(f"request_id AS {key_col}", "rank", item_col)


def _recommend_for_challenge(
    spark: SparkSession, sf_dir: str, entity: str
) -> DataFrame:
    corpus = archive(spark, sf_dir, entity)
    requests = load_challenge_requests(spark, sf_dir, corpus).select(
        "request_id", "seeds"
    )
    recs = recommend(requests, corpus.edges(), corpus.vocabulary.n_rows)
    return _decode_recommendations(recs, corpus.vocabulary, "pid", uri_column(entity))


def _recommend_for_challenge_sql(entity: str) -> str:
    return sql.build_statement(
        sql.ARCHIVE,
        sql.model(entity),
        sql.challenge(entity),
        sql.build_round_robin_cte(500),
        f"SELECT request_id AS pid, rank, uri AS {entity}_uri FROM picks JOIN ids USING (id)",
    )


def recommend_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend 500 tracks for every challenge playlist, with a popularity fallback."""
    return _recommend_for_challenge(spark, sf_dir, "track")


RECOMMEND_TRACKS_SQL = _recommend_for_challenge_sql("track")


def recommend_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend 500 artists for every challenge playlist, from the artist matrix."""
    return _recommend_for_challenge(spark, sf_dir, "artist")


RECOMMEND_ARTISTS_SQL = _recommend_for_challenge_sql("artist")


def recommend_albums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend 500 albums for every challenge playlist, from the album matrix."""
    return _recommend_for_challenge(spark, sf_dir, "album")


RECOMMEND_ALBUMS_SQL = _recommend_for_challenge_sql("album")


def answered_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend 500 track ids for every valid request line."""
    corpus = archive(spark, sf_dir)
    requests = load_line_requests(spark, sf_dir)
    recs = ranked_picks(
        recommend(requests, corpus.edges(), corpus.vocabulary.n_rows), "pid"
    )
    return recs.selectExpr(
        "request_id AS line_no", "rank", "pid", "item_id AS track_id"
    )


ANSWERED_REQUESTS_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.REQUEST_LINES,
    sql.build_round_robin_cte(500),
    """SELECT request_id AS line_no, rank, pid, id AS track_id
       FROM picks JOIN requests USING (request_id)""",
)


def first_round_picks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand each challenge playlist's last five tracks once, returning recommendations with their seeds."""
    corpus = archive(spark, sf_dir)
    requests = load_challenge_requests(spark, sf_dir, corpus).select(
        "request_id", "seeds"
    )
    return expand_round(requests, corpus.edges()).selectExpr(
        "request_id AS pid", "rank", "dst AS track_id", "src AS seed_id", "weight"
    )


FIRST_ROUND_PICKS_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.challenge(),
    sql.build_round_robin_cte(500, single_round=True),
    """SELECT request_id AS pid, rank, dst AS track_id, src AS seed_id, weight
       FROM picks JOIN edges ON src = via AND dst = id""",
)


def continue_all_playlists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the next ten tracks for every playlist in the archive."""
    corpus = archive(spark, sf_dir)
    recs = continue_sequences(
        corpus.places.numbered(),
        corpus.edges(),
        corpus.vocabulary.n_rows,
        Rules(length=10),
    )
    return _decode_recommendations(recs, corpus.vocabulary, "pid", "track_uri")


CONTINUE_ALL_PLAYLISTS_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    "requests AS (SELECT pid AS request_id, list(id ORDER BY place) AS seeds FROM places GROUP BY pid)",
    sql.build_round_robin_cte(10),
    "SELECT request_id AS pid, rank, uri AS track_uri FROM picks JOIN ids USING (id)",
)


def next_parts_for_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend up to ten parts for each customer, based on purchase history."""
    sequences, vocabulary = purchase_sequences(
        read_table(spark, sf_dir, "orders"), read_table(spark, sf_dir, "lineitem")
    )
    rules = Rules(length=10, single_round=True)
    recs = continue_sequences(
        sequences.numbered(), cooccurrence(sequences), vocabulary.n_rows, rules
    )
    return _decode_recommendations(recs, vocabulary, "o_custkey", "l_partkey")


NEXT_PARTS_FOR_CUSTOMERS_SQL = sql.build_statement(
    """entries AS (
        SELECT o_custkey AS pid, l_partkey AS part_uri, NULL AS part_name,
               row_number() OVER (PARTITION BY o_custkey
                   ORDER BY o_orderdate, l_orderkey, l_linenumber, l_partkey) AS pos
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey
        WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL)""",
    sql.model("part"),
    "requests AS (SELECT pid AS request_id, list(id ORDER BY place) AS seeds FROM places GROUP BY pid)",
    sql.build_round_robin_cte(10, single_round=True),
    "SELECT request_id AS o_custkey, rank, uri AS l_partkey FROM picks JOIN ids USING (id)",
)


def recommend_summed_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend tracks for challenge playlists by summing the weights of each seed's top 100 edges."""
    corpus = archive(spark, sf_dir)
    recs = recommend_by_summed_weights(
        load_challenge_requests(spark, sf_dir, corpus), corpus.edges()
    )
    decoded = decode_items(recs, corpus.vocabulary, into="track_uri")
    return decoded.selectExpr("request_id AS pid", "rank", "track_uri", "score")


RECOMMEND_SUMMED_WEIGHTS_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.challenge(),
    sql.SEEDS,
    sql.NEIGHBORS,
    """scores AS (
        SELECT pid, dst, dst_uri, sum(weight)::BIGINT AS score
        FROM seeds JOIN neighbors USING (src) JOIN requests USING (request_id)
        WHERE rank <= 100 AND NOT list_contains(requests.seeds, dst) GROUP BY ALL)""",
    """SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY score DESC, dst)::INT AS rank,
              dst_uri AS track_uri, score
       FROM scores QUALIFY rank <= 500""",
)


def recommend_multi_hop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend tracks for challenge playlists breadth-first, using recommended tracks as new seeds."""
    corpus = archive(spark, sf_dir)
    requests = load_challenge_requests(spark, sf_dir, corpus)
    recs = recommend_by_hops(requests, corpus.edges(), n_edges=corpus.most_edges())
    return recs.toDF("pid", "rank", "track_id", "hop")


RECOMMEND_MULTI_HOP_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.challenge(),
    sql.NEIGHBORS,
    """steps(pid, seen, queue, n_picks, taken, hop) AS (
        SELECT pid, seeds, [{id: seed, hop: 0} FOR seed IN list_reverse(seeds)[:5]],
               0::BIGINT, []::INT[], 0
        FROM requests
        UNION ALL
        SELECT pid, list_concat(seen, fresh),
               list_concat(queue[2:], [{id: item, hop: queue[1].hop + 1} FOR item IN fresh]),
               n_picks + len(fresh), fresh, queue[1].hop + 1
        FROM (
            SELECT steps.*, list_filter(coalesce(followers, []), lambda item: item NOT IN seen)
                                [:least(5, 500 - n_picks)] AS fresh
            FROM steps LEFT JOIN lists ON src = queue[1].id
            WHERE len(queue) > 0 AND n_picks < 500))""",
    """SELECT pid, (n_picks - len(taken) + generate_subscripts(taken, 1))::INT AS rank,
              unnest(taken) AS track_id, hop
       FROM steps""",
)


def recommend_random_walk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend tracks for challenge playlists using a three-step random walk from their seeds."""
    corpus = archive(spark, sf_dir)
    recs = recommend_by_random_walk(
        load_challenge_requests(spark, sf_dir, corpus), corpus.edges()
    )
    return recs.selectExpr("request_id AS pid", "rank", "item_id AS track_id", "score")
