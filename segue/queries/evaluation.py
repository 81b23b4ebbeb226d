"""Queries that measure recommendation quality and bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from segue.operators.evaluation import (
    backtest_weights,
    encode_targets,
    recommend_popular,
    score_lists,
)
from segue.operators.predictions import latest_picks
from segue.operators.profiles import prediction_exposure
from segue.operators.recommender import recommend
from segue.queries import sql_parts as sql
from segue.queries.inputs import archive, load_challenge_requests
from segue.sources.tables import read_table

WEIGHT_SCHEMES = ((1,), (1, 1, 1, 1), (4, 3, 2, 1), (8, 7, 6, 5, 4, 3, 2, 1))

# Computes ranking metrics on ``ranked`` (method, pid, rank, id) for each of ``methods`` and every pid with targets.
_SCORES_CTE = """
targets AS (
    SELECT pid, id, count(*) OVER (PARTITION BY pid)::INT AS n_targets
    FROM (SELECT DISTINCT pid, track_uri AS uri FROM withheld_tracks WHERE track_uri IS NOT NULL)
    LEFT JOIN ids USING (uri)),
found AS (
    SELECT method, pid, n_targets,
           (SELECT min(rank) FROM ranked r WHERE (r.method, r.pid) = (m.method, t.pid) AND r.id = t.id)
               AS rank
    FROM targets t, methods m),
scores AS (
    SELECT method, pid, n_targets, count(rank)::INT AS n_hits, min(rank)::INT AS first_hit,
           count(*) FILTER (rank <= n_targets) / n_targets AS r_precision,
           coalesce(sum(1 / log2(rank + 1)), 0)
               / list_sum([1 / log2(i + 1) FOR i IN generate_series(1, least(n_targets, 500))]) AS ndcg
    FROM found GROUP BY method, pid, n_targets)"""


def score_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each playlist's latest stored predictions against its held-out tracks."""
    predictions = latest_picks(read_table(spark, sf_dir, "prediction_lines"))
    holdout_entries = read_table(spark, sf_dir, "withheld_tracks")
    targets = encode_targets(
        holdout_entries, archive(spark, sf_dir, ordered=False).vocabulary
    )
    return score_lists(predictions, targets).drop("recall")


SCORE_PREDICTIONS_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.USABLE_PREDICTIONS,
    "methods AS (SELECT 'stored' AS method)",
    """ranked AS (
        SELECT method, pid, generate_subscripts(picks[:500], 1) AS rank, unnest(picks[:500]) AS id
        FROM latest, methods)""",
    _SCORES_CTE,
    "SELECT * EXCLUDE (method) FROM scores",
)


def evaluate_recommender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the co-occurrence recommender and compare it with a popularity baseline, by seed count."""
    corpus = archive(spark, sf_dir)
    n_items = corpus.vocabulary.n_rows
    requests = load_challenge_requests(spark, sf_dir, corpus).selectExpr(
        "request_id", "request_id AS pid", "seeds", "size(seeds) AS own_seeds"
    )
    model_recs = recommend(requests, corpus.edges(), n_items).selectExpr(
        "*", "'cooccurrence' AS method"
    )
    baseline_recs = recommend_popular(requests, n_items).selectExpr(
        "*", "'popularity' AS method"
    )
    targets = encode_targets(
        read_table(spark, sf_dir, "withheld_tracks"), corpus.vocabulary
    )
    scores = score_lists(
        baseline_recs.unionByName(model_recs.drop("via")),
        targets,
        by=["method", "own_seeds"],
    )
    mean_metrics = [
        avg(metric).alias(metric) for metric in ("recall", "r_precision", "ndcg")
    ]
    return (
        scores.where("method IS NOT NULL")
        .groupBy("method", expr("own_seeds AS n_seeds"))
        .agg(expr("count(*) AS n_playlists"), *mean_metrics)
    )


EVALUATE_RECOMMENDER_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.challenge(),
    sql.build_round_robin_cte(500),
    "methods AS (SELECT unnest(['cooccurrence', 'popularity']) AS method)",
    """ranked AS (
        SELECT 'cooccurrence' AS method, request_id AS pid, rank, id FROM picks
        UNION ALL
        (SELECT 'popularity', pid, row_number() OVER (PARTITION BY pid ORDER BY id) AS rank, id
         FROM requests, ids WHERE NOT list_contains(seeds, id) QUALIFY rank <= 500))""",
    _SCORES_CTE,
    """SELECT method, len(seeds)::INT AS n_seeds, count(*) AS n_playlists,
              avg(n_hits / n_targets) AS recall, avg(r_precision) AS r_precision, avg(ndcg) AS ndcg
       FROM scores JOIN requests USING (pid) GROUP BY ALL""",
)


def window_weight_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare how well four weight schemes predict each playlist's held-out last track."""
    return backtest_weights(archive(spark, sf_dir).places, WEIGHT_SCHEMES)


WINDOW_WEIGHT_BACKTEST_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    f"schemes AS (SELECT unnest({[list(scheme) for scheme in WEIGHT_SCHEMES]}) AS weights)",
    "counted AS (SELECT *, max(place) OVER (PARTITION BY pid) - place AS to_end FROM places)",
    """cases AS (
        SELECT a.id AS src, b.id AS dst FROM counted a JOIN counted b USING (pid)
        WHERE a.to_end = 1 AND b.to_end = 0)""",
    """guesses AS (
        SELECT weights, a.id AS src, b.id AS dst, row_number() OVER (
            PARTITION BY weights, a.id ORDER BY sum(weights[distance]) DESC, b.id) AS rank
        FROM (SELECT *, generate_subscripts(weights, 1) AS distance FROM counted, schemes) a
        JOIN counted b ON b.pid = a.pid AND b.place = a.place + distance
        WHERE b.to_end > 0 AND a.id != b.id GROUP BY weights, a.id, b.id QUALIFY rank <= 10)""",
    """SELECT array_to_string(weights, ',') AS scheme, (SELECT count(*) FROM cases) AS n_cases,
              count(rank) AS n_hits,
              coalesce(sum(1 / rank), 0) / nullif((SELECT count(*) FROM cases), 0) AS mrr
       FROM schemes LEFT JOIN (FROM guesses JOIN cases USING (src, dst)) USING (weights)
       GROUP BY weights""",
)


def track_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure coverage and popularity bias by comparing each track's recommendation and archive frequency."""
    predictions = latest_picks(read_table(spark, sf_dir, "prediction_lines"))
    exposure = prediction_exposure(
        predictions, archive(spark, sf_dir, ordered=False).vocabulary
    )
    return exposure.withColumnRenamed("item_id", "track_id")


TRACK_EXPOSURE_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.USABLE_PREDICTIONS,
    """counts AS (
        SELECT id AS track_id, freq, count(DISTINCT pid) AS n_lists, min(rank)::INT AS best_rank
        FROM ids LEFT JOIN (SELECT pid, generate_subscripts(picks, 1) AS rank, unnest(picks) AS id
                            FROM latest) USING (id)
        GROUP BY ALL)""",
    """SELECT *, n_lists / nullif(sum(n_lists) OVER (), 0) / (freq / sum(freq) OVER ()) AS exposure
       FROM counts""",
)
