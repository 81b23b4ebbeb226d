"""Queries for parsing requests, extracting their seeds and generating candidates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from segue.jobs.build import save_lookups
from segue.jobs.predict import REQUESTS, encode_challenge
from segue.jobs.requests import read_intake, ingest_requests
from segue.kernels.turns import Rules
from segue.operators.neighbors import join_seed_candidates, unseen_followers
from segue.operators.profiles import seed_coverage
from segue.operators.seeds import (
    fill_cold_start_seeds,
    explode_distinct_seeds,
    popular_pool,
    select_seed_window,
)
from segue.operators.vocabulary import count_items, decode_items
from segue.plans.staging import checkpoint, run_concurrently, new_scratch_path
from segue.queries import sql_parts as sql
from segue.queries.inputs import (
    archive,
    load_challenge_requests,
    load_line_requests,
    build_archive_store,
)
from segue.sources.id_csv import read_requests
from segue.sources.landing import (
    LANDING_CSV_LAYOUT,
    land_csv,
    land_csv_file,
    land_json,
    land_json_document,
    with_line_numbers,
)
from segue.sources.tables import read_table

# The first round picks at most this many tracks, which bounds the unseen followers needed per seed.
MAX_FIRST_ROUND_PICKS = Rules.window * Rules.batch
_CANDIDATE_COLUMNS = (
    "request_id AS pid",
    "seed_order",
    "src AS seed_id",
    "dst AS track_id",
    "weight",
)

_RECENT_SEEDS_CTE = """
recent AS (
    SELECT request_id, generate_subscripts(latest, 1)::INT AS seed_order, unnest(latest) AS src
    FROM (SELECT request_id, list_reverse(seeds)[:5] AS latest FROM requests))"""


def _get_pool_size(spark: SparkSession, sf_dir: str) -> int:
    n_tracks = count_items(
        read_table(spark, sf_dir, "playlist_tracks"), "track_uri"
    ).count()
    return min(Rules().pool_size, n_tracks)


def parsed_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read and validate the request CSV, parsing each line's ids into an ordered seed list."""
    lines = read_table(spark, sf_dir, "request_lines")
    parsed = read_requests(spark, land_csv(lines), LANDING_CSV_LAYOUT)
    return with_line_numbers(parsed, lines).select("line_no", "pid", "status", "seeds")


PARSED_REQUESTS_SQL = sql.build_statement(
    sql.REQUEST_LINES,
    """SELECT line_no, request_lines.pid,
              CASE WHEN seeds IS NULL THEN 'malformed' WHEN len(seeds) = 0 THEN 'cold'
                   ELSE 'seeded' END AS status, seeds
       FROM request_lines LEFT JOIN requests ON request_id = line_no""",
)


def challenge_seeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the challenge playlists as ordered seed ids, including empty playlists."""
    requests = load_challenge_requests(
        spark, sf_dir, archive(spark, sf_dir, ordered=False)
    )
    return requests.selectExpr("request_id AS pid", "seeds")


CHALLENGE_SEEDS_SQL = sql.build_statement(
    sql.TRACK_MODEL, sql.challenge(), "SELECT pid, seeds FROM requests"
)


def challenge_encode_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the challenge JSON as a request CSV using the saved lookup, and read it back."""
    challenge_path, lookup_store = run_concurrently(
        spark,
        lambda: land_json(read_table(spark, sf_dir, "challenge_playlists")),
        lambda: build_archive_store(
            spark, sf_dir, partial(save_lookups, kinds=["uri2index"]), ordered=False
        ),
    )
    output_path = new_scratch_path(spark, "requests")
    store = encode_challenge(
        spark, challenge_path, lookup_store.path, output_path, json_lines=True
    )
    return read_requests(spark, store.require(REQUESTS)).selectExpr(
        "pid", "coalesce(track_ids, '') AS track_ids", "size(seeds) AS n_seeds"
    )


CHALLENGE_ENCODE_JOB_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.challenge(),
    """SELECT pid, coalesce(array_to_string(seeds, ','), '') AS track_ids, len(seeds)::INT AS n_seeds
       FROM requests""",
)


def request_intake_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest one request CSV and one challenge document into a requests table, parallelizing each read."""
    requests_path, challenge_path, lookup_store = run_concurrently(
        spark,
        lambda: land_csv_file(read_table(spark, sf_dir, "request_lines")),
        lambda: land_json_document(read_table(spark, sf_dir, "challenge_playlists")),
        lambda: build_archive_store(
            spark, sf_dir, partial(save_lookups, kinds=["uri2index"]), ordered=False
        ),
    )
    output_path = new_scratch_path(spark, "intake")
    return read_intake(
        ingest_requests(
            spark, requests_path, challenge_path, lookup_store.path, output_path
        )
    )


REQUEST_INTAKE_JOB_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.challenge(),
    f"""SELECT 'request' AS source, row_number() OVER (ORDER BY line_no) - 1 AS record_no, pid,
               coalesce(remark, '') AS label, if(coalesce(track_ids, '') = '', [], {sql.ID_LIST}) AS seeds
        FROM request_lines
        UNION ALL
        SELECT 'challenge', row_number() OVER (ORDER BY pid) - 1, pid, coalesce(title, ''), seeds
        FROM challenge_playlists JOIN requests USING (pid)""",
)


def recent_seeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request line's first-round seeds: the last five, in reverse order."""
    return select_seed_window(load_line_requests(spark, sf_dir), "recent").toDF(
        "line_no", "seed_order", "seed_id"
    )


RECENT_SEEDS_SQL = sql.build_statement(
    sql.REQUEST_LINES,
    _RECENT_SEEDS_CTE,
    "SELECT request_id AS line_no, seed_order, src AS seed_id FROM recent",
)


def decoded_seeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the seed ids of valid request lines to URIs; unknown ids map to null."""
    seeds = select_seed_window(load_line_requests(spark, sf_dir), "all").toDF(
        "line_no", "seed_no", "track_id"
    )
    vocabulary = archive(spark, sf_dir, ordered=False).vocabulary
    decoded = decode_items(
        seeds, vocabulary, "track_id", "track_uri", on_unknown="null"
    )
    return decoded.select("line_no", "seed_no", "track_id", "track_uri")


DECODED_SEEDS_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.REQUEST_LINES,
    """SELECT request_id AS line_no, seed_no, id AS track_id, uri AS track_uri
       FROM (SELECT request_id, generate_subscripts(seeds, 1)::INT AS seed_no, unnest(seeds) AS id
             FROM requests)
       LEFT JOIN ids USING (id)""",
)


def shuffled_pools(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible random permutation of the 1000 most popular tracks for each request line."""
    requests_with_pool = popular_pool(
        load_line_requests(spark, sf_dir), _get_pool_size(spark, sf_dir)
    )
    return requests_with_pool.selectExpr("request_id AS line_no", "pid", "pool")


def cold_start_draws(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample five seeds for each empty request line from its own permutation of the popular tracks."""
    empty_requests = load_line_requests(spark, sf_dir).where("size(seeds) = 0")
    seeded_requests = fill_cold_start_seeds(
        popular_pool(empty_requests, _get_pool_size(spark, sf_dir))
    )
    sampled_seeds = seeded_requests.selectExpr(
        "request_id", "pid", "posexplode(seeds) AS (place, track_id)"
    )
    return sampled_seeds.selectExpr(
        "request_id AS line_no", "place + 1 AS seed_no", "pid", "track_id"
    )


def _select_recent_seeds(requests: DataFrame) -> DataFrame:
    with_seed_counts = requests.selectExpr(
        "*", "size(array_distinct(seeds)) AS n_seeds"
    )
    return select_seed_window(with_seed_counts, "recent", Rules.window, "n_seeds")


def recent_seed_edges(
    spark: SparkSession, sf_dir: str, top_k: int = MAX_FIRST_ROUND_PICKS
) -> DataFrame:
    """Return the highest-weight edges for each of a challenge playlist's last five tracks.

    :param top_k: base edge limit per track, increased by the playlist's distinct seed count
    """
    corpus = archive(spark, sf_dir)
    seed_window = _select_recent_seeds(load_challenge_requests(spark, sf_dir, corpus))
    return join_seed_candidates(seed_window, corpus.edges(), top_k).selectExpr(
        *_CANDIDATE_COLUMNS
    )


def _recent_edges_sql(condition: str, limit_expr: str) -> str:
    return sql.build_statement(
        sql.TRACK_MODEL,
        sql.challenge(),
        _RECENT_SEEDS_CTE,
        f"""SELECT request_id AS pid, seed_order, src AS seed_id, dst AS track_id, weight
            FROM edges JOIN recent USING (src) JOIN requests USING (request_id) WHERE {condition}
            QUALIFY row_number() OVER (
                PARTITION BY request_id, seed_order ORDER BY weight DESC, dst) <= {limit_expr}""",
    )


RECENT_SEED_EDGES_SQL = _recent_edges_sql(
    "true", f"{MAX_FIRST_ROUND_PICKS} + len(list_distinct(seeds))"
)


def unseen_recent_seed_edges(
    spark: SparkSession, sf_dir: str, top_k: int = MAX_FIRST_ROUND_PICKS
) -> DataFrame:
    """Return the ``top_k`` highest-weight edges to unseen tracks for each of a playlist's last five tracks.

    With the default ``top_k``, the result includes every first-round recommendation.
    """
    corpus = archive(spark, sf_dir)
    requests = checkpoint(load_challenge_requests(spark, sf_dir, corpus))
    candidates = unseen_followers(
        _select_recent_seeds(requests),
        explode_distinct_seeds(requests),
        corpus.edges(),
        top_k,
    )
    return candidates.selectExpr(*_CANDIDATE_COLUMNS)


UNSEEN_RECENT_SEED_EDGES_SQL = _recent_edges_sql(
    "NOT list_contains(seeds, dst)", f"{MAX_FIRST_ROUND_PICKS}"
)


def unseen_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each challenge seed's top five followers by weight, excluding tracks already in the playlist."""
    corpus = archive(spark, sf_dir)
    seeds = explode_distinct_seeds(load_challenge_requests(spark, sf_dir, corpus))
    return unseen_followers(seeds, seeds, corpus.edges(), 5).selectExpr(
        "request_id AS pid", "src AS seed_id", "rank", "dst AS track_id", "weight"
    )


UNSEEN_CANDIDATES_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.challenge(),
    sql.SEEDS,
    """SELECT pid, src AS seed_id,
              row_number() OVER (PARTITION BY pid, src ORDER BY weight DESC, dst)::INT AS rank,
              dst AS track_id, weight
       FROM seeds JOIN edges USING (src) JOIN requests USING (request_id)
       WHERE NOT list_contains(requests.seeds, dst) QUALIFY rank <= 5""",
)


def challenge_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the model's seed coverage and the candidate shortfall for each challenge playlist."""
    corpus = archive(spark, sf_dir)
    return seed_coverage(
        load_challenge_requests(spark, sf_dir, corpus), corpus.edges()
    ).selectExpr(
        "request_id AS pid",
        "n_entries",
        "n_unknown",
        "n_seeds",
        "n_dead_ends",
        "shortfall",
    )


CHALLENGE_COVERAGE_SQL = sql.build_statement(
    sql.TRACK_MODEL,
    sql.challenge(),
    sql.SEEDS,
    "supply AS (SELECT request_id, dst FROM seeds JOIN edges USING (src) EXCEPT FROM seeds)",
    """SELECT pid, coalesce(len(tracks), 0)::INT AS n_entries,
              (SELECT count(uri) - count(id) FROM shown WHERE pid = p.pid)::INT AS n_unknown,
              (SELECT count(*) FROM seeds WHERE request_id = pid)::INT AS n_seeds,
              (SELECT count(*) FROM seeds ANTI JOIN edges USING (src) WHERE request_id = pid)::INT
                  AS n_dead_ends,
              greatest(500 - (SELECT count(*) FROM supply WHERE request_id = pid), 0)::INT
                  AS shortfall
       FROM challenge_playlists p""",
)
