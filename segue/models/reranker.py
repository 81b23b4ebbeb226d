"""Rerank playlist continuation candidates with a model trained on held-out tracks.

Playlists are split into two folds by the parity of their pid. Each fold is reranked by a model
trained on the other, so a playlist's own labels never leak into its ranking.

A playlist's candidates are shuffled and stored as a single row of compact count arrays. They are
exploded into feature rows only in the task that trains on or ranks them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    collect_list,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from segue.kernels.likeness import SIMILARITY_FEATURES, compute_similarity_features
from segue.kernels.turns import FROM_POOL
from segue.operators.blocks import RequestBlocks
from segue.operators.corpus import Corpus
from segue.operators.neighbors import prune_edges_by_source, top_neighbors
from segue.operators.recommender import recommend
from segue.plans.joins import broadcast_if_small
from segue.plans.limits import REQUEST_SEEDS
from segue.plans.partitioning import repartition_by_keys
from segue.plans.staging import SizedFrame, checkpoint, run_concurrently, stage

FOLDS = (0, 1)
FOLD_SQL = f"pmod(request_id, {len(FOLDS)})"

FEATURES = {
    "lateness": "ln(base_rank)",
    "popularity": "ln(freq)",
    "from_pool": "double(pooled)",
    "cold_popularity": "if(n_seeds = 0, ln(freq), 0)",
    "cold_lateness": "if(n_seeds = 0, ln(base_rank), 0)",
    "is_cold": "double(n_seeds = 0)",
    "playlist_size": "ln(1 + n_seeds)",
    "affinity": "ln(1 + affinity)",
    "agreement": "sqrt(n_linked / (1 + n_seeds))",
    "artist_share": "sqrt(n_same_artist / (1 + n_seeds))",
    "album_share": "sqrt(n_same_album / (1 + n_seeds))",
}


def build_candidate_features(
    corpus: Corpus, requests: DataFrame, edges_per_seed: int = 100
) -> DataFrame:
    """Return the candidates (``picks``) per ``request_id`` with the inputs for :func:`explode_candidates`.

    :param edges_per_seed: number of top edges per seed that count towards affinity. No candidate is dropped.
    """
    edges, tracks, staged_requests = run_concurrently(
        requests.sparkSession,
        lambda: checkpoint(corpus.edges()),
        lambda: stage(_track_metadata(corpus)),
        lambda: stage(
            requests.selectExpr(
                "request_id", "seeds", "size(array_distinct(seeds)) AS n_shown"
            ),
            n_seeds="coalesce(sum(n_shown), 0)",
        ),
    )
    recommendations = recommend(staged_requests.table, edges, corpus.vocabulary.n_rows)
    # Split long requests into chunks of seeds, which are processed in different blocks.
    chunk_size = REQUEST_SEEDS.of(requests)
    chunk_starts_sql = (
        f"explode(sequence(1, greatest(n_shown, 1), {chunk_size})) AS start"
    )
    chunks = stage(
        recommendations.selectExpr("*", chunk_starts_sql).selectExpr(
            "request_id AS owner",
            "xxhash64(request_id, start) AS request_id",
            "n_shown AS n_seeds",
            f"slice(array_distinct(seeds), start, least(n_shown, {chunk_size})) AS seeds",
            "picks",
            f"transform(via, seed -> seed = {FROM_POOL}) AS pooled",
        ),
        n_ids=f"coalesce(sum(size(picks) + {edges_per_seed}L * size(seeds)), 0)",
    )
    seeds = staged_requests.table.selectExpr("explode(seeds) AS src")
    top_edges = top_neighbors(
        prune_edges_by_source(edges, seeds, staged_requests.metrics["n_seeds"]),
        edges_per_seed,
    )
    chunk_features = _compute_block_features(
        RequestBlocks.of(chunks.table, chunks.metrics["n_ids"]), tracks, top_edges
    )
    by_request = chunk_features.groupBy(expr("owner AS request_id")).agg(
        collect_list(struct(*chunk_features.drop("owner").columns)).alias("shares")
    )
    summed_columns = (
        f"aggregate(slice(shares.{name}, 2, size(shares)), shares[0].{name}, "
        f"(total, more) -> zip_with(total, more, (a, b) -> a + b)) AS {name}"
        for name in SIMILARITY_FEATURES
    )
    shared_columns = (
        f"shares[0].{name} AS {name}" for name in ("n_seeds", "picks", "pooled", "freq")
    )
    return by_request.selectExpr("request_id", *shared_columns, *summed_columns)


def _compute_block_features(
    blocks: RequestBlocks, tracks: SizedFrame, top_edges: DataFrame
) -> DataFrame:
    """Apply :func:`compute_similarity_features` to each block.

    A track's metadata and edges are shuffled once to each block that needs them.
    """
    adjacency = top_edges.groupBy(expr("src AS item_id")).agg(
        expr("collect_list(struct(dst, weight)) AS links")
    )
    block_items = (
        blocks.requests.selectExpr(
            "*", "posexplode(concat(seeds, picks)) AS (nth, item_id)"
        )
        .groupBy("block", "item_id")
        .agg(expr("bool_or(nth < size(seeds)) AS is_seed"))
        .join(broadcast_if_small(tracks), "item_id")
        .join(adjacency.hint("merge"), "item_id", "left")
        .selectExpr(
            "* EXCEPT (is_seed, links)",
            "if(is_seed, links.dst, NULL) AS followers",
            "if(is_seed, links.weight, NULL) AS weights",
        )
    )
    passthrough_ddl = (
        blocks.requests.drop("request_id", "block", "seeds").schema.toNullable().toDDL()
    )
    counts_ddl = ", ".join(
        f"{name} array<bigint>" for name in ("freq", *SIMILARITY_FEATURES)
    )
    return blocks.apply(
        block_items,
        lambda requests, items: compute_similarity_features(requests, items),
        f"{passthrough_ddl}, {counts_ddl}",
    )


def explode_candidates(candidates: DataFrame) -> DataFrame:
    """Return ``request_id``, ``item_id``, ``base_rank``, ``FEATURES`` and ``label`` per labelled candidate.

    The label is 1 for a held-out track and 0 otherwise, or null if the playlist has no held-out tracks.
    """
    exploded = candidates.selectExpr(
        "*", "posexplode(picks) AS (place, item_id)"
    ).selectExpr(
        "request_id",
        "item_id",
        "n_seeds",
        "place + 1 AS base_rank",
        "double(array_contains(hits, item_id)) AS label",
        *(
            f"{name}[place] AS {name}"
            for name in ("pooled", "freq", *SIMILARITY_FEATURES)
        ),
    )
    features = (f"{sql} AS {name}" for name, sql in FEATURES.items())
    return exploded.selectExpr("request_id", "item_id", "base_rank", *features, "label")


def label_candidates(candidates: DataFrame, targets: DataFrame) -> SizedFrame:
    """Add ``hits``: the candidates that were held out, or null if the playlist has no held-out tracks."""
    held_out = targets.groupBy(expr("pid AS request_id")).agg(
        expr("collect_list(item_id) AS withheld")
    )
    labelled = candidates.join(held_out, "request_id", "left").selectExpr(
        "* EXCEPT (withheld)", "array_intersect(withheld, picks) AS hits"
    )

    def hit_rate_sql(fold: int) -> str:
        condition = f"{FOLD_SQL} = {fold} AND hits IS NOT NULL"
        return f"try_divide(sum(if({condition}, size(hits), 0)), sum(if({condition}, size(picks), 0)))"

    hit_rates = {f"hit_rate_{fold}": hit_rate_sql(fold) for fold in FOLDS}
    return stage(labelled, n_picks="coalesce(sum(size(picks)), 0)", **hit_rates)


def train_rerankers(labelled: SizedFrame) -> dict[int, LogisticRegressionModel]:
    """Train each fold's model on the other fold, skipping it unless that fold has both label classes."""

    def train(training_fold: int) -> LogisticRegressionModel | None:
        if not 0 < (labelled.metrics[f"hit_rate_{training_fold}"] or 0) < 1:
            return None
        rows = explode_candidates(
            labelled.table.where(f"hits IS NOT NULL AND {FOLD_SQL} = {training_fold}")
        )
        examples = rows.select(
            "label", array_to_vector(array(*FEATURES)).alias("features")
        )
        return LogisticRegression(maxIter=20, regParam=1e-4, tol=1e-4).fit(examples)

    models = run_concurrently(
        labelled.table.sparkSession,
        *(lambda fold=fold: train(1 - fold) for fold in FOLDS),
    )
    return {fold: model for fold, model in zip(FOLDS, models) if model is not None}


def rerank(
    labelled: SizedFrame, models: Mapping[int, LogisticRegressionModel]
) -> DataFrame:
    """Return :func:`explode_candidates` rows with their new ``rank``. Folds without a model keep their order."""
    score = lit(0.0)
    for fold, model in models.items():
        # Round the coefficients, since their last digits depend on task completion order.
        terms = [
            f"{weight:.5f}D * {name}"
            for weight, name in zip(model.coefficients, FEATURES)
        ]
        score = when(expr(f"{FOLD_SQL} = {fold}"), expr(" + ".join(terms))).otherwise(
            score
        )
    rank_window = Window.partitionBy("request_id").orderBy(score.desc(), "base_rank")
    candidates = repartition_by_keys(
        labelled.table, "request_id", n_rows=labelled.metrics["n_picks"]
    )
    return explode_candidates(candidates).withColumn(
        "rank", row_number().over(rank_window)
    )


def _track_metadata(corpus: Corpus) -> DataFrame:
    """Return ``item_id``, ``freq`` and hashes of each track's most frequent ``artist`` and ``album`` pair."""
    artist_albums = (
        corpus.entries.where("track_uri IS NOT NULL")
        .groupBy(
            expr("track_uri AS item_uri"),
            expr("xxhash64(coalesce(artist_uri, track_uri)) AS artist"),
            expr("xxhash64(coalesce(album_uri, track_uri)) AS album"),
        )
        .count()
        .groupBy("item_uri")
        .agg(expr("max(struct(count, artist, album)) AS usual"))
    )
    return corpus.vocabulary.table.join(artist_albums, "item_uri").select(
        "item_id", "freq", "usual.artist", "usual.album"
    )
