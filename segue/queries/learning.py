"""Queries that train a model on the archive and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segue.jobs.training import train_embeddings, train_factors, train_reranker
from segue.models.clusters import cluster_playlists
from segue.models.distance_weights import fit_distance_weights
from segue.operators.vocabulary import decode_items
from segue.plans.staging import new_scratch_path
from segue.queries.inputs import archive, load_challenge_requests
from segue.sources.tables import read_table


def track_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save track embeddings, so that nearby tracks in playlists get similar vectors."""
    embeddings = train_embeddings(
        archive(spark, sf_dir), new_scratch_path(spark, "embeddings")
    )
    return embeddings.toDF("track_uri", "track_id", "embedding")


def factor_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a latent factor model, then recommend 500 tracks per challenge playlist."""
    corpus = archive(spark, sf_dir, ordered=False)
    requests = load_challenge_requests(spark, sf_dir, corpus)
    recs = train_factors(corpus, requests, new_scratch_path(spark, "factors"))
    decoded = decode_items(recs, corpus.vocabulary, into="track_uri")
    return decoded.selectExpr("request_id AS pid", "rank", "track_uri")


def learned_reranker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a reranker on held-out tracks and reorder the recommendations by predicted relevance."""
    corpus = archive(spark, sf_dir)
    requests = load_challenge_requests(spark, sf_dir, corpus)
    holdout_entries = read_table(spark, sf_dir, "withheld_tracks")
    reranked = train_reranker(
        corpus, requests, holdout_entries, new_scratch_path(spark, "reranker")
    )
    ranks = reranked.selectExpr("request_id AS pid", "item_id", "base_rank", "rank")
    decoded = decode_items(ranks, corpus.vocabulary, into="track_uri")
    return decoded.select("pid", "track_uri", "base_rank", "rank")


def playlist_taste_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the archive's playlists into at most 20 clusters based on the artists they contain."""
    clusters = cluster_playlists(
        archive(spark, sf_dir, "artist", ordered=False).members()
    )
    return clusters.withColumnRenamed("n_items", "n_artists")


def learned_distance_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit weights for each co-occurrence distance and for popularity on the challenge playlists."""
    corpus = archive(spark, sf_dir)
    return fit_distance_weights(corpus, load_challenge_requests(spark, sf_dir, corpus))
