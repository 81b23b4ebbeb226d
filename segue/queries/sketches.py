"""Queries that approximate expensive aggregations within stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segue.jobs.training import merge_monthly_sketches
from segue.operators.cooccurrence import build_forward_pairs
from segue.operators.sketches import (
    estimate_artist_reach,
    find_heavy_hitter_edges,
    estimate_size_quantiles,
    estimate_vocabulary_growth,
)
from segue.plans.staging import new_scratch_path
from segue.queries.inputs import archive
from segue.sources.tables import read_table


def approx_vocabulary_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct track, artist and album counts by month from saved sketches."""
    entries = read_table(spark, sf_dir, "playlist_tracks")
    return estimate_vocabulary_growth(
        merge_monthly_sketches(entries, new_scratch_path(spark, "sketches"), "archive")
    )


def approx_artist_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct playlist and track counts for each artist."""
    return estimate_artist_reach(read_table(spark, sf_dir, "playlist_tracks"))


def approx_heavy_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the track transitions that account for at least 1/20000 of the total weight."""
    return find_heavy_hitter_edges(build_forward_pairs(archive(spark, sf_dir).places))


def approx_size_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of playlist length, track frequency, follower count and edge weight."""
    return estimate_size_quantiles(archive(spark, sf_dir))
