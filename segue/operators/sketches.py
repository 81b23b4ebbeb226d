"""Approximate aggregates from mergeable sketches, for metrics whose exact value needs a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit, percentile_approx

from segue.kernels.heavy_keys import summarise_heavy_hitters
from segue.operators.corpus import Corpus
from segue.operators.entries import stack_entities, union_batches
from segue.plans.staging import stage

# An HLL sketch with 2**14 registers has a standard error of 0.8%. It stays small at low cardinality.
SKETCH_BITS = 14


def _sketch_sql(column: str) -> str:
    """Return SQL for an HLL sketch of ``column``, hashed first because the library skips empty strings."""
    return (
        f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
    )


def monthly_sketches(entries: DataFrame) -> DataFrame:
    """Return ``n_rows`` and an HLL ``sketch`` of the delivered URIs per ``entity`` and ``month_start``."""
    items = stack_entities(
        entries, ["trunc(date(delivered_at), 'MONTH') AS month_start"]
    )
    return (
        items.where("item_uri IS NOT NULL")
        .groupBy("entity", "month_start")
        .agg(expr("count(*) AS n_rows"), expr(f"{_sketch_sql('item_uri')} AS sketch"))
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge several :func:`monthly_sketches` outputs into one row per entity and month."""
    return sketches.groupBy("entity", "month_start").agg(
        expr("sum(n_rows) AS n_rows"), expr("hll_union_agg(sketch) AS sketch")
    )


def estimate_vocabulary_growth(sketches: DataFrame) -> DataFrame:
    """Estimate ``distinct_in_month`` and ``distinct_so_far`` from :func:`monthly_sketches` alone."""
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY entity ORDER BY month_start)"
    )
    return sketches.selectExpr(
        "entity",
        "month_start",
        "n_rows",
        "hll_sketch_estimate(sketch) AS distinct_in_month",
        f"hll_sketch_estimate({cumulative_sketch}) AS distinct_so_far",
    )


def estimate_artist_reach(entries: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and approximate ``n_playlists`` and ``n_tracks`` per artist in one shuffle."""
    return (
        entries.where("artist_uri IS NOT NULL")
        .groupBy("artist_uri")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"hll_sketch_estimate({_sketch_sql('pid')}) AS n_playlists"),
            expr(f"hll_sketch_estimate({_sketch_sql('track_uri')}) AS n_tracks"),
        )
    )


def find_heavy_hitter_edges(pairs: DataFrame, one_in: int = 20_000) -> DataFrame:
    """Find the edges with at least 1/``one_in`` of ``total_weight``, without building the matrix.

    Each task emits a bounded summary of its pairs. A reported ``weight`` underestimates the true
    weight by less than half the threshold, and no edge below half the threshold is reported.
    """
    capacity = 2 * one_in
    keyed = pairs.selectExpr(
        "shiftleft(bigint(src), 32) | dst AS key", "bigint(weight) AS weight"
    )
    summaries = keyed.mapInArrow(
        lambda batches: summarise_heavy_hitters(batches, capacity),
        "key bigint, weight bigint",
    )
    merged = stage(
        summaries.groupBy("key").agg(expr("sum(weight) AS weight")),
        total="coalesce(max(if(key IS NULL, weight, NULL)), 0)",
    )
    total_weight = merged.metrics["total"]
    return merged.table.where(
        f"key IS NOT NULL AND weight >= {-(-total_weight // capacity)}L"
    ).selectExpr(
        "int(shiftright(key, 32)) AS src",
        f"int(key & {2**32 - 1}L) AS dst",
        "weight",
        f"{total_weight}L AS total_weight",
    )


def estimate_size_quantiles(
    corpus: Corpus,
    permilles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of sequence length, item frequency, out-degree and edge weight.

    Each ``estimate`` is an observed value with a rank error of at most ``n / accuracy``.
    """
    edges = corpus.edges()
    measures = {
        "sequence_length": (corpus.places.numbered().groupBy("pid").count(), "count"),
        f"{corpus.entity}_freq": (corpus.vocabulary.table, "freq"),
        "out_degree": (edges.groupBy("src").count(), "count"),
        "edge_weight": (edges, "weight"),
    }
    values = union_batches(
        *(
            df.selectExpr(f"'{measure}' AS measure", f"{column} AS value")
            for measure, (df, column) in measures.items()
        )
    )
    estimates = percentile_approx(
        "value", [permille / 1000 for permille in permilles], accuracy
    )
    return (
        values.groupBy("measure")
        .agg(expr("count(*) AS n"), estimates.alias("estimates"))
        .selectExpr("measure", "n", "posexplode(estimates) AS (nth, estimate)")
        .select(
            "measure",
            get(lit(list(permilles)), "nth").alias("permille"),
            "n",
            "estimate",
        )
    )
