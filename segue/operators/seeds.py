"""Build and prepare requests: a unique ``request_id`` and ``seeds``, the playlist's item ids in order."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, sort_array, transform, xxhash64

from segue.functions.arrays import top_item_ids
from segue.operators.entries import uri_column
from segue.operators.vocabulary import encode_items
from segue.plans.partitioning import repartition_by_keys
from segue.plans.staging import SizedFrame

SHUFFLE_SEED = 42
SEEDS_PER_TASK = 256


def encode_requests(
    playlists: DataFrame, vocabulary: SizedFrame, entity: str = "track"
) -> DataFrame:
    """Convert playlists (a unique ``pid`` and nested ``tracks``) to requests, including empty playlists.

    ``seeds`` holds a playlist's ids, deduplicated and sorted on (position, id). ``shown`` holds its
    distinct ids, with or without a position. ``n_entries`` counts all its entries and ``n_unknown``
    those with an out-of-vocabulary URI. Each aggregation group is bounded by the size of its input row.
    """
    entries = playlists.selectExpr(
        "pid AS request_id", "posexplode_outer(tracks) AS (entry_no, entry)"
    ).selectExpr(
        "request_id", "entry_no", "entry.pos", f"entry.{uri_column(entity)} AS item_uri"
    )
    positioned_items = "collect_set(struct(pos, item_id)) FILTER (WHERE pos IS NOT NULL AND item_id >= 0)"
    return (
        encode_items(entries, vocabulary, on_unknown="null")
        .groupBy("request_id")
        .agg(
            expr(f"sort_array({positioned_items}).item_id AS seeds"),
            expr("collect_set(item_id) AS shown"),
            expr("int(count(entry_no)) AS n_entries"),
            expr("int(count(item_uri) - count(item_id)) AS n_unknown"),
        )
    )


def explode_distinct_seeds(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct seed ``src``, with the distinct seed count ``n_seeds``.

    Rows are repartitioned for a join with the matrix. Unless a request is very long, its rows share
    a partition, so that the join output can be partially aggregated before the next shuffle.
    """
    seeds = requests.selectExpr(
        "request_id", "array_distinct(seeds) AS seeds"
    ).selectExpr(
        "request_id", "posexplode(seeds) AS (nth, src)", "size(seeds) AS n_seeds"
    )
    return repartition_by_keys(
        seeds, "request_id", expr(f"nth DIV {SEEDS_PER_TASK}")
    ).drop("nth")


def select_seed_window(
    requests: DataFrame,
    window: Literal["recent", "head", "all"],
    size: int = 5,
    *extra_cols: str,
) -> DataFrame:
    """Return the seeds of one round: ``request_id``, 1-based ``seed_order``, ``src`` and ``extra_cols``.

    ``recent`` selects the last ``size`` seeds, newest first; ``head`` selects the first ``size``.
    """
    window_exprs = {
        "recent": f"slice(reverse(seeds), 1, {size})",
        "head": f"slice(seeds, 1, {size})",
        "all": "seeds",
    }
    if window not in window_exprs:
        raise ValueError(
            f"Unknown window {window!r}; choose from {', '.join(window_exprs)}"
        )
    exploded = requests.selectExpr(
        "request_id", *extra_cols, f"posexplode({window_exprs[window]}) AS (place, src)"
    )
    return exploded.selectExpr(
        "request_id", "place + 1 AS seed_order", "src", *extra_cols
    )


def popular_pool(
    requests: DataFrame, size: int, seed: int | None = SHUFFLE_SEED
) -> DataFrame:
    """Add ``pool``: the ids below ``size``, shuffled independently for each request.

    The order depends only on ``seed`` and ``request_id``, so it is deterministic across task retries.
    If ``seed`` is None, the pool is ordered by popularity.
    """
    return requests.withColumn(
        "pool", top_item_ids(size) if seed is None else _shuffled_indices(size, seed)
    )


def _shuffled_indices(size: int, seed: int) -> Column:
    # Pack each id into the low bits of its hash to sort primitives instead of structs.
    mask = (1 << size.bit_length()) - 1
    sort_keys = transform(
        top_item_ids(size),
        lambda item: xxhash64(lit(seed), "request_id", item)
        .bitwiseAND(~mask)
        .bitwiseOR(item),
    )
    return transform(
        sort_array(sort_keys), lambda key: key.bitwiseAND(mask).cast("int")
    )


def fill_cold_start_seeds(requests: DataFrame, n: int = 5) -> DataFrame:
    """Replace empty ``seeds`` with the first ``n`` items of the request's ``pool``."""
    return requests.withColumn(
        "seeds", expr(f"if(size(seeds) = 0, slice(pool, 1, {n}), seeds)")
    )
