"""Streaming popularity aggregations over archive rows. Running counts are kept in Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from pyspark.sql.streaming import StreamingQuery

from segue.operators.entries import ENTITIES, uri_column
from segue.plans.ranking import top_per_group
from segue.sources.store import Commit, MergeOnReadTable, Store
from segue.streaming.runner import start_stream

POOL_DATASET = "popular_pool"
LATE_AFTER_HOURS = 168


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest counts per week and artist. Counts never decrease, so the maximum is the latest."""
    return counts.groupBy("week_start", "artist_uri").agg(
        expr("max(n_on_time) AS n_on_time"), expr("max(n_late) AS n_late")
    )


WEEKLY_ARTISTS = MergeOnReadTable(
    "weekly_artists",
    "week_start date, artist_uri string, n_on_time bigint, n_late bigint",
    _get_latest_counts,
)


def stream_pool(
    entries: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    size: int = 1000,
) -> StreamingQuery:
    """Maintain the ``size`` most frequent URIs per entity in ``popular_pool``.

    Counts never decrease, so an item can enter the pool only in a batch that updates its count. Each
    refresh therefore ranks only the saved pool and the updated counts, not the whole vocabulary.
    """
    stack_args = ", ".join(f"'{entity}', {uri_column(entity)}" for entity in ENTITIES)
    counts = (
        entries.selectExpr(
            f"stack({len(ENTITIES)}, {stack_args}) AS (entity, item_uri)"
        )
        .where("item_uri IS NOT NULL")
        .groupBy("entity", "item_uri")
        .agg(expr("count(*) AS freq"))
    )

    def refresh_pool(updated_counts: DataFrame, commit: Commit) -> None:
        candidates = (
            updated_counts.unionByName(read_pool(commit.store).drop("item_id"))
            .groupBy("entity", "item_uri")
            .agg(expr("max(freq) AS freq"))
        )
        pool = top_per_group(candidates, ["entity"], [desc("freq"), "item_uri"], size)
        ranked = pool.selectExpr("entity", "rank - 1 AS item_id", "item_uri", "freq")
        ranked.write.parquet(commit.replace(POOL_DATASET))

    return start_stream(counts, output, refresh_pool, trigger_interval)


def read_pool(store: Store) -> DataFrame:
    """Read the saved popularity pools for all entities."""
    return store.read(
        POOL_DATASET, "entity string, item_id int, item_uri string, freq bigint"
    )


def stream_weekly_counts(
    entries: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    late_after_hours: int = LATE_AFTER_HOURS,
) -> StreamingQuery:
    """Maintain ``WEEKLY_ARTISTS``, the number of additions per artist and week (starting Monday, UTC).

    Late-arriving rows are counted separately. No watermark is set, because it
    would drop them.
    """
    is_late = f"delivered_at > added_at + INTERVAL {late_after_hours} HOURS"
    counts = (
        entries.where("artist_uri IS NOT NULL AND added_at IS NOT NULL")
        .groupBy(expr("trunc(date(added_at), 'WEEK') AS week_start"), "artist_uri")
        .agg(
            expr(f"count_if(NOT {is_late}) AS n_on_time"),
            expr(f"count_if({is_late}) AS n_late"),
        )
    )
    return start_stream(
        counts,
        output,
        lambda batch, commit: WEEKLY_ARTISTS.merge(commit, batch),
        trigger_interval,
    )
