"""Playlist entries: one row per playlist track, projected to track, artist or album level."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

ENTITIES = ("track", "artist", "album")


def uri_column(entity: str) -> str:
    """Return the name of the URI column for ``entity``."""
    if entity not in ENTITIES:
        raise ValueError(
            f"Unknown entity {entity!r}; choose from {', '.join(ENTITIES)}"
        )
    return f"{entity}_uri"


def flatten_playlists(playlists: DataFrame) -> DataFrame:
    """Explode ``tracks`` into one row per track, keeping the other columns. Empty playlists are dropped."""
    return playlists.selectExpr("* EXCEPT (tracks)", "inline(tracks)")


def flatten_slices(slices: DataFrame) -> DataFrame:
    """Explode ``playlists`` into one row per playlist entry, keeping the other columns."""
    return flatten_playlists(
        slices.selectExpr("* EXCEPT (playlists)", "inline(playlists)")
    )


def select_entity(
    entries: DataFrame, entity: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep_cols``, then the entity's URI and name as ``item_uri`` and ``item_name``."""
    return entries.selectExpr(
        *keep_cols, f"{uri_column(entity)} AS item_uri", f"{entity}_name AS item_name"
    )


def stack_entities(entries: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Like :func:`select_entity`, but unpivot all three entities in one pass and add an ``entity`` column."""
    stack_args = ", ".join(
        f"'{entity}', {entity}_uri, {entity}_name" for entity in ENTITIES
    )
    return entries.selectExpr(
        *keep_cols,
        f"stack({len(ENTITIES)}, {stack_args}) AS (entity, item_uri, item_name)",
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    if not batches:
        raise ValueError("There is no batch to concatenate")
    return reduce(DataFrame.unionByName, batches)


def union_per_entity(
    build_df: Callable[[str], DataFrame], entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Union ``build_df(entity)`` across entities, adding a leading ``entity`` column."""
    return union_batches(
        *(build_df(name).selectExpr(f"'{name}' AS entity", "*") for name in entities)
    )


def group_stats(
    df: DataFrame,
    distinct_cols: Sequence[str],
    group_cols: Sequence[str],
    condition: Column | str = "",
    distinct: bool = True,
) -> DataFrame:
    """Count the rows that match ``condition`` in each group, sorted by ``group_cols``.

    ``n_rows`` is the row count. With ``distinct``, ``n_distinct`` also counts distinct combinations
    of ``distinct_cols``, treating null as a regular value. Rows are pre-aggregated by combination,
    which spreads a skewed group across the cluster.
    """
    if isinstance(condition, Column) or condition:
        df = df.where(condition)
    if not distinct:
        return (
            df.groupBy(*group_cols)
            .agg(expr("count(*) AS n_rows"))
            .orderBy(*group_cols, "n_rows")
        )
    combination_counts = df.groupBy(*dict.fromkeys([*group_cols, *distinct_cols])).agg(
        expr("count(*) AS _n")
    )
    return (
        combination_counts.groupBy(*group_cols)
        .agg(expr("coalesce(sum(_n), 0) AS n_rows"), expr("count(*) AS n_distinct"))
        .orderBy(*group_cols, "n_rows")
    )
