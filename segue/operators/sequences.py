"""Playlists as ordered sequences of items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, expr, flatten

from segue.functions.arrays import collect_ids_in_order, collect_in_order
from segue.operators.entries import union_batches
from segue.plans.ranking import TASK_COLUMN, OrderedGroups, add_row_numbers
from segue.plans.staging import SizedFrame

ROWS_PER_SHARD = 1000
SHARD_LABEL = "pp.slice.%d-%d"
POSITIONS_PER_CHUNK = 10_000


def order_playlist_items(
    entries: DataFrame,
    item_cols: Sequence[str] = ("item_id",),
    keys: Sequence[str] = ("pid",),
    large: SizedFrame | None = None,
    n_rows: int = 0,
) -> OrderedGroups:
    """Deduplicate and order each playlist's entries by ``pos`` and item, dropping rows with nulls.

    ``item_cols`` identify an item and also break ties in ``pos``. The resulting positions are
    consecutive even if ``pos`` has gaps.
    """
    order_by = ["pos", *item_cols]
    columns = [*keys, *order_by]
    valid_entries = entries.select(columns).where(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )
    return OrderedGroups(
        valid_entries, keys, order_by, distinct=True, large=large, n_rows=n_rows
    )


def build_sequences(sequences: OrderedGroups) -> DataFrame:
    """Return one row per ``pid``, with its ordered ids in ``items``.

    Only exports need a whole sequence in one row. Long sequences are pre-aggregated into chunks, so
    the final task receives a few compact arrays instead of one row per position.
    """
    return union_batches(
        *(_collect_sequences(part) for part in sequences.numbered_parts())
    )


def _collect_sequences(sequence_rows: DataFrame) -> DataFrame:
    chunks = sequence_rows.groupBy(
        "pid", expr(f"place DIV {POSITIONS_PER_CHUNK} AS chunk_no")
    ).agg(
        collect_ids_in_order("item_id", by=f"place % {POSITIONS_PER_CHUNK}").alias(
            "chunk"
        )
    )
    items = flatten(collect_in_order("chunk", by="chunk_no"))
    return chunks.groupBy("pid").agg(items.alias("items"))


def assign_shards(pids: DataFrame, rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """Add ``shard``: sort by ``pid``, split every ``rows_per_shard`` rows and label shards by row range."""
    if rows_per_shard < 1:
        raise ValueError("A shard must hold at least one row")
    shard_start = f"row_no - row_no % {rows_per_shard}"
    return add_row_numbers(pids, ["pid"], "row_no").table.selectExpr(
        *pids.columns,
        f"format_string('{SHARD_LABEL}', {shard_start}, {shard_start} + {rows_per_shard - 1}) AS shard",
    )


def find_frequent_ngrams(
    sequences: OrderedGroups, longest: int = 5, min_playlists: int = 3
) -> DataFrame:
    """Find n-grams of 2 to ``longest`` ids that occur in at least ``min_playlists`` sequences.

    Returns ``run`` (the n-gram), ``n_playlists`` and ``n_occurrences``, which includes overlapping matches.
    """
    if longest < 2:
        raise ValueError("A run holds at least two items")
    slot_cols = [f"slot_{index}" for index in range(longest)]

    def count_per_playlist(windows: DataFrame) -> DataFrame:
        ngrams = windows.selectExpr(
            TASK_COLUMN,
            "pid",
            "item_id",
            "ahead",
            "posexplode(ahead) AS (last, last_id)",
        )
        tail_exprs = [
            f"if(last >= {i}, ahead[{i}], NULL) AS {slot}"
            for i, slot in enumerate(slot_cols[1:])
        ]
        return (
            ngrams.where("last_id IS NOT NULL")
            .selectExpr(TASK_COLUMN, "pid", f"item_id AS {slot_cols[0]}", *tail_exprs)
            .groupBy(TASK_COLUMN, "pid", *slot_cols)
            .agg(expr("1L AS n_playlists"), expr("count(*) AS n_occurrences"))
        )

    return (
        sequences.sum_ahead(
            "item_id",
            longest - 1,
            count_per_playlist,
            slot_cols,
            ["n_playlists", "n_occurrences"],
        )
        .where(f"n_playlists >= {min_playlists}")
        .select(
            array_compact(array(*slot_cols)).alias("run"),
            "n_playlists",
            "n_occurrences",
        )
    )
