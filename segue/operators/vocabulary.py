"""Dense integer ids ordered by frequency, and encoding and decoding between URIs and ids.

A vocabulary is a :class:`~segue.plans.staging.SizedFrame` of ``item_uri``, ``item_id`` and
``freq`` whose ``n_rows`` is exact. Ids are contiguous from 0, so ``id < n_rows`` checks whether an
id exists without a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, isnotnull

from segue.functions.arrays import collect_ids_in_order
from segue.plans.joins import fits_broadcast, lookup
from segue.plans.limits import BROADCAST_BYTES
from segue.plans.partitioning import repartition_and_join
from segue.plans.ranking import add_row_numbers_to_all
from segue.plans.staging import SizedFrame, as_scratch_table, stage

OnUnknown = Literal["error", "drop", "null"]


def build_vocabularies(df: DataFrame, columns: Sequence[str]) -> list[SizedFrame]:
    """Build one vocabulary per column from its non-null values, by descending frequency, then by value."""
    return _assign_ids_by_frequency([count_items(df, column) for column in columns])


def build_vocabulary(df: DataFrame, column: str = "item_uri") -> SizedFrame:
    """Assign ids to the non-null values of ``column`` by descending frequency, then by value."""
    return build_vocabularies(df, [column])[0]


def count_items(df: DataFrame, column: str) -> DataFrame:
    """Count the rows per non-null value of ``column``, returning ``item_uri`` and ``freq``."""
    items = df.selectExpr(f"`{column}` AS item_uri").where("item_uri IS NOT NULL")
    return items.groupBy("item_uri").agg(expr("count(*) AS freq"))


def assign_ids(
    counts: DataFrame, vocabulary: SizedFrame, n_items: int | None = None
) -> SizedFrame:
    """Add ``item_id`` to ``counts``. Known URIs keep their ids and new URIs get the next available ones.

    :param n_items: the full vocabulary size, if ``vocabulary`` is filtered to the URIs in ``counts``
    """
    encoded = stage(encode_items(counts, vocabulary, on_unknown="null"))
    unmatched = encoded.table.where("item_id IS NULL").drop("item_id")
    [new_items] = _assign_ids_by_frequency(
        [unmatched], first_id=n_items or vocabulary.n_rows
    )
    table = new_items.table.unionByName(encoded.table.where("item_id IS NOT NULL"))
    return SizedFrame(table, encoded.n_rows, encoded.n_bytes)


def _assign_ids_by_frequency(
    counts: Sequence[DataFrame], first_id: int = 0
) -> list[SizedFrame]:
    numbered = add_row_numbers_to_all(counts, [desc("freq"), "item_uri"], "place")
    return [
        frame.select("item_uri", f"int(place + {first_id}) AS item_id", "freq")
        for frame in numbered
    ]


def encode_items(
    df: DataFrame,
    vocabulary: SizedFrame,
    column: str = "item_uri",
    into: str = "item_id",
    on_unknown: OnUnknown = "error",
    *,
    stored: bool = False,
    fitted: bool = False,
) -> DataFrame:
    """Look up the id of the URI in ``column`` and add it as the column ``into``.

    For an out-of-vocabulary URI, ``on_unknown`` fails the job (``error``), drops the row (``drop``) or
    sets a null id (``null``). A null URI is never an error.

    If the vocabulary is too large to broadcast, only its head (the most frequent items) is broadcast.
    That resolves most rows, including all hot keys, map-side; only long-tail rows are shuffled.

    :param stored: whether ``df`` is a direct read of files or a checkpoint. If not, it is materialised
        before the head/tail split to avoid recomputing its lineage.
    :param fitted: whether the vocabulary was built from ``df``, so its tail has no hot keys. The
        partition count of the tail join then scales with the row count to keep tasks small.
    """
    fields = "item_uri", "item_id"
    return _map_columns(
        df, vocabulary, fields, {column: into}, on_unknown, stored, even_tail=fitted
    )


def decode_items(
    df: DataFrame,
    vocabulary: SizedFrame,
    column: str = "item_id",
    into: str = "item_uri",
    on_unknown: OnUnknown = "error",
    *,
    stored: bool = False,
) -> DataFrame:
    """Look up the URI of the id in ``column`` and add it as ``into``; see :func:`encode_items`."""
    return _map_columns(
        df, vocabulary, ("item_id", "item_uri"), {column: into}, on_unknown, stored
    )


def decode_edges(
    edges: DataFrame, vocabulary: SizedFrame, *, stored: bool = False
) -> DataFrame:
    """Add ``src_uri`` and ``dst_uri`` to a table with ``src`` and ``dst``; see :func:`encode_items`."""
    column_map = {"src": "src_uri", "dst": "dst_uri"}
    return _map_columns(
        edges,
        vocabulary,
        ("item_id", "item_uri"),
        column_map,
        "error",
        stored,
        even_tail=True,
    )


def _map_columns(
    df: DataFrame,
    vocabulary: SizedFrame,
    fields: tuple[str, str],
    column_map: Mapping[str, str],
    on_unknown: OnUnknown,
    stored: bool,
    even_tail: bool = False,
) -> DataFrame:
    """Join each input column of ``column_map`` on ``fields[0]`` and add ``fields[1]`` as its output column.

    :param even_tail: whether the tail is free of skew, so its join can be partitioned by row count.
        Otherwise partitioning is left to Spark, which can split skewed partitions.
    """
    if on_unknown not in ("error", "drop", "null"):
        raise ValueError(f"on_unknown must be error, drop or null, not {on_unknown!r}")
    head = _broadcastable_head(vocabulary)
    if head and not stored:
        df = as_scratch_table(df)
    n_rows = df.count() + vocabulary.n_rows if head and even_tail else 0
    for column, into in column_map.items():
        aliases = f"{fields[0]} AS {column}", f"{fields[1]} AS {into}"
        if head:
            first_tail_id = head.metrics["first_rare"]
            tail = vocabulary.table.where(f"item_id >= {first_tail_id}").selectExpr(
                *aliases
            )
            joined = df.join(broadcast(head.table.selectExpr(*aliases)), column, "left")
            # A predicate on the id alone is pushed down to the scan, which can then skip the other rows.
            tail_filter = (
                f"{column} >= {first_tail_id}"
                if fields[0] == "item_id"
                else f"{into} IS NULL"
            )
            is_tail = isnotnull(column) & expr(tail_filter)
            tail_rows = repartition_and_join(
                joined.where(is_tail).drop(into), tail, [column], "left", n_rows
            )
            df = joined.where(~is_tail).unionByName(tail_rows)
        else:
            df = lookup(df, vocabulary.select(*aliases), column, "left", stored=stored)
            stored = False
    for column, into in column_map.items():
        if on_unknown == "drop":
            df = df.where(f"{into} IS NOT NULL")
        elif on_unknown == "error":
            error_sql = (
                f"raise_error(concat('The vocabulary lacks the {column} ', {column}))"
            )
            validated_sql = (
                f"if({into} IS NULL AND {column} IS NOT NULL, {error_sql}, {into})"
            )
            df = df.withColumn(into, expr(validated_sql))
    return df


def _broadcastable_head(vocabulary: SizedFrame) -> SizedFrame | None:
    """Return the most frequent items (ids below the ``first_rare`` metric), sized to fit a broadcast.

    Return ``None`` if the whole vocabulary can be broadcast, or if the head cannot.
    """
    head_size = (
        vocabulary.n_rows
        * BROADCAST_BYTES.of(vocabulary.table)
        // (2 * vocabulary.n_bytes or 1)
    )
    if fits_broadcast(vocabulary) or head_size < 1:
        return None
    head = stage(
        vocabulary.table.where(f"item_id < {head_size}"),
        first_rare="coalesce(max(item_id) + 1, 0)",
    )
    return head if fits_broadcast(head) else None


def refit_map(old: SizedFrame, new: SizedFrame) -> DataFrame:
    """Map each ``item_uri`` to its ``old_id`` and ``new_id``, null where that vocabulary lacks the URI."""
    old_ids = old.table.selectExpr("item_uri", "item_id AS old_id")
    return old_ids.join(
        new.table.selectExpr("item_uri", "item_id AS new_id"), "item_uri", "full"
    )


def remap_id_lists(df: DataFrame, column: str, id_map: DataFrame) -> DataFrame:
    """Remap the id array ``column`` using a :func:`refit_map`. The other columns must form a unique key.

    Ids with no ``new_id`` are removed from the array and counted in ``n_dropped``.
    """
    keys = [name for name in df.columns if name != column]
    exploded = df.selectExpr(*keys, f"posexplode_outer({column}) AS (place, old_id)")
    return (
        lookup(exploded, id_map.select("old_id", "new_id").dropna(), "old_id", "left")
        .groupBy(keys)
        .agg(
            collect_ids_in_order("new_id", by="place").alias(column),
            expr("int(count(old_id) - count(new_id)) AS n_dropped"),
        )
    )
