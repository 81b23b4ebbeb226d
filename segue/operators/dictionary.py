"""Mappings between item ids, URIs and names: dictionaries, lookup maps and title matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segue.operators.entries import union_batches
from segue.operators.vocabulary import encode_items
from segue.plans.joins import lookup
from segue.plans.staging import SizedFrame

# The four lookup maps of an entity, named as <key>2<value>.
LOOKUP_KINDS = ("index2uri", "index2title", "uri2index", "title2index")


def build_item_dictionary(items: DataFrame, vocabulary: SizedFrame) -> DataFrame:
    """Return each distinct ``item_uri`` and ``item_name`` pair with its ``item_id`` and count ``n_rows``."""
    grouped = items.where("item_uri IS NOT NULL").groupBy("item_uri", "item_name")
    return encode_items(grouped.agg(expr("count(*) AS n_rows")), vocabulary)


def titles_by_id(dictionary: DataFrame) -> DataFrame:
    """Return the maximum ``item_name`` per ``item_id``, or null if the item has no name."""
    return dictionary.groupBy("item_id").agg(expr("max(item_name) AS item_name"))


def ids_by_title(dictionary: DataFrame) -> DataFrame:
    """Return the maximum ``item_id`` per non-null ``item_name``."""
    named_items = dictionary.where("item_name IS NOT NULL")
    return named_items.groupBy("item_name").agg(expr("max(item_id) AS item_id"))


def build_lookup_maps(dictionary: DataFrame, vocabulary: SizedFrame) -> DataFrame:
    """Return the four lookup maps as string columns ``kind``, ``map_key`` and ``map_value``."""
    titles = titles_by_id(dictionary.where("item_name IS NOT NULL"))

    def to_map_entries(
        kind: str, df: DataFrame, key_col: str, value_col: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{kind}' AS kind",
            f"string({key_col}) AS map_key",
            f"string({value_col}) AS map_value",
        )

    return union_batches(
        to_map_entries("index2uri", vocabulary.table, "item_id", "item_uri"),
        to_map_entries("index2title", titles, "item_id", "item_name"),
        to_map_entries("uri2index", vocabulary.table, "item_uri", "item_id"),
        to_map_entries("title2index", ids_by_title(dictionary), "item_name", "item_id"),
    )


def merge_maps(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two :func:`build_lookup_maps` results that use the same ids.

    Keeps the maximum value per key, and adds the value from ``existing`` as ``old_value``.
    """
    combined = existing.selectExpr("*", "map_value AS old_value").unionByName(
        updates, allowMissingColumns=True
    )
    # Ids are stored as strings, so compare their lengths first to get numeric ordering.
    max_value_sql = "max(struct(if(kind = 'title2index', length(map_value), 0), map_value)).map_value"
    return combined.groupBy("kind", "map_key").agg(
        expr(f"{max_value_sql} AS map_value"), expr("max(old_value) AS old_value")
    )


def decode_recommendations(
    recommendations: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Explode ``picks`` into one row per item, with ``rank``, ``item_uri`` and ``item_name``."""
    items = dictionary.groupBy("item_id", "item_uri").agg(
        expr("max(item_name) AS item_name")
    )
    exploded = recommendations.selectExpr(
        "* EXCEPT (picks)", "posexplode(picks) AS (place, item_id)"
    )
    return lookup(exploded, items, "item_id").selectExpr(
        "* EXCEPT (item_id, place)", "place + 1 AS rank"
    )


def find_title_collisions(dictionary: DataFrame) -> DataFrame:
    """Find names shared by multiple URIs, and count the rows the title map would resolve to the wrong id."""
    return (
        dictionary.where("item_name IS NOT NULL")
        .groupBy("item_name")
        .agg(
            expr("count(*) AS n_uris"),
            expr("max(item_id) AS mapped_id"),
            expr("min(item_id) AS popular_id"),
            expr("sum(n_rows) - max_by(n_rows, item_id) AS n_misled"),
        )
        .where("n_uris > 1")
    )


def resolve_items(
    items: DataFrame, vocabulary: SizedFrame, dictionary: DataFrame
) -> DataFrame:
    """Look up ``item_id`` by URI, falling back to title, and record the match type in ``matched_by``."""
    with_uri_ids = encode_items(items, vocabulary, into="uri_id", on_unknown="null")
    title_ids = ids_by_title(dictionary).withColumnRenamed("item_id", "title_id")
    return lookup(with_uri_ids, title_ids, "item_name", "left").selectExpr(
        *items.columns,
        "coalesce(uri_id, title_id) AS item_id",
        """CASE WHEN uri_id IS NOT NULL THEN 'uri'
                WHEN title_id IS NOT NULL THEN 'title'
                ELSE 'none' END AS matched_by""",
    )
