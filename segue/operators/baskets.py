"""Market basket analysis of playlists: item similarity and association rules, ignoring order.

The input, ``memberships``, has one row per distinct ``pid`` and ``item_id``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    collect_list,
    count,
    desc,
    expr,
    struct,
)

from segue.plans.joins import broadcast_if_small, lookup
from segue.plans.limits import GROUP_ROWS
from segue.plans.partitioning import repartition_by_keys
from segue.plans.ranking import OrderedGroups, add_row_numbers
from segue.plans.staging import SizedFrame, checkpoint, stage

HASHES_PER_BAND = 3

# Items in MinHash buckets above this size are paired by prefix filtering instead.
LARGE_BUCKET_SIZE = 32

# The 64-bit words of an item's bitmap. Each playlist that contains the item is hashed to one bit.
BITMAP_COLUMNS = ("bits_0", "bits_1")

# Baskets with more frequent items than this should be used to count candidate pairs, not to generate them.
LARGE_BASKET_SIZE = 256

_PAIR_COLUMNS = ("a.item_id AS src", "b.item_id AS dst", "a.n AS n_src", "b.n AS n_dst")


def find_similar_items(
    memberships: DataFrame,
    min_jaccard: float = 0.4,
    min_playlists: int = 5,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Return item pairs ``src`` < ``dst`` whose playlist sets meet the Jaccard similarity threshold.

    MinHash LSH generates candidates, with a false negative rate of about ``miss_rate`` at the
    threshold. Every candidate is then verified, so ``n_shared`` and ``jaccard`` are exact.
    """
    memberships = checkpoint(memberships)
    item_counts = (
        memberships.groupBy("item_id")
        .agg(expr("count(*) AS n"))
        .where(f"n >= {min_playlists}")
    )
    item_playlists = stage(lookup(memberships, item_counts, "item_id", stored=True))
    n_bands = math.ceil(-math.log(miss_rate) / min_jaccard**HASHES_PER_BAND)
    return (
        _count_shared_playlists(
            item_playlists,
            generate_candidate_pairs(
                item_playlists, n_bands, min_jaccard, min_playlists
            ),
        )
        .selectExpr(
            "src", "dst", "n_shared", "n_shared / (n_src + n_dst - n_shared) AS jaccard"
        )
        .where(f"jaccard >= {min_jaccard}D")
    )


def _count_shared_playlists(item_playlists: SizedFrame, pairs: DataFrame) -> DataFrame:
    """Add ``n_shared`` by intersecting playlist arrays, or by joining rows if the arrays would be too large."""
    max_group_rows = GROUP_ROWS.of(pairs)
    is_small = f"greatest(n_src, n_dst) <= {max_group_rows}"
    candidates = stage(pairs, n_large=f"count_if(NOT {is_small})")
    candidate_items = candidates.table.selectExpr(
        "explode(array(src, dst)) AS item_id"
    ).distinct()
    candidate_rows = stage(
        lookup(
            item_playlists.table, candidate_items, "item_id", "left_semi", stored=True
        )
    )
    by_item = repartition_by_keys(
        candidate_rows.table.where(f"n <= {max_group_rows}"),
        "item_id",
        n_rows=candidate_rows.n_rows,
    )
    pid_arrays = stage(
        by_item.groupBy("item_id").agg(expr("sort_array(collect_list(pid)) AS pids"))
    )
    small_pairs = candidates.table.where(is_small)
    for side in ("dst", "src"):
        small_pairs = small_pairs.join(
            broadcast_if_small(
                pid_arrays.select(f"item_id AS {side}", f"pids AS of_{side}")
            ),
            side,
        )
    small_counts = small_pairs.selectExpr(
        *pairs.columns, "bigint(size(array_intersect(of_src, of_dst))) AS n_shared"
    )
    if not candidates.metrics["n_large"]:
        return small_counts
    large_pairs = stage(candidates.table.where(f"NOT {is_small}"))
    dst_pids = lookup(
        candidate_rows.table.selectExpr("item_id AS dst", "pid"),
        large_pairs,
        "dst",
        stored=True,
    )
    src_pids = lookup(
        candidate_rows.table.selectExpr("item_id AS src", "pid"),
        large_pairs,
        "src",
        "left_semi",
        stored=True,
    )
    shared_pids = lookup(dst_pids, src_pids, ["src", "pid"], "left_semi")
    return small_counts.unionByName(
        shared_pids.groupBy(pairs.columns).agg(expr("count(*) AS n_shared"))
    )


def generate_candidate_pairs(
    item_playlists: SizedFrame, n_bands: int, min_jaccard: float, min_playlists: int
) -> DataFrame:
    """Return candidate pairs ``src`` < ``dst`` with their playlist counts ``n_src`` and ``n_dst``.

    The input has ``pid``, ``item_id`` and the item's playlist count ``n``. Very large playlists put
    many unrelated items into one MinHash bucket. Instead of being self-joined or dropped, such
    buckets fall back to prefix filtering, which skips those playlists without missing a similar pair.
    """
    bitmaps, bands = _compute_signatures(item_playlists, n_bands)
    bucket_window = Window.partitionBy("bucket")
    # Generate pairs within small buckets. Items in large buckets are emitted once, with a null dst.
    bucket_pairs = stage(
        repartition_by_keys(bands, "bucket", n_rows=bitmaps.n_rows * n_bands)
        .select("bucket", struct("item_id", "n", *BITMAP_COLUMNS).alias("a"))
        .withColumn("size", count("*").over(bucket_window))
        .where("size > 1")
        .withColumn(
            "others",
            collect_list(expr(f"if(size <= {LARGE_BUCKET_SIZE}, a, NULL)")).over(
                bucket_window
            ),
        )
        .selectExpr("a", "explode_outer(others) AS b")
        .where(
            f"b IS NULL OR a.item_id < b.item_id AND {_bitmap_filter_sql(min_jaccard)}"
        )
        .selectExpr(*_PAIR_COLUMNS)
        .distinct()
    )
    pairs = bucket_pairs.table.where("dst IS NOT NULL")
    large_bucket_ids = bucket_pairs.where("dst IS NULL").select("src AS item_id")
    large_bucket_items = stage(
        bitmaps.table.join(broadcast_if_small(large_bucket_ids), "item_id", "left_semi")
    )
    if not large_bucket_items.n_rows:
        return pairs
    large_bucket_rows = checkpoint(
        lookup(item_playlists.table, large_bucket_items, "item_id", stored=True)
    )
    return pairs.union(
        _prefix_filter_pairs(large_bucket_rows, min_jaccard, min_playlists)
    ).distinct()


def _compute_signatures(
    item_playlists: SizedFrame, n_bands: int
) -> tuple[SizedFrame, DataFrame]:
    """Return each item's ``BITMAP_COLUMNS``, and a row per item and band with those and the LSH ``bucket``."""
    bit_index_sql = f"pmod(xxhash64(pid), {64 * len(BITMAP_COLUMNS)})"
    bitmap_aggs = [
        expr(
            f"bit_or(if({bit_index_sql} DIV 64 = {index}, shiftleft(1L, int({bit_index_sql} % 64)), 0)) AS {column}"
        )
        for index, column in enumerate(BITMAP_COLUMNS)
    ]
    bitmaps = stage(item_playlists.table.groupBy("item_id").agg(*bitmap_aggs))
    minhash_sql = ", ".join(
        f"min_by(pid, xxhash64(pid, band, {hash_index}))"
        for hash_index in range(HASHES_PER_BAND)
    )

    def compute_bands(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", f"explode(sequence(1, {n_bands})) AS band")
            .groupBy("item_id", "n", "band")
            .agg(expr(f"xxhash64(band, {minhash_sql}) AS bucket"))
            .join(bitmaps.table.hint("shuffle_hash"), "item_id")
            .drop("band")
        )

    # Partition by item so that each signature is computed without another shuffle.
    is_small = f"n <= {GROUP_ROWS.of(item_playlists.table)}"
    by_item = repartition_by_keys(
        item_playlists.table.where(is_small), "item_id", n_rows=bitmaps.n_rows * n_bands
    )
    return bitmaps, compute_bands(by_item).union(
        compute_bands(item_playlists.table.where(f"NOT {is_small}"))
    )


def _bitmap_filter_sql(min_jaccard: float) -> str:
    """Build a SQL predicate that keeps all similar items ``a`` and ``b``, with few false positives.

    Each bit set in only one of the two bitmaps implies at least one playlist that they do not share.
    """

    def build_overlap_bound_sql(left: str, right: str) -> str:
        return " - ".join(
            [
                f"{left}.n",
                *(
                    f"bit_count({left}.{column} & ~{right}.{column})"
                    for column in BITMAP_COLUMNS
                ),
            ]
        )

    max_overlap = f"least({build_overlap_bound_sql('a', 'b')}, {build_overlap_bound_sql('b', 'a')})"
    return f"{max_overlap} / (a.n + b.n - {max_overlap}) >= {min_jaccard}D"


def _prefix_filter_pairs(
    item_playlists: DataFrame, min_jaccard: float, min_playlists: int
) -> DataFrame:
    """Generate pairs by prefix filtering. The rank of a pair's smallest shared playlist bounds its overlap."""
    with_playlist_sizes = checkpoint(
        lookup(
            item_playlists, item_playlists.groupBy("pid").count(), "pid", stored=True
        )
    )
    ranked = stage(
        OrderedGroups(
            with_playlist_sizes, ["item_id"], [desc("count"), "pid"]
        ).numbered()
    )

    def build_prefix_condition(other_size: str) -> str:
        return f"(place + 1) / (n + {other_size} - place - 1) >= {min_jaccard}D"

    in_larger_prefix = build_prefix_condition(f"greatest(place + 1, {min_playlists})")
    smaller_prefixes = ranked.table.where(build_prefix_condition("n"))
    larger_prefixes = ranked.where(in_larger_prefix)
    return (
        _join_pairs(smaller_prefixes, larger_prefixes, "pid")
        .where(_bitmap_filter_sql(min_jaccard))
        .selectExpr(*_PAIR_COLUMNS)
    )


def _join_pairs(left: DataFrame, right: SizedFrame, join_key: str) -> DataFrame:
    item_struct = f"struct(item_id, n, {', '.join(BITMAP_COLUMNS)})"
    joined = lookup(
        left.selectExpr(join_key, f"{item_struct} AS a"),
        right.select(join_key, f"{item_struct} AS b"),
        join_key,
        stored=True,
    )
    return joined.where("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def mine_association_rules(
    memberships: DataFrame,
    min_playlists: int = 10,
    support_divisor: int = 500,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules with a one- or two-item antecedent ``given`` and consequent ``item_id``.

    The itemset must occur in at least ``min_playlists`` baskets and ``1 / support_divisor`` of all baskets.
    Returns ``given``, ``item_id``, ``n_playlists``, ``confidence`` and ``lift``, all exact.
    """
    memberships = checkpoint(memberships)
    n_baskets = memberships.select("pid").distinct().count()
    min_support = max(min_playlists, math.ceil(n_baskets / support_divisor))
    frequent_items = stage(
        memberships.groupBy("item_id")
        .agg(expr("count(*) AS n"))
        .where(f"n >= {min_support}")
    )
    # The number of frequent items is at most support_divisor times the average basket size,
    # regardless of data volume. This bounds the size of the collected arrays.
    frequent_rows = repartition_by_keys(
        lookup(memberships, frequent_items.select("item_id"), "item_id", "left_semi"),
        "pid",
    )
    baskets = checkpoint(
        frequent_rows.groupBy("pid").agg(
            expr("sort_array(collect_list(item_id)) AS items")
        )
    )
    itemset_counts = _count_pairs_and_triples(
        baskets, _find_candidate_partners(baskets, min_support)
    )
    itemsets = stage(
        frequent_items.table.selectExpr("array(item_id) AS items", "n").union(
            itemset_counts.where(f"n >= {min_support}")
        )
    )
    rules = (
        itemsets.table.where("size(items) > 1")
        .selectExpr("items", "n AS n_playlists", "explode(items) AS item_id")
        .selectExpr("array_remove(items, item_id) AS given", "item_id", "n_playlists")
    )
    rules = lookup(rules, itemsets.select("items AS given", "n AS n_given"), "given")
    return (
        lookup(rules, frequent_items, "item_id")
        .selectExpr(
            "given",
            "item_id",
            "n_playlists",
            "n_playlists / n_given AS confidence",
            f"n_playlists / n_given / (n / {n_baskets}L) AS lift",
        )
        .where(f"confidence >= {min_confidence}D")
    )


def _find_candidate_partners(baskets: DataFrame, min_support: int) -> SizedFrame:
    """For each ``item``, collect the lower ids that may form a frequent pair with it as ``partners``.

    The largest baskets are excluded and the support threshold is reduced by their count, so no
    frequent pair is missed.
    """
    large_baskets = baskets.selectExpr("pid", "size(items) AS width").where(
        f"width > {LARGE_BASKET_SIZE}"
    )
    ranked_by_size = add_row_numbers(large_baskets, [desc("width"), "pid"], "nth")
    n_excluded = min(ranked_by_size.n_rows, min_support // 2)
    remaining_baskets = lookup(
        baskets,
        ranked_by_size.where(f"nth < {n_excluded}").select("pid"),
        "pid",
        "left_anti",
    )
    return stage(
        remaining_baskets.selectExpr("items", "posexplode(items) AS (n_lower, item)")
        .selectExpr("item", "explode(slice(items, 1, n_lower)) AS partner")
        .groupBy("item", "partner")
        .count()
        .where(f"count >= {min_support - n_excluded}")
        .groupBy("item")
        .agg(expr("collect_list(partner) AS partners"))
    )


def _count_pairs_and_triples(baskets: DataFrame, partners: SizedFrame) -> DataFrame:
    """Count itemsets built in descending id order, adding only candidate partners of all current members."""

    def extend_itemsets(itemsets: DataFrame, item_col: str) -> DataFrame:
        exploded = itemsets.selectExpr("*", f"explode(items) AS {item_col}")
        joined = lookup(
            exploded,
            partners.select(f"item AS {item_col}", "partners"),
            item_col,
            "left",
        )
        return joined.withColumn("items", array_intersect("partners", "items")).drop(
            "partners"
        )

    pairs = extend_itemsets(extend_itemsets(baskets.select("items"), "high"), "middle")
    return (
        pairs.selectExpr(
            "high",
            "middle",
            "explode(array_append(coalesce(items, array()), NULL)) AS low",
        )
        .groupBy("low", "middle", "high")
        .agg(expr("count(*) AS n"))
        .selectExpr("array_compact(array(low, middle, high)) AS items", "n")
    )
