"""Convert purchase histories to sequences so that the playlist operators can process them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from segue.operators.vocabulary import build_vocabulary, encode_items
from segue.plans.ranking import OrderedGroups, find_large_groups
from segue.plans.staging import SizedFrame, checkpoint, run_concurrently

PURCHASE_ORDER = ("o_orderdate", "l_orderkey", "l_linenumber", "l_partkey")


def purchase_sequences(
    orders: DataFrame, line_items: DataFrame
) -> tuple[OrderedGroups, SizedFrame]:
    """Return each customer's parts in purchase order (customer key as ``pid``) and the part vocabulary."""
    # Both join inputs are plain scans, so AQE's skew join handling can split a very large order.
    purchases = checkpoint(
        line_items.where("l_partkey IS NOT NULL")
        .join(orders.where("o_custkey IS NOT NULL"), expr("l_orderkey = o_orderkey"))
        .selectExpr("o_custkey AS pid", *PURCHASE_ORDER)
    )
    vocabulary, large_groups = run_concurrently(
        purchases.sparkSession,
        lambda: build_vocabulary(purchases, "l_partkey"),
        lambda: find_large_groups(purchases, ["pid"]),
    )
    order_by = [asc_nulls_last(column) for column in PURCHASE_ORDER]
    encoded = encode_items(purchases, vocabulary, "l_partkey", on_unknown="drop")
    return OrderedGroups(encoded, ["pid"], order_by, large=large_groups), vocabulary
