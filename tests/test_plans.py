from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from segue.plans.joins import SkewedRows, lookup
from segue.plans.ranking import OrderedGroups, add_row_numbers_to_all, top_per_group
from segue.plans.staging import run_concurrently, get_shared_dir, stage
from tests.support import get_executed_plan, rows


def max_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which two thirds of the rows have key 0."""
    return spark.range(1200).selectExpr(
        "if(id % 3 = 0, id % 90, 0) AS key", "id * 7 % 1200 AS value"
    )


def test_stage_measures_rows_bytes_and_metrics(spark):
    df = spark.range(4).selectExpr(
        "id", "repeat('x', 1000) AS text", "array(struct(id, 'ab')) AS nested"
    )
    staged = stage(df, largest="max(id)")
    assert (staged.n_rows, staged.metrics) == (4, {"largest": 3})
    assert 4000 < staged.n_bytes < 5000


def test_stage_size_estimate_includes_map_entries(spark):
    df = spark.range(4).selectExpr(
        "if(id = 0, NULL, map(repeat('k', 500), repeat('v', 500))) AS pairs"
    )
    assert 3000 < stage(df).n_bytes < 3500


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf=SimpleNamespace(get=lambda key, default: default),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_row_numbers_are_contiguous_across_partitions(spark, tight_limits):
    dfs = [spark.range(500), spark.range(0), spark.range(30)]
    large, empty, small = add_row_numbers_to_all(dfs, [desc("id")], "n")
    assert (large.n_rows, empty.n_rows, small.n_rows) == (500, 0, 30)
    assert rows(large.table) == [(i, 499 - i) for i in range(500)]
    assert rows(small.table) == [(i, 29 - i) for i in range(30)]
    assert max_partition_share(large.table) < 0.5


def test_small_lookup_table_is_broadcast(spark, skewed):
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup(skewed, spark.range(5).toDF("key"), "key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, skewed, tight_limits, how):
    probe_df = skewed.selectExpr("nullif(key, 3) AS key", "value")
    lookup_df = spark.range(60).selectExpr("nullif(id % 40, 6) AS key", "id AS payload")
    assert rows(lookup(probe_df, lookup_df, "key", how)) == rows(
        probe_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("key", ["0L", "bigint(NULL)"])
def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, tight_limits, key
):
    duplicates = stage(
        spark.range(3200, numPartitions=32).selectExpr(f"{key} AS key")
    ).table
    assert (
        max_partition_share(
            lookup(duplicates, spark.range(3).toDF("key"), "key", "left")
        )
        < 0.6
    )


def test_skewed_rows_are_cached_and_unpersisted_on_exit(spark, skewed, tight_limits):
    lookup_table = stage(spark.range(5).toDF("key"))
    with SkewedRows(skewed, "key") as cached:
        joined = cached.join(lookup_table)
        assert "InMemoryTableScan" in get_executed_plan(joined)
        assert joined.count() == skewed.where("key < 5").count()
    assert "InMemoryTableScan" not in get_executed_plan(cached.join(lookup_table))


def test_large_group_is_ordered_across_partitions(skewed, tight_limits):
    lookahead_df = OrderedGroups(skewed, ["key"], ["value"]).lookahead("value", 7)
    groups = {}
    for key, value in rows(skewed):
        groups.setdefault(key, []).append(value)
    assert rows(lookahead_df, "key", "place", "length", "value", "ahead") == [
        (key, pos, len(values), value, (values[pos + 1 :] + [None] * 7)[:7])
        for key, values in groups.items()
        for pos, value in enumerate(values)
    ]
    assert max_partition_share(lookahead_df.where("key = 0 AND size(ahead) > 0")) < 0.5


def test_duplicate_rows_are_numbered_across_partitions(spark, tight_limits):
    duplicates = stage(
        spark.range(3200, numPartitions=32).selectExpr("0 AS key", "0 AS value")
    ).table
    numbered = OrderedGroups(duplicates, ["key"], ["value"]).numbered()
    assert rows(numbered, "place") == [(pos,) for pos in range(3200)]
    assert max_partition_share(numbered) < 0.5


@pytest.mark.parametrize("k", [3, 100])
def test_top_per_group_handles_small_and_large_k(skewed, tight_limits, k):
    name_collision_df = skewed.selectExpr("key", "value AS place", "-value AS length")
    groups = {}
    for key, value in rows(skewed):
        groups.setdefault(key, []).insert(0, value)
    assert rows(
        top_per_group(name_collision_df, ["key"], [desc("place")], k)
    ) == sorted(
        (key, value, -value, rank)
        for key, values in groups.items()
        for rank, value in enumerate(values[:k], 1)
    )
