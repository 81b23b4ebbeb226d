from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from segue.llm.queries import hash_tree_sharding
from segue.llm.sharding import (
    ShardPlacement,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.support import (
    assert_columns_preserved,
    assert_native_plan,
    chained_xxhash64,
    documents,
    reference_uniform,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, read_records, rows, settings

N_KEYS = 12_000
UNEVEN_LAYOUT = [
    ShardPlacement("east", "a", 0, 1),
    ShardPlacement("east", "a", 1, 3),
    ShardPlacement("east", "b", 2, 2),
    ShardPlacement("west", "a", 3, 1),
    ShardPlacement("west", "a", 4, 1),
    ShardPlacement("north", "a", 5, 2),
]


def compute_placements(spark, *layouts) -> list[list[int]]:
    df = spark.range(N_KEYS).select(
        *(shard_for_key(col("id"), layout) for layout in layouts)
    )
    return [
        column.to_pylist()
        for column in df.toDF(*map(str, range(len(layouts)))).toArrow()
    ]


def assert_proportional(shards: list[int], layout: list[ShardPlacement]) -> None:
    active_weights = {
        placement.shard: placement.weight
        for placement in layout
        if not placement.vacant
    }
    counts = Counter(shards)
    assert set(counts) == set(active_weights)
    for shard, weight in active_weights.items():
        expected = N_KEYS * weight / sum(active_weights.values())
        assert abs(counts[shard] - expected) <= 4.5 * expected**0.5


def assert_contiguous_slots(shards_and_slots: list[tuple]) -> None:
    counts = Counter(shard for shard, _ in shards_and_slots)
    assert sorted(shards_and_slots) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def reference_shard_for_key(key: int, layout: list[ShardPlacement]) -> int:
    key_hash = chained_xxhash64(bytes(4), str(key).encode())
    leaves = {
        (placement.region, placement.rack, placement.shard): placement
        for placement in layout
    }

    def get_children(node: tuple) -> set[tuple]:
        return {leaf[: len(node) + 1] for leaf in leaves if leaf[: len(node)] == node}

    def sample_exponential(node: tuple) -> float:
        weight = sum(
            placement.weight
            for leaf, placement in leaves.items()
            if leaf[: len(node)] == node
        )
        return (
            -math.log(reference_uniform(key_hash, "/".join(map(str, node)).encode()))
            / weight
        )

    def compute_score(node: tuple) -> float:
        if node in leaves:
            return math.inf if leaves[node].vacant else sample_exponential(node)
        return (
            sample_exponential(node)
            + min(map(compute_score, get_children(node)))
            - min(map(sample_exponential, get_children(node)))
        )

    current_node = ()
    while current_node not in leaves:
        current_node = min(get_children(current_node), key=compute_score)
    return current_node[-1]


@pytest.mark.parametrize(
    "layout", [UNEVEN_LAYOUT, build_uniform_layout(16), build_uniform_layout(11)]
)
def test_shards_match_reference_tree_traversal(spark, layout):
    actual = spark.range(400).select("id", shard_for_key(col("id"), layout))
    assert rows(actual) == [
        (key, reference_shard_for_key(key, layout)) for key in range(400)
    ]


@pytest.mark.parametrize("n_shards", [1, 4, 6, 16, 17, 20])
def test_adding_shard_rebalances_keys_only_to_new_shard(spark, n_shards):
    before, after = compute_placements(
        spark, build_uniform_layout(n_shards), build_uniform_layout(n_shards + 1)
    )
    assert {new for old, new in zip(before, after) if old != new} == {n_shards}
    assert_proportional(after, build_uniform_layout(n_shards + 1))


def test_increasing_shard_weight_moves_keys_only_into_its_region(spark):
    reweighted_layout = [
        replace(placement, weight=5) if placement.shard == 3 else placement
        for placement in UNEVEN_LAYOUT
    ]
    before, after = compute_placements(spark, UNEVEN_LAYOUT, reweighted_layout)
    assert_proportional(before, UNEVEN_LAYOUT)
    assert_proportional(after, reweighted_layout)
    assert {new for old, new in zip(before, after) if old != new} <= {3, 4}


def test_disabling_shard_reassigns_only_its_keys(spark):
    degraded_layout = [
        replace(placement, vacant=placement.shard == 1) for placement in UNEVEN_LAYOUT
    ]
    before, after = compute_placements(spark, UNEVEN_LAYOUT, degraded_layout)
    assert {old for old, new in zip(before, after) if old != new} == {1}
    assert_proportional(after, degraded_layout)


@pytest.mark.parametrize(
    "layout",
    [
        [],
        [ShardPlacement("r", "a", 0, 0)],
        [ShardPlacement("r", "a", 0), ShardPlacement("r", "b", 0)],
    ],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), layout)


def test_slots_do_not_depend_on_partitioning(spark):
    docs = spark.range(500).toDF("doc_id")
    baseline = rows(assign_shards(docs, build_uniform_layout(3)))
    with settings(
        spark, {"spark.sql.shuffle.partitions": 7, "spark.segue.broadcastBytes": -1}
    ):
        assert (
            rows(assign_shards(docs.repartition(5), build_uniform_layout(3)))
            == baseline
        )
    assert_contiguous_slots([row[1:] for row in baseline])


def test_duplicate_documents_are_spaced_apart_with_one_shuffle(spark):
    docs = spark.range(3000).selectExpr("id DIV 3 AS doc_id")
    with settings(
        spark,
        {"spark.segue.broadcastBytes": -1, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        result = assign_shards(docs, build_uniform_layout(1))
        # The second exchange is for the offsets.
        assert get_executed_plan(result).count("Exchange") == 2
        slots = rows(result, "doc_id", "slot")
    assert sorted(slot for _, slot in slots) == list(range(3000))
    assert (
        min(
            next_slot - slot
            for (doc_id, slot), (next_id, next_slot) in pairwise(slots)
            if doc_id == next_id
        )
        > 500
    )


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_skewed_id_is_split_across_tasks(spark, hot_id):
    docs = spark.range(3000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, -id) AS doc_id", "string(id % 2) AS text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = assign_shards(docs, build_uniform_layout(4)).withColumn(
            "task", spark_partition_id()
        )
        actual = rows(result)
    assert_contiguous_slots([row[2:4] for row in actual])
    hot_rows = [row for row in actual if row[0] in (7, None)]
    assert (
        len({row[2] for row in hot_rows}) == 1
        and max(Counter(row[4] for row in hot_rows).values()) < 600
    )
    assert rows(assign_shards(docs.repartition(5), build_uniform_layout(4))) == [
        row[:4] for row in actual
    ]


def test_assigns_slots_to_all_edge_case_rows(spark):
    edge_cases = [
        (None, "no id"),
        (None, None),
        (1, ""),
        (2, "x" * 10**6),
        (3, "twice"),
        (3, "twice"),
        (-(2**63), "a"),
    ]
    result = assign_shards(
        with_conflicting_columns(documents(spark, edge_cases), "draw", "shard", "Slot"),
        build_uniform_layout(2),
    )
    assert_columns_preserved(result, "draw")
    assert_contiguous_slots(rows(result, "shard", "slot"))
    assert (
        result.count() == len(edge_cases)
        and result.select("doc_id", "shard").distinct().count() == 5
    )
    assert assign_shards(documents(spark, []), build_uniform_layout(2)).count() == 0


def test_written_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), build_uniform_layout(2)),
        str(tmp_path / "out"),
        20,
    )
    files = sorted(tmp_path.glob("out/shard=0/part=*/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) == 3 and slots == list(range(len(slots)))


def test_query_shards_sample_documents(spark, sample_dir):
    result = hash_tree_sharding(spark, sample_dir)
    assert_native_plan(result)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_records(sample_dir, "documents")
    }
    actual = result.collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in actual} == {
        i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()
    }
    assert_contiguous_slots([(row.shard, row.slot) for row in actual])
    assert {row.shard for row in actual} == set(range(16))
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {16}
