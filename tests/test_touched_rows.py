"""Check that lookups, merges, encoding and decoding scan and shuffle only the rows they need."""

from __future__ import annotations

import re

import pytest

from segue.jobs import maintenance
from segue.kernels.turns import Rules
from segue.operators.corpus import fit_corpus
from segue.operators.recommender import recommend
from segue.operators.vocabulary import (
    build_vocabulary,
    decode_edges,
    decode_items,
    encode_items,
)
from segue.plans import joins
from segue.plans.limits import BROADCAST_BYTES
from segue.plans.staging import as_scratch_table
from segue.sources import store as store_module
from segue.sources.matrix import SavedMatrix
from segue.sources.store import Store
from tests.support import rows, settings, count_shuffled_rows

N_ITEMS, ROW_LENGTH = 20_000, 10
SEEDS = [3, 1500, 9000, 19_999]


def sum_plan_metric(df, node_pattern: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over the plan nodes whose description matches ``node_pattern``."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
            if re.match(node_pattern, node.simpleString(100)):
                total += node.metrics().apply(metric).value()
    return total


def followers(spark, n_items: int, weight_expr: str = "1"):
    ids = spark.range(n_items * ROW_LENGTH)
    edges = ids.selectExpr(
        f"int(id % {n_items})", f"int(id DIV {n_items})", f"bigint({weight_expr})"
    )
    return edges.toDF("src", "dst", "weight")


@pytest.fixture
def saved(spark, tmp_path, monkeypatch) -> SavedMatrix:
    monkeypatch.setattr(store_module, "MOST_PARTS", 2)
    monkeypatch.setattr(store_module, "ROWS_PER_PAGE", 200)
    matrix = SavedMatrix(Store(spark, str(tmp_path)))
    with matrix.store.commit() as commit:
        matrix.write_edges(commit, followers(spark, N_ITEMS))
    return matrix


def test_small_lookup_prunes_matrix_scan_before_and_after_merges(spark, saved):
    sources = spark.createDataFrame(
        [(seed,) for seed in [*SEEDS, 3, None, 10**9]], "src int"
    )
    for n_merges in range(4):
        result_df = saved.read_rows(sources)
        assert rows(result_df) == [
            (seed, dst, 1 + n_merges) for seed in SEEDS for dst in range(ROW_LENGTH)
        ]
        all_parts_df = saved.edge_table.parts(saved.store)
        assert (
            sum_plan_metric(result_df, "FileScan", "numOutputRows")
            < all_parts_df.count() / 100
        )
        assert (
            sum_plan_metric(saved.read_rows(sources), "FileScan", "numFiles")
            < len(all_parts_df.inputFiles()) / 2
        )
        with saved.store.commit() as commit:
            saved.edge_table.merge(commit, followers(spark, N_ITEMS))


def test_lookup_of_any_size_returns_complete_rows_without_deleted_edges(spark, saved):
    with saved.store.commit() as commit:
        saved.edge_table.merge(commit, followers(spark, N_ITEMS, "-1").where("dst > 1"))
    for step in (3, 40):
        result_df = saved.read_rows(
            spark.range(0, N_ITEMS, step).selectExpr("int(id) AS src")
        )
        assert rows(result_df) == [
            (src, dst, 1) for src in range(0, N_ITEMS, step) for dst in (0, 1)
        ]
    assert rows(saved.read_rows(spark.range(0).toDF("src"))) == []


def test_lookup_includes_unpartitioned_edges(spark, saved):
    with saved.store.commit() as commit:
        followers(spark, 5).write.parquet(commit.append(saved.edge_table.name))
    assert rows(saved.read_rows(spark.sql("SELECT 3 AS src"))) == [
        (3, dst, 2) for dst in range(ROW_LENGTH)
    ]


def test_small_request_batch_avoids_full_matrix_scan(spark, saved, monkeypatch):
    fetched_dfs = []
    original_read_rows = SavedMatrix.read_rows
    monkeypatch.delattr(SavedMatrix, "read_edges")
    monkeypatch.setattr(
        SavedMatrix,
        "read_rows",
        lambda *args: fetched_dfs.append(original_read_rows(*args)) or fetched_dfs[-1],
    )
    requests = spark.createDataFrame(
        [(1, SEEDS)], "request_id bigint, seeds array<int>"
    )
    assert rows(recommend(requests, saved, N_ITEMS, Rules(length=4)), "picks") == [
        ([0, 1, 2, 4],)
    ]
    n_scanned_rows = sum(
        sum_plan_metric(edges, "FileScan", "numOutputRows") for edges in fetched_dfs
    )
    assert 0 < n_scanned_rows < N_ITEMS * ROW_LENGTH / 100


def test_small_upserts_do_not_copy_or_rewrite_archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MOST_PARTS", 2)
    monkeypatch.setattr(store_module, "ROWS_PER_PAGE", 200)
    entries = spark.range(100_000).selectExpr(
        "id % 10000 AS pid", "id DIV 10000 AS pos"
    )
    [base_path] = maintenance.save_archive(entries, str(tmp_path)).folders(
        maintenance.ARCHIVE
    )
    monkeypatch.delattr(joins, "as_scratch_table")
    # The updates' track arrays exceed this broadcast limit, while their pids stay far below it.
    with settings(spark, {BROADCAST_BYTES.key: 2000}):
        for pid in (5, 4000, 9000):
            update_df = spark.sql(
                f"""SELECT {pid}L AS update_no, {pid}L AS pid, timestamp_ntz'2024-01-09' AS modified_at,
                           transform(sequence(1L, 500), pos -> struct(pos)) AS tracks"""
            )
            store = maintenance.upsert_playlists(update_df, str(tmp_path))
        result_df = maintenance.read_archive(
            store, spark.createDataFrame([(4000,), (7000,)], "pid bigint")
        )
    assert (
        store.folders(maintenance.ARCHIVE)[0] == base_path
        and len(store.folders(maintenance.ARCHIVE)) == 2
    )
    assert (
        result_df.count() == 510
        and sum_plan_metric(result_df, "FileScan", "numOutputRows") < 2000
    )


def test_small_merges_do_not_shuffle_vocabulary_or_history(spark, tmp_path):
    def create_updates(update_numbers: range, uri_expr: str):
        return spark.range(update_numbers.start, update_numbers.stop).selectExpr(
            "id AS update_no",
            "id % 5000 AS pid",
            "timestamp_ntz'2024-01-09' AS modified_at",
            f"transform(sequence(0L, 1), pos -> struct(pos, {uri_expr} AS track_uri)) AS tracks",
        )

    output_dir = str(tmp_path)
    entries = spark.range(N_ITEMS).selectExpr(
        "id % 5000 AS pid", "id AS pos", "string(id) AS track_uri"
    )
    maintenance.save_mergeable_matrix(fit_corpus(entries, "track"), output_dir)
    maintenance.merge_model(create_updates(range(5000), "string(id + pos)"), output_dir)
    update_df = create_updates(range(5007, 5008), "if(pos = 0, '12', 'new')")
    assert (
        count_shuffled_rows(spark, maintenance.merge_model, update_df, output_dir) < 100
    )

    matrix = SavedMatrix(Store(spark, output_dir))
    vocabulary = matrix.read_vocabulary()
    affected_items = vocabulary.table.where("item_uri IN ('12', 'new')")
    assert (
        rows(affected_items, "item_uri", "freq") == [("12", 4), ("new", 1)]
        and matrix.n_items == N_ITEMS + 1
    )
    edges = decode_edges(matrix.read_edges(), vocabulary).where(
        "src_uri IN ('7', '12')"
    )
    assert rows(edges, "src_uri", "dst_uri", "weight") == [
        ("12", "13", 4),
        ("12", "new", 4),
    ]


def test_only_long_tail_is_shuffled_when_vocabulary_exceeds_broadcast_limit(spark):
    uri_expr = "string(if(id % 10 = 0, id DIV 10, id % 7)) AS item_uri"
    entries = as_scratch_table(spark.range(10_000).selectExpr("id AS row", uri_expr))
    vocabulary = build_vocabulary(entries)
    expected_df = encode_items(entries, vocabulary).select("row", "item_uri", "item_id")
    encoded_df = as_scratch_table(expected_df.drop("item_uri"))
    edges = encoded_df.selectExpr("row", "item_id AS src", "0 AS dst")
    limits = {
        BROADCAST_BYTES.key: vocabulary.n_bytes // 5,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        result_dfs = (
            encode_items(entries, vocabulary, stored=True).select(expected_df.columns),
            decode_items(encoded_df, vocabulary, stored=True).select(
                expected_df.columns
            ),
            decode_edges(edges, vocabulary, stored=True).select(
                "row", "src_uri", "src"
            ),
        )
        for result_df in result_dfs:
            assert (
                800
                < sum_plan_metric(result_df, "Exchange", "shuffleRecordsWritten")
                < 2 * vocabulary.n_rows
            )
            assert rows(result_df) == rows(expected_df)
