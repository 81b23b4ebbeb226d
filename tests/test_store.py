from __future__ import annotations

from pathlib import Path

import pytest

from segue.operators.cooccurrence import sum_edges
from segue.sources import store as store_module
from segue.sources.store import (
    MergeOnReadTable,
    Store,
    append_rows,
    resolve_dataset_paths,
)
from tests.support import rows


def publish(store: Store, write_mode: str) -> str:
    with store.commit() as commit:
        path = getattr(commit, write_mode)("numbers")
        Path(path).mkdir(parents=True)
    return path


def test_replace_supersedes_old_paths_without_deleting_them(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first_path, second_path, third_path = (
        publish(store, mode) for mode in ("append", "replace", "append")
    )
    reopened = Store(spark, str(tmp_path))
    assert (
        reopened.folders("numbers")
        == resolve_dataset_paths(spark, str(tmp_path), "numbers")
        == [second_path, third_path]
    )
    assert reopened.superseded() == [first_path] and Path(first_path).exists()


def test_failed_commit_preserves_previous_output(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    committed_path = publish(store, "replace")
    with pytest.raises(RuntimeError), store.commit() as commit:
        commit.replace("numbers")
        commit.state["note"] = "lost"
        raise RuntimeError
    for reader in (store, Store(spark, str(tmp_path))):
        assert (reader.folders("numbers"), reader.state) == ([committed_path], {})


def test_detects_concurrent_write_conflict(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    publish(first_writer, "append")
    with pytest.raises(FileExistsError, match="another job"):
        publish(second_writer, "append")


def test_missing_dataset_reads_as_empty_and_raises_when_required(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.read("numbers", "n int").count() == 0
    with pytest.raises(FileNotFoundError, match="holds no numbers"):
        store.require("numbers")


def test_deltas_are_merged_on_read_and_compacted_at_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_PARTS", 2)
    store = Store(spark, str(tmp_path))
    table = MergeOnReadTable("edges", "src int, dst int, weight bigint", sum_edges)

    def merge_delta(values: str) -> None:
        with store.commit() as commit:
            table.merge(
                commit,
                spark.sql(f"SELECT * FROM VALUES {values} AS t(src, dst, weight)"),
            )

    merge_delta("(1, 2, 4L), (2, 3, 1L)")
    merge_delta("(1, 2, -4L)")
    assert rows(table.read(store)) == [(2, 3, 1)]
    merge_delta("(2, 3, 5L)")
    assert rows(table.parts(store)) == [(2, 3, 6)]


def test_append_rows_preserves_all_rows_and_bounds_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_PARTS", 2)
    store = Store(spark, str(tmp_path))
    for batch_id in range(12):
        batch_df = spark.range(batch_id % 3).selectExpr("7 AS n")
        with store.commit() as commit:
            if batch_id == 4:
                batch_df.write.parquet(commit.append("numbers"))
            else:
                append_rows(commit, "numbers", batch_df)
        assert len(store.folders("numbers")) <= 4
    assert rows(store.read("numbers", "n int")) == [(7,)] * 12
