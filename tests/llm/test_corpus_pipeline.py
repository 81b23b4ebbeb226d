from __future__ import annotations

from collections import Counter

import corpus_pipeline
from segue.plans.staging import as_scratch_table
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

BENCHMARK_ITEM = prose("item", 30)


def write_benchmark(spark, data_dir) -> str:
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, prose(n, 100), "en", "a" if n < 30 else "b") for n in range(90)] + [
        (None, prose("x", 100), None, None)
    ]
    low_quality = [
        (100, None),
        (101, ""),
        (102, "spam " * 50_000),
        (103, prose(103, 100).replace(" ", " | ")),
    ]
    duplicates = [
        (200, clean[0][1]),
        (201, replace_random_words(clean[1][1], 0, 1)),
        clean[2],
    ]
    contaminated = [(300, f"{prose(300, 60_000)} {BENCHMARK_ITEM}")]
    docs = with_conflicting_columns(
        documents(spark, clean + low_quality + duplicates + contaminated),
        "kept",
        "node",
        "leaks",
        "copies",
    )
    data_dir = write_benchmark(spark, tmp_path)
    columns = docs.columns
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = as_scratch_table(stage(spark, docs, data_dir))
        ids_by_stage.append(Counter(doc_id for (doc_id,) in rows(docs, "doc_id")))

    assert ids_by_stage[:3] == [
        Counter(row[0] for row in expected)
        for expected in (clean + duplicates + contaminated, clean + contaminated, clean)
    ]
    assert (
        set(ids_by_stage[3]) < set(ids_by_stage[2])
        and ids_by_stage[3].total() == len(clean)
        and ids_by_stage[3][None] == 3
    )
    assert {ids_by_stage[3][n] for n in range(30)} == {2, 3} and ids_by_stage[
        4
    ] == ids_by_stage[3]
    assert docs.columns == [*columns, "shard", "slot"] and len(
        set(rows(docs, "shard", "slot"))
    ) == len(clean)
    assert_columns_preserved(docs, "kept", "node", "leaks", "copies")


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, write_benchmark(spark, tmp_path))
    assert (
        result.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
        and result.count() == 0
    )
