from __future__ import annotations

import hashlib
import random

from segue.llm.line_dedup import dedup_lines, build_keep_bitmaps
from segue.llm.queries import LINE_DEDUP_SQL, line_dedup
from tests.llm.support import (
    ascii_lower,
    assert_columns_preserved,
    assert_native_plan,
    assert_same_as_sql,
    documents,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, read_records, rows

RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")


def reference_line_dedup(texts: list[str | None]) -> list[tuple]:
    first_doc_by_key, results = {}, []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [ascii_lower(line.strip(" \t\n\v\f\r")) for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        results.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


def test_skewed_random_lines_match_reference(spark, tight_limits):
    rng = random.Random(0)
    lines = [
        "",
        "nine char",
        "ten chars!",
        " TEN CHARS!\r",
        "\vten chars!\f",
        " ten chars!",
        "😀" * 9,
        "😀" * 10,
    ]
    lines += [
        "École normale",
        "école normale",
        "ÉCOLE NORMALE",
        *["the most common line"] * 20,
    ]
    lines += [f"line number {n}" for n in range(150)]
    texts = [
        None,
        "",
        "\n",
        *("\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(200)),
    ]
    texts.append("\n".join(f"line number {n % 3 * n}" for n in range(50_000)))
    assert rows(
        dedup_lines(documents(spark, enumerate(texts)).repartition(5)), *RESULT_COLUMNS
    ) == reference_line_dedup(texts)


def test_bitmaps_are_run_encoded_and_hashes_are_range_partitioned(spark):
    docs = documents(
        spark,
        [(1, "a shared line"), (2, "a\nb\na shared line\nc"), (3, "a shared line")],
    )
    bitmaps = build_keep_bitmaps(docs)
    assert rows(bitmaps, "doc", "n_lines", "keep") == [
        (1, 1, [(0, 0)]),
        (2, 4, [(0, 1), (3, 3)]),
        (3, 1, []),
    ]
    assert "rangepartitioning(hash" in get_executed_plan(
        bitmaps
    ) and "hashpartitioning(hash" not in get_executed_plan(bitmaps)
    assert_native_plan(bitmaps)


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    edge_cases = [
        (None, "a shared line\nx"),
        (None, None),
        *[(1, "a shared line")] * 2,
        (2, "y\na shared line"),
        (2, "z"),
    ]
    result = dedup_lines(
        with_conflicting_columns(documents(spark, edge_cases), "doc", "keep", "n_lines")
    )
    assert rows(result, *RESULT_COLUMNS) == [
        (None, 1, 0, ""),
        (None, 2, 1, "x"),
        *[(1, 1, 0, "a shared line")] * 2,
        (2, 1, 0, "z"),
        (2, 2, 1, "y"),
    ]
    assert_columns_preserved(result, "doc", "keep")
    assert dedup_lines(documents(spark, [])).count() == 0


def test_query_matches_reference_and_sql(spark, sample_dir):
    result = line_dedup(spark, sample_dir)
    assert_native_plan(result)
    assert_same_as_sql(
        result, LINE_DEDUP_SQL, documents=f"{sample_dir}/documents.parquet"
    )
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    )
    assert rows(result) == [
        (doc_id, n_lines, n_dropped, hashlib.sha256(kept_text.encode()).hexdigest())
        for (doc_id, _), (_, n_lines, n_dropped, kept_text) in zip(
            docs, reference_line_dedup([text for _, text in docs])
        )
    ]
