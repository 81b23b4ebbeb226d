from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg

from segue.llm.mixing import MixConfig, cyclic_weights, plan_mix
from segue.llm.queries import pareto_mixing
from tests.llm.support import (
    assert_columns_preserved,
    assert_native_plan,
    documents,
    reference_uniform,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import TIGHT_LIMITS, read_records, rows, settings


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_on_target(allocations: list[tuple]) -> None:
    """Assert that (source, size, source_size, target, copies) rows meet the targets for cyclic weights 5, 2, 1."""
    by_source = defaultdict(list)
    for source, *rest in allocations:
        by_source[source].append(rest)
    sources = sorted(by_source, key=lambda source: (source is None, source))
    sizes = {source: sum(row[0] for row in by_source[source]) for source in sources}
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    )
    for source, source_rows in by_source.items():
        for size, source_size, target, copies in source_rows:
            assert (source_size, target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert copies <= 3 and (
                abs(copies - target / source_size) <= 1 if size else copies == 0
            )
        sampled_size = sum(size * copies for size, _, _, copies in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row[0] for row in source_rows) / 2 + 1e-6
        )


def test_capped_and_skewed_sources_meet_targets_across_plans(spark):
    counts = {"Z": 3, "a": 40, "b": 400, "é": 25, "😀": 60, None: 50}
    records = [
        (f"{source}{n}", source)
        for source, count in counts.items()
        for n in range(count)
    ]
    docs = documents(
        spark,
        [
            (i, prose(seed, 5 + i % 40), "en", source)
            for i, (seed, source) in enumerate(records)
        ],
    )
    allocations = rows(plan_mix(docs, cyclic_weights(docs, (5, 2, 1))).ledger())
    assert_on_target([row[1:] for row in allocations])
    with settings(spark, TIGHT_LIMITS | {"spark.sql.shuffle.partitions": 3}):
        assert (
            rows(
                plan_mix(docs.repartition(5), cyclic_weights(docs, (5, 2, 1))).ledger()
            )
            == allocations
        )


@pytest.mark.parametrize("limits", [{}, TIGHT_LIMITS], ids=["small", "huge"])
def test_cutoff_within_duplicate_rows_does_not_oversample(spark, limits):
    duplicates = [
        (None, "one text many times", f"lang{n % 7}", "b") for n in range(300)
    ]
    records = [
        *duplicates,
        (None, None, "en", "b"),
        *((n, prose(n, 9), "en", "a") for n in range(100)),
    ]
    docs = with_conflicting_columns(
        documents(spark, records), "place", "length", "cut", "drawn"
    )
    with settings(spark, limits):
        mix = plan_mix(docs, cyclic_weights(docs, (5, 2, 1)))
        assert_on_target([row[1:] for row in rows(mix.ledger())])
        mixed = mix.apply(docs)
        sampled_rows = rows(mixed, "source", "lang", "doc_id")
        assert Counter(source for source, _, _ in sampled_rows)["b"] == 150
        assert (
            rows(mix.apply(docs.repartition(3)), "source", "lang", "doc_id")
            == sampled_rows
        )
        assert_columns_preserved(mixed, "place", "length", "cut", "drawn")


def test_inclusion_probability_is_proportional_to_preference(spark):
    docs = documents(spark, [(n, "word " * (1 + 2 * (n % 2))) for n in range(4000)])
    config = MixConfig(share=0.5, preference=lambda size: size)
    allocations = plan_mix(docs, cyclic_weights(docs, [1]), config).ledger()
    inclusion_rates = dict(rows(allocations.groupBy("size").agg(avg("copies"))))
    assert inclusion_rates == {
        1: pytest.approx(0.2, abs=0.03),
        3: pytest.approx(0.6, abs=0.03),
    }


def test_edge_case_rows_are_replicated_by_planned_copy_counts(spark):
    edge_cases = [
        (None, "no id here", "en", "up"),
        *[(1, "a repeated row", "en", "up")] * 2,
        (2, None, None, "up"),
        (3, " \n", "en", "blank"),
        (4, "word " * 200_000, "en", None),
        (5, "never weighed", "en", "unknown"),
    ]
    docs = with_conflicting_columns(
        documents(spark, edge_cases), "size", "copies", "weight", "draw", "source_key"
    )
    weights = spark.createDataFrame(
        [("up", 1.0), ("up", 1.0), ("blank", 1.0), (None, 1.0)],
        "source string, weight double",
    )
    mix = plan_mix(docs, weights)
    assert rows(mix.ledger(), "doc_id", "copies") == [
        (None, 3),
        (1, 3),
        (1, 3),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 0),
    ]
    mixed = mix.apply(docs)
    assert mixed.columns == docs.columns and Counter(rows(mixed, "doc_id")) == {
        (None,): 3,
        (1,): 6,
        (4,): 1,
    }
    assert_columns_preserved(mixed, "size", "copies", "weight", "draw", "source_key")


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, cyclic_weights(docs, [1])).apply(docs).count() == 0


def test_query_meets_source_targets(spark, sample_dir):
    result = pareto_mixing(spark, sample_dir)
    assert_native_plan(result)
    docs = {row["doc_id"]: row for row in read_records(sample_dir, "documents")}
    actual = result.collect()
    assert {row.doc_id: row.size for row in actual} == {
        i: len(words(row["text"])) for i, row in docs.items()
    }
    assert all(row.taken == row.size * row.copies for row in actual)
    assert_on_target(
        [
            (docs[r.doc_id]["source"], r.size, r.source_size, r.target, r.copies)
            for r in actual
        ]
    )


def test_copy_counts_match_reference_pareto_sampling(spark, sample_dir):
    docs_by_source, copies = defaultdict(dict), {}
    for doc in read_records(sample_dir, "documents"):
        uniform = reference_uniform(
            bytes(4), doc["doc_id"].to_bytes(8, "little"), doc["text"].encode()
        )
        docs_by_source[doc["source"]][doc["doc_id"]] = len(words(doc["text"])), uniform
    sizes = {
        source: sum(size for size, _ in docs_by_source[source].values())
        for source in sorted(docs_by_source)
    }
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sizes)}
    )
    for source, source_docs in docs_by_source.items():
        epochs, remaining = divmod(targets[source], sizes[source])
        weighted_size = sum(size * math.log1p(size) for size, _ in source_docs.values())
        ranking = []
        for doc_id, (size, uniform) in source_docs.items():
            prob = min(remaining * math.log1p(size) / weighted_size, 1)
            ranking.append(
                (
                    uniform / (1 - uniform) * (1 - prob) / prob if prob else math.inf,
                    doc_id,
                    size,
                )
            )
        for _, doc_id, size in sorted(ranking):
            copies[doc_id], remaining = (
                epochs + (remaining > size / 2),
                remaining - size,
            )
    assert dict(rows(pareto_mixing(spark, sample_dir), "doc_id", "copies")) == copies
