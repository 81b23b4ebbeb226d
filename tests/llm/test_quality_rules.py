from __future__ import annotations

import math
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from segue.llm import quality_rules
from segue.llm.quality_rules import (
    SIGNALS,
    draw_fences,
    filter_documents,
    evaluate_documents,
    compute_document_metrics,
    build_signal_sketches,
)
from segue.llm.quantile_sketch import (
    GAMMA,
    RELATIVE_ERROR,
    build_sketches,
    estimate_quantiles,
)
from segue.llm.queries import adaptive_quality_rules
from tests.llm.support import (
    assert_columns_preserved,
    assert_native_plan,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import read_records, rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(doc_id: int, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def reference_signals(text: str) -> list[float]:
    chars = "".join(words(text))
    lines = [line for line in text.split("\n") if words(line)]
    category_counts = Counter(map(unicodedata.category, chars))
    return [
        len(chars) / len(words(text)),
        sum(n for category, n in category_counts.items() if category[0] not in "LMN")
        / len(words(text)),
        category_counts["Lu"] / len(chars),
        (len(text.encode()) - len(text)) / len(chars),
        (len("".join(lines)) - len("".join(set(lines)))) / len(chars),
    ]


def reference_inlier_ids(docs: list[dict]) -> set[int]:
    """Return the ids within the outlier fences, using exact quantiles of values rounded to sketch buckets."""

    def quantile(values: list[float], rank: float) -> float:
        return sorted(values)[math.ceil(round(rank * len(values), 9)) - 1]

    def build_prior(values: list[float]) -> list[float]:
        return [quantile(values, (i + 0.5) / 50) for i in range(50)]

    passed = [doc for doc in docs if not reference_metrics(0, doc["text"])[-1]]
    signals = {
        (doc["lang"], doc["source"], doc["text"]): reference_signals(doc["text"])
        for doc in passed
    }
    outliers = set()
    for i, signal in enumerate(SIGNALS):
        groups = defaultdict(list)
        for (lang, source, _), values in signals.items():
            rounded = GAMMA ** math.ceil(math.log(max(values[i], 1e-6), GAMMA)) * (
                1 - RELATIVE_ERROR
            )
            for key in ((), (lang,), (lang, source)):
                groups[key].append(rounded)
        priors = {
            key: build_prior(groups[key] + build_prior(groups[()]))
            for key in groups
            if len(key) == 1
        }
        for key, values in signals.items():
            q1, q3 = (
                quantile(groups[key[:2]] + priors[key[:1]], rank)
                for rank in (0.25, 0.75)
            )
            distance = (
                max(6 * (q3 - q1), signal.margin)
                * max(150 / len(words(key[2])), 1) ** 0.5
            )
            if (
                values[i] > q3 + distance
                or signal.two_sided
                and values[i] < q1 - distance
            ):
                outliers.add(key)
    return {
        doc["doc_id"]
        for doc in passed
        if (doc["lang"], doc["source"], doc["text"]) not in outliers
    }


def make_symbol_heavy_text(seed: object) -> str:
    return prose(seed, 60).replace(" ", "* ")


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "a\n\na\n \n \na\r\na",
        "😀 x y <#>",
        "a " * 8,
        "a " * 9,
        prose(0, 100_000),
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "ab\n"], k=rng.randrange(200)))
        for _ in range(60)
    ]
    texts.append(f"{prose(1, 9)} {prose(2, 42)} {prose(1, 9)}")
    actual = rows(
        compute_document_metrics(documents(spark, enumerate(texts))), *METRIC_COLUMNS
    )
    assert actual == [reference_metrics(*row) for row in enumerate(texts)]


def test_merged_sketches_estimate_overall_quantiles(spark):
    values = np.random.default_rng(0).lognormal(0, 2, 3000)
    df = spark.createDataFrame(
        [("all", n % 3, float(v)) for n, v in enumerate(values)],
        "key string, day int, v double",
    )
    daily_sketches = build_sketches(df, ["key", "day"], "v")
    [actual] = estimate_quantiles(
        daily_sketches, ["key"], {"low": 0.1, "high": 0.9}
    ).collect()
    expected = np.quantile(values, [0.1, 0.9], method="inverted_cdf")
    assert actual.n == len(values) and [actual.low, actual.high] == pytest.approx(
        expected, rel=RELATIVE_ERROR
    )


@pytest.fixture(scope="module")
def two_habits(spark):
    """Build a corpus where symbols are common in "code" but not "news"; document 0 is a "news" outlier."""
    records = [(n, prose(n, 60), "en", "news") for n in range(1, 400)]
    records += [(n, make_symbol_heavy_text(n), "en", "code") for n in range(400, 460)]
    return documents(
        spark,
        [
            (0, make_symbol_heavy_text(0), "en", "news"),
            (460, make_symbol_heavy_text(460), "en", "tiny"),
            *records,
        ],
    )


def test_fences_are_per_source_and_small_groups_use_language_prior(
    two_habits, tight_limits
):
    assert rows(
        evaluate_documents(two_habits).where("NOT kept"), "doc_id", "outliers"
    ) == [(0, ["marks"]), (460, ["marks"])]


def test_fences_are_language_specific(spark):
    def make_greek_text(seed: int) -> str:
        return prose(seed, 60).translate(str.maketrans("aeiou", "αειου"))

    records = [
        (n, make_greek_text(n) if n % 2 else prose(n, 60), "el" if n % 2 else "en")
        for n in range(800)
    ]
    docs = documents(
        spark, [*records, (800, make_greek_text(1), "en"), (801, prose(0, 60), "el")]
    )
    rejected = rows(evaluate_documents(docs).where("NOT kept"), "doc_id", "outliers")
    assert rejected == [(800, ["script"]), (801, ["script"])]


def test_fence_bounds_are_inclusive(spark, monkeypatch):
    fence = spark.sql(
        "SELECT 'en' AS lang, 'web' AS source, 'word_length' AS signal, 2D AS low, 3D AS high"
    )
    monkeypatch.setattr(
        quality_rules, "draw_fences", lambda *_: fence.selectExpr("*", "0D AS distance")
    )
    texts = [
        (n, " ".join(letter * n for letter in "abcdefghijklmnopqrst"))
        for n in range(1, 5)
    ]
    assert rows(
        evaluate_documents(documents(spark, texts)).where("kept"), "doc_id"
    ) == [(2,), (3,)]


def test_most_fence_distances_exceed_minimum_margin(spark, sample_dir):
    sketches = build_signal_sketches(
        compute_document_metrics(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    margins = {signal.name: signal.margin for signal in SIGNALS}
    distances = rows(draw_fences(sketches), "signal", "distance")
    assert np.mean([distance > margins[signal] for signal, distance in distances]) > 0.5


def test_evaluates_new_batch_with_precomputed_sketches(spark, two_habits):
    new_batch = documents(
        spark,
        [
            (1, make_symbol_heavy_text(1), "en", "news"),
            (2, make_symbol_heavy_text(2), "en", "code"),
        ],
    )
    result = evaluate_documents(
        new_batch, sketches=build_signal_sketches(compute_document_metrics(two_habits))
    )
    assert rows(result, "doc_id", "kept") == [(1, False), (2, True)]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (None, prose(0, 50), None, None),
        *[(1, prose(1, 50), "en", None)] * 2,
        (2, prose(2, 50), None, "web"),
    ]
    invalid_rows = [
        (None, None, None, None),
        (2, "too short", None, "web"),
        *[(3, "", "en", "web")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, valid_rows + invalid_rows),
        "kept",
        "n_words",
        "rejected",
        "text_key",
    )
    filtered = filter_documents(docs)
    assert filtered.columns == docs.columns
    assert rows(filtered, "doc_id", "text", "lang", "source") == rows(
        documents(spark, valid_rows)
    )
    assert_columns_preserved(filtered, "kept", "n_words", "rejected", "text_key")
    assert filter_documents(documents(spark, [])).count() == 0


def test_query_matches_reference_and_agrees_with_labels(spark, sample_dir):
    result = adaptive_quality_rules(spark, sample_dir)
    assert_native_plan(result)
    docs = read_records(sample_dir, "documents")
    assert rows(result, *METRIC_COLUMNS) == sorted(
        reference_metrics(row["doc_id"], row["text"]) for row in docs
    )
    assert result.where("kept AND base_failed").count() == 0
    kept_by_id = dict(rows(result, "doc_id", "kept"))
    assert {
        doc_id for doc_id in kept_by_id if kept_by_id[doc_id]
    } == reference_inlier_ids(docs)
    assert (
        np.mean(
            [
                kept_by_id[row["doc_id"]] == row["quality"]
                for row in read_records(sample_dir, "labels")
            ]
        )
        > 0.9
    )
