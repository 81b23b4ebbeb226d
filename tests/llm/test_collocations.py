from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from segue.llm import collocations
from segue.llm.collocations import (
    CollocationConfig,
    build_chunk_dictionary,
    mine_collocations,
)
from segue.llm.kernels import phrases
from segue.llm.mailboxes import MAX_DIRECT_BUCKETS, BUCKET_BYTES
from segue.llm.queries import PHRASE_COLLOCATIONS_SQL, phrase_collocations
from tests.llm.support import (
    ascii_lower,
    assert_same_as_sql,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import read_records, rows, settings


def reference_ngram_counts(texts: list[str | None], longest: int) -> Counter:
    counts = Counter()
    for text in texts:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, longest + 1):
                counts.update(
                    tuple(words[i : i + length]) for i in range(len(words) - length + 1)
                )
    return counts


def reference_collocations(
    records: list[tuple], config: CollocationConfig = CollocationConfig()
) -> list[tuple]:
    texts_by_lang, ranking = defaultdict(list), []
    for _, text, lang in records:
        texts_by_lang["und" if lang is None else lang].append(text)
    for lang, texts in texts_by_lang.items():
        freq = reference_ngram_counts(texts, config.longest)
        n_words = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= config.min_count
        }
        subsumed = {
            inner
            for outer in candidates
            for inner in {outer[i:j] for j in range(len(outer) + 1) for i in range(j)}
            - {outer}
            if 100 * freq[outer] >= config.absorbed_percent * freq[inner]
        }
        scored = []
        for ngram in candidates - subsumed:
            score, k = min(
                (10**6 * freq[ngram] ** 2 // (freq[ngram[:k]] * freq[ngram[k:]]), k)
                for k in range(1, len(ngram))
            )
            scored.append(
                (
                    " ".join(ngram),
                    freq[ngram],
                    freq[ngram[:k]],
                    freq[ngram[k:]],
                    n_words,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranking += [
            (lang, rank, *row)
            for rank, row in enumerate(scored[: config.per_language], 1)
        ]
    return sorted(ranking)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(5)
    tokens = [
        *"abcdeÉé😀￮\0",
        "A",
        "new york",
        "New York City",
        "\t",
        ".",
        ",\n",
        "\xa0",
    ]
    records = [
        (
            n,
            " ".join(rng.choices(tokens, k=rng.randrange(60))),
            rng.choice(["en", "und", "", None]),
        )
        for n in range(300)
    ]
    records += [
        (300, None, "fr"),
        (301, "", "fr"),
        (None, "la " * 50_000, "es"),
        (302, prose(1, 20_000), "de"),
    ]
    return records + [(303, "All rights reserved. All rights", "en")] * 150


@example_settings(deadline=None)
@given(
    st.lists(
        st.one_of(st.none(), st.text("aAbé  \t.\r\0", max_size=80)),
        min_size=1,
        max_size=4,
    ),
    st.integers(2, 4),
    st.integers(1, 4),
)
def test_overlapping_chunks_count_every_phrase_once(texts, longest, period):
    batch = pa.record_batch(
        {"lang": ["en"] * len(texts), "text": pa.array(texts, pa.string())}
    )
    parsed = pa.Table.from_batches(phrases.parse_texts([batch], longest - 1, period))
    dictionary = parsed.group_by(parsed.column_names).aggregate([([], "count_all")])
    chunks = dictionary.rename_columns({"count_all": "count"}).to_batches()
    partial_counts = list(phrases.post_counts(chunks, 3, longest))
    totals = (
        phrases.merge_phrase_counts(
            pa.Table.from_batches(partial_counts), 1
        ).to_pylist()
        if partial_counts
        else []
    )
    actual = {tuple(row["phrase"].split(" ")): row["f"] for row in totals}
    expected = reference_ngram_counts(texts, longest)
    assert (
        actual.pop((phrases.WILDCARD_WORD,), 0)
        == sum(reference_ngram_counts(texts, 1).values())
        and actual == expected
    )


def test_chunk_dictionary_deduplicates_passage_across_contexts(spark):
    passage = prose("passage", 2000)
    docs = documents(
        spark, [(n, f"{prose(n, n % 7)} {passage} {prose(-n, 3)}") for n in range(100)]
    )
    chunks = rows(build_chunk_dictionary(docs), "n_owned", "count")
    assert (
        sum(n_owned for n_owned, _ in chunks)
        < sum(n_owned * count for n_owned, count in chunks) / 20
    )


def test_edge_case_rows_match_reference(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "phrase", "chunk", "count", "rank", "a"
    )
    assert rows(mine_collocations(docs)) == reference_collocations(
        make_edge_case_rows()
    )


def test_longer_phrases_match_reference_under_tight_bucket_and_plan_limits(
    spark, tight_limits
):
    config = CollocationConfig(
        longest=4, min_count=3, absorbed_percent=30, per_language=40, period=2
    )
    with settings(spark, {BUCKET_BYTES.key: 10_000, MAX_DIRECT_BUCKETS.key: 4}):
        actual = rows(
            mine_collocations(documents(spark, make_edge_case_rows()), config)
        )
    assert actual == reference_collocations(make_edge_case_rows(), config)


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 10**14 + 1
    left = 10**14 + 2
    right = 10**14 + 1
    counts = [
        ("en", "x y", phrase_count),
        ("en", "x", left),
        ("en", "y", right),
        ("en", phrases.WILDCARD_WORD, left + right),
    ]
    counts_df = spark.createDataFrame(counts, "lang string, phrase string, f bigint")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert rows(mine_collocations(counts_df)) == [
        ("en", 1, "x y", phrase_count, left, right, left + right, 999_999)
    ]


def test_empty_input_returns_no_rows(spark):
    assert mine_collocations(documents(spark, [])).count() == 0


def test_query_matches_reference_and_sql(spark, sample_dir):
    result = phrase_collocations(spark, sample_dir)
    records = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_records(sample_dir, "documents")
    ]
    assert rows(result) == reference_collocations(records)
    assert_same_as_sql(
        result, PHRASE_COLLOCATIONS_SQL, documents=f"{sample_dir}/documents.parquet"
    )
