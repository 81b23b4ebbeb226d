from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from segue.llm.kernels.arrays import SLAB_BYTES
from segue.llm.kernels.suffixes import MAX_RUNS, longest_previous_factors
from segue.llm.queries import suffix_array_dedup
from segue.llm.suffix_dedup import find_repeats, remove_repeats
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, read_records, rows, settings


def reference_suffix_dedup(
    texts: list[str | None], length: int, keep_first: bool
) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[pos : pos + length]
        for data in encoded
        for pos in range(len(data) - length + 1)
    )
    seen, results = set(), []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if counts[window := data[pos : pos + length]] > 1:
                if window in seen or not keep_first:
                    removal_mask[pos : pos + length] = b"x" * length
                seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_reference(
    spark, texts: list[str | None], length: int, keep_first: bool
) -> None:
    result = find_repeats(
        documents(spark, enumerate(texts)).repartition(3), length, keep_first
    )
    actual = [
        ([tuple(span) for span in row.removed], bytes(row.kept_bytes))
        for row in sorted(result.collect())
    ]
    assert actual == reference_suffix_dedup(texts, length, keep_first)


@given(st.text("ab", min_size=1, max_size=40), st.integers(1, 4))
def test_longest_previous_factors_match_brute_force(text, min_length):
    def lcp_length(first: int, second: int) -> int:
        return len(os.path.commonprefix([text[first:], text[second:]]))

    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    lcp_array = [0, *map(lcp_length, suffix_array, suffix_array[1:]), 0]
    factors, sources = longest_previous_factors(
        np.array(suffix_array), np.array(lcp_array), min_length
    )
    for pos, (factor, source) in enumerate(zip(factors, sources)):
        longest = max((lcp_length(pos, prev_pos) for prev_pos in range(pos)), default=0)
        assert factor == (longest if longest >= min_length else 0)
        assert not factor or (source < pos and lcp_length(pos, source) == factor)


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_repeated_passages_overlaps_and_boundary_lengths(spark, keep_first):
    passage = prose("passage", 70)
    base = prose("base", 300)
    at_threshold = passage.encode()[:200].decode(errors="ignore").ljust(200, ".")
    too_short = "".join(map(str, range(200)))[:199]
    texts = [
        *(f"{prose(n, 30)} {passage} {prose(-n, 30)}" for n in range(1, 5)),
        *(
            base,
            base,
            replace_random_words(base, 1, 3),
            replace_random_words(base, 2, 8),
        ),
        *(
            at_threshold,
            at_threshold,
            f"<{too_short}>",
            f"[{too_short}]",
            too_short[:100],
            too_short[100:] + "!",
        ),
        *("a" * 200, "b" * 201, "the same " * 90, "\0" * 450, "語" * 300, None, ""),
    ]
    assert_matches_reference(spark, texts, 200, keep_first)


@pytest.mark.parametrize(("length", "keep_first"), [(8, True), (13, False), (50, True)])
def test_random_small_alphabet_texts_match_reference(spark, length, keep_first):
    rng = random.Random(length)
    fragments = ["a", "b", "é", "\0", "ab" * (length // 4), "abb" * (length // 5)]
    assert_matches_reference(
        spark,
        ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(150)],
        length,
        keep_first,
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_skew_from_high_frequency_passage(spark, keep_first):
    passage = prose("common", 12)
    assert_matches_reference(
        spark,
        [f"{prose(n, 2)} {passage} {prose(-n, 2)}" for n in range(3 * MAX_RUNS)],
        40,
        keep_first,
    )


def test_handles_text_spanning_multiple_blocks(spark):
    long_text = prose("long", SLAB_BYTES // 2)
    boundary_text = long_text.encode()[SLAB_BYTES - 150 : SLAB_BYTES + 150].decode(
        errors="ignore"
    )
    assert_matches_reference(
        spark,
        [boundary_text, long_text + long_text[:500] + "z" * SLAB_BYTES],
        200,
        True,
    )


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    first, second, third = (prose(seed, 60) for seed in "abc")
    edge_cases = [
        (None, first),
        (7, first),
        (1, second),
        (1, second),
        (2, third),
        (2, "other"),
        (None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, edge_cases).repartition(4),
        "doc",
        "start",
        "removed",
        "KEPT_BYTES",
    )
    assert_columns_preserved(find_repeats(docs), "doc", "start")
    assert rows(remove_repeats(docs), "doc_id", "text") == rows(
        documents(spark, [(None, ""), *edge_cases[1:]]), "doc_id", "text"
    )
    assert find_repeats(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_repeats(docs, length=7)


def test_removal_never_splits_a_multibyte_character(spark):
    docs = documents(
        spark, enumerate(["one 亜0123456789語 end", "two 㺜0123456789誤 end"])
    )
    assert rows(remove_repeats(docs, length=10), "doc_id", "text")[1] == (
        1,
        "two 㺜誤 end",
    )


def test_query_matches_reference_and_shuffles_text_once(spark, sample_dir):
    docs = sorted(read_records(sample_dir, "documents"), key=lambda row: row["doc_id"])
    expected = [
        (
            row["doc_id"],
            size := len(row["text"].encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            docs, reference_suffix_dedup([row["text"] for row in docs], 200, False)
        )
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = suffix_array_dedup(spark, sample_dir)
        assert rows(result) == expected
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text#", get_executed_plan(result))
