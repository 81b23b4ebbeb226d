from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from segue.llm.hard_negatives import BLOCK_COMPONENTS, MiningConfig, mine_hard_negatives
from segue.llm.kernels.negatives import (
    HIGHEST,
    LOWEST,
    emit_negatives,
    offer_negatives,
    pack_sort_key,
)
from tests.llm.support import with_conflicting_columns
from tests.support import read_records, rows, settings

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
LONGS = st.integers(LOWEST, HIGHEST)


def clamp_to_int64(value: int) -> int:
    return min(max(value, LOWEST), HIGHEST)


def reference_triplets(
    records: list[tuple], anchor_stride: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    valid_by_id = {}
    for vec_id, vector, label in records:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            labeled_vector = label, [
                clamp_to_int64(math.floor(config.scale * x)) for x in vector
            ]
            valid_by_id[vec_id] = min(
                labeled_vector, valid_by_id.get(vec_id, labeled_vector)
            )
    triplets = []
    for anchor, (label, vector) in (
        (key, row) for key, row in valid_by_id.items() if key % anchor_stride == 0
    ):
        scores = {
            key: clamp_to_int64(sum(a * b for a, b in zip(vector, row[1])))
            for key, row in valid_by_id.items()
        }
        ranking = sorted(
            set(valid_by_id) - {anchor}, key=lambda other: (-scores[other], other)
        )
        for positive in [other for other in ranking if valid_by_id[other][0] == label][
            : config.n_positives
        ]:
            low, high = (
                percent * scores[positive]
                for percent in (config.low_percent, config.high_percent)
            )
            hard_negatives = [
                n
                for n in ranking
                if valid_by_id[n][0] != label and low <= 100 * scores[n] <= high
            ]
            for rank, negative in enumerate(hard_negatives[: config.n_negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def assert_matches_reference(
    spark,
    records: list[tuple],
    anchor_stride: int,
    config: MiningConfig = MiningConfig(),
) -> list[tuple]:
    row_dicts = [dict(zip(VECTOR_SCHEMA.names, row)) for row in records]
    vectors = spark.createDataFrame(pa.Table.from_pylist(row_dicts, VECTOR_SCHEMA))
    input_df = with_conflicting_columns(
        vectors, "score", "tile", "vector", "is_anchor", "content"
    )
    actual = rows(
        mine_hard_negatives(input_df, col("vec_id") % anchor_stride == 0, config)
    )
    assert actual == reference_triplets(records, anchor_stride, config)
    return actual


def make_tied_vectors(n_rows: int) -> list[tuple]:
    """Generate rows with few distinct component values to force score ties; a third share the same vector."""
    rng = random.Random(3)
    vectors = [
        [rng.randint(-3, 3) / 4 for _ in range(4)] if n % 3 else [0.5] * 4
        for n in range(n_rows)
    ]
    return [(n - 50, vector, rng.randrange(3)) for n, vector in enumerate(vectors)]


@given(st.lists(st.tuples(LONGS, LONGS, st.booleans(), LONGS), max_size=20))
def test_keys_sort_by_anchor_then_descending_score_then_id(pairs):
    expected = sorted(pairs, key=lambda pair: (pair[0], -pair[1], *pair[2:]))
    assert sorted(pairs, key=lambda pair: pack_sort_key(*pair)) == expected


@pytest.mark.parametrize("largest", [3, 2896, 2897, 4097, 2**25, 2**27, 2**31])
def test_tile_yields_top_k_per_window_across_score_magnitudes(largest):
    rng = random.Random(largest)
    config = MiningConfig(n_negatives=3)
    vectors = [
        [largest // rng.randint(1, 4) - rng.randrange(2) for _ in range(2)]
        for _ in range(200)
    ]
    tile = pa.table(
        {"vec_id": range(200), "label": [n % 3 for n in range(200)], "vector": vectors}
    )
    scores = [clamp_to_int64(largest * x + (largest - 1) * y) for x, y in vectors]
    positive_scores = [max(scores), max(scores) // 2, 1]
    anchor = pa.table(
        {
            "vec_id": [0],
            "label": [0],
            "vector": [[largest, largest - 1]],
            "levels": [positive_scores],
        }
    )
    ranking = sorted((n for n in range(200) if n % 3), key=lambda n: -scores[n])
    expected_ids = {
        n
        for score in positive_scores
        for n in [n for n in ranking if scores[n] in config.window(score)][:3]
    }
    [candidates] = offer_negatives(anchor, tile, config)
    actual = sorted((row["vec_id"], row["score"]) for row in candidates.to_pylist())
    assert expected_ids and actual == [(n, scores[n]) for n in sorted(expected_ids)]


def test_negatives_are_emitted_before_anchor_group_is_fully_consumed():
    keys = iter(
        [
            pack_sort_key(7, 100, False, 1),
            *(pack_sort_key(7, 95 - n, True, n) for n in range(50)),
        ]
    )
    assert next(emit_negatives(keys, MiningConfig())) == (7, 1, 1, 5, 100, 90)
    assert len(list(keys)) == 44


def test_ties_and_duplicate_vectors_match_reference_with_small_tiles(
    spark, tight_limits
):
    with settings(spark, {BLOCK_COMPONENTS.key: 60}):
        assert assert_matches_reference(spark, make_tied_vectors(300), 7)


def test_custom_config_matches_reference(spark):
    config = MiningConfig(
        n_positives=2, n_negatives=30, low_percent=0, high_percent=100, scale=4
    )
    assert assert_matches_reference(spark, make_tied_vectors(120), 5, config)


def test_edge_case_rows_match_reference(spark):
    invalid = [
        (100, None, 1),
        (110, [1.0, None], 1),
        (120, [math.nan], 1),
        (121, [-math.inf], 2),
    ]
    invalid += [(130, [0.5] * 4, None), (None, [0.5] * 4, 1)]
    irregular = [
        (140, [], 1),
        (150, [0.0] * 4, 0),
        (160, [0.75], 2),
        (170, [0.25] * 9, 0),
        (180, [0.5] * 4, 9),
    ]
    duplicates = [(190, [0.5, 0.25, 0.5, 0.0], 1)] * 40 + [(190, [0.25] * 4, 2)]
    actual = assert_matches_reference(
        spark, make_tied_vectors(90) + invalid + irregular + duplicates, 10
    )
    assert {140, 150, 160, 170, 190} <= {anchor for anchor, *_ in actual}


def test_large_components_are_scored_exactly(spark):
    records = [(n, [2.0**22 - 7 * n * n, 1 / 256 * (n % 5)], 0) for n in range(8)]
    records += [(10 + n, [2.0**21, 1 / 256 * (n % 4)], 1) for n in range(20)]
    records += [(31, [2.0**50, 0.0], 0), (33, [2.0**127, -(2.0**127)], 0)]
    assert max(row[-1] for row in assert_matches_reference(spark, records, 3)) > 2**53


@pytest.mark.parametrize("table", [[], [(1, [0.5], 1)], [(0, [0.5], 1), (1, [0.4], 2)]])
def test_returns_no_rows_without_anchors_or_positives(spark, table):
    assert assert_matches_reference(spark, table, 100) == []


def test_sample_embeddings_match_reference(spark, sample_dir):
    records = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_records(sample_dir, "embeddings")
    ]
    assert len(assert_matches_reference(spark, records, 100)) > 100
