from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from segue.llm.kernels.arrays import get_text_buffers
from segue.llm.kernels.network import calibrate_temperature, fit_mlp
from segue.llm.kernels.shingles import CASE_SENSITIVE_TABLE, hash_words
from segue.llm.kernels.word_vectors import N_DIMENSIONS, pool
from segue.llm.quality_classifier import fit_classifier, fit_word_vectors
from segue.llm.queries import quality_classifier
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import read_records, rows


def labels(spark, records):
    return spark.createDataFrame(list(records), "doc_id bigint, quality int")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def reference_features(texts: list[str]) -> list[list[float]]:
    """Sum each word's context index vectors, apply a signed square root, normalise and pool per text."""
    vocabulary = sorted({word for text in texts for word in words(text)})
    hashes = dict(
        zip(
            vocabulary,
            hash_words(*get_text_buffers(pa.array(vocabulary)), CASE_SENSITIVE_TABLE)[
                0
            ].tolist(),
        )
    )
    hashed_texts = [[hashes[word] for word in words(text)] for text in texts]
    context_sums = defaultdict(lambda: np.zeros(48))
    for word_hashes in hashed_texts:
        for pos, word in enumerate(word_hashes):
            for neighbour in (
                word_hashes[max(pos - 2, 0) : pos] + word_hashes[pos + 1 : pos + 3]
            ):
                for i, sign in enumerate((1, 1, -1, -1)):
                    context_sums[word >> 48][
                        (neighbour >> 12 * i) % 4096 * 48 // 4096
                    ] += sign
    damped = {
        bucket: np.sign(total) * np.abs(total) ** 0.5
        for bucket, total in context_sums.items()
    }
    features = []
    for word_hashes in hashed_texts:
        vectors = np.array(
            [
                damped[word >> 48] / max(np.linalg.norm(damped[word >> 48]), 1)
                for word in word_hashes
            ]
        )
        log_length = math.log1p(len(word_hashes))
        log_distinct = math.log1p(len({word >> 48 for word in word_hashes}))
        features.append(
            [
                *vectors.mean(axis=0),
                *vectors.std(axis=0),
                log_length,
                log_distinct / log_length,
            ]
        )
    return features


def test_scores_match_reference_features_and_forward_pass(spark):
    texts = [
        prose(n, 20 + n) if n % 2 else f"buy now{n % 7} $$$ {prose(n, 4)} " * 9
        for n in range(60)
    ]
    docs = documents(spark, enumerate(texts))
    classifier = fit_classifier(
        docs, labels(spark, [(n, (n + (n % 9 == 0)) % 2) for n in range(60)])
    )
    net, expected = classifier.network, []
    for features in reference_features(texts):
        inputs = [
            (x - centre) / scale
            for x, centre, scale in zip(features, net.centre, net.scale)
        ]
        units = zip(net.hidden_weights.T, net.hidden_bias)
        hidden = [
            max(math.sumprod(inputs, weights) + bias, 0) for weights, bias in units
        ]
        logit = math.sumprod(hidden, net.output_weights) + net.output_bias[0]
        expected.append(1 / (1 + math.exp(-logit / net.temperature)))
    scores = [score for _, score in rows(classifier.score(docs), "doc_id", "score")]
    assert (
        scores == pytest.approx(expected, abs=1e-4) and max(scores) - min(scores) > 0.2
    )


def test_words_with_the_same_context_get_the_same_vector(spark):
    docs = documents(
        spark,
        enumerate(
            [
                "a small cat sleeps here",
                "a small dog sleeps here",
                "we count taxes in spring",
            ]
        ),
    )
    vectors = fit_word_vectors(docs.coalesce(1))
    cat, dog, taxes = pool(pa.array(["cat", "dog", "taxes"]), vectors)[:, :N_DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and abs(cat @ taxes) < 0.5
    assert np.array_equal(fit_word_vectors(docs.repartition(3)), vectors)


def test_mlp_learns_nonlinear_boundary_and_calibrates_temperature():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 2))
    targets = (features.prod(axis=1) > 0).astype(float)
    network = fit_mlp(features[:4000], targets[:4000], seed=0)
    assert (
        np.mean((network.probabilities(features[4000:]) > 0.5) == targets[4000:]) > 0.95
    )
    noisy_targets = np.abs(targets[4000:] - (rng.random(2000) < 0.2))
    assert (
        calibrate_temperature(network, features[4000:], targets[4000:]).temperature < 1
    )
    assert (
        calibrate_temperature(network, features[4000:], noisy_targets).temperature > 1
    )


def test_handles_edge_case_rows_and_labels(spark):
    records = [
        (n, prose(n, 60) if n % 2 else f"buy now{n} $$$ " * 20) for n in range(120)
    ]
    edge_cases = [
        (None, prose("none", 60)),
        (200, None),
        (201, ""),
        (202, " \n"),
        (203, prose("long", 200_000)),
        records[1],
    ]
    docs = with_conflicting_columns(
        documents(spark, records + edge_cases), "label", "features", "score"
    )
    labels_df = labels(
        spark,
        [
            *((n, n % 2) for n in range(100)),
            (1, 1),
            (None, 1),
            (101, None),
            (103, 7),
            (999, 0),
        ],
    )
    scored = fit_classifier(docs, labels_df, max_examples=80).score(docs)
    assert_columns_preserved(scored, "label", "features")
    actual = rows(scored, "doc_id", "score")
    scores = dict(actual)
    assert len(actual) == len(records + edge_cases) and len(set(actual)) == len(scores)
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[200] == scores[201] == scores[202]
    )
    assert all((scores[n] > 0.5) == n % 2 for n in range(100, 120))


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_classifier(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    assert rows(model.score(documents(spark, [(1, "any text")])), "score") == [(0.5,)]


def test_query_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path
):
    actual = rows(quality_classifier(spark, sample_dir))
    assert all(
        held_out == is_held_out(i) and predicted == (score >= 0.3)
        for i, held_out, score, predicted in actual
    )
    label_records = read_records(sample_dir, "labels")
    predictions = {
        doc_id: predicted for doc_id, held_out, _, predicted in actual if held_out
    }
    assert (
        np.mean(
            [
                predictions[row["doc_id"]] == row["quality"]
                for row in label_records
                if row["doc_id"] in predictions
            ]
        )
        > 0.9
    )

    flipped = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in label_records
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert rows(quality_classifier(spark, str(tmp_path))) == actual
