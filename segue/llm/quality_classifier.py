"""Train a text quality classifier on labelled examples and score every document.

Word vectors are unsupervised and are accumulated over the whole corpus by random indexing. A document's
features are the pooled vectors of all its words. A small MLP is trained on a bounded sample of labelled
documents, and a held-out part of that sample is used to calibrate its probabilities by temperature scaling.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from segue.llm.columns import PassthroughColumns
from segue.llm.kernels.network import MLPClassifier, calibrate_temperature, fit_mlp
from segue.llm.kernels.word_vectors import (
    N_FEATURES,
    SUMS_SCHEMA,
    add_blocks,
    pool,
    sum_contexts,
    to_unit_vectors,
)

# Every Nth example is held out from training and used for calibration.
CALIBRATION_STEP = 5


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. Its size is about 13 MB, regardless of corpus size."""

    vectors: Broadcast
    network: MLPClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed only from the full ``text``.

        Null, empty and blank texts are scored as documents with no words. Identical texts get identical
        scores. An existing ``score`` column is overwritten, and empty input produces empty output.
        """
        vectors, network = self.vectors, self.network

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(network.probabilities(pool(texts, vectors.value)).round(9))

        passthrough = PassthroughColumns(docs, "text")
        return passthrough.restore(
            passthrough.rows.withColumn("score", predict_probability("text")), "score"
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
    seed: int = 0,
) -> QualityClassifier:
    """Fit word vectors on all of ``docs`` and train the MLP on the documents labelled 0 or 1.

    :param labels: DataFrame with ``doc_id`` and the column named by ``label_col``
    :param max_examples: maximum number of labelled documents collected to the driver, sampled by id hash

    Null ids are ignored, as are labels that are null, neither 0 nor 1, or have no matching document.
    Examples are deduplicated by id, and conflicting labels resolve to 0. Unless both classes are present
    (they are not for empty input), every score is the smoothed fraction of label 1. Other columns are
    ignored, and the model is independent of row order and partitioning.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(fit_word_vectors(docs))

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(pool(texts, vectors.value)), pa.list_(pa.float32()))

    valid_labels_df = labels.select("doc_id", col(label_col).alias("label")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    deduped_df = valid_labels_df.groupBy("doc_id").agg(F.min("label").alias("label"))
    sample_df = (
        deduped_df.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .select("draw", "label", extract_features("text").alias("features"))
        .groupBy("draw", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    targets = examples["label"].to_numpy().astype(float)
    is_holdout = np.arange(1, len(targets) + 1) % CALIBRATION_STEP == 0
    network = fit_mlp(features[~is_holdout], targets[~is_holdout], seed)
    return QualityClassifier(
        vectors,
        calibrate_temperature(network, features[is_holdout], targets[is_holdout]),
    )


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Compute a fixed-size word vector matrix from every word in the corpus."""
    partial_sums_df = docs.select("text").mapInArrow(sum_contexts, SUMS_SCHEMA)
    return to_unit_vectors(
        partial_sums_df.repartition("block")
        .mapInArrow(add_blocks, SUMS_SCHEMA)
        .toArrow()
    )
