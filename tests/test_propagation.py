"""Test embedding propagation along the edges of synthetic graphs."""

from __future__ import annotations

import numpy as np
import pytest

from segue.models.embeddings import embed_items
from segue.plans.limits import BROADCAST_BYTES
from segue.plans.staging import stage
from tests.support import rows, settings, count_shuffled_rows

NO_COALESCE_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_propagation_step_shuffles_few_vectors_per_item(spark):
    edges = spark.range(12_000).selectExpr(
        "int(id % 200) AS src",
        "int(pmod(xxhash64(id), 203)) AS dst",
        "1 + id % 3 AS weight",
    )
    items = stage(spark.range(205).selectExpr("int(id) AS item_id", "5L AS freq"))
    embeddings = {}

    def embed(steps: int) -> None:
        embeddings[steps] = np.array(
            [vector for _, vector in rows(embed_items(edges, items, 4, steps=steps))]
        )

    embed(2)
    expected = embeddings[2]
    with settings(
        spark,
        {
            BROADCAST_BYTES.key: -1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            **NO_COALESCE_CONF,
        },
    ):
        assert (
            count_shuffled_rows(spark, embed, 2) - count_shuffled_rows(spark, embed, 1)
            < 4 * 205
        )
    assert embeddings[2] == pytest.approx(expected, abs=1e-5)
