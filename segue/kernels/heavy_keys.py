"""A bounded-size summary of the heavy hitters in a partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

BATCHES_PER_MERGE = 50


def summarise_heavy_hitters(
    batches: Iterable[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Reduce ``key`` and ``weight`` rows to at most ``capacity`` rows, plus one with a null key.

    Uses the Misra-Gries algorithm: whenever there are too many keys, all weights are decremented equally.
    A key is undercounted by at most 1/(capacity + 1) of the total weight. The null key holds that total.
    """
    batches = iter(batches)
    keys = np.empty(0, np.int64)
    weights = np.empty(0, np.int64)
    total = 0
    while chunk := list(islice(batches, BATCHES_PER_MERGE)):
        total += sum(batch["weight"].sum(min_count=0).as_py() for batch in chunk)
        merged = pa.table(
            {
                "key": np.concatenate([keys, *(batch["key"] for batch in chunk)]),
                "weight": np.concatenate(
                    [weights, *(batch["weight"] for batch in chunk)]
                ),
            }
        )
        sums = merged.group_by("key", use_threads=False).aggregate([("weight", "sum")])
        keys = sums["key"].to_numpy()
        weights = sums["weight_sum"].to_numpy()
        if len(keys) > capacity:
            threshold = np.partition(weights, -capacity - 1)[-capacity - 1]
            keys = keys[weights > threshold]
            weights = weights[weights > threshold] - threshold
    yield pa.record_batch({"key": keys, "weight": weights})
    yield pa.record_batch(
        {"key": pa.nulls(1, pa.int64()), "weight": pa.array([total], pa.int64())}
    )
