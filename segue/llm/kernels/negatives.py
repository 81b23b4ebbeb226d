"""Hard negative mining: exact inner products per tile, and a scan of sorted keys that builds triplets."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

CANDIDATE_SCHEMA = pa.schema(
    {"anchor_id": pa.int64(), "score": pa.int64(), "vec_id": pa.int64()}
)
LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Sort by anchor, score descending, positives first, then id. Fields are unsigned and big-endian so that
# byte order matches numeric order.
SORT_KEY_FORMAT = ">QQ?Q"
ANCHOR_BYTES = 8

SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class MiningConfig:
    """Selection criteria for hard negatives.

    :param n_positives: number of top-scoring rows with the anchor's label to use as positives
    :param n_negatives: maximum number of negatives per (anchor, positive) pair
    :param low_percent: negatives below this percentage of the positive's score are too easy
    :param high_percent: negatives above this percentage are likely to be mislabelled positives
    :param scale: quantization factor; a component ``x`` becomes the integer ``floor(scale * x)``
    """

    n_positives: int = 5
    n_negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        is_valid_range = 0 <= self.low_percent < self.high_percent <= 100
        if not is_valid_range or min(self.n_positives, self.n_negatives) < 1:
            raise ValueError(
                "The percentages must rise within 0 to 100 and the counts be positive"
            )

    def window(self, positive_score: int) -> range:
        """Return the allowed score range for a positive's negatives. Empty if its score is below zero."""
        low = self.low_percent * positive_score
        high = self.high_percent * positive_score
        return range(-(-low // 100), high // 100 + 1)


@dataclass(slots=True)
class _OpenWindow:
    positive_id: int
    positive_score: int
    scores: range
    n_emitted: int = 0


def offer_positives(
    anchors: pa.Table, rows: pa.Table, config: MiningConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's top-scoring ``rows`` with the same label, excluding the anchor itself."""
    for anchor_batch, ids, scores, same_label in _iter_score_batches(anchors, rows):
        rankings = map(
            _rank_scores,
            scores,
            same_label & (anchor_batch["vec_id"].to_numpy()[:, None] != ids),
        )
        yield _build_candidate_batch(
            anchor_batch,
            ids,
            scores,
            [ranking[: config.n_positives] for ranking in rankings],
        )


def offer_negatives(
    anchors: pa.Table, rows: pa.Table, config: MiningConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's top-scoring ``rows`` with a different label, per positive score window in ``levels``."""
    for anchor_batch, ids, scores, same_label in _iter_score_batches(anchors, rows):
        per_anchor = zip(scores, ~same_label, anchor_batch["levels"].to_pylist())
        yield _build_candidate_batch(
            anchor_batch,
            ids,
            scores,
            [_select_hardest_negatives(*anchor, config) for anchor in per_anchor],
        )


def pack_sort_key(anchor_id: int, score: int, is_negative: bool, vec_id: int) -> bytes:
    """Encode a scored pair as a binary sort key."""
    return struct.pack(
        SORT_KEY_FORMAT,
        anchor_id - LOWEST,
        HIGHEST - score,
        is_negative,
        vec_id - LOWEST,
    )


def anchor_hash(key: bytes) -> int:
    """Hash the anchor prefix of a sort key, so all keys for an anchor get the same value."""
    return zlib.crc32(key[:ANCHOR_BYTES])


def emit_negatives(
    sorted_keys: Iterable[bytes], config: MiningConfig
) -> Iterator[tuple[int, ...]]:
    """Yield ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` from sorted keys.

    A positive sorts before its negatives and opens a score window for them. The window closes when it is
    full or the scores drop below its lower bound. Open windows are the only state kept per anchor.
    """
    for encoded_anchor, entries in groupby(
        (struct.unpack(SORT_KEY_FORMAT, key) for key in sorted_keys), itemgetter(0)
    ):
        windows: list[_OpenWindow] = []
        for _, encoded_score, is_negative, encoded_id in entries:
            score, vec_id = HIGHEST - encoded_score, encoded_id + LOWEST
            if not is_negative:
                windows.append(_OpenWindow(vec_id, score, config.window(score)))
                continue
            windows = [
                w
                for w in windows
                if w.n_emitted < config.n_negatives and w.scores.start <= score
            ]
            for w in windows:
                if score in w.scores:
                    w.n_emitted += 1
                    yield encoded_anchor + LOWEST, w.positive_id, w.n_emitted, vec_id, w.positive_score, score


def _iter_score_batches(
    anchors: pa.Table, rows: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch of anchors with the sorted row ids, the pairwise score matrix and a same-label mask."""
    if not len(anchors) or not len(rows):
        return
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    labels = rows["label"].to_numpy()
    left, right = _to_padded_matrix(anchors["vector"]), _to_padded_matrix(
        rows["vector"]
    )
    n_dims = min(left.shape[1], right.shape[1])
    # Integers are exact up to 2**24 in float32 and 2**53 in float64. Beyond that, fall back to Python ints.
    score_bound = n_dims * np.prod(
        [np.abs(matrix, dtype=float).max(initial=1) for matrix in (left, right)]
    )
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**52 else object
    )
    left, right = left[:, :n_dims].astype(dtype), right[:, :n_dims].astype(dtype)
    batch_size = SCORES_PER_BATCH // len(rows) + 1
    for start in range(0, len(anchors), batch_size):
        anchor_batch = anchors.slice(start, batch_size)
        scores = left[start : start + batch_size] @ right.T
        int_scores = (
            scores.clip(LOWEST, HIGHEST) if dtype is object else scores
        ).astype(np.int64)
        yield anchor_batch, ids, int_scores, anchor_batch["label"].to_numpy()[
            :, None
        ] == labels


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), sizes.max()), np.int64)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def _rank_scores(scores: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the indices selected by ``mask`` in descending score order, breaking ties by lowest index."""
    indices = np.flatnonzero(mask)
    index_bits = len(scores).bit_length()
    inverted_scores = ~scores[indices]
    keys = inverted_scores << index_bits
    if not np.array_equal(keys >> index_bits, inverted_scores):
        return indices[np.argsort(inverted_scores, kind="stable")]
    # When score and index can be packed into one integer, a plain sort is much faster than argsort.
    return np.sort(keys | indices) & ((1 << index_bits) - 1)


def _select_hardest_negatives(
    scores: np.ndarray,
    mask: np.ndarray,
    positive_scores: list[int],
    config: MiningConfig,
) -> np.ndarray:
    """Return the indices of one anchor's top eligible scores in each window, ranking once for all windows."""
    lows, highs = np.array(
        [
            (window.start, window.stop - 1)
            for window in map(config.window, positive_scores)
        ]
    ).T
    ranking = _rank_scores(
        scores, mask & (lows.min() <= scores) & (scores <= highs.max())
    )
    inverted_scores = ~scores[ranking]
    spans = zip(
        inverted_scores.searchsorted(~highs),
        inverted_scores.searchsorted(~lows, "right"),
    )
    return np.unique(
        np.concatenate(
            [ranking[start:stop][: config.n_negatives] for start, stop in spans]
        )
    )


def _build_candidate_batch(
    anchors: pa.Table,
    ids: np.ndarray,
    scores: np.ndarray,
    selected_indices: list[np.ndarray],
) -> pa.RecordBatch:
    rows = np.repeat(np.arange(len(selected_indices)), list(map(len, selected_indices)))
    columns = np.concatenate(selected_indices)
    return pa.record_batch(
        [anchors["vec_id"].to_numpy()[rows], scores[rows, columns], ids[columns]],
        CANDIDATE_SCHEMA,
    )
