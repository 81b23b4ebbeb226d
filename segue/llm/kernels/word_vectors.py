"""Random indexing (Kanerva et al., 2000): a word's vector sums its context words' sparse index vectors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from segue.llm.kernels.arrays import find_equal_runs, iter_slabs
from segue.llm.kernels.shingles import CASE_SENSITIVE_TABLE, hash_words

SUMS_SCHEMA = "block int, sums array<bigint>"

# Words are hashed to the rows of a fixed-size embedding table, which is summed across tasks in blocks.
ROW_BITS = 16
N_ROWS = 1 << ROW_BITS
N_DIMENSIONS = 48
N_BLOCKS = 1024

# The non-zero entries of a word's index vector. Their dimensions are derived from the word's hash.
PROJECTION_SIGNS = (1, 1, -1, -1)
CONTEXT_WORDS = 2
N_FEATURES = 2 * N_DIMENSIONS + 2


def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one task's partial embedding table from the ``text`` column. Context windows never span texts."""
    sums = np.zeros(N_ROWS * N_DIMENSIONS, np.int64)
    for batch in batches:
        for _, data, offsets in iter_slabs(batch["text"]):
            word_hashes, word_offsets = hash_words(data, offsets, CASE_SENSITIVE_TABLE)
            text_indices = np.repeat(
                np.arange(len(word_offsets) - 1), np.diff(word_offsets)
            )
            row_offsets = _rows(word_hashes) * N_DIMENSIONS
            for i, sign in enumerate(PROJECTION_SIGNS):
                dimensions = (
                    (word_hashes >> 12 * i & 0xFFF) * N_DIMENSIONS >> 12
                ).view(np.int64)
                for distance in range(1, CONTEXT_WORDS + 1):
                    signs = (text_indices[distance:] == text_indices[:-distance]) * sign
                    np.add.at(
                        sums, row_offsets[distance:] + dimensions[:-distance], signs
                    )
                    np.add.at(
                        sums, row_offsets[:-distance] + dimensions[distance:], signs
                    )
    yield _to_record_batch(
        {
            block_id: block_sums
            for block_id, block_sums in enumerate(sums.reshape(N_BLOCKS, -1))
            if block_sums.any()
        }
    )


def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the partial sums of each block in a single streaming pass."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        partial_sums = batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
        for block_id, block_sums in zip(batch["block"].to_pylist(), partial_sums):
            totals[block_id] = totals.get(block_id, 0) + block_sums
    yield _to_record_batch(totals)


def to_unit_vectors(blocks: pa.Table) -> np.ndarray:
    """Build the L2-normalized embedding table. Square roots stop frequent context words from dominating."""
    sums = np.zeros((N_ROWS, N_DIMENSIONS), np.float32)
    for block_id, block_sums in zip(blocks["block"].to_pylist(), blocks["sums"]):
        sums.reshape(N_BLOCKS, -1)[block_id] = block_sums.values
    damped = np.sign(sums) * np.sqrt(np.abs(sums))
    return damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's word vector mean and standard deviation, log word count and lexical diversity."""
    features = np.zeros((len(texts), N_FEATURES), np.float32)
    for first_row, data, offsets in iter_slabs(texts):
        word_hashes, word_offsets = hash_words(data, offsets, CASE_SENSITIVE_TABLE)
        row_indices = _rows(word_hashes)
        for text_features, (start, stop) in zip(
            features[first_row:], pairwise(word_offsets.tolist())
        ):
            if n_words := stop - start:
                sorted_rows = np.sort(row_indices[start:stop])
                run_starts, counts = find_equal_runs(sorted_rows)
                weights = (counts / n_words).astype(np.float32)
                embeddings = vectors.take(sorted_rows[run_starts], axis=0)
                text_features[:N_DIMENSIONS] = mean = weights @ embeddings
                text_features[N_DIMENSIONS:-2] = np.sqrt(
                    np.maximum(weights @ np.square(embeddings) - np.square(mean), 0)
                )
                text_features[-2:] = np.log1p(n_words), np.log1p(
                    len(counts)
                ) / np.log1p(n_words)
    return features


def _rows(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> 64 - ROW_BITS).view(np.int64)


def _to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    sums = pa.array(list(blocks.values()), pa.list_(pa.int64()))
    return pa.record_batch({"block": pa.array(list(blocks), pa.int32()), "sums": sums})
