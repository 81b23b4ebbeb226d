"""Group the sliding windows of a text into runs, such that identical windows get the same key at any position.

A window is a substring of the target length. Its anchor (minimizer) is the substring of about a third of
that length whose leading bytes have the smallest hash (Schleimer et al., "Winnowing", 2003). Adjacent
windows usually select the same anchor and form one run, keyed by the anchor's hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from segue.llm.kernels.arrays import (
    GOLDEN,
    SLAB_BYTES,
    find_equal_runs,
    sliding_byte_view,
    concat_ranges,
    mix64,
    iter_slabs,
)

RUN_SCHEMA = "doc bigint, variant int, start int, n_windows int, key bigint, tally int, later boolean"
UNDECIDED, ORIGINAL, LATER = range(3)


def find_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs found in rows of ``doc``, ``variant``, ``text``, which must be sorted in that order.

    Within a batch, ``tally`` holds the number of runs with a key on the first such run, and 0 on the rest.
    Runs that repeat nearby, as in periodic text, are resolved locally. These produce rows with a null key,
    where ``later`` distinguishes a duplicate from the first occurrence.
    """
    for batch in batches:
        docs = batch["doc"].to_numpy()
        variants = batch["variant"].to_numpy()
        distinct = batch.filter(
            np.append(True, (docs[1:] != docs[:-1]) | (variants[1:] != variants[:-1]))
        )
        block_runs = [
            _find_runs_in_block(data, offsets, start, first_row, length)
            for first_row, data, offsets in iter_slabs(distinct["text"])
            for start in range(0, len(data) - length + 1, SLAB_BYTES)
        ]
        if not block_runs:
            continue
        rows, starts, sizes, keys, states = (
            np.concatenate(column) for column in zip(*block_runs)
        )
        undecided = states == UNDECIDED
        _, first_indices, counts = np.unique(
            keys[undecided], return_index=True, return_counts=True
        )
        key_counts = np.zeros(len(keys), np.int32)
        key_counts[np.flatnonzero(undecided)[first_indices]] = counts
        yield pa.record_batch(
            {
                "doc": distinct["doc"].take(rows),
                "variant": distinct["variant"].take(rows),
                "start": starts.astype(np.int32),
                "n_windows": sizes.astype(np.int32),
                "key": pa.array(keys, mask=~undecided),
                "tally": key_counts,
                "later": pa.array(states == LATER, mask=undecided),
            }
        )


def _find_runs_in_block(
    data: np.ndarray, offsets: np.ndarray, block_start: int, first_row: int, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, size, key and state of each run in the slab's block at ``block_start``."""
    block = data[block_start : block_start + SLAB_BYTES + length - 1]
    anchor_bytes = max(length // 24, 1) * 8
    uint64_view = sliding_byte_view(block, "<u8")
    anchors = _find_minimizers(
        uint64_view[: len(block) - anchor_bytes + 1] * GOLDEN, length - anchor_bytes + 1
    )
    for end in (offsets[1:] - block_start).tolist():
        anchors[max(end - length + 1, 0) : end] = -1
    starts, sizes = find_equal_runs(anchors)
    inside_text = anchors[starts] >= 0
    starts = starts[inside_text]
    sizes = sizes[inside_text]
    keys = np.zeros(len(starts), np.uint64)
    for byte_offset in range(0, anchor_bytes, 8):
        keys = mix64(keys + uint64_view[anchors[starts] + byte_offset])
    starts, sizes, keys, states = _resolve_local_duplicates(
        block, starts, sizes, keys.view(np.int64), length
    )
    rows = np.searchsorted(offsets, starts + block_start, "right") - 1
    return rows + first_row, starts + block_start - offsets[rows], sizes, keys, states


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each sliding window of ``width`` hashes, return the first index with the smallest upper 32 bits."""
    minima = (hashes & 0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.int32)


def _resolve_local_duplicates(
    block: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    keys: np.ndarray,
    length: int,
) -> tuple[np.ndarray, ...]:
    """Replace runs that duplicate an earlier run in the block with as few resolved spans as possible."""
    _, key_indices, counts = np.unique(keys, return_inverse=True, return_counts=True)
    candidates = np.flatnonzero(counts[key_indices] > 1)
    text, seen = block.tobytes(), {}
    candidate_runs = zip(
        candidates.tolist(), starts[candidates].tolist(), sizes[candidates].tolist()
    )
    first_runs = np.array(
        [
            seen.setdefault(text[start : start + n + length - 1], run)
            for run, start, n in candidate_runs
        ],
        int,
    )
    duplicates = candidates[first_runs != candidates]
    originals = np.unique(first_runs[first_runs != candidates])
    states = np.full(len(block), UNDECIDED, np.int8)
    states[concat_ranges(starts[originals], sizes[originals])] = ORIGINAL
    states[concat_ranges(starts[duplicates], sizes[duplicates])] = LATER
    span_starts, span_sizes = find_equal_runs(states)
    resolved = states[span_starts] != UNDECIDED
    return (
        np.concatenate([np.delete(starts, duplicates), span_starts[resolved]]),
        np.concatenate([np.delete(sizes, duplicates), span_sizes[resolved]]),
        np.concatenate(
            [np.delete(keys, duplicates), np.zeros(resolved.sum(), np.int64)]
        ),
        np.concatenate(
            [
                np.full(len(keys) - len(duplicates), UNDECIDED, np.int8),
                states[span_starts[resolved]],
            ]
        ),
    )
