"""Suffix, longest common prefix (LCP) and longest previous factor (LPF) arrays over runs grouped by key."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segue.llm.kernels.arrays import (
    find_equal_runs,
    sliding_byte_view,
    concat_ranges,
    get_text_buffers,
)

MATCH_RESULT_SCHEMA = (
    "doc bigint, variant int, start int, n_windows int, later boolean, name binary"
)
NAME_BYTES = 16

# Each suffix array covers whole keys, up to about TARGET_RUNS runs. A key is split only above MAX_RUNS.
TARGET_RUNS = 512
MAX_RUNS = 1024


def settle_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows in runs sorted by ``key``, each with its bytes in ``segment``.

    ``later`` is true for windows with an earlier match and false for those earlier matches. If a key is
    ``split`` across tasks or across chunks here, a window with no earlier local match may have one elsewhere.
    Such a window is emitted as its own row, with its digest in ``name`` and a null ``later``.
    """
    for chunk, is_partial in _iter_chunks(batches):
        sort_keys = np.stack(
            [chunk[name].to_numpy() for name in ("start", "variant", "doc")]
        )
        order = np.lexsort(sort_keys)
        order = order[
            np.append(
                True, (sort_keys[:, order[1:]] != sort_keys[:, order[:-1]]).any(axis=0)
            )
        ]
        yield pa.concat_batches(
            list(_find_duplicate_windows(chunk.take(order), is_partial[order], length))
        )


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and start of the longest earlier match for each position.

    ``lcp[r]`` is the length of the prefix shared by ranks ``r - 1`` and ``r``, and is 0 at both
    ends. The best earlier match is the nearest smaller position before or after in suffix order
    (Crochemore and Ilie, 2008). Matches shorter than ``min_length`` are reported with length 0.
    """
    prev_ranks, prev_lcp = _find_nearest_smaller(suffix_array, lcp[:-1], -1, min_length)
    next_ranks, next_lcp = _find_nearest_smaller(suffix_array, lcp[1:], 1, min_length)
    lpf = np.empty_like(suffix_array)
    match_starts = np.empty_like(suffix_array)
    lpf[suffix_array] = np.maximum(prev_lcp, next_lcp)
    match_starts[suffix_array] = suffix_array.take(
        np.where(prev_lcp >= next_lcp, prev_ranks, next_ranks), mode="clip"
    )
    return lpf, match_starts


def _find_nearest_smaller(
    positions: np.ndarray, lcp: np.ndarray, step: int, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Use pointer jumping to find the nearest rank with a smaller position, and the LCP length with it."""
    nearest = np.arange(len(positions)) + step
    nearest_lcp = lcp.copy()
    active = np.flatnonzero(nearest_lcp >= min_length)
    while len(active := active[positions[nearest[active]] > positions[active]]):
        skipped = nearest[active]
        nearest_lcp[active] = np.minimum(nearest_lcp[active], nearest_lcp[skipped])
        nearest[active] = nearest[skipped]
        active = active[nearest_lcp[active] >= min_length]
    return nearest, np.where(nearest_lcp >= min_length, nearest_lcp, 0)


def _sort_suffixes(
    segments: pa.Array, n_windows: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix and LCP arrays over window starts. The LCP is 0 if the first 8 bytes differ."""
    max_windows = int(n_windows.max())
    width = length + max_windows
    padding, separator = (
        pa.scalar(bytes(size), segments.type) for size in (max_windows, 0)
    )
    data, offsets = get_text_buffers(
        pc.binary_join_element_wise(segments, padding, separator)
    )
    starts = concat_ranges(offsets[:-1], n_windows)
    lengths = np.repeat(offsets[1:] - max_windows, n_windows) - starts

    # Most suffixes differ within the first eight bytes, so only ties are compared in full.
    prefixes = sliding_byte_view(data, ">u8")[starts].astype(np.uint64)
    order = np.argsort(prefixes)
    has_same_prefix = np.concatenate([[False], np.diff(prefixes[order]) == 0, [False]])
    tied_ranks = np.flatnonzero(has_same_prefix[:-1] | has_same_prefix[1:])
    suffixes = sliding_byte_view(data, f"S{width}")[starts[order[tied_ranks]]]
    tie_order = np.argsort(suffixes, kind="stable")
    order[tied_ranks] = order[tied_ranks[tie_order]]

    suffix_bytes = suffixes[tie_order].view(np.uint8).reshape(-1, width)
    is_mismatch = suffix_bytes[1:] != suffix_bytes[:-1]
    is_mismatch[:, -1] = True
    tied_lengths = lengths[order[tied_ranks]]
    lcp = np.zeros(len(order) + 1, np.int64)
    lcp[tied_ranks[1:]] = np.minimum(
        is_mismatch.argmax(axis=1), np.minimum(tied_lengths[1:], tied_lengths[:-1])
    )
    return order, lcp * has_same_prefix


def _find_duplicate_windows(
    runs: pa.RecordBatch, is_partial: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield match results for runs given in text order. Identical runs are deduplicated before suffix sorting."""
    starts = runs["start"].to_numpy()
    sizes = runs["n_windows"].to_numpy()
    codes = runs["segment"].dictionary_encode().indices.to_numpy()
    _, first_rows, n_copies = np.unique(codes, return_index=True, return_counts=True)
    duplicate_rows = np.flatnonzero(n_copies[codes] > 1)
    yield _build_match_batch(
        runs,
        duplicate_rows,
        starts[duplicate_rows],
        sizes[duplicate_rows],
        later=first_rows[codes[duplicate_rows]] != duplicate_rows,
    )

    segments = runs["segment"].take(first_rows)
    lpf, match_starts = longest_previous_factors(
        *_sort_suffixes(segments, sizes[first_rows], length), length
    )
    has_earlier_match = lpf > 0
    is_match_source = np.zeros(len(lpf), bool)
    is_match_source[match_starts[has_earlier_match]] = True
    run_indices = np.repeat(first_rows, sizes[first_rows])
    positions = concat_ranges(starts[first_rows], sizes[first_rows])
    span_starts, n_windows = find_equal_runs(
        3 * run_indices + np.where(has_earlier_match, 2, is_match_source)
    )
    is_duplicate = (has_earlier_match | is_match_source)[span_starts]
    selected = span_starts[is_duplicate]
    yield _build_match_batch(
        runs,
        run_indices[selected],
        positions[selected],
        n_windows[is_duplicate],
        later=has_earlier_match[selected],
    )

    if len(selected := np.flatnonzero(is_partial[run_indices] & ~has_earlier_match)):
        texts = runs["segment"].to_pylist()
        windows = zip(
            run_indices[selected].tolist(),
            (positions[selected] - starts[run_indices[selected]]).tolist(),
        )
        digests = [
            blake2b(texts[run][i : i + length], digest_size=NAME_BYTES).digest()
            for run, i in windows
        ]
        yield _build_match_batch(
            runs,
            run_indices[selected],
            positions[selected],
            np.ones_like(selected),
            names=digests,
        )


def _build_match_batch(
    runs: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
    later: np.ndarray | None = None,
    names: list[bytes] | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc": runs["doc"].to_numpy()[row_indices],
            "variant": runs["variant"].to_numpy()[row_indices],
            "start": starts.astype(np.int32),
            "n_windows": n_windows.astype(np.int32),
            "later": pa.nulls(len(row_indices), pa.bool_()) if later is None else later,
            "name": (
                pa.nulls(len(row_indices), pa.binary())
                if names is None
                else pa.array(names, pa.binary())
            ),
        }
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of at most ``MAX_RUNS`` runs, with a mask of the runs whose key also occurs elsewhere."""
    split_key = None

    def take_chunk(runs: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        nonlocal split_key
        keys = runs["key"].to_numpy()
        last_key = keys[:TARGET_RUNS][-1]
        key_start, stop = np.searchsorted(keys, last_key, "left"), np.searchsorted(
            keys, last_key, "right"
        )
        if stop > MAX_RUNS and key_start:
            stop = key_start
        elif stop > MAX_RUNS:
            stop, split_key = MAX_RUNS, last_key
        chunk = runs[:stop]
        return chunk, chunk["split"].to_numpy(zero_copy_only=False) | (
            keys[:stop] == split_key
        )

    pending = []
    for batch in batches:
        pending = pa.concat_batches([pending, batch]) if len(pending) else batch
        while len(pending) > MAX_RUNS:
            yield (chunk_and_mask := take_chunk(pending))
            pending = pending[len(chunk_and_mask[0]) :]
    while len(pending):
        yield (chunk_and_mask := take_chunk(pending))
        pending = pending[len(chunk_and_mask[0]) :]
