"""Helpers for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB

# Texts are processed in slabs of about this size, so that temporary arrays fit in the CPU cache.
SLAB_BYTES = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix in which each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * SECOND_MULTIPLIER
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets, from 0 up to and including their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each run of consecutive equal values."""
    starts = np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )
    return starts, np.diff(starts, append=len(values))


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slabs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the first row index, bytes and offsets of each slab of whole texts. An oversized text gets its own slab."""
    data, offsets = get_text_buffers(texts)
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + SLAB_BYTES, "right")) - 1,
            start + 1,
        )
        yield start, data[offsets[start] : offsets[stop]], offsets[
            start : stop + 1
        ] - offsets[start]
        start = stop


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte of ``data``, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))
