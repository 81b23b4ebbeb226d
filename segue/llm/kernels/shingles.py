"""Vectorized 64-bit hashing of words and word shingles over batches of texts."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from segue.llm.kernels.arrays import (
    GOLDEN,
    sizes_to_offsets,
    sliding_byte_view,
    concat_ranges,
    mix64,
    iter_slabs,
)

SPACE = ord(" ")


def build_byte_table(separators: str, lower_case: bool) -> bytes:
    """Build a byte translation table that maps ``separators`` to spaces and optionally lowercases ASCII."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


CASE_SENSITIVE_TABLE = build_byte_table(string.whitespace, lower_case=False)
LOWER_CASE_TABLE = build_byte_table(string.whitespace, lower_case=True)
STRIP_PUNCTUATION_TABLE = build_byte_table(
    string.whitespace + string.punctuation, lower_case=True
)


def hash_words(
    data: np.ndarray, offsets: np.ndarray, byte_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in a slab, and each text's offset into those hashes."""
    translated = np.frombuffer(data.tobytes().translate(byte_table), np.uint8)
    delimited = np.insert(translated, offsets, SPACE)
    is_space = delimited == SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = sliding_byte_view(delimited, "<u8")

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (np.maximum(8 - remaining_bytes, 0) * 8).astype(np.uint64)
        return mix64(
            mix64(uint64_view[positions] << excess_bits)
            + remaining_bytes.astype(np.uint64)
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def hash_shingles(
    data: np.ndarray, offsets: np.ndarray, width: int, byte_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in text order, with per-text offsets.

    A non-empty text with fewer than ``width`` words yields a single shingle.
    """
    word_hashes, word_offsets = hash_words(data, offsets, byte_table)
    n_words = np.diff(word_offsets)
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width - 1), 0)
    n_windows = len(padded) - width + 1
    hashes = padded[:n_windows]
    for shift in range(1, width):
        hashes = hashes * GOLDEN + padded[shift : shift + n_windows]
    sizes = np.maximum(n_words - width + 1, n_words > 0)
    text_starts = word_offsets[:-1] + (width - 1) * np.arange(len(sizes))
    return mix64(hashes[concat_ranges(text_starts, sizes)]), sizes_to_offsets(sizes)


def deduplicate_shingles(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, with per-text offsets."""
    sorted_shingles = shingles.copy()
    for start, stop in pairwise(offsets.tolist()):
        sorted_shingles[start:stop].sort()
    is_first = np.ones(len(sorted_shingles) + 1, bool)
    is_first[1:-1] = sorted_shingles[1:] != sorted_shingles[:-1]
    is_first[offsets] = True
    return sorted_shingles[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]


def compute_shingle_sets(
    texts: pa.Array, width: int, byte_table: bytes
) -> list[np.ndarray]:
    """Return the sorted, distinct shingles of each text."""
    shingle_sets = []
    for _, data, offsets in iter_slabs(texts):
        shingles, set_offsets = deduplicate_shingles(
            *hash_shingles(data, offsets, width, byte_table)
        )
        shingle_sets += np.split(shingles, set_offsets[1:-1])
    return shingle_sets
