"""A size-partitioned MinHash index for containment search (after Zhu et al., "LSH Ensemble", 2016).

MinHash finds similar sets, but a short item has low similarity to a long text that contains it. Items are
therefore partitioned by size, and each partition scans a text in overlapping windows of twice its maximum
item size. This converts the containment threshold into a minimum Jaccard similarity, which determines the
partition's number of hashes. At such low similarities, one hash per LSH band requires the fewest hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from segue.llm.kernels.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    concat_ranges,
    mix64,
    iter_slabs,
)
from segue.llm.kernels.shingles import (
    STRIP_PUNCTUATION_TABLE,
    hash_shingles,
    compute_shingle_sets,
)
from segue.llm.kernels.short_items import ShortItemMatcher, plain_words

MATCH_TYPE = pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
MIN_STRIDE = 16


class _MinHashPartition:
    """MinHash values of the items with up to ``stride`` shingles, sorted for lookup."""

    def __init__(
        self,
        items: np.ndarray,
        shingle_sets: list[np.ndarray],
        stride: int,
        min_containment: float,
        false_negative_rate: float,
    ):
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        min_overlap = np.maximum(min_containment * sizes, 1)
        min_jaccard = (min_overlap / (2 * stride + sizes - min_overlap)).min()
        self.n_hashes = math.ceil(
            math.log(false_negative_rate) / math.log1p(-min_jaccard)
        )
        flat_shingles = np.concatenate(shingle_sets).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1]
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(flat_shingles * m, starts)
                for m in _generate_hash_multipliers(self.n_hashes)
            ]
        )
        keys = np.repeat(np.arange(self.n_hashes), len(items)) << 32 | minhashes
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = items[order % len(items)]
        self._occupied = np.zeros(1 << min(len(keys).bit_length() + 7, 25), bool)
        self._occupied[minhashes & (len(self._occupied) - 1)] = True

    def probe(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of ``signatures`` row and item that match on at least one hash."""
        rows, hash_indices = np.nonzero(
            self._occupied.take(signatures & (len(self._occupied) - 1))
        )
        keys = hash_indices << 32 | signatures[rows, hash_indices]
        starts = np.searchsorted(self._keys, keys, "left")
        n_items = np.searchsorted(self._keys, keys, "right") - starts
        return np.repeat(rows, n_items), self._items[concat_ranges(starts, n_items)]


class ContainmentIndex:
    """Finds the ``items`` (``item_id``, ``text``) whose containment in a text is at least ``min_containment``.

    Items with fewer words than a shingle, but at least ``min_bytes`` long, are matched as whole phrases.
    """

    def __init__(
        self,
        items: pa.Table,
        shingle_words: int,
        min_containment: float,
        false_negative_rate: float,
        min_bytes: int,
    ):
        short_items = {
            index: words
            for index, words in enumerate(map(plain_words, items["text"]))
            if 0 < len(words) < shingle_words and len(b" ".join(words)) >= min_bytes
        }
        self._short = ShortItemMatcher(short_items) if short_items else None
        all_shingle_sets = compute_shingle_sets(
            items["text"].combine_chunks(), shingle_words, STRIP_PUNCTUATION_TABLE
        )
        shingle_sets = [
            shingles[:0] if index in short_items else shingles
            for index, shingles in enumerate(all_shingle_sets)
        ]
        self._ids = items["item_id"].to_pylist()
        self._shingle_words = shingle_words
        self._least = min_containment
        self._sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        self._shingles, self._starts = np.concatenate(
            [np.zeros(0, np.uint64), *shingle_sets]
        ), sizes_to_offsets(self._sizes)
        levels = np.ceil(np.log2(np.maximum(self._sizes / MIN_STRIDE, 1))).astype(int)
        self._partitions = {}
        for level in np.unique(levels[self._sizes > 0]).tolist():
            level_items = np.flatnonzero((levels == level) & (self._sizes > 0))
            level_sets = [shingle_sets[item] for item in level_items]
            self._partitions[level] = _MinHashPartition(
                level_items,
                level_sets,
                MIN_STRIDE << level,
                min_containment,
                false_negative_rate,
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the list of matching items with their exact containment."""
        matches = [[] for _ in range(len(texts))]
        for first_row, data, offsets in iter_slabs(texts) if self._partitions else ():
            shingles, shingle_offsets = hash_shingles(
                data, offsets, self._shingle_words, STRIP_PUNCTUATION_TABLE
            )
            pairs = np.unique(
                np.concatenate(list(self._candidates(shingles, shingle_offsets)))
            )
            rows, items = np.divmod(pairs, len(self._ids))
            for start, size in zip(*find_equal_runs(rows)):
                row = rows[start]
                text_shingles = shingles[
                    shingle_offsets[row] : shingle_offsets[row + 1]
                ]
                matches[first_row + row] = self._verify(
                    text_shingles, items[start : start + size]
                )
        for text_matches, text in zip(matches, texts if self._short else ()):
            text_matches.extend(
                (self._ids[item], 1.0) for item in self._short.search(text)
            )
        return pa.array(matches, pa.list_(MATCH_TYPE))

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate (text, item) pairs, each encoded as one integer.

        The windows of one level are reused as the blocks of the next.
        """
        n_blocks = -(-np.diff(offsets) // MIN_STRIDE)
        rows = np.repeat(np.arange(len(n_blocks)), n_blocks)
        block_positions = concat_ranges(np.zeros_like(n_blocks), n_blocks)
        shingle_indices = (
            offsets[rows]
            + block_positions * MIN_STRIDE
            + np.arange(MIN_STRIDE)[:, None]
        )
        blocks = shingles.astype(np.uint32)[
            np.minimum(shingle_indices, offsets[rows + 1] - 1)
        ]
        n_hashes = max(partition.n_hashes for partition in self._partitions.values())
        minhashes = np.stack(
            [
                (blocks * multiplier).min(axis=0)
                for multiplier in _generate_hash_multipliers(n_hashes)
            ],
            axis=1,
        )
        for level in range(max(self._partitions) + 1):
            next_blocks = np.arange(len(rows)) + (np.diff(rows, append=-1) == 0)
            windows = np.minimum(minhashes, minhashes[next_blocks])
            if partition := self._partitions.get(level):
                hits, items = partition.probe(windows[:, : partition.n_hashes])
                yield rows[hits] * len(self._ids) + items
            is_even = block_positions % 2 == 0
            minhashes = windows[is_even]
            rows = rows[is_even]
            block_positions = block_positions[is_even] // 2

    def _verify(
        self, shingles: np.ndarray, items: np.ndarray
    ) -> list[tuple[int | None, float]]:
        sizes = self._sizes[items]
        present = np.isin(
            self._shingles[concat_ranges(self._starts[items], sizes)], shingles
        )
        containments = np.add.reduceat(present, sizes_to_offsets(sizes)[:-1]) / sizes
        return [
            (self._ids[item], containment)
            for item, containment in zip(items, containments.tolist())
            if containment >= self._least
        ]


def _generate_hash_multipliers(n_hashes: int) -> np.ndarray:
    """Return odd multipliers, each defining a different permutation of the 32-bit hashes."""
    return mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
