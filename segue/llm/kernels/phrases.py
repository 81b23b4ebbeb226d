"""Word-level prefix-free parsing (Boucher et al., 2019) and phrase counting over the resulting chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from segue.llm.kernels.arrays import (
    GOLDEN,
    sizes_to_offsets,
    find_equal_runs,
    concat_ranges,
    mix64,
    iter_slabs,
    get_text_buffers,
)
from segue.llm.kernels.shingles import (
    CASE_SENSITIVE_TABLE,
    SPACE,
    build_byte_table,
    hash_words,
)

# Phrases never span these characters. Spaces and tabs only separate words.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
WORD_BYTE_TABLE = build_byte_table(f"{PHRASE_DELIMITERS} \t", lower_case=True)
IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(PHRASE_DELIMITERS.encode()))

# Sentinel for the total word count. It is a delimiter, so it cannot collide with a real phrase.
WILDCARD_WORD = "?"

CHUNK_SCHEMA = pa.schema(
    {"lang": pa.string(), "chunk": pa.string(), "n_owned": pa.int32()}
)
PACKET_SCHEMA = pa.schema(
    {
        "mailbox": pa.int32(),
        "lang": pa.string(),
        "phrases": pa.binary(),
        "counts": pa.binary(),
    }
)
COUNT_SCHEMA = pa.schema({"lang": pa.string(), "phrase": pa.string(), "f": pa.int64()})

BYTES_PER_AGGREGATION = 4 << 20


def parse_texts(
    batches: Iterable[pa.RecordBatch], overlap: int, period: int
) -> Iterator[pa.RecordBatch]:
    """Split (``lang``, ``text``) rows into ``CHUNK_SCHEMA`` chunks of words joined by single spaces.

    Chunking is content-defined: about one in ``period`` windows of ``overlap`` words is a trigger, based only
    on its hash. A trigger ends one chunk and starts the next, so a passage yields the same chunks wherever it
    occurs. Each chunk owns its first ``n_owned`` words, up to the next trigger, and the phrases starting there.
    """
    for batch in batches:
        for first_row, data, offsets in iter_slabs(batch["text"]):
            word_hashes, word_offsets = hash_words(data, offsets, WORD_BYTE_TABLE)
            words, (run_starts, run_sizes) = _split_word_runs(data, offsets)
            run_stops = np.repeat(run_starts + run_sizes, run_sizes)
            window_hashes = word_hashes
            for shift in range(1, overlap):
                window_hashes = window_hashes * GOLDEN + np.roll(word_hashes, -shift)
            is_chunk_start = (mix64(window_hashes) % period == 0) & (
                np.arange(len(words)) + overlap < run_stops
            )
            is_chunk_start[run_starts] = True
            chunk_starts = np.flatnonzero(is_chunk_start)
            n_owned = np.diff(chunk_starts, append=len(words))
            sizes = np.minimum(
                n_owned + overlap, run_stops[chunk_starts] - chunk_starts
            )
            langs = batch["lang"].take(
                first_row + np.searchsorted(word_offsets, chunk_starts, "right") - 1
            )
            chunks = _join_text_groups(
                words.take(concat_ranges(chunk_starts, sizes)), sizes, " "
            )
            yield pa.record_batch(
                [langs, chunks, n_owned.astype(np.int32)], CHUNK_SCHEMA
            )


def post_counts(
    batches: Iterable[pa.RecordBatch], n_buckets: int, longest: int
) -> Iterator[pa.RecordBatch]:
    """Count the phrases each chunk owns, weighted by its ``count``, and pack them as ``PACKET_SCHEMA`` rows."""
    for chunks in _rebatch_by_size(batches):
        for lang, lang_chunks in _group_by_language(chunks):
            yield _pack_counts(
                lang,
                pa.concat_tables(_count_owned_phrases(lang_chunks, longest)),
                n_buckets,
            )


def forward_counts(packets: pa.Table, n_buckets: int) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts in an intermediate shuffle bucket and repack them for the final buckets."""
    return (
        _pack_counts(lang, _unpack_counts(lang_packets), n_buckets)
        for lang, lang_packets in _group_by_language(packets)
    )


def merge_phrase_counts(packets: pa.Table, min_count: int) -> pa.Table:
    """Return ``COUNT_SCHEMA`` rows for the phrases in a shuffle bucket that occur at least ``min_count`` times."""
    totals = []
    for lang, lang_packets in _group_by_language(packets):
        frequent = _unpack_counts(lang_packets).filter(pc.field("f") >= min_count)
        totals.append(frequent.add_column(0, "lang", pa.repeat(lang, len(frequent))))
    return pa.concat_tables(totals)


def _split_word_runs(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, tuple[np.ndarray, np.ndarray]]:
    """Tokenize a slab. Return its words, and the start and size of each run of words between delimiters."""
    delimited = np.insert(data, text_offsets, ord(PHRASE_DELIMITERS[0]))
    normalized = np.frombuffer(delimited.tobytes().translate(WORD_BYTE_TABLE), np.uint8)
    in_word = normalized != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    offsets = sizes_to_offsets(boundaries[1::2] - boundaries[::2]).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, normalized[in_word]))
    )
    return words, find_equal_runs(
        np.searchsorted(np.flatnonzero(IS_PHRASE_DELIMITER[delimited]), boundaries[::2])
    )


def _count_owned_phrases(chunks: pa.Table, longest: int) -> Iterator[pa.Table]:
    """Yield weighted counts for ``WILDCARD_WORD``, then for the phrases of each length up to ``longest``."""
    word_lists = pc.split_pattern(chunks["chunk"].combine_chunks(), " ")
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    n_owned = chunks["n_owned"].to_numpy()
    weights = chunks["count"].to_numpy()
    yield pa.table({"phrase": [WILDCARD_WORD], "f": [n_owned @ weights]})
    end_indices = concat_ranges(offsets[:-1], n_owned)
    chunk_indices = np.repeat(np.arange(len(chunks)), n_owned)
    phrases = words.take(end_indices)
    yield _sum_by_phrase(phrases, weights[chunk_indices])
    for _ in range(1, longest):
        can_extend = end_indices + 1 < offsets[chunk_indices + 1]
        end_indices = end_indices[can_extend] + 1
        chunk_indices = chunk_indices[can_extend]
        phrases = pc.binary_join_element_wise(
            phrases.filter(can_extend), words.take(end_indices), " "
        )
        yield _sum_by_phrase(phrases, weights[chunk_indices])


def _sum_by_phrase(phrases: pa.Array, counts: np.ndarray) -> pa.Table:
    encoded = phrases.dictionary_encode()
    sums = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(sums, encoded.indices.to_numpy(), counts)
    return pa.table({"phrase": encoded.dictionary, "f": sums})


def _pack_counts(lang: str, phrase_counts: pa.Table, n_buckets: int) -> pa.RecordBatch:
    phrases = phrase_counts["phrase"].combine_chunks()
    bucket_ids = ((_hash_phrases(phrases) >> 32) * n_buckets >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts, sizes = find_equal_runs(bucket_ids[order])
    compress = zstandard.ZstdCompressor().compress
    phrase_blobs = [
        compress(text.as_buffer())
        for text in _join_text_groups(phrases.take(order), sizes, "\n")
    ]
    count_blobs = [
        compress(counts.tobytes())
        for counts in np.split(phrase_counts["f"].to_numpy()[order], starts[1:])
    ]
    distinct_buckets = bucket_ids[order[starts]].astype(np.int32)
    return pa.record_batch(
        [
            distinct_buckets,
            pa.repeat(lang, len(distinct_buckets)),
            phrase_blobs,
            count_blobs,
        ],
        PACKET_SCHEMA,
    )


def _unpack_counts(packets: pa.Table) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    joined_phrases = pa.array(
        map(decompress, packets["phrases"].to_pylist()), pa.binary()
    ).view(pa.string())
    count_bytes = b"".join(map(decompress, packets["counts"].to_pylist()))
    return _sum_by_phrase(
        pc.split_pattern(joined_phrases, "\n").flatten(),
        np.frombuffer(count_bytes, np.int64),
    )


def _hash_phrases(phrases: pa.Array) -> np.ndarray:
    hashed_slabs = (
        hash_words(data, offsets, CASE_SENSITIVE_TABLE)
        for _, data, offsets in iter_slabs(phrases)
    )
    return mix64(
        np.concatenate(
            [
                np.add.reduceat(word_hashes, offsets[:-1])
                for word_hashes, offsets in hashed_slabs
            ]
        )
    )


def _join_text_groups(texts: pa.Array, sizes: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), texts),
        separator,
    )


def _group_by_language(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    encoded = table["lang"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return (
        (lang, table.take(indices))
        for lang, indices in zip(encoded.dictionary.to_pylist(), groups)
    )


def _rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables with about ``BYTES_PER_AGGREGATION`` bytes of chunk text, regardless of chunk length."""
    pending, n_bytes = [], 0
    for batch in batches:
        offsets = get_text_buffers(batch["chunk"])[1]
        for start, size in zip(*find_equal_runs(offsets[:-1] // BYTES_PER_AGGREGATION)):
            pending.append(batch.slice(start, size))
            n_bytes += offsets[start + size] - offsets[start]
            if n_bytes >= BYTES_PER_AGGREGATION:
                yield pa.Table.from_batches(pending)
                pending, n_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)
