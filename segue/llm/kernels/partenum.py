"""Generate, pack and match PartEnum signatures (Arasu, Ganti and Kaushik, 2006)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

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
    LOWER_CASE_TABLE,
    deduplicate_shingles,
    hash_shingles,
    compute_shingle_sets,
)

# A ``signer`` ID identifies one (set, size band) pair. Each signer has a metadata row with its ``node``,
# ``n_shingles`` and required match count (``needed``), plus rows that each represent ``count`` matches.
_INT64_COLUMNS = (
    "signer",
    "n_shingles",
    "needed",
    "count",
    "n_holders",
    "bucket",
    "first_crowd",
    "last_crowd",
)
MATCH_SCHEMA = pa.schema(
    dict.fromkeys(_INT64_COLUMNS, pa.int64()) | {"node": pa.binary()}
)
PACKET_SCHEMA = pa.schema(
    [
        *MATCH_SCHEMA,
        ("mailbox", pa.int32()),
        ("signatures", pa.binary()),
        ("senders", pa.binary()),
    ]
)

TEXTS_PER_PACKET = 1 << 15
BYTES_PER_PACKET = 8 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    :param crowd: hot signature threshold. A signature shared by more texts than this is too frequent to
        use as a join key. It selects between two exact strategies and never changes the result.
    """

    shingle_words: int = 5
    percent: int = 75
    crowd: int = 64

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.shingle_words > 0 and self.crowd > 0):
            raise ValueError(
                "The percentage must be from 1 to 100 and the other values positive"
            )

    def band_top(self, sizes: np.ndarray) -> np.ndarray:
        """Return the upper bound of each size's band. Similar sets fall in the same or adjacent bands."""
        growth_factor = max(-(-100 // self.percent), 2)
        upper_bounds = np.array(
            [min(16 * growth_factor**band, 1 << 48) for band in range(48)]
        )
        return upper_bounds[np.searchsorted(upper_bounds, sizes)]

    def most_differences(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets, given the sum of their sizes."""
        return size_sums * (100 - self.percent) // (100 + self.percent)


# Returns each signer's row index, set size, required match count and signature count, then all signatures.
SignatureFunction = Callable[[pa.RecordBatch, SimilarityConfig], tuple[np.ndarray, ...]]


def compute_set_signatures(
    shingles: np.ndarray, offsets: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each signer's set index, required match count and signature count, then all signatures.

    A pair is compared in the band of its larger set, so each set gets signatures for its own band and for
    that of its largest possible match. A band partitions the hash domain into ``g`` groups of three parts,
    and each pair of parts in a group forms a signature. The first difference in a group changes two of its
    signatures and the next at most one more, so ``k`` differences leave ``3g - k - min(k, g)`` unchanged.
    Empty signatures carry no information, so they are omitted and assumed to match.
    """
    sizes = np.diff(offsets)
    max_match_sizes = sizes * 100 // similarity.percent
    own_band = similarity.band_top(sizes)
    upper_band = similarity.band_top(max_match_sizes)
    set_indices = np.concatenate(
        [np.flatnonzero(sizes), np.flatnonzero(upper_band > own_band)]
    )
    band_limits = np.concatenate(
        [own_band[sizes > 0], upper_band[upper_band > own_band]]
    )
    n_groups = similarity.most_differences(2 * band_limits) * 5 // 8 + 4
    max_distances = similarity.most_differences(
        sizes[set_indices] + np.minimum(band_limits, max_match_sizes[set_indices])
    )

    elements = shingles[concat_ranges(offsets[set_indices], sizes[set_indices])]
    part_offsets = sizes_to_offsets(3 * n_groups)
    part_ids = (elements >> 33).view(np.int64) * np.repeat(
        3 * n_groups, sizes[set_indices]
    ) >> 31
    part_sums = np.zeros(part_offsets[-1], np.uint64)
    np.add.at(
        part_sums, part_ids + np.repeat(part_offsets[:-1], sizes[set_indices]), elements
    )
    pair_sums = part_sums + np.roll(part_sums.reshape(-1, 3), 1, axis=1).ravel()
    non_empty = np.flatnonzero(pair_sums)
    n_signatures = np.diff(np.searchsorted(non_empty, part_offsets))
    salts = non_empty + np.repeat((band_limits << 31) - part_offsets[:-1], n_signatures)
    min_matches = n_signatures - max_distances - np.minimum(max_distances, n_groups)
    return (
        set_indices,
        min_matches,
        n_signatures,
        mix64(pair_sums[non_empty] + salts.view(np.uint64) * GOLDEN),
    )


def sign_texts(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """Apply :func:`compute_set_signatures` to the ``text`` column. Implements ``SignatureFunction``."""
    results = []
    for first_row, data, offsets in iter_slabs(batch["text"]):
        shingles, set_offsets = deduplicate_shingles(
            *hash_shingles(data, offsets, similarity.shingle_words, LOWER_CASE_TABLE)
        )
        set_indices, *rest = compute_set_signatures(shingles, set_offsets, similarity)
        results.append(
            (first_row + set_indices, np.diff(set_offsets)[set_indices], *rest)
        )
    return tuple(map(np.concatenate, zip(*results)))


def sign_singly(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """Use each element of the ``shingles`` column as its own signature. Implements ``SignatureFunction``.

    This is the finest partitioning, so it needs neither size bands nor enumeration. A link requires at
    least ``similarity.percent`` percent of ``n_shingles`` to match.
    """
    sizes = batch["n_shingles"].to_numpy()
    shingles = batch["shingles"]
    signatures = shingles.flatten().to_numpy().view(np.uint64)
    min_matches = -(-similarity.percent * sizes // 100)
    return (
        np.arange(len(batch)),
        sizes,
        min_matches,
        shingles.value_lengths().to_numpy(),
        signatures,
    )


def list_shingles(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Return the distinct shingles of each text."""
    shingle_sets = compute_shingle_sets(
        texts, similarity.shingle_words, LOWER_CASE_TABLE
    )
    return pa.array(
        [shingles.view(np.int64) for shingles in shingle_sets], pa.list_(pa.int64())
    )


def post_signatures(
    batches: Iterator[pa.RecordBatch],
    n_buckets: int,
    sign: SignatureFunction,
    similarity: SimilarityConfig,
    relayed: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield signatures packed by shuffle bucket and a metadata row per signer. Input rows need a ``node``.

    The high 32 bits of a signature select its final shuffle bucket, and only the low 32 bits are sent there.
    ``senders`` holds two-byte offsets from the packet's ``signer``. A hash collision only adds a candidate.
    """
    base_signer_ids = count(TaskContext.get().partitionId() << 40, 2 * TEXTS_PER_PACKET)
    for batch, base_signer_id in zip(_split_batches(batches), base_signer_ids):
        row_indices, sizes, min_matches, n_signatures, signatures = sign(
            batch, similarity
        )
        order = np.argsort(signatures)
        relative_ids = np.repeat(
            np.arange(len(row_indices), dtype=np.uint16), n_signatures
        )[order]
        signature_dtype = np.uint64 if relayed else np.uint32
        yield from _pack_signatures(
            signatures[order],
            relative_ids,
            base_signer_id,
            n_buckets,
            similarity.crowd,
            signature_dtype,
        )
        metadata = {
            "node": batch["node"].take(row_indices),
            "n_shingles": sizes,
            "needed": min_matches,
        }
        yield _build_signer_batch(
            n_buckets, signer=base_signer_id + np.arange(len(row_indices)), **metadata
        )


def forward_signatures(
    packets: pa.Table, n_buckets: int, crowd: int
) -> Iterator[pa.RecordBatch]:
    """Repack an intermediate shuffle bucket for the final buckets, with full signer IDs in ``senders``."""
    signatures, signer_ids = _unpack_signatures(packets, np.uint64, np.uint16)
    # Packet order is nondeterministic, and a retried task must omit the same signers from hot signatures.
    order = np.lexsort((signer_ids, signatures))
    yield from _pack_signatures(
        signatures[order], signer_ids[order], 0, n_buckets, crowd, np.uint32
    )
    yield _build_signer_batch(n_buckets, **_get_passthrough_columns(packets))


def match_signatures(packets: pa.Table, crowd: int, relayed: bool) -> pa.Table:
    """Return the pass-through rows, followed by ``MATCH_SCHEMA`` rows for all signers that share a signature.

    Signatures with the same signers get the same ``bucket`` value. It is null for hot signatures, which have
    more than ``crowd`` signers.
    """
    signatures, signer_ids = _unpack_signatures(
        packets, np.uint32, np.int64 if relayed else np.uint16
    )
    sorted_keys = np.sort(
        signatures.astype(np.uint64) << 32 | np.arange(len(signer_ids), dtype=np.uint64)
    )
    is_duplicate = np.concatenate([[False], np.diff(sorted_keys >> 32) == 0, [False]])
    shared_keys = sorted_keys[np.flatnonzero(is_duplicate[:-1] | is_duplicate[1:])]
    signatures = shared_keys >> 32
    signer_ids = signer_ids[shared_keys.astype(np.uint32)]
    starts, sizes = find_equal_runs(signatures)
    group_hashes = np.add.reduceat(
        mix64(signer_ids.view(np.uint64) + GOLDEN), starts
    ).view(np.int64)
    group_sizes = np.repeat(sizes, sizes)
    group_hashes = np.repeat(group_hashes, sizes)
    is_rare = group_sizes <= crowd
    match_columns = {
        "signer": signer_ids,
        "count": np.ones_like(signer_ids),
        "n_holders": group_sizes,
        "bucket": group_hashes,
    }
    parts = (
        _get_passthrough_columns(packets),
        {name: values[is_rare] for name, values in match_columns.items()},
        _summarise_hot_signatures(signatures[~is_rare], signer_ids[~is_rare], crowd),
    )
    return pa.Table.from_batches(
        _build_record_batch(MATCH_SCHEMA, **columns) for columns in parts
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        has_text = "text" in batch.schema.names
        byte_offsets = (
            get_text_buffers(batch["text"])[1]
            if has_text
            else 8 * batch["shingles"].offsets.to_numpy()
        )
        slice_ids = (
            byte_offsets[:-1] // BYTES_PER_PACKET
            + np.arange(len(batch)) // TEXTS_PER_PACKET
        )
        yield from (
            batch.slice(start, size) for start, size in zip(*find_equal_runs(slice_ids))
        )


def _pack_signatures(
    signatures: np.ndarray,
    relative_ids: np.ndarray,
    base_signer_id: int,
    n_buckets: int,
    crowd: int,
    signature_dtype: type,
) -> Iterator[pa.RecordBatch]:
    """Pack sorted signatures. Once a signature is known to be hot, further occurrences are only summarised."""
    excess_indices = (
        np.flatnonzero(signatures[crowd + 1 :] == signatures[: -crowd - 1]) + crowd + 1
    )
    excess_signer_ids = base_signer_id + relative_ids[excess_indices].astype(np.int64)
    yield _build_signer_batch(
        n_buckets,
        **_summarise_hot_signatures(
            signatures[excess_indices], excess_signer_ids, crowd
        ),
    )
    signatures = np.delete(signatures, excess_indices)
    relative_ids = np.delete(relative_ids, excess_indices)
    bucket_ids = _hash_to_partition(signatures, n_buckets)
    starts, sizes = find_equal_runs(bucket_ids)

    def to_binary_array(values: np.ndarray) -> pa.Array:
        offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        )

    yield _build_record_batch(
        PACKET_SCHEMA,
        signer=np.full(len(starts), base_signer_id),
        mailbox=bucket_ids[starts],
        signatures=to_binary_array(signatures.astype(signature_dtype)),
        senders=to_binary_array(relative_ids),
    )


def _unpack_signatures(
    packets: pa.Table, signature_dtype: type, id_dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return all signatures in a shuffle bucket's packets, and the signer ID of each."""
    packed_rows = packets.filter(packets["signatures"].is_valid())
    signatures, offsets = get_text_buffers(packed_rows["signatures"].combine_chunks())
    relative_ids = get_text_buffers(packed_rows["senders"].combine_chunks())[0].view(
        id_dtype
    )
    sizes = np.diff(offsets) // np.dtype(signature_dtype).itemsize
    return (
        signatures.view(signature_dtype),
        np.repeat(packed_rows["signer"].to_numpy(), sizes) + relative_ids,
    )


def _get_passthrough_columns(packets: pa.Table) -> dict[str, pa.Array]:
    rows = packets.filter(packets["signatures"].is_null())
    return {name: rows[name].combine_chunks() for name in MATCH_SCHEMA.names}


def _summarise_hot_signatures(
    signatures: np.ndarray, signer_ids: np.ndarray, crowd: int
) -> dict[str, np.ndarray]:
    """Aggregate hot signatures into one row per signer and return the columns."""
    order = np.argsort(signer_ids)
    signature_ids, (starts, sizes) = signatures[order].astype(np.uint32).astype(
        np.int64
    ), find_equal_runs(signer_ids[order])
    return {
        "signer": signer_ids[order[starts]],
        "count": sizes,
        "n_holders": np.full(len(sizes), crowd + 1),
        "first_crowd": np.minimum.reduceat(signature_ids, starts),
        "last_crowd": np.maximum.reduceat(signature_ids, starts),
    }


def _build_signer_batch(
    n_buckets: int, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build pass-through rows, hash-partitioned by signer ID to spread them evenly over the shuffle buckets."""
    hashes = mix64(np.asarray(columns["signer"]).view(np.uint64))
    return _build_record_batch(
        PACKET_SCHEMA, mailbox=_hash_to_partition(hashes, n_buckets), **columns
    )


def _hash_to_partition(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * n_buckets >> 32).astype(np.int32)


def _build_record_batch(
    schema: pa.Schema, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch with ``schema``, filling missing columns with nulls."""
    n_rows = len(columns["signer"])
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema,
    )
