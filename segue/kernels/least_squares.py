"""Per-block computation for one step of implicit-feedback alternating least squares (ALS)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

VECTORS_PER_MATMUL = 16_384
ROWS_PER_BATCH = 16_384

# Payload types of ``packed``: links as id pairs, the factor vector of ``id``, or a block's Gram matrix.
LINKS, FACTOR, GRAM = range(3)

PACKET_SCHEMA = pa.schema(
    {"by_item": pa.bool_(), "block": pa.int32(), "packed": pa.binary()}
)
REPLICA_SCHEMA = pa.schema(
    {
        "team": pa.int32(),
        "kind": pa.int32(),
        "id": pa.int32(),
        "readers": pa.int64(),
        "is_first": pa.bool_(),
        "packed": pa.binary(),
    }
)


@dataclass(frozen=True)
class BlockSolver:
    """Block-partitioned ALS solver. Blocks are grouped into teams, which share factor replicas.

    An id belongs to block ``id % n_blocks``, which is member ``block // n_teams`` of team ``block % n_teams``.
    """

    rank: int
    confidence: float
    regularisation: float
    n_blocks: int
    n_teams: int

    def pack_links(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialise each (``id``, ``item_id``) pair into packets routed to the blocks of both ids."""
        for batch in batches:
            user_ids = batch["id"].to_numpy()
            item_ids = batch["item_id"].to_numpy()
            for by_item, local_ids, neighbour_ids in (
                (False, user_ids, item_ids),
                (True, item_ids, user_ids),
            ):
                links, blocks = (
                    local_ids.astype(np.int64) << 32 | neighbour_ids.view(np.uint32),
                    local_ids % self.n_blocks,
                )
                order = np.lexsort((links, blocks))
                block_ids, starts = np.unique(blocks[order], return_index=True)
                packed = [
                    chunk.tobytes() for chunk in np.split(links[order], starts)[1:]
                ]
                yield pa.record_batch(
                    [[by_item] * len(block_ids), block_ids, packed],
                    schema=PACKET_SCHEMA,
                )

    def pack(self, features: pa.Array) -> pa.Array:
        """Serialise lists of floats to bytes."""
        return self._packed(features.flatten().to_numpy())

    def unpack(self, packed: pa.Array) -> pa.Array:
        """Deserialise the output of :meth:`pack` to lists of floats."""
        offsets = np.arange(len(packed) + 1, dtype=np.int32) * self.rank
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(_concat_bytes(packed), np.float32)
        )

    def hand_out(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield replicas of a block's existing factors, given those factors and the block's links."""
        local_ids, neighbour_ids, ids, vectors, _ = self._gather(batches)
        yield from self._copies(local_ids, neighbour_ids, vectors[np.argsort(ids)])

    def solve(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Solve for a block's factors from its links and its neighbours' factors, and yield their replicas."""
        local_ids, neighbour_ids, ids, vectors, gram = self._gather(batches)
        id_order = np.argsort(ids)
        neighbour_rows = id_order[np.searchsorted(ids[id_order], neighbour_ids)]
        _, starts, degrees = np.unique(local_ids, return_index=True, return_counts=True)
        factors = np.empty((len(starts), self.rank), np.float32)
        for degree in np.unique(degrees):
            same_degree = np.flatnonzero(degrees == degree)
            step = VECTORS_PER_MATMUL // (degree + self.rank) + 1
            for rows in np.split(same_degree, range(step, len(same_degree), step)):
                lhs = gram + self.regularisation * degree * np.eye(self.rank)
                rhs = 0
                for offset in range(0, degree, VECTORS_PER_MATMUL):
                    link_indices = starts[rows, None] + np.arange(
                        offset, min(offset + VECTORS_PER_MATMUL, degree)
                    )
                    neighbour_factors = vectors[neighbour_rows[link_indices]].astype(
                        float
                    )
                    lhs = (
                        lhs
                        + (self.confidence * neighbour_factors).transpose(0, 2, 1)
                        @ neighbour_factors
                    )
                    rhs = rhs + (1 + self.confidence) * neighbour_factors.sum(axis=1)
                factors[rows] = np.linalg.solve(lhs, rhs[..., None])[..., 0]
        yield from self._copies(local_ids, neighbour_ids, factors)

    def _gather(self, batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
        """Return both endpoints of the sorted links, the factor ids and vectors, and the Gram matrix."""
        links = bytearray()
        ids = bytearray()
        vectors = bytearray()
        grams = {}
        for batch in batches:
            kinds = batch["kind"].to_numpy()
            link_rows, factor_rows, gram_rows = (
                batch.filter(kinds == kind) for kind in (LINKS, FACTOR, GRAM)
            )
            links += _concat_bytes(link_rows["packed"])
            ids += factor_rows["id"].to_numpy().tobytes()
            vectors += _concat_bytes(factor_rows["packed"])
            grams.update(
                zip(
                    gram_rows["id"].to_pylist(),
                    map(np.frombuffer, gram_rows["packed"].to_pylist()),
                )
            )
        # Floating-point sums are order-dependent, so sort to make the result independent of arrival order.
        sorted_links = np.sort(np.frombuffer(links, np.int64))
        gram = sum((grams[key] for key in sorted(grams)), np.zeros(self.rank**2))
        return (
            (sorted_links >> 32).astype(np.int32),
            sorted_links.astype(np.int32),
            np.frombuffer(ids, np.int32),
            np.frombuffer(vectors, np.float32).reshape(-1, self.rank),
            gram.reshape(self.rank, self.rank),
        )

    def _copies(
        self, local_ids: np.ndarray, neighbour_ids: np.ndarray, vectors: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each factor to every team that reads it, and the block's Gram matrix to all teams."""
        if not len(local_ids):
            return
        ids, starts = np.unique(local_ids, return_index=True)
        members, teams = np.divmod(neighbour_ids % self.n_blocks, self.n_teams)
        chunks = np.split(
            vectors, range(VECTORS_PER_MATMUL, len(vectors), VECTORS_PER_MATMUL)
        )
        gram = sum(chunk.T.astype(float) @ chunk for chunk in chunks).ravel()
        is_first = np.ones(len(ids), bool)
        for team in range(self.n_teams):
            reader_masks = np.bitwise_or.reduceat(
                (teams == team).astype(np.int64) << members, starts
            )
            needed_rows = np.flatnonzero(reader_masks)
            for rows in np.split(
                needed_rows, range(ROWS_PER_BATCH, len(needed_rows), ROWS_PER_BATCH)
            ):
                constant_columns = (
                    np.full(len(rows), value, np.int32) for value in (team, FACTOR)
                )
                factor_columns = (
                    ids[rows],
                    reader_masks[rows],
                    is_first[rows],
                    self._packed(vectors[rows]),
                )
                yield pa.record_batch(
                    [*constant_columns, *factor_columns], schema=REPLICA_SCHEMA
                )
            is_first[needed_rows] = False
            yield pa.record_batch(
                [[team], [GRAM], ids[:1], [-1], [False], [gram.tobytes()]],
                schema=REPLICA_SCHEMA,
            )

    def _packed(self, vectors: np.ndarray) -> pa.Array:
        fixed_size_type = pa.binary(vectors.itemsize * self.rank)
        buffers = [None, pa.py_buffer(vectors.tobytes())]
        return pa.Array.from_buffers(
            fixed_size_type, vectors.size // self.rank, buffers
        ).cast(pa.binary())


def _concat_bytes(packed: pa.Array) -> bytes:
    return b"".join(packed.to_numpy(zero_copy_only=False))
