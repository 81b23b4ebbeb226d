"""Bounded-space best-fit bin packing (Csirik and Johnson, 2001) for pieces of tokenized documents."""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched
from typing import NamedTuple

import pyarrow as pa
from tokenizers import Tokenizer

TOKEN_BYTES = 4
PLACED_PIECE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "piece": pa.int32()}
    | dict.fromkeys(["start", "length", "offset"], pa.int64())
)
SEQUENCE_SCHEMA = pa.schema({"ids": pa.binary(), "pieces": pa.list_(PLACED_PIECE_TYPE)})

TOKENS_PER_BATCH = 1 << 20
CACHED_WORDS, LONGEST_CACHED_WORD = 1 << 20, 40

# Matches a word of Latin letters and its trailing punctuation.
PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
PLAIN_LETTERS = "".join(filter(PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256))))

# If a fast path is invalid for a tokenizer, this text encodes to different ids with and without it.
TOKENIZER_PROBE_TEXT = " One two,  THREE?!\n\nfour\t5 'six\r\nÉté;\v.\fend. "


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and per-task limits for sequence packing.

    :param capacity: maximum number of tokens per sequence
    :param end_id: id of the end-of-document token appended to every document
    :param open_bins: maximum number of unfinished sequences held by a task
    :param lookahead: number of pieces buffered and sorted longest first; 1 preserves input order
    :param stream_bytes: minimum bytes of text per task, since each task ends with a partially filled sequence
    """

    capacity: int = 4096
    end_id: int = 1
    open_bins: int = 1024
    lookahead: int = 2048
    stream_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_bins, self.lookahead, self.stream_bytes) < 1:
            raise ValueError(
                "Capacity, open bins, lookahead and stream size must be positive"
            )


class DocumentPiece(NamedTuple):
    """A slice of ``length`` tokens from a document, beginning at ``start``."""

    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


class CachingEncoder(dict):
    """Encodes UTF-8 text to token ids, caching results where possible to minimize tokenizer calls.

    If whitespace only separates words, ids are cached per word. If case and trailing punctuation do not
    affect a word's ids either, all its variants share one tokenizer call. Both fast paths are first validated
    against ``TOKENIZER_PROBE_TEXT``, every plain letter and every added token in the vocabulary.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._splitter = (
            self._tokenizer.model,
            self._tokenizer.pre_tokenizer,
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            text.encode()
            for text in (
                TOKENIZER_PROBE_TEXT,
                *map(_build_probe_variants, [PLAIN_LETTERS, *added_tokens]),
            )
        ]
        for shares_forms in (True, False):
            self._shares_forms = shares_forms
            self.clear()
            self._goes_by_word = all(
                self._by_word(probe) == self._whole(probe) for probe in probes
            )
            if self._goes_by_word:
                break

    def encode(self, text: bytes) -> bytes:
        """Return the token ids of ``text`` as little-endian 32-bit integers."""
        return self._by_word(text) if self._goes_by_word else self._whole(text)

    def __missing__(self, word: bytes) -> bytes:
        plain_match = self._shares_forms and PLAIN_WORD_PATTERN.fullmatch(
            word.decode(errors="replace")
        )
        if not plain_match:
            ids = self._whole(word)
        elif (base_form := plain_match[1].lower()) == plain_match[0]:
            ids = self._plain(base_form)
        else:
            ids = self[base_form.encode()] + self[plain_match[2].encode()]
        # Frequent words appear early, so the cache needs no eviction once it is full.
        if len(self) < CACHED_WORDS and len(word) <= LONGEST_CACHED_WORD:
            self[word] = ids
        return ids

    def _plain(self, word: str) -> bytes:
        """Encode a lowercase word without normalization. ASCII words also skip pre-tokenization."""
        skip_pre_tokenizer = word.isascii() or not self._splitter
        parts = (
            [word]
            if skip_pre_tokenizer
            else [part for part, _ in self._splitter.pre_tokenize_str(word)]
        )
        return _ids_to_bytes(
            [token.id for part in parts for token in self._model.tokenize(part)]
        )

    def _by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _whole(self, text: bytes) -> bytes:
        return _ids_to_bytes(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )


def pack_best_fit(
    pieces: Iterable[DocumentPiece], capacity: int, open_bins: int
) -> Iterator[list[DocumentPiece]]:
    """Yield bins as they close. Each piece goes into the fullest open bin that fits it, or else a new bin.

    Bit ``f`` of ``free_mask`` is set if an open bin has ``f`` free slots. The lowest set bit at or above a
    piece's length is its best fit, and the lowest set bit overall is the bin to close when too many are open.
    """
    bins_by_free_slots: dict[int, list[list[DocumentPiece]]] = defaultdict(list)
    free_mask = n_open = 0

    def pop_fullest_bin(candidate_mask: int) -> tuple[int, list[DocumentPiece]]:
        nonlocal free_mask, n_open
        free_slots = (candidate_mask & -candidate_mask).bit_length() - 1
        n_open -= 1
        if len(bins_by_free_slots[free_slots]) == 1:
            free_mask ^= 1 << free_slots
        return free_slots, bins_by_free_slots[free_slots].pop()

    for piece in pieces:
        fit_mask = free_mask >> piece.length << piece.length
        free_slots, content = pop_fullest_bin(fit_mask) if fit_mask else (capacity, [])
        content.append(piece)
        if free_slots == piece.length:
            yield content
            continue
        if n_open == open_bins:
            yield pop_fullest_bin(free_mask)[1]
        bins_by_free_slots[free_slots - piece.length].append(content)
        free_mask |= 1 << free_slots - piece.length
        n_open += 1
    while free_mask:
        yield pop_fullest_bin(free_mask)[1]


def pack_texts(
    batches: Iterable[pa.RecordBatch], encoder: CachingEncoder, config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    """Tokenize a stream of ``doc_id``, ``text`` rows and pack them into batches with ``SEQUENCE_SCHEMA``."""
    buffers = batched(_tokenize_and_split(batches, encoder, config), config.lookahead)
    sorted_pieces = (
        piece
        for buffer in buffers
        for piece in sorted(buffer, key=lambda piece: -piece.length)
    )
    closed_bins = pack_best_fit(sorted_pieces, config.capacity, config.open_bins)
    for bins in batched(closed_bins, TOKENS_PER_BATCH // config.capacity + 1):
        ids = [b"".join(piece.ids for piece in content) for content in bins]
        yield pa.record_batch(
            [ids, list(map(_add_piece_offsets, bins))], SEQUENCE_SCHEMA
        )


def _build_probe_variants(text: str) -> str:
    """Build a probe with ``text`` between words, inside a word, and in lower and upper case."""
    return f"a {text} a{text} a{text}a {text.lower()}. {text.upper()}"


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], encoder: CachingEncoder, config: PackingConfig
) -> Iterator[DocumentPiece]:
    end_token = _ids_to_bytes([config.end_id])
    token_bytes = TOKEN_BYTES
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary())
        ):
            ids = encoder.encode(text.as_py() or b"") + end_token
            for piece_index, start in enumerate(
                range(0, len(ids) // token_bytes, config.capacity)
            ):
                piece_ids = ids[
                    start * token_bytes : (start + config.capacity) * token_bytes
                ]
                yield DocumentPiece(
                    doc_id, piece_index, start, len(piece_ids) // token_bytes, piece_ids
                )


def _add_piece_offsets(content: list[DocumentPiece]) -> list[tuple]:
    offsets = accumulate((piece.length for piece in content), initial=0)
    return [(*piece[:-1], offset) for piece, offset in zip(content, offsets)]
