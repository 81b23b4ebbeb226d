from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, normalizers

from segue.llm.kernels.bins import CachingEncoder, DocumentPiece, pack_best_fit
from segue.llm.packing import PackingConfig, pack_documents, unpack_pieces
from segue.llm.queries import TOKENIZER_FILE, best_fit_packing
from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import get_executed_plan, read_records, rows


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request) -> tuple[Tokenizer, CachingEncoder]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return tokenizer, CachingEncoder(tokenizer.to_str())


def reference_pieces(records: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    pieces = []
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            piece_tokens = ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(piece_tokens),
                    np.array(piece_tokens, "<u4").tobytes(),
                )
            )
    return pieces


def reference_best_fit(
    sizes: list[int], capacity: int, max_open_bins: int
) -> list[int]:
    """Return best-fit bin loads in closing order, using a linear scan of the open bins."""
    closed_loads, open_loads = [], []
    for size in sizes:
        if load := max(
            (load for load in open_loads if load + size <= capacity), default=0
        ):
            open_loads.remove(load)
        if load + size == capacity:
            closed_loads.append(capacity)
            continue
        if len(open_loads) == max_open_bins:
            closed_loads.append(max(open_loads))
            open_loads.remove(max(open_loads))
        open_loads.append(load + size)
    return closed_loads + sorted(open_loads, reverse=True)


def compute_sequence_loads(placements: list[tuple], capacity: int) -> list[int]:
    """Count tokens per sequence from sorted (sequence_id, offset, length) rows, asserting no gaps or overflow."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    loads = []
    for pieces in sequences.values():
        *offsets, load = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and load <= capacity
        loads.append(load)
    return loads


@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_scan(sizes, max_open_bins):
    pieces = [
        DocumentPiece(doc_id, 0, 0, size, b"") for doc_id, size in enumerate(sizes)
    ]
    bins = list(pack_best_fit(pieces, 12, max_open_bins))
    assert sorted(piece for bin_pieces in bins for piece in bin_pieces) == pieces
    loads = [sum(piece.length for piece in bin_pieces) for bin_pieces in bins]
    assert loads == reference_best_fit(sizes, 12, max_open_bins)


def test_respects_open_bin_limit():
    pieces = iter([DocumentPiece(doc_id, 0, 0, 7, b"") for doc_id in range(100)])
    next(pack_best_fit(pieces, 12, open_bins=3))
    assert next(pieces).doc_id == 4


@given(
    st.lists(
        st.sampled_from([*" \t\n\v\f\r\x1c\x85\xa0́aZΣéÉßक़1.,'s漢😀", "<|endoftext|>"])
    ).map("".join)
)
def test_caching_encoder_matches_full_text_tokenization(encoders, text):
    tokenizer, encoder = encoders
    ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "change",
    [
        AddedToken("covid"),
        AddedToken("new york"),
        AddedToken("Spark", normalized=False),
        AddedToken("...", single_word=True),
        normalizers.Replace("ß", "ss"),
    ],
    ids=["word", "phrase", "cased word", "marks", "spelling"],
)
def test_caching_encoder_matches_custom_tokenizer(change):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    if isinstance(change, AddedToken):
        tokenizer.add_tokens([change])
    else:
        tokenizer.normalizer = normalizers.Sequence([tokenizer.normalizer, change])
    text = "Covid, postcovid in New York... a Spark or a spark ... Straße."
    ids = np.frombuffer(
        CachingEncoder(tokenizer.to_str()).encode(text.encode()), "<u4"
    ).tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_caches_raw_and_normalized_word_forms():
    encoder = CachingEncoder(Tokenizer.from_file(get_tokenizer_path()).to_str())
    encoder.encode(b"Harbour,")
    assert encoder.keys() >= {b"Harbour,", b"harbour", b","}


@pytest.mark.parametrize("shuffle", [True, False])
def test_edge_case_documents_round_trip_through_packing(spark, shuffle):
    records = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, prose("long", 30_000)),
        (None, "no id"),
        (5, "one id"),
    ]
    records += [
        (5, "two texts"),
        (6, "a " * 63),
        (7, "a " * 64),
        *[(8, "a repeated row")] * 200,
    ]
    records += [(10 + n, prose(n, n % 40)) for n in range(200)]
    docs = with_conflicting_columns(
        documents(spark, records), "ids", "pieces", "offset", "sequence_id"
    )
    config = PackingConfig(64, open_bins=8, lookahead=16, stream_bytes=1000)
    sequences = pack_documents(docs, get_tokenizer_path(), config, shuffle)
    pieces = unpack_pieces(sequences)
    actual = rows(pieces, "doc_id", "piece", "start", "length", "ids")
    assert Counter((*row[:-1], bytes(row[-1])) for row in actual) == Counter(
        reference_pieces(records, 64)
    )
    loads = compute_sequence_loads(rows(pieces, "sequence_id", "offset", "length"), 64)
    assert sorted(loads) == sorted(len(ids) // 4 for (ids,) in rows(sequences, "ids"))
    assert (
        get_executed_plan(sequences).split("Initial Plan")[0].count("Exchange")
        == shuffle
    )


def test_packing_is_deterministic(spark):
    docs = documents(spark, [(n, prose(n, n % 30)) for n in range(300)])
    config = PackingConfig(128, stream_bytes=1000)
    first, second = (
        rows(pack_documents(docs, get_tokenizer_path(), config)) for _ in range(2)
    )
    assert first == second


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), get_tokenizer_path()).count() == 0


def test_query_matches_reference(spark, sample_dir):
    records = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    actual = rows(best_fit_packing(spark, sample_dir))
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for piece in reference_pieces(records, 4096)
    ]
    assert [row[:5] for row in actual] == sorted(expected)
    loads = compute_sequence_loads(
        sorted((row[5], row[6], row[3]) for row in actual), 4096
    )
    assert len(loads) <= -(-sum(loads) // 4096) + 1
