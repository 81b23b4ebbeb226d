"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

A single shuffle distributes documents across partitions in random order, mixing short and long ones.
Each task then tokenises its partition and applies best-fit bin packing with a fixed number of open
sequences, so memory use is independent of partition size. Token ids are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    monotonically_increasing_id,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from segue.llm.columns import count_text_bytes
from segue.llm.kernels.bins import (
    SEQUENCE_SCHEMA,
    TOKEN_BYTES,
    CachingEncoder,
    PackingConfig,
    pack_texts,
)
from segue.plans.limits import SHUFFLE_PARTITIONS


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    config: PackingConfig = PackingConfig(),
    shuffle: bool = True,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids`` (little-endian 32-bit integers) and ``pieces``.

    Each document is tokenised without special tokens and terminated with ``config.end_id``. A document
    that exceeds the capacity is split into full-length pieces and a remainder. Each element of ``pieces``
    has ``doc_id``, the index ``piece``, ``start`` in the document, ``length`` and ``offset`` in the sequence.

    A null or empty text produces only the end token, and long texts are not truncated. Ids may be null,
    and duplicate rows are packed separately. Pieces of equal length keep their order within the partition.
    Other columns are ignored, and empty input produces no sequences.

    :param tokenizer_file: path to a ``tokenizers`` JSON file; it only needs to exist on the driver
    :param shuffle: disable for input that is already in random order, such as shards
    """
    texts_df = docs.select(col("doc_id").cast("bigint"), "text")
    if shuffle:
        n_partitions = min(
            count_text_bytes(docs) // config.stream_bytes, SHUFFLE_PARTITIONS.of(docs)
        )
        texts_df = texts_df.repartition(n_partitions or 1).sortWithinPartitions(
            xxhash64("doc_id", "text")
        )
    # Workers reuse broadcast values across tasks, so the encoder and its word cache are reused too.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = CachingEncoder(
                tokenizer_bc.value["definition"]
            )
        return pack_texts(batches, tokenizer_bc.value["encoder"], config)

    sequences_df = texts_df.mapInArrow(
        pack_partition, from_arrow_schema(SEQUENCE_SCHEMA)
    )
    return sequences_df.select(
        monotonically_increasing_id().alias("sequence_id"), "ids", "pieces"
    )


def unpack_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode :func:`pack_documents` output to one row per piece, with its fields, ``ids`` and ``sequence_id``."""
    token_bytes = TOKEN_BYTES
    pieces_with_ids = transform(
        "pieces",
        lambda p: p.withField(
            "ids",
            substring("ids", p["offset"] * token_bytes + 1, p["length"] * token_bytes),
        ),
    )
    return sequences_df.select(inline(pieces_with_ids), "sequence_id")
