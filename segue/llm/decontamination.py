"""Find and drop documents that contain benchmark items.

The search does not shuffle any text. A size-partitioned MinHash index of the items is broadcast, each
task searches its own documents, and candidates are verified by exact shingle containment. A benchmark
too large for one index is searched block by block; only the matches are written, then joined back once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
)

from segue.llm.columns import PassthroughColumns, digest, deterministic_uniform
from segue.llm.kernels.containment import ContainmentIndex
from segue.llm.running_totals import add_running_total
from segue.operators.entries import union_batches
from segue.plans.joins import lookup
from segue.plans.staging import as_scratch_table, stage

LEAKS_TYPE = "array<struct<item_id bigint, containment double>>"

# Approximate size of an item's MinHash signature in the index, regardless of the item's length.
INDEX_BYTES_PER_ITEM = 1000


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for benchmark leak detection.

    :param containment: minimum fraction of an item's distinct shingles that a document must contain
    :param miss_chance: maximum false negative probability for a contiguous passage right at the
        containment threshold. The probability drops steeply with more overlap.
    :param least_bytes: minimum item size for a match inside a longer text. A shorter item, such as the
        answer "yes", is not evidence of a leak there.
    :param index_bytes: index size above which the benchmark is split into blocks
    """

    shingle_words: int = 5
    containment: float = 0.5
    miss_chance: float = 1e-4
    least_bytes: int = 12
    index_bytes: int = 64 << 20


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and ``containment`` of each matched item, sorted by id.

    ASCII case and punctuation are ignored. An item with fewer words than a shingle, such as one in a
    script without spaces, must appear in full. An item below ``least_bytes`` must match the whole document.

    Texts and items that are null or have no words match nothing, and long ones are not truncated. Only
    ``text`` is read, so ids may be null and duplicate rows get identical results. Duplicate items are
    listed once, and items without an id have a null ``item_id``. An existing ``leaks`` column is replaced.
    An empty benchmark yields empty arrays, and empty input yields no rows.
    """
    passthrough = PassthroughColumns(docs, "text")
    blocks = list(_split_benchmark(benchmark, config))
    if len(blocks) == 1:
        leaks = sort_array(_build_leaks_column(blocks[0], config))
        return passthrough.restore(passthrough.rows.withColumn("leaks", leaks), "leaks")
    matches = union_batches(
        *(
            _find_contaminated_texts(
                passthrough.rows, _build_leaks_column(items, config)
            )
            for items in blocks
        )
    )
    leaks = matches.groupBy("text_key").agg(
        sort_array(flatten(collect_list("leaks"))).alias("leaks")
    )
    keyed = passthrough.rows.withColumn("text_key", digest("text"))
    marked = lookup(keyed, leaks, "text_key", "left", stored=True)
    return passthrough.restore(
        marked.withColumn("leaks", coalesce("leaks", array())), "leaks"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`mark_leaks` finds a leak, preserving all columns."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        mark_leaks(passthrough.rows, benchmark, config).where("size(leaks) = 0")
    )


def _split_benchmark(
    benchmark: DataFrame, config: DecontaminationConfig
) -> Iterator[DataFrame]:
    """Yield the deduplicated items in blocks that exceed ``index_bytes`` by at most one item."""
    item_bytes_sql = f"2L * octet_length(text) + {INDEX_BYTES_PER_ITEM}"
    items = stage(
        benchmark.select("item_id", "text").dropna(subset="text").distinct(),
        room=f"sum({item_bytes_sql})",
    )
    n_blocks = -(-(items.metrics["room"] or 0) // config.index_bytes)
    if n_blocks <= 1:
        yield items.table
        return
    sort_keys = [deterministic_uniform("item_id", "text"), col("item_id"), col("text")]
    items_with_offsets = as_scratch_table(
        add_running_total(
            items.table.withColumn("all", lit(0)),
            "all",
            sort_keys,
            expr(item_bytes_sql),
            "at",
        )
    )
    for block_id in range(n_blocks):
        yield items_with_offsets.where(
            f"at DIV {config.index_bytes} = {block_id}"
        ).select("item_id", "text")


def _build_leaks_column(items: DataFrame, config: DecontaminationConfig) -> Column:
    """Build a ``LEAKS_TYPE`` column by searching ``text`` for one block of benchmark items."""
    index_args = (
        config.shingle_words,
        config.containment,
        config.miss_chance,
        config.least_bytes,
    )
    index = ContainmentIndex(items.toArrow(), *index_args)

    @arrow_udf(LEAKS_TYPE)
    def find_leaks(texts: pa.Array) -> pa.Array:
        return index.search(texts)

    return find_leaks("text")


def _find_contaminated_texts(docs: DataFrame, leaks: Column) -> DataFrame:
    """Return ``text_key`` and ``leaks`` for each distinct text with at least one leak."""
    contaminated = docs.select("text", leaks.alias("leaks")).where("size(leaks) > 0")
    return as_scratch_table(
        contaminated.select(digest("text").alias("text_key"), "leaks").distinct()
    )
