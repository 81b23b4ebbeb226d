"""Deduplicate lines across documents by dropping those that appear in an earlier document.

Only hashes are shuffled. They are range-partitioned and sorted by document and position, first
occurrences are selected in a streaming pass, and each document gets a run-length encoded bitmap
of the lines to keep. The bitmaps can be stored and applied when the corpus is next read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    isnull,
    length,
    lit,
    posexplode_outer,
    rank,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from segue.llm.columns import (
    WHITE_SPACE,
    PassthroughColumns,
    ascii_lower,
    digest,
    document_key,
    evaluate_once,
    null_to_empty,
    document_join_condition,
)
from segue.plans.joins import broadcast_if_small
from segue.plans.staging import as_scratch_table, stage


def build_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return ``n_lines``, ``n_dropped`` and ``keep`` (the line ranges to retain) for each document key.

    Each range has zero-based, inclusive ``first`` and ``last`` line numbers. Lines are compared after
    trimming whitespace and lowercasing ASCII. Lines of at least ``min_chars`` code points are kept only in
    the first document that contains them, including any repeats within it. Shorter lines are always kept.

    A null or empty text counts as one empty line, and long texts are not truncated. Documents are ordered by
    :func:`~segue.llm.columns.document_key`: null IDs sort last, and rows with the same ID and text are
    treated as one document. Other columns are not read, and empty input produces empty output.
    """
    lines_df = as_scratch_table(_hash_lines(docs, min_chars))
    candidates_df = lines_df.where("hash IS NOT NULL").select(
        "hash", "lane", "doc", "variant", "position"
    )
    # A hot line may occur in a third of all documents. To avoid skew, deduplicate within each input
    # partition (``lane``) first, then deduplicate the few remaining rows globally.
    first_occurrences_df = _first_occurrences(
        _first_occurrences(candidates_df, "hash", "lane"), "hash"
    )
    exempt_df = lines_df.where("hash IS NULL OR position = 0").selectExpr(
        "doc", "variant", "n_lines", "if(hash IS NULL, position, NULL) AS position"
    )
    kept_positions_df = (
        exempt_df.unionByName(
            first_occurrences_df.select("doc", "variant", "position"),
            allowMissingColumns=True,
        )
        .groupBy("doc", "variant")
        .agg(F.max("n_lines").alias("n_lines"), collect_set("position").alias("kept"))
    )
    return kept_positions_df.select(
        "doc",
        "variant",
        "n_lines",
        (col("n_lines") - size("kept")).alias("n_dropped"),
        evaluate_once(sort_array("kept"), _to_line_ranges).alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` to ``docs``, replacing columns with those names.

    Only bitmaps that drop at least one line are joined. A document without one keeps all its lines.
    """
    changed_bitmaps_df = stage(bitmaps.where("n_dropped > 0").drop("n_lines"))
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    lines = split(null_to_empty("text"), "\n")
    output_columns = {
        "n_lines": size(lines).cast("bigint"),
        "n_dropped": coalesce("n_dropped", lit(0)),
        "kept_text": when(isnull("keep"), null_to_empty("text")).otherwise(
            evaluate_once(lines, _join_kept_lines)
        ),
    }
    joined_df = passthrough.rows.join(
        broadcast_if_small(changed_bitmaps_df), document_join_condition(), "left"
    )
    return passthrough.restore(joined_df.withColumns(output_columns), *output_columns)


def dedup_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Deduplicate lines by running :func:`build_keep_bitmaps` followed by :func:`apply_bitmaps`."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    split_df = docs.select("doc_id", "text").withColumns(
        document_key() | {"lines": split(null_to_empty("text"), "\n")}
    )
    lines_df = split_df.withColumn("n_lines", size("lines").cast("bigint")).select(
        "doc", "variant", "n_lines", posexplode_outer("lines").alias("position", "line")
    )
    key = col("key")
    return lines_df.withColumn("key", btrim("line", lit(WHITE_SPACE))).select(
        when(length(key) >= min_chars, digest(ascii_lower(key))).alias("hash"),
        spark_partition_id().alias("lane"),
        "doc",
        "variant",
        "position",
        "n_lines",
    )


def _first_occurrences(lines: DataFrame, *keys: str) -> DataFrame:
    sorted_df = lines.repartitionByRange(*keys).sortWithinPartitions(
        *keys, "doc", "variant", "position"
    )
    doc_rank = rank().over(Window.partitionBy(*keys).orderBy("doc", "variant"))
    return sorted_df.withColumn("holder", doc_rank).where("holder = 1").drop("holder")


def _to_line_ranges(kept: Column) -> Column:
    def find_endpoints(step: int) -> Column:
        return F.filter(
            kept,
            lambda position, index: ~get(kept, index + step).eqNullSafe(
                position + step
            ),
        )

    return zip_with(
        find_endpoints(-1),
        find_endpoints(1),
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )


def _join_kept_lines(lines: Column) -> Column:
    kept_slices = transform(
        "keep",
        lambda span: F.slice(
            lines, span["first"] + 1, span["last"] - span["first"] + 1
        ),
    )
    return array_join(flatten(kept_slices), "\n")
