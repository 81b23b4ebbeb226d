"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)`` and preserves all columns of ``docs``, regardless of name.
Each result is written as Parquet to the shared checkpoint directory and read back by the next stage, so
losing an executor recomputes at most the current stage. All stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segue.llm.decontamination import decontaminate
from segue.llm.jaccard_join import drop_near_duplicates
from segue.llm.mixing import cyclic_weights, plan_mix
from segue.llm.quality_rules import filter_documents
from segue.llm.queries import N_SHARDS, SOURCE_WEIGHTS, read_corpus
from segue.llm.sharding import assign_shards, build_uniform_layout
from segue.plans.staging import as_scratch_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Long texts are evaluated without truncation. A null language or source forms its own group, values
    exactly on an outlier threshold pass, and duplicate rows are kept or dropped together.
    """
    return filter_documents(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact matches, near matches and duplicate rows, keeping the lowest id (nulls last).

    Long texts are compared without truncation. Null, empty and blank texts never match and are kept.
    Ties between matching texts with the same id are broken by text hash.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table.

    Long texts are searched without truncation, and null and empty texts are kept. Matching depends only
    on the text, so duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows, up to three times each, to match the source weights. Null counts as a source.

    Null, empty and blank texts are dropped, and long texts are never truncated. Duplicate rows tie in
    the ranking, and only as many are selected as needed to reach the target.
    """
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).apply(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns.

    The shard depends only on the id, so texts may be null, empty or very long. Rows with the same id,
    including a null id, are assigned to the same shard but to distinct slots.
    """
    return assign_shards(docs, build_uniform_layout(N_SHARDS))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = as_scratch_table(apply_stage(spark, docs, sf_dir))
    return docs
