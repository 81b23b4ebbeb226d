"""Mine collocations: phrases whose words occur together far more often than apart.

1. Texts are split into overlapping chunks at content-defined boundaries, so copies of a passage produce
   identical chunks even when the surrounding text differs.
2. Identical chunks are deduplicated into a dictionary with their occurrence counts.
3. Phrases are counted within each distinct chunk, weighted by its count. Chunks overlap by one word
   less than the maximum phrase length, and a phrase is assigned to the chunk that owns its first word.
4. The frequent phrases, a small fraction of the total, are scored and ranked using joins.

Counts are pre-aggregated before every shuffle, so skew in chunks, words or languages is tolerated.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from segue.llm.columns import count_text_bytes
from segue.llm.kernels import phrases
from segue.llm.kernels.phrases import WILDCARD_WORD
from segue.llm.mailboxes import ShuffleBuckets
from segue.plans.joins import broadcast_if_small, lookup
from segue.plans.ranking import top_per_group
from segue.plans.staging import SizedFrame, as_scratch_table, stage

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for collocation mining.

    :param longest: maximum number of words in a phrase; the minimum is two
    :param min_count: minimum number of occurrences of a candidate
    :param absorbed_percent: a candidate is dropped if a longer candidate containing it has at least this
        percentage of its count
    :param per_language: maximum number of phrases returned per language
    :param period: average number of words between chunk boundaries. Does not affect the result.
    """

    longest: int = 3
    min_count: int = 10
    absorbed_percent: int = 50
    per_language: int = 2000
    period: int = 16

    def __post_init__(self) -> None:
        if self.longest < 2 or min(self.min_count, self.per_language, self.period) < 1:
            raise ValueError(
                "Phrases need at least two words, and counts and the period must be positive"
            )


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top phrases per ``lang``: ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is the phrase count and ``n`` the total word count of its language. Splitting the phrase in two
    gives parts with counts ``l`` and ``r``, and the score ``floor(1000000 * a * a / (l * r))``. The
    lowest-scoring split is used, or the first on ties. Phrases are ranked by score, then by ``a``, then
    by byte order.

    See :func:`count_phrases` for tokenization and edge cases. Languages without candidates have no rows.
    """
    counts = as_scratch_table(count_phrases(docs, config))
    tokenized = counts.selectExpr(
        "lang", "phrase", "f AS a", "split(phrase, ' ') AS words"
    )
    candidates = tokenized.where("size(words) > 1")
    subphrases = stage(
        _extract_subphrases(candidates).join(counts, ["lang", "phrase"]),
        as_scratch_table,
    )
    subsumed = subphrases.where(
        f"100 * longer >= {config.absorbed_percent} * f"
    ).select("lang", "phrase")
    scored = _find_weakest_splits(
        candidates.join(broadcast_if_small(subsumed), ["lang", "phrase"], "left_anti"),
        subphrases,
    )
    ranked = top_per_group(
        scored, ["lang"], [desc("score"), desc("a"), "phrase"], config.per_language
    )
    totals = counts.where(col("phrase") == WILDCARD_WORD).selectExpr("lang", "f AS n")
    return lookup(ranked, totals, "lang").selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def count_phrases(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return ``lang``, ``phrase`` and the exact count ``f`` of words and phrases that reach ``min_count``.

    ASCII letters are lowercased. Words are delimited by spaces and tabs, and phrases never cross line
    breaks or ``.,;:!?``. Overlapping occurrences are all counted. The phrase ``WILDCARD_WORD`` holds the
    total word count.

    Null and empty texts have no words, and long texts are not truncated. A null language becomes ``und``.
    Duplicate rows are each counted. Only ``lang`` and ``text`` are read, and empty input yields no rows.
    """
    dictionary = build_chunk_dictionary(docs, config).sortWithinPartitions("lang")
    emit_counts = partial(phrases.post_counts, longest=config.longest)
    min_count = config.min_count

    def merge_counts(packets: pa.Table) -> pa.Table:
        return phrases.merge_phrase_counts(packets, min_count)

    buckets = ShuffleBuckets(dictionary, count_text_bytes(docs)).deliver(
        emit_counts, phrases.forward_counts, phrases.PACKET_SCHEMA
    )
    return buckets.applyInArrow(merge_counts, from_arrow_schema(phrases.COUNT_SCHEMA))


def build_chunk_dictionary(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the distinct chunks: ``lang``, ``chunk``, ``n_owned`` (words it owns) and ``count``."""
    chunk_texts = partial(
        phrases.parse_texts, overlap=config.longest - 1, period=config.period
    )
    texts = docs.select(coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    return (
        texts.mapInArrow(chunk_texts, from_arrow_schema(phrases.CHUNK_SCHEMA))
        .groupBy(phrases.CHUNK_SCHEMA.names)
        .count()
    )


def _extract_subphrases(candidates: DataFrame) -> DataFrame:
    """Return each subphrase or word as ``phrase``, with the max count of its candidates as ``longer``."""
    subphrases_sql = """flatten(transform(sequence(1, size(words) - 1), length -> transform(
        sequence(1, size(words) - length + 1), first -> array_join(slice(words, first, length), ' '))))"""
    exploded = candidates.selectExpr(
        "lang", f"explode({subphrases_sql}) AS phrase", "a"
    )
    return exploded.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def _find_weakest_splits(candidates: DataFrame, subphrases: SizedFrame) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``a`` with the ``score``, ``l`` and ``r`` of the lowest-scoring split."""
    splits = candidates.selectExpr(
        "lang", "phrase", "a", "size(words) AS length"
    ).withColumn("k", expr("explode(sequence(1, length - 1))"))
    for count_col, n_words in (("l", "k"), ("r", "k - length")):
        splits = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {n_words})")
        )
        splits = lookup(
            splits,
            subphrases.select("lang", "phrase AS part", f"f AS {count_col}"),
            ["lang", "part"],
        )
    score_sql = (
        f"(CAST(a AS decimal(38)) * a * {SCORE_SCALE}) DIV (CAST(l AS decimal(38)) * r)"
    )
    weakest_split = expr(f"min(struct({score_sql} AS score, k, l, r)) AS cut")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest_split)
        .select("lang", "phrase", "a", "cut.*")
    )
