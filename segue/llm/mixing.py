"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

If a source's target is ``e`` times its size, every document gets ``floor(e)`` guaranteed copies. The
remaining word budget is filled by a fixed-size sample: documents are ranked by random odds divided by
their inclusion odds, and the cutoff is the rank whose cumulative word count is closest to that budget.
Independent Bernoulli sampling would meet a target only in expectation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    log1p,
    max_by,
    try_divide,
    when,
)

from segue.llm.columns import (
    PassthroughColumns,
    content_hash,
    null_safe_join_key,
    deterministic_uniform,
    split_words,
)
from segue.llm.running_totals import add_running_total
from segue.plans.joins import lookup
from segue.plans.ranking import OrderedGroups, add_row_numbers
from segue.plans.staging import SizedFrame, as_scratch_table, stage


@dataclass(frozen=True)
class MixConfig:
    """Word budget and sampling settings for a data mix.

    :param share: total word count of the mix, as a multiple of the corpus word count
    :param max_epochs: maximum number of copies of any document
    :param preference: maps a document's word count to a positive sampling weight. The probability of an
        extra copy beyond the guaranteed ones is proportional to it. The default favours full texts over stubs.
    """

    share: float = 1.0
    max_epochs: int = 3
    preference: Callable[[Column], Column] = log1p
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A computed sampling plan. It needs only one row per source, so applying it does not shuffle text."""

    recipe: MixConfig
    sources: SizedFrame
    measured: DataFrame

    def ledger(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each row."""
        copies_df = self._with_copies(self.measured)
        return copies_df.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row the plan was built for once per sampled copy, preserving all columns."""
        passthrough = PassthroughColumns(docs, "doc_id", "source", "text")
        copies_df = self._with_copies(
            _add_sampling_columns(passthrough.rows, self.recipe)
        )
        return passthrough.restore(
            copies_df.withColumn("copy", explode(array_repeat(lit(0), "copies")))
        )

    def _with_copies(self, sampling_df: DataFrame) -> DataFrame:
        rank = _normalized_pareto_rank(self.recipe)
        joined_df = lookup(sampling_df, self.sources, "source_key", stored=True)
        flagged_df = joined_df.withColumn("drawn", rank <= col("cut.rank"))
        if self.sources.metrics["splits_a_tie"]:
            is_cutoff_tie = rank.eqNullSafe(col("cut.rank")) & expr(
                "(cut.n_taken < cut.n_rows) IS TRUE"
            )
            tied_groups = OrderedGroups(
                as_scratch_table(joined_df.where(is_cutoff_tie)),
                ["source_key"],
                [content_hash(sampling_df)],
            )
            tiebreak_df = tied_groups.numbered().select(
                *joined_df.columns, expr("place < cut.n_taken AS drawn")
            )
            flagged_df = flagged_df.where(~is_cutoff_tie).unionByName(tiebreak_df)
        return flagged_df.withColumn(
            "copies", expr("if(size > 0, epochs + int(drawn IS TRUE), 0)")
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Compute how many copies of each document to sample so that source word counts follow ``weights``.

    ``weights`` has ``source`` and ``weight`` columns. Weights are summed per source, and a source without
    a positive weight is excluded. Targets are capped at ``max_epochs`` times the source size, and the
    excess is redistributed to the other sources by weight. Each source is within half a document of its target.

    A null source is treated as a separate source. Null, empty and blank texts have size 0 and are never
    sampled; long texts are not truncated. Sampling is deterministic in id and text, so ids may be null
    and reruns give the same result. Rows with the same id, source and text tie; if the cutoff falls
    within a tie, only as many rows are sampled as the target needs. Other columns are used only to break
    such ties. Empty input produces an empty mix.
    """
    sampling_df = as_scratch_table(
        _add_sampling_columns(docs.select("doc_id", "source", "text"), config).drop(
            "text"
        )
    )
    sources = stage(
        _allocate_word_budgets(
            _compute_source_weights(sampling_df, weights, config), config
        )
    )
    candidates_df = lookup(
        sampling_df.where("size > 0"),
        sources.where("missing > 0"),
        "source_key",
        stored=True,
    )
    ranked_df = candidates_df.groupBy(
        "source_key", "missing", _normalized_pareto_rank(config).alias("rank")
    ).agg(F.sum("size").alias("size"), count("*").alias("n_rows"))
    cutoffs_df = (
        add_running_total(
            as_scratch_table(ranked_df),
            "source_key",
            [col("rank")],
            col("size"),
            "before",
        )
        .withColumn(
            "n_taken",
            expr("least(ceil((missing - before) * n_rows / size - 0.5), n_rows)"),
        )
        .where("n_taken > 0")
        .groupBy("source_key")
        .agg(
            F.max("rank").alias("rank"),
            *(max_by(c, "rank").alias(c) for c in ("n_rows", "n_taken")),
        )
        .selectExpr("source_key", "struct(rank, n_rows, n_taken) AS cut")
    )
    plan_df = sources.table.join(cutoffs_df, "source_key", "left")
    return MixPlan(
        config,
        stage(plan_df, splits_a_tie="bool_or(cut.n_taken < cut.n_rows)"),
        sampling_df,
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin in code point order, nulls last."""
    numbered = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = get(
        lit([float(value) for value in cycle]), (col("place") % len(cycle)).cast("int")
    )
    return numbered.table.select("source", weight.alias("weight"))


def _add_sampling_columns(docs: DataFrame, config: MixConfig) -> DataFrame:
    return docs.withColumns(
        {
            "source_key": null_safe_join_key("source"),
            "size": F.size(split_words("text")).cast("bigint"),
            "draw": deterministic_uniform(lit(config.seed), "doc_id", "text"),
        }
    )


def _compute_source_weights(
    sampling_df: DataFrame, weights: DataFrame, config: MixConfig
) -> SizedFrame:
    size = col("size")
    # Sum as decimals so that the result does not depend on row order.
    weighted_size = when(size > 0, size * config.preference(size)).cast("decimal(28,6)")
    sizes_df = sampling_df.groupBy("source_key").agg(
        F.sum(size).alias("source_size"),
        F.sum(weighted_size).cast("double").alias("preferred_size"),
    )
    weights_df = weights.groupBy(null_safe_join_key("source").alias("source_key")).agg(
        F.sum("weight").alias("weight")
    )
    sources_df = sizes_df.join(weights_df, "source_key", "left").withColumn(
        "weight", expr("greatest(weight, 0D)")
    )
    return stage(sources_df, words="sum(source_size)")


def _allocate_word_budgets(sources: SizedFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count, full ``epochs`` and remaining word budget ``missing``."""
    weight = col("weight")
    size = col("source_size")
    max_words = size * config.max_epochs
    total_budget = config.share * (sources.metrics["words"] or 0)
    words_per_weight = 0.0
    while words_per_weight < math.inf:
        is_capped = weight * words_per_weight >= max_words
        capped_words, uncapped_weight = sources.table.agg(
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight.cast("decimal(28,12)"))),
        ).first()
        next_rate = (
            (total_budget - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else math.inf
        )
        if next_rate <= words_per_weight:
            break
        words_per_weight = next_rate
    target = when(
        weight > 0, least(max_words.cast("double"), weight * words_per_weight)
    ).otherwise(0.0)
    return (
        sources.table.withColumn("target", target)
        .withColumn(
            "epochs", expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
        )
        .withColumn("missing", expr("target - epochs * source_size"))
    )


def _normalized_pareto_rank(config: MixConfig) -> Column:
    """Return the Pareto rank, rescaled within each source to spread evenly between 0 and 1."""
    remaining_words = col("missing")
    inclusion_prob = least(
        lit(1.0),
        remaining_words * config.preference(col("size")) / col("preferred_size"),
    )
    odds_ratio = _odds(col("draw")) * try_divide(1 - inclusion_prob, inclusion_prob)
    scaled_odds = odds_ratio * _odds(remaining_words / (col("source_size") + 1))
    return when(remaining_words > 0, scaled_odds / (1 + scaled_odds))


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)
