"""Quality rules with adaptive thresholds per language and source.

Metrics are computed once per text and aggregated into quantile sketches. Each group's quartiles define
its outlier thresholds (Tukey fences), which are joined back to the documents. Unlike a fixed percentile,
a fence rejects nothing from a group that is entirely clean. Each group's sketch is smoothed with a few
values from its language's sketch, so small groups follow their language and larger ones their own data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    create_map,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from segue.llm.columns import (
    WORD_PATTERN,
    PassthroughColumns,
    digest,
    null_safe_join_key,
    evaluate_once,
    null_to_empty,
    split_words,
)
from segue.llm.quantile_sketch import build_sketches, estimate_quantiles, scale_sketches
from segue.plans.joins import broadcast_if_small, lookup
from segue.plans.staging import as_scratch_table, stage

SYMBOLS = "[#*$%&|<>]+"
MARKS = r"[^\p{L}\x20\x09-\x0D\p{N}\p{M}]+"
CAPITALS = r"\p{Lu}+"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Signal:
    """A ratio of two metrics that is flagged when too high or, if ``two_sided``, also when too low.

    :param margin: minimum distance between a fence and its quartile, for groups where the signal barely varies
    """

    name: str
    numerator: str
    denominator: str
    margin: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", margin=0.5, two_sided=True),
    Signal("marks", "n_marks", "n_words", margin=0.1),
    Signal("capitals", "n_capitals", "word_chars", margin=0.02),
    Signal("script", "extra_bytes", "word_chars", margin=0.15, two_sided=True),
    Signal("duplicate_lines", "dup_line_chars", "word_chars", margin=0.3),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the two fixed base rules and the adaptive fences.

    :param reach: distance from a quartile to its fence, in interquartile ranges
    :param steady_words: word count below which fences are widened, since ratios are noisier in short texts
    :param borrowed: number of prior values added to a group's sketch from its language's sketch, and to
        the language's sketch from the corpus-wide one
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    signals: Sequence[Signal] = SIGNALS
    reach: float = 6.0
    steady_words: int = 150
    borrowed: int = 50


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return :func:`compute_document_metrics` output plus ``outliers`` (out-of-bounds signals) and ``kept``.

    Fences are computed from all ``docs`` that pass the base rules, or from saved ``sketches``, which must
    cover the same groups; a group missing from them is checked against the base rules only.

    Null and empty texts have no words and fail; long texts are not truncated. A null language or source
    forms its own group, and ids may be null. Duplicates are counted once and get the same result.
    Fences are inclusive. Other columns are ignored, and empty input produces empty output.
    """
    metrics_df = as_scratch_table(compute_document_metrics(docs, rules))
    fences_df = draw_fences(
        build_signal_sketches(metrics_df, rules) if sketches is None else sketches,
        rules,
    )
    fence_map = map_from_entries(
        collect_list(struct("signal", struct("low", "high", "distance")))
    )
    lookup_df = fences_df.groupBy(
        null_safe_join_key("lang", "source").alias("group")
    ).agg(fence_map.alias("fences"))
    keyed_df = metrics_df.withColumn("group", null_safe_join_key("lang", "source"))
    flags = (
        when(_is_outlier(signal, rules), lit(signal.name)) for signal in rules.signals
    )
    outliers = array_compact(array(*flags))
    return (
        lookup(keyed_df, lookup_df, "group", "left", stored=True)
        .select(*metrics_df.columns, outliers.alias("outliers"))
        .withColumn("kept", expr("NOT base_failed AND size(outliers) = 0"))
    )


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_documents`, preserving all columns."""
    join_key = struct("doc_id", "lang", "source", "text_key").alias("rejected")
    rejected_keys = stage(
        evaluate_documents(docs, rules).where("NOT kept").select(join_key)
    )
    passthrough = PassthroughColumns(docs, "doc_id", "lang", "source", "text")
    keyed_df = passthrough.rows.withColumn("text_key", digest("text")).select(
        "*", join_key
    )
    return passthrough.restore(
        keyed_df.join(broadcast_if_small(rejected_keys), "rejected", "left_anti")
    )


def compute_document_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the digest ``text_key``, ``base_failed`` and text metrics.

    The metrics are ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_capitals``;
    ``n_marks`` (non-alphanumeric, non-whitespace characters); ``extra_bytes`` (UTF-8 bytes beyond one per
    character); ``n_dup_lines`` and ``dup_line_chars`` (non-blank lines that duplicate an earlier line);
    and ``n_repeat_words`` (words covered by any eight-word window that occurs more than once in the text).
    """
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts_df = docs.select(
        "doc_id",
        "lang",
        "source",
        digest(text).alias("text_key"),
        evaluate_once(regexp_replace(text, "[a-z ]+", ""), _character_counts).alias(
            "characters"
        ),
        (octet_length(text) - length(text)).cast("bigint").alias("extra_bytes"),
        evaluate_once(split_words(text), _word_counts).alias("words"),
        evaluate_once(lines, _line_counts).alias("lines"),
    )
    failed_sql = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    flat_df = counts_df.select("*", "characters.*", "words.*", "lines.*").drop(
        "characters", "words", "lines"
    )
    return flat_df.withColumn("base_failed", expr(failed_sql))


def build_signal_sketches(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``signal``. Union the results to merge several batches."""
    signals = array(
        *(
            struct(lit(s.name).alias("signal"), s.value().alias("value"))
            for s in rules.signals
        )
    )
    deduped_df = metrics_df.where("NOT base_failed").drop("doc_id").distinct()
    values_df = deduped_df.select("lang", "source", inline(signals))
    return build_sketches(values_df, ["lang", "source", "signal"], "value")


def draw_fences(sketches: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute ``low``, ``high`` and their ``distance`` from the quartiles per ``lang``, ``source`` and ``signal``."""
    staged_df = as_scratch_table(
        sketches.withColumn("language", null_safe_join_key("lang"))
    )
    keys, smoothed_df = ["signal"], staged_df
    for subgroup_keys in (["language"], ["lang", "source"]):
        prior_df = scale_sketches(smoothed_df, keys, rules.borrowed)
        group_priors_df = lookup(
            staged_df.select(*keys, *subgroup_keys).distinct(), prior_df, keys
        )
        keys = [*keys, *subgroup_keys]
        smoothed_df = group_priors_df.unionByName(
            staged_df.select(group_priors_df.columns)
        )
    margins = create_map(
        *(lit(item) for s in rules.signals for item in (s.name, float(s.margin)))
    )
    distance = greatest(rules.reach * expr("third - first"), margins[col("signal")])
    return (
        estimate_quantiles(smoothed_df, keys, {"first": 0.25, "third": 0.75})
        .withColumn("distance", distance)
        .withColumns(
            {"low": expr("first - distance"), "high": expr("third + distance")}
        )
        .select("lang", "source", "signal", "low", "high", "distance")
    )


def _is_outlier(signal: Signal, rules: QualityRules) -> Column:
    fence = col("fences")[signal.name]
    tolerance = fence["distance"] * expr(
        f"sqrt(greatest(try_divide({rules.steady_words}, n_words), 1)) - 1"
    )
    too_high = signal.value() > fence["high"] + tolerance
    return (
        too_high | (signal.value() < fence["low"] - tolerance)
        if signal.two_sided
        else too_high
    )


def _character_counts(stripped_text: Column) -> Column:
    """Count each character class in the short string left after removing spaces and the letters a to z."""
    patterns = {"n_symbols": SYMBOLS, "n_capitals": CAPITALS, "n_marks": MARKS}
    n_unmatched = {
        name: length(regexp_replace(stripped_text, pattern, ""))
        for name, pattern in patterns.items()
    }
    return struct(
        *(
            (length(stripped_text) - n_unmatched[name]).cast("bigint").alias(name)
            for name in patterns
        )
    )


def _total_length(texts: Column) -> Column:
    return length(array_join(texts, "")).cast("bigint")


def _line_counts(lines: Column) -> Column:
    return evaluate_once(
        array_distinct(lines),
        lambda distinct_lines: struct(
            (size(lines) - size(distinct_lines)).cast("bigint").alias("n_dup_lines"),
            (_total_length(lines) - _total_length(distinct_lines)).alias(
                "dup_line_chars"
            ),
        ),
    )


def _word_counts(words: Column) -> Column:
    return struct(
        size(words).cast("bigint").alias("n_words"),
        _total_length(words).alias("word_chars"),
        evaluate_once(_window_hashes(words, 1), _count_repeated_words)
        .cast("bigint")
        .alias("n_repeat_words"),
    )


def _window_hashes(windows: Column, width: int) -> Column:
    """Hash adjacent ``width``-word windows pairwise until they span ``REPEAT_WINDOW`` (a power of two)."""
    if width == REPEAT_WINDOW:
        return windows
    n_pairs = greatest(size(windows) - width, lit(0))
    left = F.slice(windows, 1, n_pairs)
    right = F.slice(windows, width + 1, n_pairs)
    pair_hashes = zip_with(left, right, lambda first, second: xxhash64(first, second))
    return evaluate_once(pair_hashes, lambda hashes: _window_hashes(hashes, 2 * width))


def _count_repeated_words(windows: Column) -> Column:
    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    n_covered = evaluate_once(
        evaluate_once(sort_array(indexed), _repeated_starts), _count_covered_words
    )
    return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(0)


def _repeated_starts(sorted_windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return window["hash"].isin(
            get(sorted_windows, index - 1)["hash"],
            get(sorted_windows, index + 1)["hash"],
        )

    return sort_array(F.filter(sorted_windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(new_word_counts, lit(0), lambda total, n_words: total + n_words)
