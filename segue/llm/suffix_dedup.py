"""Exact substring deduplication of a corpus using longest-previous-factor arrays.

The corpus's full suffix array is too large for one task and is never built. Suffixes that share their
first ``length`` bytes have the same anchor, so each anchor's suffixes can be sorted independently:

1. One pass groups suffixes into runs by anchor, about 70 suffixes per row for 200-byte substrings.
2. Runs whose anchor occurs only once cannot be duplicates and are dropped before any text is shuffled.
3. The remaining runs are joined to their bytes and partitioned by anchor. The suffixes are sorted, and
   the previous and next smaller positions in suffix order give each its longest earlier match.
4. Hot anchors are salted. The first occurrences within each salt are then compared by their own digest.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    inline_outer,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from segue.llm.columns import (
    PassthroughColumns,
    document_key,
    evaluate_once,
    null_to_empty,
    document_join_condition,
)
from segue.llm.kernels.anchors import RUN_SCHEMA, find_runs
from segue.llm.kernels.suffixes import MAX_RUNS, MATCH_RESULT_SCHEMA, settle_runs
from segue.plans.joins import HOT_KEYS
from segue.plans.staging import as_scratch_table

MIN_MATCH_LENGTH = 8
POSITION_COLUMNS = ("doc", "variant", "start")


def find_repeats(
    docs: DataFrame, length: int = 200, keep_first: bool = True
) -> DataFrame:
    """Return ``docs`` with ``removed`` (maximal duplicate spans) and ``kept_bytes`` (the remaining bytes).

    A span has ``start`` and ``stop`` offsets into the UTF-8 bytes of ``text``. A byte is removed if it is
    part of a ``length``-byte substring that also starts at an earlier position, in the same or an earlier
    document. If ``keep_first`` is false, any other position counts, so the first occurrence is removed
    too. Matches may overlap but never cross documents, and are evaluated against the original input.

    Null and empty texts have no bytes, and long texts are searched in full. Documents are ordered by
    :func:`~segue.llm.columns.document_key`: null ids sort last, and rows with the same id and text are
    treated as one document and get the same result. Existing ``removed`` and ``kept_bytes`` columns are
    overwritten, and an empty input gives an empty output.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    with_spans = _add_duplicate_spans(passthrough.rows, length, keep_first)
    kept_bytes = evaluate_once(
        _text_bytes(), lambda data: _remove_spans(data, col("removed"))
    )
    return passthrough.restore(
        with_spans.withColumn("kept_bytes", kept_bytes.cast("binary")),
        "removed",
        "kept_bytes",
    )


def remove_repeats(
    docs: DataFrame, length: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``. Null texts stay null.

    Characters only partly covered by a span are kept, so the text remains valid UTF-8.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    with_spans = _add_duplicate_spans(passthrough.rows, length, keep_first)

    def deduplicate(data: Column) -> Column:
        spans = transform("removed", lambda span: _align_to_char_boundaries(data, span))
        return evaluate_once(spans, partial(_remove_spans, data))

    return passthrough.restore(
        with_spans.withColumn(
            "text", when(isnotnull("text"), evaluate_once(_text_bytes(), deduplicate))
        )
    )


def _add_duplicate_spans(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    if length < MIN_MATCH_LENGTH:
        raise ValueError(f"Repeats must be at least {MIN_MATCH_LENGTH} bytes long")
    texts = docs.select("doc_id", "text")
    runs = as_scratch_table(_find_candidate_runs(texts, length))
    anchor_matches = _match_by_anchor(
        texts, runs.where("key IS NOT NULL"), length
    ).mapInArrow(partial(settle_runs, length=length), MATCH_RESULT_SCHEMA)
    matches = _match_across_salts(anchor_matches).unionByName(
        runs.where("key IS NULL"), allowMissingColumns=True
    )
    stop = col("start") + col("n_windows") + (length - 1)
    spans = (
        matches.where("later" if keep_first else "later IS NOT NULL")
        .groupBy("doc", "variant")
        .agg(
            sort_array(collect_list("start")).alias("starts"),
            sort_array(collect_list(stop)).alias("stops"),
        )
        .select(
            "doc", "variant", _merge_spans(col("starts"), col("stops")).alias("removed")
        )
    )
    return docs.join(spans, document_join_condition(), "left").withColumn(
        "removed", coalesce("removed", array())
    )


def _find_candidate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the already resolved ranges and the runs whose anchor occurs more than once.

    Only one run per batch carries the count for its key.
    """
    keyed = texts.withColumns(document_key()).select("doc", "variant", "text")
    runs = keyed.sortWithinPartitions("doc", "variant").mapInArrow(
        partial(find_runs, length=length), RUN_SCHEMA
    )
    key_window = Window.partitionBy("key", expr("if(tally = 0, doc, NULL)"))
    return runs.withColumn("tally", F.sum("tally").over(key_window)).where("tally != 1")


def _match_by_anchor(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    runs_by_doc = runs.groupBy("doc", "variant").agg(
        collect_list(struct("key", "start", "n_windows")).alias("runs")
    )
    with_bytes = texts.join(runs_by_doc, document_join_condition()).withColumn(
        "data", _text_bytes()
    )
    segments = with_bytes.select(
        "doc", "variant", "data", inline_outer("runs")
    ).withColumn(
        "segment", expr(f"substring(data, start + 1, n_windows + {length - 1})")
    )
    salt_counts = runs.where(f"tally > {MAX_RUNS}").selectExpr(
        "key", f"ceil(tally / {MAX_RUNS}) AS n_lanes"
    )
    hot_keys = salt_counts.distinct().orderBy(desc("n_lanes"), "key").limit(HOT_KEYS)
    return (
        segments.join(broadcast(hot_keys), "key", "left")
        .select(
            "key",
            *POSITION_COLUMNS,
            "n_windows",
            "segment",
            pmod(F.hash("doc"), "n_lanes").alias("lane"),
        )
        .repartition("key", "lane")
        .sortWithinPartitions("key", *POSITION_COLUMNS)
        .selectExpr("* EXCEPT (lane)", "lane IS NOT NULL AS split")
    )


def _match_across_salts(matches: DataFrame) -> DataFrame:
    """Among identical substrings from different salts, flag all but the first as having an earlier match."""
    position = struct(*POSITION_COLUMNS)
    digest_window = Window.partitionBy("name", expr("if(name IS NULL, doc, NULL)"))
    first = F.min(position).over(digest_window)
    last = F.max(position).over(digest_window)
    return matches.withColumn(
        "later", coalesce("later", when(first < last, position > first))
    )


def _text_bytes() -> Column:
    return null_to_empty("text").cast("binary")


def _span(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _merge_spans(starts: Column, stops: Column) -> Column:
    """Merge overlapping or adjacent spans, given their independently sorted starts and stops.

    A new span begins wherever a start is greater than the previous stop.
    """
    merged_starts = F.filter(
        starts, lambda start, index: (index == 0) | (start > get(stops, index - 1))
    )
    merged_stops = F.filter(
        stops, lambda stop, index: coalesce(stop < get(starts, index + 1), lit(True))
    )
    return zip_with(merged_starts, merged_stops, _span)


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], F.length(data))
    segments = zip_with(
        starts,
        stops,
        lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
    )
    return array_join(segments, "")


def _align_to_char_boundaries(data: Column, span: Column) -> Column:
    def nearest_boundary(offset: Column, step: int) -> Column:
        candidates = sequence(offset, offset + 3 * step)
        return F.filter(
            candidates,
            lambda pos: ~data.substr(pos + 1, lit(1)).between(b"\x80", b"\xbf"),
        )[0]

    return _span(nearest_boundary(span["start"], 1), nearest_boundary(span["stop"], -1))
