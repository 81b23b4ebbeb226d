"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

Tokens with the same occurrence count in every page of a host come from the same template fragment and
form an equivalence class. The classes that are consistently ordered and properly nested make up the
template, and the gaps between their tokens are its slots. Slots are classified once per host:

* A slot is boilerplate if it is filled from a small set of reused texts, if it belongs to a form that
  repeats after the article, or if most pages have it under a name that suggests boilerplate.
* Otherwise it is main text if it appears with the headline that is repeated in the page title.
* The remaining slots are classified by a majority vote of the per-page heuristics.

Template text is removed even inside the article, unless it is a heading or table label there, or a
passage shared by only some of the articles.

Each page is processed independently. All cross-page statistics use Spark's partial aggregation, so the
crawl may be arbitrarily skewed towards one host.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    avg,
    bool_or,
    coalesce,
    collect_list,
    count,
    explode_outer,
    expr,
    greatest,
    inline_outer,
    lit,
    lower,
    map_from_entries,
    regexp_extract,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from segue.llm.columns import PassthroughColumns, null_to_empty
from segue.llm.kernels import html_slots
from segue.plans.joins import lookup
from segue.plans.staging import SizedFrame, as_scratch_table, stage

HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for template inference.

    :param min_pages: minimum number of pages in which a class or slot must occur
    :param min_share: minimum fraction of the host's pages in which it must occur. This also limits the
        template size to ``1 / min_share`` average pages.
    :param majority: fraction of those pages in which a class must be valid, or a slot have the same role
    :param min_reuse: minimum number of articles per distinct text for an inset within the article to
        count as boilerplate
    """

    min_pages: int = 5
    min_share: float = 0.05
    majority: float = 0.7
    min_reuse: int = 3


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with the article's text blocks in page order, one per line.

    Character references are decoded and whitespace within a block is collapsed to one space.
    ``templates`` may be the saved output of :func:`infer_templates`; by default they are inferred from
    ``pages``. Pages whose host has no template are extracted using only their own markup.

    Null or empty ``html`` yields empty text, malformed markup is parsed on a best-effort basis, and there
    is no limit on page length or depth. Pages with a null or hostless ``url`` are grouped as one host.
    Ids are not read. Duplicate rows get identical results, and copies of an article do not make it part
    of the template. An existing ``text`` column is replaced, and empty input yields no rows.
    """
    staged_templates = stage(infer_templates(pages) if templates is None else templates)
    passthrough = PassthroughColumns(pages, "url", "html")
    joined = lookup(
        passthrough.rows.withColumn("host", extract_host("url")),
        staged_templates,
        "host",
        "left",
        stored=True,
    )
    template_cols = [
        coalesce(name, array())
        for name in ("classes", "strengths", "main_slots", "other_slots")
    ]
    text = _apply_page_udf(html_slots.main_texts, pa.string(), "html", *template_cols)
    return passthrough.restore(joined.withColumn("text", text), "text")


def infer_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Infer a template per ``host``: valid ``classes`` by descending support, ``main_slots`` and ``other_slots``.

    For each class, ``strengths`` holds ``share``, the fraction of pages it occurs in, and ``majority_of``,
    the largest fraction of which that share is still a majority.
    """
    outline = _apply_page_udf(html_slots.outline_pages, html_slots.OUTLINE_TYPE, "html")
    parsed_pages = pages.select(
        extract_host("url").alias("host"),
        F.hash("url", "html").alias("page"),
        outline.alias("outline"),
    )
    outlines = as_scratch_table(parsed_pages.select("host", "page", "outline.*"))
    min_support = greatest(count("*") * thresholds.min_share, lit(thresholds.min_pages))
    host_stats = stage(
        outlines.groupBy("host").agg(
            min_support.alias("quorum"), count("*").alias("n_pages")
        )
    )
    classes = _select_valid_classes(
        outlines,
        as_scratch_table(_find_equivalence_classes(outlines, host_stats, thresholds)),
        thresholds,
    )
    return classes.table.join(
        _classify_slots(outlines, classes, host_stats, thresholds), "host", "left"
    )


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host name of ``url``, or the empty string if it has none."""
    return lower(regexp_extract(null_to_empty(url), HOST_PATTERN, 1))


def _find_equivalence_classes(
    outlines: DataFrame, host_stats: SizedFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return ``host``, ``support``, ``share`` and ordered ``tokens`` for frequent classes that include a tag.

    An occurrence vector has one entry per page of the host, so vectors are compared by a sum of hashes.
    """
    token_stats = (
        outlines.select("host", "page", inline_outer("tallies"))
        .groupBy("host", "token", "is_tag")
        .agg(
            count("*").alias("support"),
            F.sum(F.hash("page", "n")).alias("vector"),
            F.sum("first").alias("order"),
            avg("main_share").alias("main_share"),
        )
    )
    members = sort_array(collect_list(struct("order", "token", "main_share")))
    # A class that makes up most of its pages' main text is a republished article, not template text.
    is_article = F.sum("main_share") > 500
    classes = (
        _filter_by_support(token_stats, host_stats, thresholds)
        .groupBy("host", "n_pages", "support", "vector")
        .agg(
            members.alias("members"),
            is_article.alias("is_article"),
            bool_or("is_tag").alias("has_tag"),
        )
        .withColumn(
            "tokens",
            expr("filter(members, m -> NOT is_article OR m.main_share = 0).token"),
        )
    )
    return classes.where("has_tag AND size(tokens) > 1").selectExpr(
        "host", "support", "support / n_pages AS share", "tokens"
    )


def _select_valid_classes(
    outlines: DataFrame, candidates: DataFrame, thresholds: TemplateThresholds
) -> SizedFrame:
    """Return the ``classes`` per ``host`` that are consistently ordered and nest within higher-ranked ones."""
    class_struct = struct("support", size("tokens"), "tokens", "share")
    sorted_classes = sort_array(collect_list(class_struct), asc=False)
    ranked = stage(candidates.groupBy("host").agg(sorted_classes.alias("ranked")))
    invalid_indices = _apply_page_udf(
        html_slots.broken_classes, pa.list_(pa.int32()), "tokens", "ranked.tokens"
    )
    failure_counts = (
        lookup(outlines, ranked, "host", stored=True)
        .select("host", explode_outer(invalid_indices).alias("number"))
        .groupBy("host", coalesce("number", lit(-1)).alias("number"))
        .count()
        .groupBy("host")
        .agg(
            map_from_entries(collect_list(struct("number", "count"))).alias("failures")
        )
    )
    is_valid = f"coalesce(failures[i], 0) <= (1 - {thresholds.majority}) * c.support"
    with_failures = ranked.table.join(failure_counts, "host")
    valid_classes = with_failures.selectExpr(
        "host", f"filter(ranked, (c, i) -> {is_valid}) AS c"
    )
    strengths_sql = f"transform(c.share, s -> struct(s AS share, s / {thresholds.majority} AS majority_of))"
    return stage(
        valid_classes.selectExpr(
            "host", "c.tokens AS classes", f"{strengths_sql} AS strengths"
        )
    )


def _classify_slots(
    outlines: DataFrame,
    classes: SizedFrame,
    host_stats: SizedFrame,
    thresholds: TemplateThresholds,
) -> DataFrame:
    """Return ``main_slots`` and ``other_slots`` per ``host``. Slots without a majority are in neither."""
    slot_features = _apply_page_udf(
        html_slots.slot_signs, html_slots.SLOTS_TYPE, "tokens", "kinds", "classes"
    )
    slot_stats = (
        lookup(outlines, classes, "host", stored=True)
        .select("host", inline_outer(slot_features))
        .groupBy("host", "slot")
        .agg(
            count("*").alias("support"),
            *(
                approx_count_distinct(name, 0.1).alias(f"n_{name}s")
                for name in ("content", "article")
            ),
            *(
                expr(f"count_if({flag}) >= {thresholds.majority} * count(*) AS {flag}")
                for flag in html_slots.SLOT_FLAGS
            ),
        )
    )
    is_boilerplate = (
        f"(is_suspect OR is_inset AND {thresholds.min_reuse} * n_contents <= n_articles) "
        f"AND support >= {thresholds.majority} * n_pages OR is_reply AND NOT is_titled"
    )
    is_main = f"""CASE WHEN {is_boilerplate} THEN false
        WHEN is_titled OR is_guessed THEN true WHEN is_other THEN false END"""
    classified = _filter_by_support(slot_stats, host_stats, thresholds).withColumn(
        "is_main", expr(is_main)
    )
    return classified.groupBy("host").agg(
        expr("sort_array(collect_list(slot) FILTER (WHERE is_main)) AS main_slots"),
        expr(
            "sort_array(collect_list(slot) FILTER (WHERE NOT is_main)) AS other_slots"
        ),
    )


def _filter_by_support(
    df: DataFrame, host_stats: SizedFrame, thresholds: TemplateThresholds
) -> DataFrame:
    return lookup(
        df.where(f"support >= {thresholds.min_pages}"), host_stats, "host"
    ).where("support >= quorum")


def _apply_page_udf(
    kernel: Callable[..., pa.Array], return_type: pa.DataType, *columns: Column | str
) -> Column:
    return arrow_udf(kernel, from_arrow_type(return_type))(*columns)
