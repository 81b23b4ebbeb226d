"""Parse and filter request file lines: ``line_no``, ``pid`` and the seed ids as the string ``track_ids``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from segue.functions.arrays import top_item_ids
from segue.functions.id_lists import parse_ids
from segue.plans.ranking import add_row_numbers


def parse_requests(lines: DataFrame) -> DataFrame:
    """Add ``seeds`` and ``status``, which is ``cold`` (no ids), ``seeded`` or ``malformed``.

    Malformed lines, including any line without a ``pid``, have null seeds.
    """
    seeds = (
        when(expr("pid IS NULL"), lit(None))
        .when(expr("coalesce(track_ids, '') = ''"), top_item_ids(0))
        .otherwise(parse_ids("track_ids"))
    )
    status_sql = "CASE WHEN seeds IS NULL THEN 'malformed' WHEN size(seeds) = 0 THEN 'cold' ELSE 'seeded' END"
    return lines.withColumn("seeds", seeds).withColumn("status", expr(status_sql))


def split_requests(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into valid requests (``line_no`` as ``request_id``) and malformed lines."""
    valid = parsed.where("seeds IS NOT NULL").selectExpr(
        "line_no AS request_id", "pid", "seeds"
    )
    return valid, parsed.where("seeds IS NULL").select("line_no", "pid", "track_ids")


def filter_pending_requests(
    lines: DataFrame,
    start: int = 0,
    stop: int | None = None,
    completed: DataFrame | None = None,
) -> DataFrame:
    """Return the request lines that a run has yet to process.

    These are the lines whose 0-based index in ``line_no`` order is in ``[start, stop)`` and whose
    ``line_no`` is not in ``completed``.
    """
    if start or stop is not None:
        before_stop = "true" if stop is None else f"_place < {stop}"
        numbered = add_row_numbers(lines, ["line_no"], "_place").table
        lines = numbered.where(f"_place >= {start} AND {before_stop}").drop("_place")
    return (
        lines
        if completed is None
        else lines.join(completed.select("line_no"), "line_no", "left_anti")
    )
