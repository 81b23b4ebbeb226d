"""Data quality checks for the inputs and outputs of a build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segue.functions.id_lists import parse_ids
from segue.operators.entries import union_batches
from segue.plans.joins import lookup
from segue.plans.ranking import OrderedGroups
from segue.plans.staging import checkpoint


def audit_slices(slices: DataFrame, ignored_files: DataFrame) -> DataFrame:
    """Return one row per file with its ``status`` and, for readable files, record counts.

    :param slices: ``file_name`` and ``playlists``, which is null for a corrupt file
    :param ignored_files: the ``file_name`` of each file that does not match the slice naming pattern
    """

    def build_sum_sql(playlist_expr: str) -> str:
        return f"aggregate(playlists, 0L, (n, p) -> n + greatest({playlist_expr}, 0))"

    invalid_count_sql = "size(filter(p.tracks, t -> p.pid IS NULL OR t.pos IS NULL OR t.track_uri IS NULL))"
    file_stats = checkpoint(
        slices.selectExpr(
            "file_name",
            "if(playlists IS NULL, 'broken', 'ok') AS status",
            f"{build_sum_sql('1')} AS n_playlists",
            f"{build_sum_sql('if(size(p.tracks) > 0, 0, 1)')} AS n_empty",
            f"{build_sum_sql('size(p.tracks)')} AS n_entries",
            f"{build_sum_sql(invalid_count_sql)} AS n_unusable",
            "array_distinct(array_compact(playlists.pid)) AS pids",
        )
    )
    file_pids = file_stats.selectExpr("file_name", "explode(pids) AS pid")
    duplicate_pids = file_pids.groupBy("pid").count().where("count > 1").select("pid")
    duplicate_counts = (
        lookup(file_pids, duplicate_pids, "pid", "left_semi")
        .groupBy("file_name")
        .count()
    )
    return (
        file_stats.join(duplicate_counts, "file_name", "left")
        .selectExpr(
            "* EXCEPT (pids, count)",
            "if(status = 'ok', coalesce(count, 0), NULL) AS n_shared_pids",
        )
        .unionByName(
            ignored_files.selectExpr("file_name", "'ignored' AS status"),
            allowMissingColumns=True,
        )
    )


def audit_order(items: DataFrame) -> DataFrame:
    """Per ``pid``, count the ``pos`` and ``item_uri`` issues that sequence building silently tolerates."""
    is_valid = "pos IS NOT NULL AND item_uri IS NOT NULL"
    normalized = items.selectExpr(
        "pid",
        f"if({is_valid}, pos, NULL) AS pos",
        f"if({is_valid}, item_uri, NULL) AS item_uri",
    )
    ordered_items = OrderedGroups(
        normalized, ["pid"], ["pos", "item_uri"], distinct=True
    )
    return union_batches(
        *map(_count_order_issues, ordered_items.lookahead_parts("pos", 2))
    )


def _count_order_issues(lookahead_df: DataFrame) -> DataFrame:
    # Count each position collision once, at the second-to-last item that shares the position.
    item_stats = lookahead_df.groupBy("pid", "item_uri").agg(
        expr("sum(copies) AS n_rows"),
        expr("count(pos) AS n_places"),
        expr("count_if(ahead[0] = pos AND ahead[1] IS DISTINCT FROM pos) AS n_clashes"),
        expr("count_if(ahead[0] > try_add(pos, 1)) AS n_gaps"),
    )
    return (
        item_stats.groupBy("pid")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(if(item_uri IS NULL, n_rows, 0)) AS n_unusable"),
            expr("sum(if(item_uri IS NULL, 0, n_rows - n_places)) AS n_repeats"),
            expr("sum(n_clashes) AS n_clashes"),
            expr("sum(n_gaps) AS n_gaps"),
            expr("count_if(n_places > 1) AS n_relisted"),
        )
        .selectExpr("*", "n_unusable + n_repeats + n_clashes + n_gaps = 0 AS is_clean")
    )


def check_submission(
    submission: DataFrame, requests: DataFrame, n_items: int, length: int = 500
) -> DataFrame:
    """Return ``n_lines`` and the first validation error, if any, per requested or submitted ``pid``."""
    parsed_submission = (
        submission.groupBy("pid")
        .agg(expr("count(*) AS n_lines"), expr("max(track_ids) AS track_ids"))
        .select("pid", "n_lines", parse_ids("track_ids").alias("picks"))
    )
    status_sql = f"""
        CASE WHEN shown IS NULL THEN 'not_requested'
             WHEN n_lines IS NULL THEN 'missing'
             WHEN n_lines > 1 THEN 'repeated_pid'
             WHEN picks IS NULL THEN 'malformed'
             WHEN size(picks) != {length} THEN 'wrong_length'
             WHEN array_max(picks) >= {n_items} THEN 'unknown_id'
             WHEN size(array_distinct(picks)) < {length} THEN 'repeated_track'
             WHEN arrays_overlap(picks, shown) THEN 'contains_seed'
             ELSE 'ok' END"""
    return (
        requests.selectExpr("request_id AS pid", "shown")
        .join(parsed_submission, "pid", "full")
        .selectExpr("pid", "coalesce(n_lines, 0) AS n_lines", f"{status_sql} AS status")
    )
