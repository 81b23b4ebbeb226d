"""Deduplicate and upsert full playlist snapshots, which may arrive late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from segue.operators.entries import flatten_playlists
from segue.plans.joins import lookup
from segue.plans.ranking import top_per_group

# The latest modified_at takes precedence, with nulls treated as oldest. The higher update_no breaks ties.
VERSION_ORDER = ("modified_at", "update_no")


def current_versions(updates: DataFrame) -> DataFrame:
    """Deduplicate ``updates`` to the latest version of each ``pid``."""
    newest_first = [desc_nulls_last(column) for column in VERSION_ORDER]
    return top_per_group(updates, ["pid"], newest_first, 1).drop("rank")


def filter_newer_versions(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest update of each ``pid`` that is missing from ``existing`` or has an older version there."""
    version_key = f"struct({', '.join(VERSION_ORDER)})"
    return (
        current_versions(updates)
        .join(existing.selectExpr("pid", f"{version_key} AS known"), "pid", "left")
        .where(f"known IS NULL OR {version_key} > known")
        .drop("known")
    )


def apply_versions(entries: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``entries``, replacing all rows of each updated ``pid`` with its latest update."""
    unchanged = lookup(entries, updates.select("pid").distinct(), "pid", "left_anti")
    return unchanged.unionByName(
        flatten_playlists(current_versions(updates)).select(entries.columns)
    )


def extract_recent_tracks(updates: DataFrame, n: int = 5) -> DataFrame:
    """Replace ``tracks`` with ``n_tracks`` and ``recent_uris``, the last ``n`` URIs in reverse order."""
    pairs = "transform(coalesce(tracks, array()), t -> struct(t.pos, t.track_uri))"
    valid_pairs = f"filter({pairs}, t -> t.pos IS NOT NULL AND t.track_uri IS NOT NULL)"
    # Deduplicating adjacent sorted elements is linear, whereas array_distinct is quadratic on structs.
    distinct_pairs = (
        "filter(backwards, (t, i) -> t IS DISTINCT FROM get(backwards, i - 1))"
    )
    return (
        updates.selectExpr(
            "* EXCEPT (tracks)", f"sort_array({valid_pairs}, false) AS backwards"
        )
        .selectExpr("* EXCEPT (backwards)", f"{distinct_pairs}.track_uri AS uris")
        .selectExpr(
            "* EXCEPT (uris)",
            "size(uris) AS n_tracks",
            f"slice(uris, 1, {n}) AS recent_uris",
        )
    )
