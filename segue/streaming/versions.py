"""Maintain the latest version of each playlist for scoring. Updates may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from segue.operators.versions import (
    VERSION_ORDER,
    current_versions,
    extract_recent_tracks,
)
from segue.sources.store import MergeOnReadTable
from segue.streaming.runner import start_stream

LATEST_VERSIONS = MergeOnReadTable(
    "latest_versions",
    "pid bigint, modified_at timestamp_ntz, update_no bigint, n_tracks int, recent_uris array<string>",
    current_versions,
)


def stream_versions(
    updates: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    window: int = 5,
) -> StreamingQuery:
    """Maintain ``LATEST_VERSIONS``. Updates are summarised first, so state is one small row per pid."""
    latest_struct = F.max(struct(*VERSION_ORDER, "n_tracks", "recent_uris")).alias(
        "newest"
    )
    latest_versions = (
        extract_recent_tracks(updates, window)
        .groupBy("pid")
        .agg(latest_struct)
        .select("pid", "newest.*")
    )
    return start_stream(
        latest_versions,
        output,
        lambda batch, commit: LATEST_VERSIONS.merge(commit, batch),
        trigger_interval,
    )
