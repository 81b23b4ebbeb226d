"""Schemas and readers for the Parquet tables used by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT_FIELDS = (
    "track_uri",
    "track_name",
    "artist_uri",
    "artist_name",
    "album_uri",
    "album_name",
)
ENTRY_SCHEMA = "pos bigint, " + ", ".join(f"{name} string" for name in TEXT_FIELDS)
TRACKS_SCHEMA = f"tracks array<struct<{ENTRY_SCHEMA}>>"

SCHEMAS = {
    "playlist_tracks": f"pid bigint, {ENTRY_SCHEMA}, added_at timestamp_ntz, delivered_at timestamp_ntz",
    "slice_files": "file_name string, delivered_at timestamp_ntz, json_text string",
    "playlist_updates": (
        "update_no bigint, pid bigint, title string, modified_at timestamp_ntz, "
        f"delivered_at timestamp_ntz, {TRACKS_SCHEMA}"
    ),
    "challenge_playlists": f"pid bigint, title string, {TRACKS_SCHEMA}",
    "withheld_tracks": "pid bigint, pos bigint, track_uri string",
    "request_lines": "line_no bigint, pid bigint, remark string, track_ids string",
    "prediction_lines": "line_no bigint, pid bigint, track_ids string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_linenumber bigint",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return read_with_table_schema(spark, table_path(folder, name), name)


def read_with_table_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)
