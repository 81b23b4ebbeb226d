"""Readers for playlist slices: files that each contain one JSON object with a list of playlists.

Slices are read as ``file_name`` and ``playlists``. Parsing is all-or-nothing: unless a file contains
exactly one complete object that matches the schema, it is *malformed* and ``playlists`` is null.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, from_json, lit, lower, when

from segue.plans.staging import as_scratch_table
from segue.sources.files import (
    FILE_NAME_SQL,
    RAW_LOCAL_FS_OPTIONS,
    escape_glob,
    list_file_names,
    scan_files,
)
from segue.sources.tables import TEXT_FIELDS, TRACKS_SCHEMA

# Slice file names match mpd.slice*.json, case-insensitively.
SLICE_PREFIX = "mpd.slice"
SLICE_SUFFIX = ".json"
SLICE_GLOB = "".join(
    f"[{char}{char.upper()}]" if char.isalpha() else char
    for char in f"{SLICE_PREFIX}*{SLICE_SUFFIX}"
)

SLICE_SCHEMA = f"playlists array<struct<pid bigint, {TRACKS_SCHEMA}>>"
ENTRY_FIELDS = ("pos", *TEXT_FIELDS)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def is_slice_name(col_name: str) -> Column:
    """Check whether the column ``col_name`` matches the slice file name pattern."""
    return lower(col_name).like(f"{SLICE_PREFIX}%{SLICE_SUFFIX}")


def scan_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Scan ``folder`` non-recursively for files that match the slice file name pattern."""
    return scan_files(spark, escape_glob(folder), SLICE_GLOB)


def list_slices(spark: SparkSession, folder: str) -> list[str]:
    """List the slice file names in ``folder`` in byte order. Raise if there are none."""
    return _require_slices(list_file_names(scan_slices(spark, folder)), folder)


def read_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Read all slices in ``folder`` in a single scan. Raise if there are none."""
    scan = scan_slices(spark, folder)
    return _parse_scan(scan, _require_slices(list_file_names(scan), folder))


def sample_slices(spark: SparkSession, folder: str, n: int) -> DataFrame:
    """Read the first ``n`` slices in ``folder`` by name, including malformed ones. No others are opened."""
    if n < 1:
        raise ValueError("A sample must hold at least one slice")
    return read_named_slices(spark, folder, list_slices(spark, folder)[:n])


def read_named_slices(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Read a subset of the slices that :func:`list_slices` found in ``folder``."""
    return _parse_scan(
        scan_files(spark, [escape_glob(f"{folder}/{name}") for name in file_names]),
        file_names,
    )


def watch_slices(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the slices in ``folder`` as a stream. Empty files are skipped; see :func:`find_empty_slices`."""
    # Without a large maxFileAge, a copied file that retains an old timestamp would be missed.
    reader = spark.readStream.options(maxFileAge="36500d", **RAW_LOCAL_FS_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.text(folder, wholetext=True, pathGlobFilter=SLICE_GLOB)
    return parse_slices(files.selectExpr(FILE_NAME_SQL, "value AS json_text"))


def find_empty_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of every zero-byte slice. Spark lists these files but never scans them."""
    scan = scan_slices(spark, folder)
    return _find_unscanned_files(scan, list_file_names(scan))


def create_file_names_df(spark: SparkSession, file_names: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a ``file_name`` column from a folder listing."""
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )


def parse_slices(files: DataFrame) -> DataFrame:
    """Parse a DataFrame of ``file_name`` and ``json_text`` into ``file_name`` and ``playlists``."""
    # Spark stops reading after the first JSON value, so wrap the text in an array followed by a sentinel.
    # Trailing or truncated content displaces the sentinel. Random keys prevent the input from spoofing it.
    array_key, sentinel_key = (f"n{uuid.uuid4().hex}" for _ in range(2))
    wrapped_json = concat(
        lit(f'{{"{array_key}":['), "json_text", lit(f',{{"{sentinel_key}":true}}]}}')
    )
    wrapper_schema = f"{array_key} array<struct<{SLICE_SCHEMA}, {sentinel_key} boolean>>, damage string"
    is_well_formed = expr(
        f"frame.damage IS NULL AND size(frame.{array_key}) = 2 AND get(frame.{array_key}, 1).{sentinel_key}"
    )
    playlists = when(
        is_well_formed & ~_has_mistyped_text(), expr(f"frame.{array_key}[0].playlists")
    )
    parsed = files.withColumn(
        "frame", from_json(wrapped_json, wrapper_schema, STRICT_JSON_OPTIONS)
    )
    return parsed.select("file_name", playlists.alias("playlists"))


def _has_mistyped_text() -> Column:
    """Check whether a text field has a non-string JSON type, which Spark would silently cast to string.

    A regex prefilter finds the few candidate files, and only those are parsed again to confirm.
    """
    is_candidate = col("json_text").rlike(r'_(?:uri|name)"\s*+:\s*+[^"n]')
    variant_fields = ", ".join(f"{name} variant" for name in TEXT_FIELDS)
    schema = f"playlists array<struct<tracks array<struct<{variant_fields}>>>>"
    mismatch_sql = " OR ".join(
        f"schema_of_variant(t.{name}) NOT IN ('STRING', 'VOID')" for name in TEXT_FIELDS
    )
    any_mismatch_sql = f"exists(from_json(json_text, '{schema}').playlists, p -> exists(p.tracks, t -> {mismatch_sql}))"
    return when(is_candidate, expr(f"{any_mismatch_sql} IS TRUE")).otherwise(False)


def unpack_slices(
    slices: DataFrame,
    fields: Sequence[str] = ENTRY_FIELDS,
    using: Callable[[DataFrame], DataFrame] = as_scratch_table,
) -> tuple[DataFrame, DataFrame]:
    """Flatten and materialize slices once, returning two DataFrames that can be reused without reparsing.

    The first has one row per entry: ``file_name``, ``pid`` and ``fields``. The second has one row per
    file: ``file_name`` and ``is_broken``.
    """
    playlists = slices.selectExpr(
        "file_name",
        "playlists IS NULL AS is_broken",
        "posexplode_outer(playlists) AS (playlist_no, playlist)",
    )
    entries = playlists.selectExpr(
        "* EXCEPT (playlist)",
        "playlist.pid",
        "posexplode_outer(playlist.tracks) AS (entry_no, entry)",
    )
    staged = using(
        entries.selectExpr(
            "file_name",
            "pid",
            *(f"entry.{name}" for name in fields),
            "is_broken",
            "entry_no IS NOT NULL AS is_entry",
            "coalesce(playlist_no, 0) = 0 AND coalesce(entry_no, 0) = 0 AS opens_file",
        )
    )
    return (
        staged.where("is_entry").select("file_name", "pid", *fields),
        staged.where("opens_file").select("file_name", "is_broken"),
    )


def _require_slices(file_names: list[str], folder: str) -> list[str]:
    if not file_names:
        raise FileNotFoundError(
            f"No file in {folder} is named {SLICE_PREFIX}*{SLICE_SUFFIX}"
        )
    return file_names


def _parse_scan(scan: DataFrame, file_names: Sequence[str]) -> DataFrame:
    slices = parse_slices(
        scan.selectExpr(FILE_NAME_SQL, "string(content) AS json_text")
    )
    return slices.unionByName(
        _find_unscanned_files(scan, file_names), allowMissingColumns=True
    )


def _find_unscanned_files(scan: DataFrame, file_names: Sequence[str]) -> DataFrame:
    return create_file_names_df(scan.sparkSession, file_names).join(
        scan.selectExpr(FILE_NAME_SQL), "file_name", "left_anti"
    )
