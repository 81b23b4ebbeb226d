"""Ingest slices incrementally and quarantine invalid input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from segue.plans.staging import run_concurrently
from segue.sources.slices import (
    list_slices,
    create_file_names_df,
    read_named_slices,
    read_slices,
    unpack_slices,
)
from segue.sources.store import Store
from segue.sources.tables import ENTRY_SCHEMA

ENTRIES_TABLE = "entries"
ENTRIES_SCHEMA = f"file_name string, pid bigint, {ENTRY_SCHEMA}"
LOADED_FILES_TABLE = "loaded_files"
QUARANTINED_SLICES_TABLE = "quarantine.slices"
QUARANTINED_ENTRIES_TABLE = "quarantine.entries"
FILE_SCHEMA = "file_name string"


def ingest_slices(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Append entries from the slices in ``input_dir`` to ``entries``, skipping files already loaded.

    Corrupt slices are listed in ``quarantine.slices`` and retried on the next run.
    """
    store = Store(spark, output_dir)
    if not store.folders(LOADED_FILES_TABLE):
        slices = read_slices(spark, input_dir)
    elif new_file_names := _list_new_files(store, input_dir):
        slices = read_named_slices(spark, input_dir, new_file_names)
    else:
        return store
    entries, files = unpack_slices(slices)
    loaded_files = files.where("NOT is_broken").select("file_name")
    with store.commit() as commit:
        run_concurrently(
            spark,
            lambda: entries.write.parquet(commit.append(ENTRIES_TABLE)),
            lambda: loaded_files.write.parquet(commit.append(LOADED_FILES_TABLE)),
            lambda: find_corrupt_slices(files).write.parquet(
                commit.replace(QUARANTINED_SLICES_TABLE)
            ),
        )
    return store


def find_corrupt_slices(files: DataFrame) -> DataFrame:
    """Return the names of the files flagged as corrupt during unpacking."""
    return files.where("is_broken").select("file_name")


def find_incomplete_entries(
    entries: DataFrame, required_fields: Sequence[str]
) -> DataFrame:
    """Return the entries with a null in any of ``required_fields``."""
    return entries.where(" OR ".join(f"{field} IS NULL" for field in required_fields))


def _list_new_files(store: Store, input_dir: str) -> list[str]:
    """List slice files that have not been loaded yet, comparing by name to avoid opening loaded files.

    The collected result is a subset of the directory listing, so it fits on the driver.
    """
    listed_files = create_file_names_df(
        store.spark, list_slices(store.spark, input_dir)
    )
    new_files = listed_files.join(
        store.read(LOADED_FILES_TABLE, FILE_SCHEMA), "file_name", "left_anti"
    )
    return [row.file_name for row in new_files.collect()]
