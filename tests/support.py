"""Helpers for comparing results and inspecting output files."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from segue.plans import limits
from segue.sources.tables import SCHEMAS

# Thresholds low enough for small tables to exercise the code paths meant for very large ones.
TIGHT_LIMITS = {
    limits.BROADCAST_BYTES.key: -1,
    limits.GROUP_ROWS.key: 20,
    limits.REQUEST_SEEDS.key: 7,
    limits.BLOCK_IDS.key: 2_000,
    limits.TASK_EDGES.key: 10,
    limits.WINDOW_GROUP_LIMIT_THRESHOLD.key: 12,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(table: Iterable[Iterable]) -> list[tuple]:
    return sorted(
        map(tuple, table), key=lambda row: [(value is not None, value) for value in row]
    )


def read_records(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


def assert_matches_sql(df: DataFrame | pa.Table, sql: str, folder: str) -> None:
    """Assert that the schema and rows match the SQL result, including duplicates. Round doubles to seven decimals."""
    connection = connect_duckdb(folder)
    connection.sql(f"CREATE TABLE expected AS {sql}")
    connection.register("actual", df if isinstance(df, pa.Table) else df.toArrow())
    expected, actual = connection.sql("FROM expected"), connection.sql("FROM actual")
    assert list(zip(actual.columns, map(str, actual.types))) == list(
        zip(expected.columns, map(str, expected.types))
    )
    # The offset moves short decimals off rounding boundaries, where floating-point error could flip the result.
    columns = ", ".join(
        f'round("{name}" + 1.2345e-10, 7)' if str(dtype) == "DOUBLE" else f'"{name}"'
        for name, dtype in zip(expected.columns, expected.types)
    )
    for left, right in (("expected", "actual"), ("actual", "expected")):
        diff_sql = f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} LIMIT 5"
        assert connection.sql(diff_sql).fetchall() == [], f"rows that are only {left}"


def entry(uri: str | None, pos: int | None, name: str | None = None) -> dict:
    """Build a playlist entry with artist and album URIs derived from the track URI."""
    return {
        "pos": pos,
        "track_uri": uri,
        "track_name": name,
        "artist_uri": uri and f"artist:{uri[0]}",
        "artist_name": None,
        "album_uri": uri and f"album:{uri}",
        "album_name": None,
    }


def playlist(pid: int | None, tracks: str) -> dict:
    """Build a playlist from text such as ``"a b c@9"``; without ``@``, a track's position defaults to its index."""
    parts = [token.partition("@") for token in tracks.split()]
    return {
        "pid": pid,
        "tracks": [entry(uri, int(pos or i)) for i, (uri, _, pos) in enumerate(parts)],
    }


def write_slice(folder: Path, name: str, *playlists: dict) -> str:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(json.dumps({"playlists": playlists}, indent=1))
    return str(folder / name)


def read_part_files(folders: Iterable[str]) -> str:
    """Concatenate the part files of each folder in file name order."""
    parts = [part for folder in folders for part in sorted(Path(folder).glob("part-*"))]
    return b"".join(part.read_bytes() for part in parts).decode()


def collect_ranked_lists(
    df: DataFrame, key_col: str, rank_col: str, item_col: str
) -> dict:
    """Collect each key's items in rank order. Ranks must be consecutive, starting at 1."""
    items_by_key: dict = {}
    for key, rank, item in rows(df, key_col, rank_col, item_col):
        items_by_key.setdefault(key, []).append(item)
        assert rank == len(items_by_key[key])
    return items_by_key


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(
    spark: SparkSession, action: Callable[..., object], *args: object
) -> int:
    """Run ``action(*args)`` and return the total shuffle write records of its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action(*args)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = set()
    for job_id in tracker.getJobIdsForGroup(job_group):
        job_stage_ids = list(tracker.getJobInfo(job_id).stageIds)
        retained_stage_ids = [
            stage_id for stage_id in job_stage_ids if tracker.getStageInfo(stage_id)
        ]
        # In a long session Spark evicts skipped stages first, regardless of age. They wrote no shuffle records.
        assert (
            len(job_stage_ids) - len(retained_stage_ids)
            <= status_store.job(job_id).numSkippedStages()
        )
        stage_ids.update(retained_stage_ids)
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
