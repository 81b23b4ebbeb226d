"""Lineage truncation and scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WORD_BYTES = 8
STEPS_PER_TABLE = 8

_checkpoint_dir_lock = threading.Lock()


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame that is cheap to re-read, with guaranteed upper bounds on its row count and byte size."""

    table: DataFrame
    n_rows: int
    n_bytes: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    def select(self, *expressions: str) -> SizedFrame:
        """Project columns, keeping the size bounds. The expressions must not increase the row size."""
        return SizedFrame(
            self.table.selectExpr(*expressions), self.n_rows, self.n_bytes
        )

    def where(self, condition: str) -> SizedFrame:
        """Filter rows, keeping the size bounds."""
        return SizedFrame(self.table.where(condition), self.n_rows, self.n_bytes)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        if context.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if checkpoint_dir is None and context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            context.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="segue-")
            )
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def as_scratch_table(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet to get column pruning and accurate size statistics."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(
    df: DataFrame, using: Callable[[DataFrame], DataFrame] = checkpoint, **metrics: str
) -> SizedFrame:
    """Materialise ``df``, computing its size and the SQL aggregates ``metrics`` in the same pass."""
    row_bytes = " + ".join(
        _bytes_sql(f"`{column.name}`", column.dataType) for column in df.schema
    )
    all_metrics = {
        "_rows": "count(*)",
        "_bytes": f"sum({WORD_BYTES} + {row_bytes})",
        **metrics,
    }
    observation = Observation()
    aggregates = [F.expr(f"{sql} AS {name}") for name, sql in all_metrics.items()]
    table = using(df.observe(observation, *aggregates))
    observed = dict(observation.get)
    return SizedFrame(
        table, observed.pop("_rows"), observed.pop("_bytes") or 0, observed
    )


def stage_step(df: DataFrame, step: int, **metrics: str) -> SizedFrame:
    """Apply :func:`stage` to the state of an iterative algorithm, where ``step`` is 0-based.

    A checkpoint inherits Spark's size estimate, which each join multiplies until the number is so large
    that it slows query planning. Writing Parquet every few steps resets the estimate to the actual size.
    """
    reset_stats = step % STEPS_PER_TABLE == STEPS_PER_TABLE - 1
    return stage(df, as_scratch_table if reset_stats else checkpoint, **metrics)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _bytes_sql(expr: str, data_type: DataType) -> str:
    """Return SQL for the in-memory size of ``expr`` in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{WORD_BYTES}L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _bytes_sql(f"{expr}.`{subfield.name}`", subfield.dataType)
            for subfield in data_type
        )
    if isinstance(data_type, MapType):
        key_bytes = _bytes_sql(f"map_keys({expr})", ArrayType(data_type.keyType))
        value_bytes = _bytes_sql(f"map_values({expr})", ArrayType(data_type.valueType))
        return f"{key_bytes} + {value_bytes}"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{WORD_BYTES}L * (1 + greatest(size({expr}), 0))"
    if isinstance(data_type, ArrayType):
        element_bytes = _bytes_sql("element", data_type.elementType)
        return f"coalesce(aggregate({expr}, 0L, (total, element) -> total + {element_bytes}), 0)"
    return f"{WORD_BYTES}L"
