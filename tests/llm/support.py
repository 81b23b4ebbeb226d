"""Synthetic test data, assertion helpers and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.support import get_executed_plan

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = "ba ke li mo nu pa re si to vu dé ñu".split()


def prose(seed: object, n_words: int) -> str:
    """Generate ``n_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of id and text, with optional language and source."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (*row, *("en", "web")[len(row) - 2 :])))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns or require quoting."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in (*names, "_other0", "_bin", "a.b", "c d")),
    )


def assert_columns_preserved(result: DataFrame, *names: str) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged."""
    table = result.toArrow()
    assert len(set(table.column_names)) == len(table.column_names)
    for name in (*names, "_other0", "_bin", "a.b", "c d"):
        assert set(table[name].to_pylist()) == {name}


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_executed_plan(df)
    )


def assert_same_as_sql(df: DataFrame, sql: str, **tables: str) -> None:
    """Assert that ``df`` matches DuckDB on the columns ``sql`` returns. ``tables`` are Parquet paths."""
    connection = duckdb.connect()
    for name, path in tables.items():
        connection.sql(f"CREATE VIEW {name} AS FROM '{path}'")
    expected = connection.sql(sql)
    assert Counter(map(tuple, df.select(expected.columns).collect())) == Counter(
        expected.fetchall()
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = words(ascii_lower(text or ""))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def chained_xxhash64(*values: bytes) -> bytes:
    """Reproduce Spark's ``xxhash64``, where each hash seeds the next. Pass numbers as little-endian bytes."""
    state = 42
    for value in values:
        state = xxh64_intdigest(value, state)
    return state.to_bytes(8, "little")


def reference_uniform(*values: bytes) -> float:
    return ((int.from_bytes(chained_xxhash64(*values), "little") >> 12) + 0.5) / 2**52
