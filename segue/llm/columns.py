"""Column expressions and helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16
FRACTION_BITS = 52


def null_to_empty(text: Column | str) -> Column:
    """Replace null ``text`` with the empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split ``text`` on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters in ``text``. Pure ASCII input uses the much faster ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def digest(text: Column | str) -> Column:
    """Return a 128-bit hash of ``text`` for use as a join or grouping key. Null is treated as empty."""
    return substring(unhex(sha2(null_to_empty(text), 256)), 1, DIGEST_BYTES)


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, computed in one pass."""
    return docs.select(F.sum(octet_length("text"))).first()[0] or 0


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic uniform value in the open interval (0, 1)."""
    return (
        shiftrightunsigned(xxhash64(*columns), 64 - FRACTION_BITS) + 0.5
    ) / 2.0**FRACTION_BITS


def content_hash(df: DataFrame) -> Column:
    """Hash the string and integer columns of ``df`` for use as a deterministic tiebreaker."""
    hash_cols = [
        c.name for c in df.schema if isinstance(c.dataType, (IntegralType, StringType))
    ]
    return xxhash64(lit(0), *hash_cols)


def null_safe_join_key(*columns: str) -> Column:
    """Combine ``columns`` into a single join key in which nulls compare equal."""
    return to_json(struct(*columns))


def document_key() -> dict[str, Column]:
    """Return the non-null key columns ``doc`` and ``variant``, which identify and order documents.

    Documents are ordered by ``doc_id``. Different texts that share an id are ordered by hash, and texts
    without an id sort after all ids below 2**62. Rows with the same id and text get the same key.
    """
    surrogate_id = shiftrightunsigned(xxhash64("text"), 2) + (1 << 62)
    return {
        "doc": coalesce(col("doc_id").cast("bigint"), surrogate_id),
        "variant": F.hash("text"),
    }


def document_join_condition() -> list[Column]:
    """Build the condition for joining documents to a table with the :func:`document_key` columns."""
    return [col(name) == value for name, value in document_key().items()]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` read it repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


class PassthroughColumns:
    """Passes unused columns through an operator without name collisions.

    ``rows`` keeps the ``needed`` columns under their original names and gives all others temporary aliases.
    """

    def __init__(self, df: DataFrame, *needed: str):
        self._names = {
            name if name.lower() in needed else f"_other{index}": name
            for index, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def restore(self, df: DataFrame, *output_cols: str) -> DataFrame:
        """Return the original columns followed by ``output_cols``, which replace columns of the same name."""
        original_names = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in output_cols
        }
        return df.select(*original_names, *output_cols).toDF(
            *original_names.values(), *output_cols
        )
