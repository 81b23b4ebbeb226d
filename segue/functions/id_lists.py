"""Parse and format the comma-separated id lists used in request and prediction files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, col, lit, rlike, split, when

# Possessive quantifiers keep matching iterative, which avoids a stack overflow on long lists.
ID_LIST_PATTERN = r"\A[0-9]{1,9}+(?:,[0-9]{1,9}+)*+\z"


def is_id_list(text: Column | str) -> Column:
    """Check that ``text`` is one or more comma-separated ids of up to nine digits. Never returns null."""
    return coalesce(rlike(text, lit(ID_LIST_PATTERN)), lit(False))


def parse_ids(text: Column | str) -> Column:
    """Parse ``text`` into an ``array<int>``, or return null if it is not a valid id list."""
    return when(is_id_list(text), split(text, ",").cast("array<int>"))


def join_ids(ids: Column | str) -> Column:
    """Join ids with commas, the inverse of :func:`parse_ids`. An empty array yields an empty string."""
    column = col(ids) if isinstance(ids, str) else ids
    return array_join(column.cast("array<string>"), ",")
