"""Column expressions that build arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def collect_in_order(value: str, by: str, where: str = "true") -> Column:
    """Aggregate the non-null values of a column into an array ordered by the column ``by``.

    Each group is collected into a single row, so callers must bound the number of rows matching ``where``.
    """
    collect_expr = f"collect_list(struct({by}, {value})) FILTER (WHERE {value} IS NOT NULL AND ({where}))"
    return expr(f"sort_array({collect_expr}).{value}")


def collect_ids_in_order(value: str, by: str, where: str = "true") -> Column:
    """Like :func:`collect_in_order`, but for ids. ``by`` is a SQL expression from 0 to 2**31 - 1.

    Packing the sort key and the id into one bigint avoids allocating a struct per element.
    """
    collect_expr = (
        f"collect_list(shiftleft(bigint({by}), 32) | {value}) FILTER (WHERE {where})"
    )
    return expr(
        f"transform(sort_array({collect_expr}), packed -> int(packed & {2**32 - 1}L))"
    )


def top_item_ids(n: int) -> Column:
    """Return an array of the ``n`` most popular item ids, which are 0 to ``n - 1``."""
    return expr(f"sequence(0, {n - 1})" if n > 0 else "CAST(array() AS array<int>)")
