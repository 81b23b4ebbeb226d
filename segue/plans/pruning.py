"""Key lookups on files sorted by that key, using partition pruning and predicate pushdown.

A join alone pushes no key filter down to the scan. The keys are therefore used first to select which
directories to list, then summarised as a compact predicate that lets Parquet skip files and pages.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from segue.plans.joins import lookup
from segue.plans.staging import stage

MAX_GAPS = 255


@dataclass(frozen=True)
class ClusteringSpec:
    """Describes how rows are distributed over an integer key.

    :param band: SQL for a row's key range (band), if each range is stored in its own directory
    :param scale: maps a key to a value proportional to the number of rows before it, used to rank gaps
        by how many rows they skip
    :param most_listed: the maximum number of keys collected to the driver to find those gaps
    """

    band: str | None = None
    scale: Callable[[int], float] = int
    most_listed: int = 200_000

    def fetch(
        self, scan: Callable[[list[int]], DataFrame], keys: DataFrame
    ) -> DataFrame:
        """Return the rows matching the single column of ``keys``. ``scan`` reads the given bands."""
        [key] = keys.columns
        distinct_keys = stage(
            keys.dropna().distinct(),
            ends=f"array(min({key}), max({key}))",
            bands=f"collect_set({self.band or 0})",
        )
        scanned = scan(distinct_keys.metrics["bands"])
        if not distinct_keys.n_rows:
            return scanned.limit(0)
        key_list = (
            distinct_keys.table.toArrow()[key].to_pylist()
            if distinct_keys.n_rows <= self.most_listed
            else []
        )
        low, high = distinct_keys.metrics["ends"]
        pruned = scanned.where(
            f"{key} BETWEEN {low} AND {high} AND {_outside_gaps_sql(key, self._widest_gaps(key_list))}"
        )
        return lookup(pruned, distinct_keys, key, "left_semi", stored=True)

    def _widest_gaps(self, keys: list[int]) -> list[tuple[int, int]]:
        """Return the pairs of adjacent keys with the most rows between them, in ascending key order."""
        gaps = [(low, high) for low, high in pairwise(sorted(keys)) if high - low > 1]
        widest = heapq.nlargest(
            MAX_GAPS, gaps, lambda gap: self.scale(gap[1]) - self.scale(gap[0] + 1)
        )
        return sorted(widest)


def popularity_clustering(key: str) -> ClusteringSpec:
    """Return the clustering spec for item ids ordered by popularity.

    Higher ids have fewer rows, so bands widen: at least 1024 ids each, and up to four per power of two.
    """
    low_bits = f"greatest(length(bin({key})) - 3, 10)"
    return ClusteringSpec(
        f"{key} >> {low_bits} << {low_bits}", math.cbrt, most_listed=2000
    )


def _outside_gaps_sql(key: str, gaps: list[tuple[int, int]]) -> str:
    """Build a SQL predicate, nested as a binary search, that is true when ``key`` is outside all ``gaps``."""
    if not gaps:
        return "true"
    middle = len(gaps) // 2
    left_sql = _outside_gaps_sql(key, gaps[:middle])
    right_sql = _outside_gaps_sql(key, gaps[middle + 1 :])
    return f"({key} <= {gaps[middle][0]} AND {left_sql} OR {key} >= {gaps[middle][1]} AND {right_sql})"
