"""Job output folders with atomic, manifest-based commits.

A job writes each result to a new subfolder and then commits a small manifest that lists the active
folders. A rerun therefore replaces earlier output without deleting anything, and a run that fails
partway leaves the earlier output untouched.

::

    <output>/track.vocabulary/000002-5f3a9c1e/part-*.parquet
    <output>/_commits/0000000002.json
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from segue.plans.partitioning import required_partitions
from segue.plans.pruning import ClusteringSpec
from segue.sources.files import Folder, escape_glob

# Once a tier has this many similarly sized parts, the next merge compacts them into one.
MOST_PARTS = 8
ROWS_PER_PAGE = 2000


class Store:
    """The named datasets in an output folder, as of its latest commit. Supports a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits = Folder(spark, f"{self.path}/_commits")
        latest = self._commits.last_match("*.json")
        manifest = json.loads(self._commits.read_text(latest)) if latest else {}
        self.number: int = manifest.get("number", 0)
        self.datasets: dict[str, list[str]] = manifest.get("datasets", {})
        self.state: dict[str, Any] = manifest.get("state", {})

    def folders(self, name: str) -> list[str]:
        """Return a dataset's folders, oldest first, or an empty list if it was never written."""
        return [f"{self.path}/{name}/{part}" for part in self.datasets.get(name, [])]

    def require(self, name: str) -> list[str]:
        """Like :meth:`folders`, but raise if the dataset does not exist."""
        if name not in self.datasets:
            raise FileNotFoundError(f"{self.path} holds no {name}")
        return self.folders(name)

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a Parquet dataset. The result is empty if it was never written."""
        return self.spark.read.schema(schema).parquet(
            *map(escape_glob, self.folders(name))
        )

    def superseded(self) -> list[str]:
        """List the folders of replaced or uncommitted output, which a retention job may remove."""
        root = Folder(self.spark, self.path)
        return [
            f"{self.path}/{name}/{part}"
            for name, active_parts in sorted(self.datasets.items())
            for part in root.names(name)
            if part not in active_parts
        ]

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Collect writes and publish them atomically if the block exits without an error."""
        commit = Commit(self, dict(self.datasets), dict(self.state))
        yield commit
        manifest = {
            "number": self.number + 1,
            "datasets": commit.datasets,
            "state": commit.state,
        }
        self._commits.create_text(
            f"{self.number + 1:010d}.json", json.dumps(manifest, indent=1)
        )
        self.number, self.datasets, self.state = (
            self.number + 1,
            commit.datasets,
            commit.state,
        )


@dataclass(frozen=True)
class Commit:
    """Pending changes to a store. ``state`` holds small metadata values that are committed with them."""

    store: Store
    datasets: dict[str, list[str]]
    state: dict[str, Any]

    def replace(self, name: str) -> str:
        """Return a new folder path whose contents will replace the dataset."""
        self.datasets[name] = []
        return self.append(name)

    def append(self, name: str) -> str:
        """Return a new folder path whose contents will be appended to the dataset."""
        part = f"{self.store.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        self.datasets[name] = [*self.datasets.get(name, []), part]
        return f"{self.store.path}/{name}/{part}"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A keyed Parquet dataset whose update cost scales with the size of the changes.

    Changes are appended, and ``fold`` reduces each key to at most one row at read time. Parts are
    compacted in tiers, newest first. After ``n`` merges there are about ``log n`` tiers, and each row has
    been rewritten once per tier. ``fold`` must therefore also work on any contiguous range of parts.

    :param order: the columns that files are sorted by. Filtering on the first enables data skipping.
    """

    name: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...] = ()
    clustering: ClusteringSpec = ClusteringSpec()

    def parts(self, store: Store, keys: DataFrame | None = None) -> DataFrame:
        """Read the unmerged rows, optionally filtered to ``keys`` on the first column of ``order``."""
        scan = partial(self._scan, store.spark, store.folders(self.name))
        if keys is None or not store.folders(self.name):
            return scan()
        return self.clustering.fetch(scan, keys.select(self.order[0]))

    def read(self, store: Store, keys: DataFrame | None = None) -> DataFrame:
        """Read the current, merged rows; see :meth:`parts` for ``keys``."""
        parts = self.parts(store, keys)
        return self.fold(parts) if len(store.folders(self.name)) > 1 else parts

    def replace(self, commit: Commit, df: DataFrame, n_rows: int = 0) -> None:
        """Overwrite the table with ``df``, which must have unique keys.

        :param n_rows: an upper bound on the row count, if known. Keeps tasks small as the table grows.
        """
        self._write(commit, df, [], 1, n_rows)

    def merge(self, commit: Commit, changes: DataFrame) -> None:
        """Apply ``changes``, which must have unique keys, compacting parts when needed."""
        folders = commit.store.folders(self.name)
        saved_tiers = commit.state.get(f"{self.name}.tiers", [])
        retained_tiers = (saved_tiers + [0] * len(folders))[: len(folders)]
        tier = 0
        while retained_tiers[-MOST_PARTS:] == [tier] * MOST_PARTS:
            retained_tiers = retained_tiers[:-MOST_PARTS]
            tier = tier + 1
        if tier:
            rows_to_compact = self._scan(
                commit.store.spark, folders[len(retained_tiers) :]
            )
            changes = self.fold(rows_to_compact.unionByName(changes))
        self._write(commit, changes, retained_tiers, tier)

    def _scan(
        self, spark: SparkSession, folders: list[str], bands: list[int] | None = None
    ) -> DataFrame:
        if self.clustering.band and bands is not None:
            partition_dirs = {f"band={band}" for band in bands}
            listing = (
                (part, name) for part in folders for name in Folder(spark, part).names()
            )
            # Files outside a band partition may contain any key, so they cannot be pruned.
            folders = [
                f"{parent}/{name}"
                for parent, name in listing
                if name in partition_dirs or name.startswith("part-")
            ]
        return spark.read.schema(self.schema).parquet(
            *map(escape_glob, folders), recursiveFileLookup=True
        )

    def _write(
        self,
        commit: Commit,
        df: DataFrame,
        retained_tiers: list[int],
        tier: int,
        n_rows: int = 0,
    ) -> None:
        """Keep the oldest parts, one per entry in ``retained_tiers``, and replace the rest with ``df``."""
        commit.datasets[self.name] = commit.datasets.get(self.name, [])[
            : len(retained_tiers)
        ]
        commit.state[f"{self.name}.tiers"] = [*retained_tiers, tier]
        partition_cols = ["band"] if self.clustering.band else []
        if self.order:
            repartition_args = (
                [n_partitions]
                if (n_partitions := required_partitions(df, n_rows))
                else []
            )
            df = (
                df.repartitionByRange(*repartition_args, *self.order)
                if tier or partition_cols
                else df
            )
            df = df.selectExpr(
                "*", *(f"{self.clustering.band} AS {name}" for name in partition_cols)
            )
            df = df.sortWithinPartitions(*partition_cols, *self.order)
        writer = df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE)
        writer.partitionBy(partition_cols).parquet(commit.append(self.name))


def append_rows(commit: Commit, name: str, df: DataFrame) -> None:
    """Add ``df`` to an append-only Parquet dataset, compacting it to keep the folder count low."""
    MergeOnReadTable(name, df.schema.toDDL(), lambda parts: parts).merge(commit, df)


def resolve_dataset_paths(spark: SparkSession, path: str, name: str) -> list[str]:
    """Return the folders of dataset ``name`` if ``path`` is a store, otherwise ``path`` itself."""
    store = Store(spark, path)
    return store.require(name) if store.number else [path]
