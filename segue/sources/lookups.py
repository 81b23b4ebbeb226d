"""Lookup maps stored as JSON Lines of ``map_key`` and ``map_value``, partitioned by ``kind``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from segue.operators.dictionary import LOOKUP_KINDS
from segue.plans.staging import SizedFrame, stage
from segue.sources.store import Commit, Store

LOOKUP_SCHEMA = "map_key string, map_value string, kind string"


def get_lookup_dataset_name(entity: str) -> str:
    """Return the dataset name for an entity's lookup maps."""
    return f"{entity}.lookups"


def write_lookups(lookups: DataFrame, commit: Commit, entity: str) -> None:
    """Overwrite the saved lookup maps for ``entity``."""
    lookups.write.partitionBy("kind").json(
        commit.replace(get_lookup_dataset_name(entity))
    )


def read_lookups(store: Store, entity: str) -> DataFrame:
    """Read all lookup maps for ``entity`` as ``kind``, ``map_key`` and ``map_value``."""
    lookups = store.spark.read.json(
        store.require(get_lookup_dataset_name(entity)), LOOKUP_SCHEMA
    )
    return lookups.select("kind", "map_key", "map_value")


def read_lookup(store: Store, entity: str, kind: str) -> DataFrame:
    """Read one lookup map. Partition pruning skips the files of the other maps."""
    if kind not in LOOKUP_KINDS:
        raise ValueError(f"Unknown map {kind!r}; choose from {', '.join(LOOKUP_KINDS)}")
    return read_lookups(store, entity).where(f"kind = '{kind}'").drop("kind")


def read_encoding_vocabulary(store: Store, entity: str) -> SizedFrame:
    """Read ``item_uri`` and ``item_id`` from the saved ``uri2index`` map."""
    lookup = read_lookup(store, entity, "uri2index")
    return stage(lookup.selectExpr("map_key AS item_uri", "int(map_value) AS item_id"))


def read_decoding_vocabulary(store: Store, entity: str) -> SizedFrame:
    """Read ``item_uri`` and ``item_id`` from the saved ``index2uri`` map."""
    lookup = read_lookup(store, entity, "index2uri")
    return stage(lookup.selectExpr("map_value AS item_uri", "int(map_key) AS item_id"))
