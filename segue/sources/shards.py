"""Read and write sequences as headerless CSV lines ``pid,id,id,...``, partitioned by shard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from segue.functions.id_lists import join_ids
from segue.sources.store import Commit, Store


def write_sequence_shards(sequences: DataFrame, commit: Commit, entity: str) -> None:
    """Overwrite the shards of ``entity`` with one file per ``shard``, sorted by pid."""
    line = concat_ws(",", col("pid").cast("string"), join_ids("items")).alias("line")
    lines = (
        sequences.repartition("shard")
        .sortWithinPartitions("shard", "pid")
        .select("shard", line)
    )
    # The field count varies, so write each line as a single column with a delimiter it never contains.
    lines.write.partitionBy("shard").csv(
        commit.replace(f"{entity}.shards"), sep=";", lineSep="\n"
    )


def read_sequence_shards(store: Store, entity: str) -> DataFrame:
    """Read every saved line as ``pid``, ``shard``, zero-based ``line_in_shard`` and ``line``."""
    files = store.spark.read.text(
        store.require(f"{entity}.shards"), wholetext=True, recursiveFileLookup=True
    )
    lines = files.selectExpr(
        "regexp_extract(_metadata.file_path, 'shard=([^/]+)/[^/]+$') AS shard",
        r"posexplode(split(btrim(value, '\n'), '\n')) AS (line_in_shard, line)",
    )
    return lines.selectExpr("bigint(substring_index(line, ',', 1)) AS pid", "*")
