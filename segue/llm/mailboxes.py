"""Shuffle many small values in packed rows (packets) to avoid the overhead of one row per value.

Each task hash-partitions its values into buckets (the ``mailbox`` column) and writes one packet per bucket.
With very many buckets, each packet would again hold a single value. The shuffle then runs in two stages:
packets from many tasks are merged in a few intermediate buckets and repacked for their final buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from segue.plans.limits import SHUFFLE_PARTITIONS, IntSetting

# Target bucket size, measured in bytes of source text.
BUCKET_BYTES = IntSetting("spark.segue.mailboxBytes", 8 << 20)

# Maximum number of buckets for a single-stage shuffle.
MAX_DIRECT_BUCKETS = IntSetting("spark.segue.directMailboxes", 16_384)


class ShuffleBuckets:
    """Shuffles the values derived from ``df`` into buckets sized for ``n_bytes`` of source text in total."""

    def __init__(self, df: DataFrame, n_bytes: int):
        self._rows = df
        self._n_tasks = SHUFFLE_PARTITIONS.of(df)
        self._n_final = self._n_tasks * (
            n_bytes // (self._n_tasks * BUCKET_BYTES.of(df)) + 1
        )
        self.relayed = self._n_final > MAX_DIRECT_BUCKETS.of(df)

    def deliver(
        self,
        pack: Callable[[Iterator[pa.RecordBatch], int], Iterator[pa.RecordBatch]],
        repack: Callable[[pa.Table, int], Iterator[pa.RecordBatch]],
        packet_schema: pa.Schema,
    ) -> GroupedData:
        """Pack and shuffle the values, and return the packets grouped by final bucket (``mailbox``).

        :param pack: packs a task's rows into the given number of buckets
        :param repack: repacks an intermediate bucket's packets into the given number of final buckets
        """
        n_final_buckets = self._n_final
        spark_schema = from_arrow_schema(packet_schema)
        n_initial_buckets = (
            math.isqrt(n_final_buckets) if self.relayed else n_final_buckets
        )

        def repack_group(packets: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                repack(packets, n_final_buckets), packet_schema
            )

        packets_df = self._rows.mapInArrow(
            lambda batches: pack(batches, n_initial_buckets), spark_schema
        )
        if self.relayed:
            salted_df = packets_df.withColumn(
                "lane", spark_partition_id() % (n_final_buckets // n_initial_buckets)
            )
            packets_df = salted_df.repartition(self._n_tasks, "mailbox", "lane")
            packets_df = packets_df.groupBy("mailbox", "lane").applyInArrow(
                repack_group, spark_schema
            )
        return packets_df.repartitionById(self._n_tasks, "mailbox").groupBy("mailbox")
