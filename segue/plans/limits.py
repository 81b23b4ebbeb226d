"""Size thresholds that select between equivalent query plans. They never affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class IntSetting:
    """An integer-valued Spark session setting."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the setting's value in the session of ``df``."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast table. Larger tables are shuffled, with hot keys salted.
BROADCAST_BYTES = IntSetting("spark.segue.broadcastBytes", 64 << 20)

# Maximum rows per key in a single task. Larger groups are split.
GROUP_ROWS = IntSetting("spark.segue.groupRows", 20_000)

# Target rows per task when the task must hold them all to aggregate or sort them.
TASK_ROWS = IntSetting("spark.segue.taskRows", 1_000_000)

# Maximum seeds per request passed to a task. Longer requests are first trimmed using joins.
REQUEST_SEEDS = IntSetting("spark.segue.requestSeeds", 4_000)

# Target number of ids per block of requests, summed over all its follower lists.
BLOCK_IDS = IntSetting("spark.segue.blockIds", 20_000_000)

# Once the unresolved part of a graph has at most this many edges, it is finished in a single task.
TASK_EDGES = IntSetting("spark.segue.taskEdges", 200_000)

# Built-in Spark settings. For k up to WINDOW_GROUP_LIMIT_THRESHOLD, Spark applies top-k before the shuffle.
WINDOW_GROUP_LIMIT_THRESHOLD = IntSetting(
    "spark.sql.optimizer.windowGroupLimitThreshold", 1000
)
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
