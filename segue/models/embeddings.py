"""Item embeddings in which items that co-occur in playlists have similar vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segue.plans.propagation import propagation
from segue.plans.staging import SizedFrame, as_scratch_table, stage

# Weight of an item's own vector in each propagation step, relative to that of its neighbours.
SELF_WEIGHT = 0.2


def embed_items(
    edges: DataFrame,
    vocabulary: SizedFrame,
    dim: int = 32,
    min_freq: int = 5,
    steps: int = 4,
) -> DataFrame:
    """Return ``item_id`` and a unit-norm ``embedding`` for items occurring at least ``min_freq`` times.

    Vectors are initialised randomly and repeatedly updated with the weighted mean of their neighbours
    (Chen et al., "Fast and accurate network embeddings via very sparse random projection", 2019).
    Weights are normalised by degree and vectors are mean-centred, otherwise they would all drift towards
    the most popular items. The vectors stay in a DataFrame, so no single machine holds all of them.
    """
    items = vocabulary.table.where(f"freq >= {min_freq}").select("item_id")
    filtered_edges = stage(
        edges.where(f"src != dst AND greatest(src, dst) < {items.count()}"),
        as_scratch_table,
    )
    # Reciprocal edges need not be aggregated first, since each step only sums over the edges.
    symmetric_df = filtered_edges.table.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    symmetric_edges = SizedFrame(
        symmetric_df, 2 * filtered_edges.n_rows, 2 * filtered_edges.n_bytes
    )
    degrees = symmetric_df.groupBy(expr("src AS item_id")).agg(
        expr("sum(weight) AS degree")
    )
    axes = range(dim)
    random_vector_sql = (
        f"transform(sequence(1, {dim}), axis -> xxhash64(item_id, axis) / {2.0**63}D)"
    )

    def normalise_and_stage(vectors: DataFrame) -> SizedFrame:
        nonzero = vectors.withColumn(
            "vector",
            expr(f"if(exists(vector, x -> x != 0), vector, {random_vector_sql})"),
        )
        norm_sql = "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"
        unit_vector_sql = f"zip_with(vector, array_repeat({norm_sql}, {dim}), (x, length) -> x / length) AS vector"
        mean_sql = (
            f"array({', '.join(f'coalesce(avg(vector[{axis}]), 0)' for axis in axes)})"
        )
        return stage(
            nonzero.selectExpr("item_id", "scale", unit_vector_sql), mean=mean_sql
        )

    state = normalise_and_stage(
        items.join(degrees, "item_id", "left").selectExpr(
            "item_id",
            "1 / sqrt(coalesce(degree, 1)) AS scale",
            f"{random_vector_sql} AS vector",
        )
    )
    with propagation(symmetric_edges, state, dim, steps, "float") as propagate:
        for _ in range(steps):
            mean_sql = ", ".join(f"{value}D" for value in state.metrics["mean"])
            message_sql = f"zip_with(vector, array({mean_sql}), (x, mean) -> (x - mean) * scale) AS signal"
            neighbor_messages = propagate(state.select("item_id AS src", message_sql))
            self_messages = state.table.selectExpr(
                "item_id",
                "scale",
                f"{SELF_WEIGHT}D / scale / scale AS weight",
                message_sql,
            )
            sums_sql = ", ".join(f"sum(weight * signal[{axis}])" for axis in axes)
            state = normalise_and_stage(
                self_messages.union(
                    neighbor_messages.selectExpr("dst", "NULL", "weight", "signal")
                )
                .groupBy("item_id")
                .agg(expr("max(scale) AS scale"), expr(f"array({sums_sql}) AS vector"))
            )
    return state.table.selectExpr(
        "item_id", "CAST(vector AS array<float>) AS embedding"
    )
