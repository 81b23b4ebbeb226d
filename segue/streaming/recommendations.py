"""Generate recommendations for a stream of request lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from segue.jobs.predict import MALFORMED_REQUESTS
from segue.kernels.turns import Rules
from segue.operators.recommender import ranked_picks, recommend
from segue.operators.request_lines import parse_requests, split_requests
from segue.plans.staging import run_concurrently
from segue.sources.matrix import SavedMatrix
from segue.sources.store import Commit, Store, append_rows
from segue.streaming.runner import start_stream

RECOMMENDATIONS_DATASET = "recommendations"


def stream_recommendations(
    lines: DataFrame,
    matrix_path: str,
    output: str,
    trigger_interval: str | None = None,
    rules: Rules = Rules(),
) -> StreamingQuery:
    """Append each request's recommended items to ``recommendations`` and quarantine malformed lines.

    The pool order is not randomized, so replaying a line produces the same list.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        matrix = SavedMatrix(Store(batch.sparkSession, matrix_path))
        valid, malformed = split_requests(parse_requests(batch))

        def write_recommendations() -> None:
            ranked = ranked_picks(
                recommend(valid, matrix, matrix.n_items, rules), "pid"
            )
            recommendations = ranked.selectExpr(
                "request_id AS line_no", "rank", "pid", "item_id"
            )
            append_rows(commit, RECOMMENDATIONS_DATASET, recommendations)

        run_concurrently(
            batch.sparkSession,
            write_recommendations,
            lambda: append_rows(commit, MALFORMED_REQUESTS, malformed),
        )

    return start_stream(lines, output, process_batch, trigger_interval)


def read_recommendations(store: Store) -> DataFrame:
    """Read all saved recommendations."""
    return store.read(
        RECOMMENDATIONS_DATASET, "line_no bigint, rank int, pid bigint, item_id int"
    )
