"""Queries whose result SQL cannot state give the same rows under the plans for huge tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from segue.queries import baskets, graph, learning
from tests.support import TIGHT_LIMITS, rows, settings

QUERIES = [
    learning.playlist_taste_clusters,
    learning.learned_reranker,
    learning.factor_recommendations,
    learning.track_embeddings,
    learning.learned_distance_weights,
    graph.artist_communities,
    graph.track_pagerank,
    baskets.approx_similar_tracks,
]


@pytest.fixture(scope="module")
def results(request, spark, odd_dir) -> Iterator[dict[object, list[Future]]]:
    """Run each selected query concurrently under default and tight limits, and yield the futures."""
    tight_session = spark.newSession()
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected = [item.callspec.params["query"] for item in test_items]

    def run_query(query, session) -> list[tuple]:
        return rows(query(session, odd_dir))

    pool = ThreadPoolExecutor(8)
    with settings(tight_session, TIGHT_LIMITS):
        yield {
            query: [
                pool.submit(run_query, query, session)
                for session in (spark, tight_session)
            ]
            for query in selected
        }
        pool.shutdown(cancel_futures=True)


def roughly(value: object) -> object:
    return pytest.approx(value, abs=1e-5) if isinstance(value, (float, list)) else value


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_match_under_tight_limits(results, query):
    default_rows, tight_rows = (future.result() for future in results[query])
    assert default_rows and tight_rows == [
        tuple(map(roughly, row)) for row in default_rows
    ]
