"""Extend seed lists by picking each seed's top followers in round-robin order.

The first round visits the most recent seeds, newest first. Each visit appends a batch of the seed's
top followers, skipping seeds and items already picked. A round that adds nothing falls back to the
pool of popular items. After a low-yield round the next one visits all seeds, otherwise only the
first few. :class:`Rules` holds the parameters.

Results contain ``picks`` in rank order and ``via``, the source seed of each pick or ``FROM_POOL``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from segue.functions.arrays import collect_ids_in_order
from segue.kernels.turns import WORKING_COLUMNS, Rules, predict_block
from segue.operators.blocks import RequestBlocks, apply_to_groups
from segue.operators.long_requests import compact_long_requests
from segue.operators.neighbors import (
    Matrix,
    prefilter_top_edges,
    prune_edges_by_source,
    follower_lists,
)
from segue.operators.seeds import (
    fill_cold_start_seeds,
    popular_pool,
    select_seed_window,
)
from segue.plans.joins import broadcast_if_small, lookup
from segue.plans.limits import BLOCK_IDS, WINDOW_GROUP_LIMIT_THRESHOLD, REQUEST_SEEDS
from segue.plans.partitioning import repartition_by_keys
from segue.plans.staging import checkpoint, stage

# The first pass over-fetches this many followers to allow for those skipped because they are seeds.
SKIPPED_SEEDS = 100


def recommend(
    requests: DataFrame,
    edges: Matrix,
    n_items: int,
    rules: Rules = Rules(),
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Add ``picks`` and ``via`` to every request. Empty ``seeds`` are replaced with cold-start seeds.

    :param edges: an edge DataFrame, or a stored matrix from which only the visited rows are read
    :param n_items: the vocabulary size, which caps the pool size
    :param shuffle_seed: random seed for shuffling the pool per request; if omitted, the pool is
        ordered by popularity
    """
    rules = replace(rules, pool_size=min(rules.pool_size, n_items))
    with_pool = popular_pool(
        repartition_by_keys(requests, "request_id"), rules.pool_size, shuffle_seed
    )
    seeded = fill_cold_start_seeds(with_pool, rules.cold_seeds)
    if shuffle_seed is None:
        # The unshuffled pool is the same for all requests, so avoid storing it in every row.
        seeded = seeded.withColumn("pool", F.expr("CAST(NULL AS array<int>)"))
    seeded = seeded.selectExpr("*", "seeds AS turns", "size(seeds) AS n_seeds")
    seed_rows = seeded.selectExpr(
        "request_id", "posexplode(seeds) AS (place, src)", "n_seeds"
    )
    return _recommend_for_requests(seeded, seed_rows, edges, rules)


def continue_sequences(
    sequence_rows: DataFrame, edges: Matrix, n_items: int, rules: Rules = Rules()
) -> DataFrame:
    """Generate recommendations for each sequence in ``sequence_rows``, using its ``pid`` as ``request_id``.

    Sequences may be of any length: long ones are chunked and never collected into a single row.
    ``sequence_rows`` is evaluated only once.
    """
    rules = replace(rules, pool_size=min(rules.pool_size, n_items))
    sequence_rows = sequence_rows.selectExpr(
        "pid AS request_id", "place", "item_id AS src", "length AS n_seeds"
    )
    offset = f"place % {max(REQUEST_SEEDS.of(sequence_rows), 1)}"
    chunks = checkpoint(
        sequence_rows.groupBy(
            "request_id", "n_seeds", F.expr(f"place - {offset} AS start")
        ).agg(collect_ids_in_order("src", by=offset).alias("turns"))
    )
    requests = chunks.where("start = 0").selectExpr(
        "* EXCEPT (start)", "CAST(NULL AS array<int>) AS pool"
    )
    exploded = chunks.selectExpr("* EXCEPT (turns)", "posexplode(turns) AS (nth, src)")
    sequence_rows = exploded.selectExpr(
        "request_id", "start + nth AS place", "src", "n_seeds"
    )
    return _recommend_for_requests(requests, sequence_rows, edges, rules)


def expand_round(
    requests: DataFrame, edges: Matrix, rules: Rules = Rules()
) -> DataFrame:
    """Run one round over the most recent seeds. Return one row per pick, with its ``src`` and ``weight``."""
    length = min(rules.length, rules.window * rules.batch)
    requests = stage(requests)
    recent_seeds = select_seed_window(requests.table, "recent", rules.window)
    edges = checkpoint(
        prune_edges_by_source(edges, recent_seeds, requests.n_rows * rules.window)
    )
    results = recommend(
        requests.table, edges, 0, replace(rules, length=length, single_round=True)
    )
    picks = ranked_picks(results).selectExpr(
        "request_id", "rank", "via AS src", "item_id AS dst"
    )
    return lookup(edges, picks, ["src", "dst"], stored=True)


def ranked_picks(results: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode to one row per pick: ``request_id``, ``extra_cols``, ``rank``, ``item_id`` and ``via``."""
    picks = results.selectExpr(
        "request_id", *extra_cols, "via", "posexplode(picks) AS (place, item_id)"
    )
    return picks.selectExpr(
        "request_id", *extra_cols, "place + 1 AS rank", "item_id", "via[place] AS via"
    )


@dataclass(frozen=True)
class _RecommendationPass:
    """One pass that fetches follower lists and recommends from them; see :func:`pick_round_robin` for ``cut``."""

    rules: Rules
    cut: int | None = None

    @property
    def visited(self) -> str:
        """SQL for the seeds whose follower lists are fetched for a request."""
        recent_seeds = f"slice(reverse(turns), 1, {self.rules.window})"
        if self.rules.single_round:
            return recent_seeds
        return (
            f"array_union({recent_seeds}, slice(turns, 1, {self.rules.window}))"
            if self.cut
            else "turns"
        )

    @property
    def depth(self) -> str:
        """SQL for the number of followers to fetch per seed.

        A visit skips only seeds and earlier picks, so it never reads more than ``n_seeds + length``.
        """
        full_depth = f"(n_seeds + {self.rules.length}L)"
        return f"least({full_depth}, {self.cut})" if self.cut else full_depth

    def census(self, condition: str = "true") -> str:
        """Return the SQL aggregate that sizes :meth:`run`: maximum depth, visited seed count and id count."""
        n_visited = f"size({self.visited})"
        n_ids = f"{n_visited} * {self.depth} + 2 * (n_seeds + {self.rules.length}) + greatest(size(pool), 0)"
        aggs = [("max", self.depth), ("sum", n_visited), ("sum", n_ids)]
        return f"array({', '.join(f'coalesce({func}(if({condition}, {expr}, NULL)), 1)' for func, expr in aggs)})"

    def run(
        self,
        requests: DataFrame,
        edges: Matrix,
        size_stats: list[int],
        prefetched: DataFrame | None = None,
    ) -> DataFrame:
        """Generate recommendations for ``requests``, which must be cheap to re-read.

        :param prefetched: follower lists that cover these requests, if already available
        """
        max_depth, n_visited, n_ids = size_stats
        rules, depth_limit = self.rules, self.cut
        blocks = RequestBlocks.of(requests, n_ids)
        sources = blocks.requests.selectExpr(f"explode({self.visited}) AS src")
        if prefetched is None:
            neighbor_lists = _fetch_neighbor_lists(edges, sources, max_depth, n_visited)
        else:
            neighbor_lists = prune_edges_by_source(prefetched, sources, n_visited)
        block_lists = blocks.lists(neighbor_lists, self.visited, self.depth).selectExpr(
            "*", "src AS turn"
        )
        return blocks.apply(
            block_lists,
            lambda block, lists: predict_block(block, lists, rules, depth_limit),
            _result_schema(requests),
        )


def _fetch_neighbor_lists(
    edges: Matrix, sources: DataFrame, depth: int, n_sources: int
) -> DataFrame:
    """Fetch the top ``depth`` followers of each ``src`` in ``sources``, which has at most ``n_sources`` rows."""
    pruned = prune_edges_by_source(edges, sources, n_sources)
    if not isinstance(edges, DataFrame):
        pruned = prefilter_top_edges(
            pruned, depth, edges.most_edges_from(n_sources) or pruned.count()
        )
    return follower_lists(pruned, depth)


def _result_schema(requests: DataFrame) -> StructType:
    null_ids = lit(None).cast("array<int>")
    return (
        requests.drop(*WORKING_COLUMNS)
        .withColumns({"picks": null_ids, "via": null_ids})
        .schema
    )


def _recommend_for_requests(
    requests: DataFrame, seed_rows: DataFrame, edges: Matrix, rules: Rules
) -> DataFrame:
    """Generate recommendations for requests with ``n_seeds``, their seeds in ``turns``, and a nullable ``pool``.

    Most lists can be filled from the first and last few seeds. The first pass fetches only those, with
    a fixed depth limit, and a second pass fetches all seeds for the lists left incomplete. A single
    pass is used if round one cannot fill a list and the first pass would save less than a block of ids.

    ``seed_rows`` holds the same seeds, one per row. Long requests are read from it instead of ``turns``.
    """
    is_short = f"n_seeds <= {REQUEST_SEEDS.of(requests)}"
    first_pass = _RecommendationPass(rules, rules.length + SKIPPED_SEEDS)
    full_pass = _RecommendationPass(rules)
    staged = stage(
        requests,
        n_long=f"count_if(NOT {is_short})",
        windows=first_pass.census(is_short),
        all=full_pass.census(is_short),
    )
    short_requests = staged.table.where(is_short)
    stats = staged.metrics
    ids_saved = stats["all"][-1] - stats["windows"][-1]
    one_round_can_fill = rules.length <= rules.window * rules.batch
    first_pass_worthwhile = one_round_can_fill or ids_saved > BLOCK_IDS.of(requests)
    use_two_passes = first_pass_worthwhile and not rules.single_round
    is_dataframe = isinstance(edges, DataFrame)
    max_depth, n_visited, _ = stats["all"]
    sources = short_requests.selectExpr("explode(turns) AS src")
    prefetched = None
    if is_dataframe and stats["n_long"]:
        edges = checkpoint(edges)
    elif is_dataframe and use_two_passes:
        edges = checkpoint(prune_edges_by_source(edges, sources, n_visited))
    elif (
        use_two_passes
        and not one_round_can_fill
        and max_depth <= WINDOW_GROUP_LIMIT_THRESHOLD.of(requests)
    ):
        # Fetch once: in a large batch both passes visit the popular seeds, which dominate a stored matrix.
        prefetched = checkpoint(
            _fetch_neighbor_lists(edges, sources, max_depth, n_visited)
        )

    if use_two_passes:
        attempt = stage(
            first_pass.run(short_requests, edges, stats["windows"], prefetched),
            n_left="count_if(picks IS NULL)",
        )
        results = attempt.table.where("picks IS NOT NULL")
        if attempt.metrics["n_left"]:
            pending_ids = broadcast_if_small(
                attempt.where("picks IS NULL").select("request_id")
            )
            pending = stage(
                short_requests.join(pending_ids, "request_id", "left_semi"),
                all=full_pass.census(),
            )
            results = results.unionByName(
                full_pass.run(pending.table, edges, pending.metrics["all"], prefetched)
            )
    else:
        results = full_pass.run(short_requests, edges, stats["all"])
    if not stats["n_long"]:
        return results

    long_requests, long_seeds = staged.table.where(f"NOT {is_short}"), checkpoint(
        seed_rows.where(f"NOT {is_short}")
    )
    if one_round_can_fill and not rules.single_round:
        # Try round one alone first: it needs the followers of a few seeds, while later rounds may need thousands.
        is_full = f"size(picks) = {rules.length}"
        round_one = _recommend_for_long_requests(
            long_requests, long_seeds, edges, replace(rules, single_round=True)
        )
        attempt = stage(round_one, n_left=f"count_if(NOT {is_full})")
        results = results.unionByName(attempt.table.where(is_full))
        if not attempt.metrics["n_left"]:
            return results
        pending_ids = broadcast_if_small(
            attempt.where(f"NOT {is_full}").select("request_id")
        )
        long_requests, long_seeds = (
            df.join(pending_ids, "request_id", "left_semi")
            for df in (long_requests, long_seeds)
        )
    return results.unionByName(
        _recommend_for_long_requests(long_requests, long_seeds, edges, rules)
    )


def _recommend_for_long_requests(
    requests: DataFrame, seed_rows: DataFrame, edges: Matrix, rules: Rules
) -> DataFrame:
    """Generate recommendations for requests with too many seeds for one task, given as ``seed_rows``."""

    def predict(block: pa.Table, lists: pa.Table) -> pa.Table:
        return predict_block(block, lists, rules)

    compacted, neighbor_lists = compact_long_requests(requests, seed_rows, edges, rules)
    return apply_to_groups(
        compacted, neighbor_lists, ["block"], predict, _result_schema(requests)
    )
