"""Learn a weight for each distance in the co-occurrence window, replacing hand-tuned weights.

The next item of a playlist is modelled as a mixture of overall popularity (distance 0) and, for each
distance, the distribution conditioned on the item that many positions back. The mixture weights are
fitted by maximum likelihood on playlists held out from the counts.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segue.operators.cooccurrence import count_pairs
from segue.operators.corpus import Corpus
from segue.operators.neighbors import prune_edges_by_source
from segue.plans.joins import fits_broadcast, lookup
from segue.plans.partitioning import repartition_by_keys
from segue.plans.staging import stage

MOST_PASSES = 60
PRECISION = 1e-4


class _ObjectiveState(NamedTuple):
    """Mixture weights (``shares``) with their objective value, gradient and negative Hessian."""

    shares: np.ndarray
    value: float
    slope: np.ndarray
    curvature: np.ndarray


def fit_distance_weights(
    corpus: Corpus, requests: DataFrame, reach: int = 4
) -> DataFrame:
    """Return the mixture weight (``share``) of each ``distance``.

    ``n_cases`` is the number of samples, i.e. seeds with at least ``reach`` predecessors.
    """
    samples = stage(compute_component_probabilities(corpus, requests, reach))
    weights = fit_mixture(samples.table) if samples.n_rows else []
    weights_sql = (
        f"CAST(array({', '.join(f'{weight}D' for weight in weights)}) AS array<double>)"
    )
    return requests.sparkSession.sql(
        f"SELECT posexplode({weights_sql}) AS (distance, share), {samples.n_rows}L AS n_cases"
    )


def compute_component_probabilities(
    corpus: Corpus, requests: DataFrame, reach: int
) -> DataFrame:
    """Return one row per sample, with its item's probability under each component: ``p0``, ``p1``, ..."""
    context_pairs = stage(
        requests.selectExpr("request_id", "seeds", "posexplode(seeds) AS (place, dst)")
        .where(f"place >= {reach}")
        .selectExpr("*", f"explode(sequence(1, {reach})) AS distance")
        .selectExpr(
            "request_id", "place", "dst", "distance", "seeds[place - distance] AS src"
        )
    )
    keys = ["src", "distance", "dst"]
    counts = stage(
        prune_edges_by_source(
            count_pairs(corpus.places, reach), context_pairs.table, context_pairs.n_rows
        )
    )
    totals = counts.table.groupBy("src", "distance").agg(expr("sum(n) AS n_all"))
    lookup_keys = context_pairs.select(*keys)
    if fits_broadcast(lookup_keys):
        matched_counts = lookup(counts.table, lookup_keys, keys, "left_semi")
    else:
        # Keys are unique on both sides, so hot-key detection is unnecessary.
        join_inputs = counts.table, lookup_keys.table.distinct()
        left, right = (
            repartition_by_keys(df, *keys, n_rows=counts.n_rows) for df in join_inputs
        )
        matched_counts = left.join(right, keys, "left_semi")
    counts_with_totals = lookup(matched_counts, totals, ["src", "distance"])
    samples = (
        lookup(context_pairs.table, counts_with_totals, keys, "left", stored=True)
        .groupBy("request_id", "place", "dst")
        .agg(
            *(
                expr(
                    f"coalesce(max(n / n_all) FILTER (WHERE distance = {d}), 0) AS p{d}"
                )
                for d in range(1, reach + 1)
            )
        )
    )
    return lookup(
        samples, corpus.vocabulary.select("item_id AS dst", "freq"), "dst"
    ).selectExpr(
        f"freq / {corpus.n_entries}L AS p0", *(f"p{d}" for d in range(1, reach + 1))
    )


def fit_mixture(samples: DataFrame) -> list[float]:
    """Return the mixture weights, one per column of ``samples``, that maximise the mean log-likelihood.

    Newton's method converges in a few passes where expectation maximisation needs hundreds. Subtracting
    the sum of the weights from the objective makes them sum to 1 at the optimum without a constraint.
    """
    n_components = len(samples.columns)
    state = _evaluate_objective(samples, np.full(n_components, 1 / n_components))
    step = _newton_step(state)
    for _ in range(MOST_PASSES):
        if np.abs(step).max() < PRECISION and state.slope.max() < 10 * PRECISION:
            break
        trial = _evaluate_objective(samples, state.shares + step)
        if trial.value >= state.value:
            state, step = trial, _newton_step(trial)
        else:
            step = step / 2
    else:
        raise RuntimeError(f"The shares did not converge in {MOST_PASSES} passes")
    weights = np.maximum(state.shares + step, 0)
    return (weights / weights.sum()).tolist()


def _evaluate_objective(samples: DataFrame, weights: np.ndarray) -> _ObjectiveState:
    """Evaluate the objective in one pass. The value is ``-inf`` if any sample has zero probability."""
    components = samples.columns
    mixture_sql = " + ".join(
        f"{weight}D * {component}" for weight, component in zip(weights, components)
    )
    ratios = samples.selectExpr("*", f"nullif({mixture_sql}, 0) AS mixed").selectExpr(
        "coalesce(ln(mixed), double('-inf')) AS log",
        *(f"{component} / mixed AS {component}" for component in components),
    )
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(components, 2)]
    log_likelihood, *means = ratios.selectExpr(
        *(f"avg({term})" for term in ["log", *components, *products])
    ).first()
    upper = np.zeros((len(components), len(components)))
    upper[np.triu_indices(len(components))] = means[len(components) :]
    gradient = np.array(means[: len(components)]) - 1
    return _ObjectiveState(
        weights, log_likelihood - weights.sum(), gradient, upper + np.triu(upper, 1).T
    )


def _newton_step(state: _ObjectiveState) -> np.ndarray:
    """Return the step that maximises the local quadratic approximation, keeping weights non-negative.

    There are few enough weights to enumerate every active set (the weights fixed at zero).
    """
    n_components = len(state.shares)
    neg_hessian = state.curvature + 1e-9 * np.diag(1 + np.diag(state.curvature))
    rhs = state.slope + neg_hessian @ state.shares
    steps = [np.zeros(n_components)]
    for free in map(np.array, product([False, True], repeat=n_components)):
        target = np.zeros(n_components)
        target[free] = np.linalg.solve(neg_hessian[np.ix_(free, free)], rhs[free])
        if free.any() and target.min() >= 0:
            steps.append(target - state.shares)
    return max(
        steps, key=lambda step: state.slope @ step - step @ neg_hessian @ step / 2
    )
