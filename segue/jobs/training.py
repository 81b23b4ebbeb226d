"""Train models, maintain sketches, and save both for later use."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from segue.models.embeddings import embed_items
from segue.models.factors import fit_factors, recommend_by_factors
from segue.models.reranker import (
    build_candidate_features,
    label_candidates,
    rerank,
    train_rerankers,
)
from segue.operators.corpus import Corpus
from segue.operators.evaluation import encode_targets
from segue.operators.sketches import merge_sketches, monthly_sketches
from segue.operators.vocabulary import decode_items
from segue.plans.staging import checkpoint, run_concurrently
from segue.sources.store import MergeOnReadTable, Store

MONTHLY_SKETCHES = MergeOnReadTable(
    "monthly_sketches",
    "entity string, month_start date, n_rows bigint, sketch binary",
    merge_sketches,
)


def merge_monthly_sketches(entries: DataFrame, output: str, load_id: str) -> DataFrame:
    """Merge new entries into the saved sketches and return all sketches. Idempotent per ``load_id``."""
    store = Store(entries.sparkSession, output)
    processed_loads = store.state.get("sketched_loads", [])
    if load_id not in processed_loads:
        with store.commit() as commit:
            commit.state["sketched_loads"] = [*processed_loads, load_id]
            MONTHLY_SKETCHES.merge(commit, monthly_sketches(entries))
    return MONTHLY_SKETCHES.read(store)


def train_embeddings(corpus: Corpus, output: str) -> DataFrame:
    """Train item embeddings, save them as ``<entity>.embeddings`` and return that table."""
    embeddings = decode_items(
        embed_items(corpus.edges(), corpus.vocabulary), corpus.vocabulary
    )
    store = Store(embeddings.sparkSession, output)
    table_name = f"{corpus.entity}.embeddings"
    with store.commit() as commit:
        embeddings.write.parquet(commit.replace(table_name))
    return store.read(
        table_name, "item_uri string, item_id int, embedding array<float>"
    )


def train_factors(corpus: Corpus, requests: DataFrame, output: str) -> DataFrame:
    """Fit and save ``item_factors`` and ``request_factors``, then recommend from the saved factors."""
    requests = checkpoint(requests.select("request_id", "shown"))
    item_factors, request_factors = fit_factors(corpus, requests)
    store = Store(requests.sparkSession, output)
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: decode_items(item_factors, corpus.vocabulary).write.parquet(
                commit.replace("item_factors")
            ),
            lambda: request_factors.write.parquet(commit.replace("request_factors")),
        )
    return recommend_by_factors(
        requests,
        store.read("item_factors", "item_id int, features array<float>"),
        store.read("request_factors", "request_id bigint, features array<float>"),
    )


def train_reranker(
    corpus: Corpus, requests: DataFrame, holdout: DataFrame, output: str
) -> DataFrame:
    """Train and save one ``reranker.fold-<n>`` model per fold, and return the reranked lists."""
    candidates = build_candidate_features(corpus, requests)
    labelled = label_candidates(candidates, encode_targets(holdout, corpus.vocabulary))
    models = train_rerankers(labelled)
    store = Store(requests.sparkSession, output)
    with store.commit() as commit:
        writers = [
            partial(model.save, commit.replace(f"reranker.fold-{fold}"))
            for fold, model in models.items()
        ]
        run_concurrently(store.spark, *writers)
    return rerank(labelled, models)
