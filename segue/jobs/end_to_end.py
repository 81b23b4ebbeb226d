"""Restartable end-to-end pipelines that produce a submission from slices or an updated archive.

The vocabulary is fitted once, in the first stage. A restart skips stages that completed with the same
inputs and settings, then reruns everything from the first stage that differs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from segue.jobs.build import (
    build_from_slices,
    save_edges,
    save_lookups,
    save_vocabulary,
)
from segue.jobs.export import export_submission
from segue.jobs.maintenance import merge_model, save_mergeable_matrix
from segue.jobs.predict import encode_challenge, predict
from segue.kernels.turns import Rules
from segue.operators.corpus import fit_corpus
from segue.operators.seeds import SHUFFLE_SEED
from segue.sources.files import compute_fingerprint, scan_files
from segue.sources.slices import scan_slices
from segue.sources.store import Store
from segue.sources.submission import LINE_ENDS, Team
from segue.sources.tables import read_with_table_schema

# Maps each stage function, in execution order, to a fingerprint of the inputs and settings it depends on.
Stages = dict[Callable[[], Store], object]


def run_full_pipeline(
    spark: SparkSession,
    data: str,
    challenge: str,
    output: str,
    team: Team,
    version: int = 1,
    **options,
) -> Store:
    """Build the lookups, matrix, requests, predictions and submission from slices, saving to ``output``.

    ``options`` are passed to :func:`run_stages`. The fallback pool is not shuffled by default.
    """

    def build() -> Store:
        writers = [save_lookups, save_vocabulary, save_edges]
        return build_from_slices(spark, data, output, writers, ["track"], named=True)

    model_stages = {build: compute_fingerprint(scan_slices(spark, data))}
    return run_stages(
        spark,
        model_stages,
        challenge,
        output,
        team,
        version,
        **{"shuffle_seed": None, **options},
    )


def run_incremental_pipeline(
    spark: SparkSession,
    archive: str,
    updates: str,
    challenge: str,
    output: str,
    team: Team,
    version: int = 1,
    **options,
) -> Store:
    """Build a model from a Parquet archive, merge in Parquet playlist updates, and export a submission.

    When new updates have arrived, a rerun reuses the saved model and merges only those. ``options``
    are passed to :func:`run_stages`.
    """

    def save() -> Store:
        corpus = fit_corpus(read_with_table_schema(spark, archive, "playlist_tracks"))
        return save_mergeable_matrix(corpus, output, lookups=True)

    def merge() -> Store:
        return merge_model(
            read_with_table_schema(spark, updates, "playlist_updates"), output
        )

    model_stages = {
        save: compute_fingerprint(scan_files(spark, archive)),
        merge: compute_fingerprint(scan_files(spark, updates)),
    }
    return run_stages(spark, model_stages, challenge, output, team, version, **options)


def run_stages(
    spark: SparkSession,
    model_stages: Stages,
    challenge: str,
    output: str,
    team: Team,
    version: int,
    *,
    rules: Rules = Rules(),
    shuffle_seed: int | None = SHUFFLE_SEED,
    json_lines: bool = False,
    line_end: str = LINE_ENDS["lf"],
) -> Store:
    """Run ``model_stages`` to save a model in ``output``, then encode, predict and export a submission."""

    def encode() -> Store:
        return encode_challenge(spark, challenge, output, output, json_lines=json_lines)

    def answer() -> Store:
        return predict(
            spark, output, output, output, rules=rules, shuffle_seed=shuffle_seed
        )

    def submit() -> Store:
        format_options = {
            "width": rules.length,
            "line_end": line_end,
            "keep_empty": True,
        }
        return export_submission(
            spark, output, output, output, team, version, **format_options
        )

    stages = model_stages | {
        encode: (compute_fingerprint(scan_files(spark, challenge)), json_lines),
        answer: (rules, shuffle_seed),
        submit: (team, version, line_end),
    }
    store = Store(spark, output)
    finished_stages: list[str] = []
    for run_stage, fingerprint in stages.items():
        finished_stages.append(f"{run_stage.__name__} {fingerprint!r}")
        if store.state.get("stages", [])[: len(finished_stages)] != finished_stages:
            _record_finished_stages(store, finished_stages[:-1])
            store = run_stage()
            _record_finished_stages(store, finished_stages)
    return store


def _record_finished_stages(store: Store, finished_stages: list[str]) -> None:
    if store.state.get("stages", []) != finished_stages:
        with store.commit() as commit:
            commit.state["stages"] = list(finished_stages)
