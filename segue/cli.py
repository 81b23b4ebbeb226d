"""Command-line interface: ``python -m segue <job> ...``."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from segue.jobs.blend import blend_predictions
from segue.jobs.build import build_lookups, build_matrices, build_shards
from segue.jobs.end_to_end import run_full_pipeline, run_incremental_pipeline
from segue.jobs.export import export_compacted, export_submission, load_predictions
from segue.jobs.ingest import ingest_slices
from segue.jobs.maintenance import (
    compact_matrix,
    merge_lookups,
    merge_model,
    save_archive,
    save_mergeable_matrix,
    upsert_playlists,
)
from segue.jobs.predict import encode_challenge, predict
from segue.jobs.requests import extract_matrix_rows, ingest_requests
from segue.kernels.turns import Rules
from segue.operators.blending import RANK_DAMPING
from segue.operators.cooccurrence import DISTANCE_WEIGHTS
from segue.operators.corpus import fit_corpus
from segue.operators.entries import ENTITIES
from segue.operators.seeds import SHUFFLE_SEED
from segue.operators.sequences import ROWS_PER_SHARD
from segue.queries import all_queries
from segue.session import build_session
from segue.sources.slices import ENTRY_FIELDS
from segue.sources.store import Store
from segue.sources.submission import LINE_ENDS, Team
from segue.sources.tables import SCHEMAS, read_with_table_schema
from segue.streaming.cooccurrence import stream_edges
from segue.streaming.ingest import stream_positions
from segue.streaming.popularity import stream_pool, stream_weekly_counts
from segue.streaming.recommendations import stream_recommendations
from segue.streaming.versions import stream_versions

Handler = Callable[[SparkSession, Namespace], object]

ARGUMENTS: dict[str, dict] = {
    "data": {"help": "folder of JSON slices"},
    "challenge": {"help": "JSON file or folder with the playlists to continue"},
    "lookup": {"help": "output folder of the lookups job"},
    "matrix": {"help": "output folder of the matrix job"},
    "requests": {"help": "request CSV, or output folder of the encode job"},
    "predictions": {"help": "predictions CSV, or output folder of the predict job"},
    "outside": {"help": "predictions CSV of another model, in the same ids"},
    "archive": {"help": "Parquet table of playlist entries"},
    "updates": {"help": "Parquet table of whole playlist versions"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "tables": {"help": "folder of Parquet tables"},
    "output": {"help": "output folder"},
    "--entity": {
        "choices": ENTITIES,
        "default": "track",
        "help": "the level to work at",
    },
    "--entities": {
        "choices": ENTITIES,
        "nargs": "+",
        "default": ENTITIES,
        "help": "levels to build",
    },
    "--max-files": {"type": int, "help": "read only the first slices by name"},
    "--rows-per-shard": {
        "type": int,
        "default": ROWS_PER_SHARD,
        "help": "playlists in a shard",
    },
    "--weights": {
        "type": int,
        "nargs": "+",
        "default": DISTANCE_WEIGHTS,
        "help": "by distance",
    },
    "--json-lines": {
        "action": "store_true",
        "help": "the challenge has one playlist per line",
    },
    "--length": {"type": int, "default": Rules.length, "help": "items in a full list"},
    "--window": {
        "type": int,
        "default": Rules.window,
        "help": "seeds that a round visits",
    },
    "--batch": {"type": int, "default": Rules.batch, "help": "picks per visit"},
    "--pool-size": {
        "type": int,
        "default": Rules.pool_size,
        "help": "items in the fallback pool",
    },
    "--seed": {
        "type": int,
        "help": f"shuffle the pool with this seed; predict defaults to {SHUFFLE_SEED}",
    },
    "--no-shuffle": {
        "action": "store_true",
        "help": "take the pool in order of popularity",
    },
    "--start": {
        "type": int,
        "default": 0,
        "help": "skip so many request lines, and append",
    },
    "--stop": {"type": int, "help": "stop after this many request lines of the file"},
    "--resume": {
        "action": "store_true",
        "help": "append, and skip lines that are finished",
    },
    "--damping": {
        "type": int,
        "default": RANK_DAMPING,
        "help": "a place scores 1 / (damping + place)",
    },
    "--team": {"required": True, "help": "team name for the first line"},
    "--email": {"required": True, "help": "contact address for the first line"},
    "--version": {"type": int, "default": 1, "help": "version of the submission"},
    "--line-end": {
        "choices": LINE_ENDS,
        "default": "lf",
        "help": "what ends a line of the submission",
    },
    "--every": {
        "help": "keep running and look for input at this interval, such as '1 minute'"
    },
}
RULE_ARGUMENTS = ("--length", "--window", "--batch", "--pool-size")
SUBMISSION_ARGUMENTS = ("--team", "--email", "--version", "--line-end")

_commands: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    """Register a subcommand handler. Its docstring is the help text, and ``output`` is always appended."""

    def register(handler: Handler) -> Handler:
        _commands[name] = handler, (*arguments, "output")
        return handler

    return register


def _build_rules(args: Namespace) -> Rules:
    return Rules(args.length, args.window, args.batch, args.pool_size)


def _build_run_options(args: Namespace) -> dict:
    return {
        "rules": _build_rules(args),
        "shuffle_seed": args.seed,
        "json_lines": args.json_lines,
        "line_end": LINE_ENDS[args.line_end],
    }


def _read_parquet_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(
        path, recursiveFileLookup=True
    )


@_register_command("ingest", "data")
def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """load new slices into a flat table of entries"""
    ingest_slices(spark, args.data, args.output)


@_register_command("lookups", "data", "--entities", "--max-files")
def _run_lookups(spark: SparkSession, args: Namespace) -> None:
    """build the maps between ids, URIs and titles"""
    build_lookups(spark, args.data, args.output, args.entities, args.max_files)


@_register_command("shards", "data", "--entities", "--max-files", "--rows-per-shard")
def _run_shards(spark: SparkSession, args: Namespace) -> None:
    """write the playlists as CSV shards of id sequences"""
    build_shards(
        spark,
        args.data,
        args.output,
        args.entities,
        args.max_files,
        args.rows_per_shard,
    )


@_register_command("matrix", "data", "--entities", "--max-files", "--weights")
def _run_matrix(spark: SparkSession, args: Namespace) -> None:
    """build co-occurrence matrices"""
    build_matrices(
        spark, args.data, args.output, args.entities, args.max_files, args.weights
    )


@_register_command("encode", "challenge", "lookup", "--entity", "--json-lines")
def _run_encode(spark: SparkSession, args: Namespace) -> None:
    """turn the challenge playlists into a request CSV"""
    encode_challenge(
        spark, args.challenge, args.lookup, args.output, args.entity, args.json_lines
    )


@_register_command("intake", "requests", "challenge", "lookup", "--entity")
def _run_intake(spark: SparkSession, args: Namespace) -> None:
    """load a request CSV and a challenge document into one table of encoded requests"""
    ingest_requests(
        spark,
        args.requests,
        args.challenge,
        args.lookup,
        args.output,
        entity=args.entity,
    )


@_register_command("rows", "matrix", "requests", "--entity")
def _rows(spark: SparkSession, args: Namespace) -> None:
    """fetch the rows of the requests' seeds from a saved matrix"""
    extract_matrix_rows(
        spark, args.matrix, args.requests, args.output, entity=args.entity
    )


@_register_command(
    "predict",
    *("matrix", "requests", "--entity", *RULE_ARGUMENTS),
    *("--seed", "--no-shuffle", "--start", "--stop", "--resume"),
)
def _run_predict(spark: SparkSession, args: Namespace) -> None:
    """answer a request CSV with a predictions CSV"""
    seed = SHUFFLE_SEED if args.seed is None else args.seed
    predict(
        spark,
        args.matrix,
        args.requests,
        args.output,
        entity=args.entity,
        rules=_build_rules(args),
        shuffle_seed=None if args.no_shuffle else seed,
        start=args.start,
        stop=args.stop,
        resume=args.resume,
    )


@_register_command("compact", "predictions")
def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """keep only the last usable prediction of each playlist"""
    export_compacted(load_predictions(spark, args.predictions), args.output)


@_register_command(
    "submit", "predictions", "lookup", *SUBMISSION_ARGUMENTS, "--entity", "--length"
)
def _run_submit(spark: SparkSession, args: Namespace) -> None:
    """decode a predictions CSV into a submission"""
    paths = args.predictions, args.lookup, args.output
    team = Team(args.team, args.email)
    format_options = {
        "entity": args.entity,
        "width": args.length,
        "line_end": LINE_ENDS[args.line_end],
    }
    export_submission(spark, *paths, team, args.version, **format_options)


@_register_command(
    "blend",
    *("predictions", "outside", "challenge", "lookup", *SUBMISSION_ARGUMENTS),
    *("--entity", "--length", "--damping", "--json-lines"),
)
def _run_blend(spark: SparkSession, args: Namespace) -> None:
    """blend two predictions CSVs into one submission"""
    blend_predictions(
        spark,
        *(args.predictions, args.outside, args.challenge, args.lookup, args.output),
        Team(args.team, args.email),
        args.version,
        entity=args.entity,
        width=args.length,
        damping=args.damping,
        json_lines=args.json_lines,
        line_end=LINE_ENDS[args.line_end],
    )


@_register_command(
    "all",
    "data",
    "challenge",
    *SUBMISSION_ARGUMENTS,
    *RULE_ARGUMENTS,
    "--seed",
    "--json-lines",
)
def _run_all(spark: SparkSession, args: Namespace) -> None:
    """run every stage from slices to submission, reusing finished stages"""
    paths = args.data, args.challenge, args.output
    run_full_pipeline(
        spark,
        *paths,
        Team(args.team, args.email),
        args.version,
        **_build_run_options(args),
    )


@_register_command(
    "refresh",
    "archive",
    "updates",
    "challenge",
    *SUBMISSION_ARGUMENTS,
    *RULE_ARGUMENTS,
    "--seed",
    "--json-lines",
)
def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """merge playlist versions into an archive's model and submit from it, reusing finished stages"""
    paths = args.archive, args.updates, args.challenge, args.output
    run_incremental_pipeline(
        spark,
        *paths,
        Team(args.team, args.email),
        args.version,
        **_build_run_options(args),
    )


@_register_command("save-archive", "archive")
def _run_save_archive(spark: SparkSession, args: Namespace) -> None:
    """store an archive that updates can be merged into"""
    save_archive(
        read_with_table_schema(spark, args.archive, "playlist_tracks").select(
            "pid", *ENTRY_FIELDS
        ),
        args.output,
    )


@_register_command("merge-archive", "updates")
def _run_merge_archive(spark: SparkSession, args: Namespace) -> None:
    """merge playlist versions into a stored archive"""
    upsert_playlists(
        read_with_table_schema(spark, args.updates, "playlist_updates"), args.output
    )


@_register_command("save-matrix", "archive", "--entity", "--weights")
def _run_save_matrix(spark: SparkSession, args: Namespace) -> None:
    """build from an archive a matrix and lookups that updates can be merged into"""
    corpus = fit_corpus(
        read_with_table_schema(spark, args.archive, "playlist_tracks"), args.entity
    )
    save_mergeable_matrix(corpus, args.output, args.weights, lookups=True)


@_register_command("merge-matrix", "updates", "--entity")
def _run_merge_matrix(spark: SparkSession, args: Namespace) -> None:
    """merge playlist versions into a saved matrix, its vocabulary and its lookups"""
    merge_model(
        read_with_table_schema(spark, args.updates, "playlist_updates"),
        args.output,
        args.entity,
    )


@_register_command("merge-lookups", "updates", "--entities")
def _run_merge_lookups(spark: SparkSession, args: Namespace) -> None:
    """add the URIs and titles of playlist versions to saved lookups"""
    merge_lookups(
        read_with_table_schema(spark, args.updates, "playlist_updates"),
        args.output,
        args.entities,
    )


@_register_command("compact-matrix", "--entity")
def _run_compact_matrix(spark: SparkSession, args: Namespace) -> None:
    """fold all merged changes into a saved matrix, for readers of plain Parquet"""
    compact_matrix(spark, args.output, args.entity)


@_register_command("watch-slices", "data", "--every")
def _run_watch_slices(spark: SparkSession, args: Namespace) -> None:
    """append the positions of arriving slices to a table"""
    stream_positions(spark, args.data, args.output, args.every).awaitTermination()


@_register_command("watch-pool", "inbox", "--every", "--pool-size")
def _run_watch_pool(spark: SparkSession, args: Namespace) -> None:
    """keep the most popular items current as entries arrive"""
    entries = _read_parquet_stream(spark, args.inbox, "playlist_tracks")
    stream_pool(entries, args.output, args.every, args.pool_size).awaitTermination()


@_register_command("watch-matrix", "inbox", "--every", "--weights")
def _run_watch_matrix(spark: SparkSession, args: Namespace) -> None:
    """keep the track matrix current as entries arrive"""
    entries = _read_parquet_stream(spark, args.inbox, "playlist_tracks")
    stream_edges(entries, args.output, args.every, args.weights).awaitTermination()


@_register_command("watch-artists", "inbox", "--every")
def _run_watch_artists(spark: SparkSession, args: Namespace) -> None:
    """keep weekly counts per artist as entries arrive"""
    entries = _read_parquet_stream(spark, args.inbox, "playlist_tracks")
    stream_weekly_counts(entries, args.output, args.every).awaitTermination()


@_register_command("watch-versions", "inbox", "--every", "--window")
def _run_watch_versions(spark: SparkSession, args: Namespace) -> None:
    """keep each playlist's latest tracks as versions arrive"""
    updates = _read_parquet_stream(spark, args.inbox, "playlist_updates")
    stream_versions(updates, args.output, args.every, args.window).awaitTermination()


@_register_command("watch-requests", "matrix", "inbox", "--every", *RULE_ARGUMENTS)
def _run_watch_requests(spark: SparkSession, args: Namespace) -> None:
    """answer request lines as they arrive"""
    request_lines = _read_parquet_stream(spark, args.inbox, "request_lines")
    stream_recommendations(
        request_lines, args.matrix, args.output, args.every, _build_rules(args)
    ).awaitTermination()


@_register_command("query", "name", "tables")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """save the result of a ready-made query as Parquet"""
    with Store(spark, args.output).commit() as commit:
        all_queries()[args.name](spark, args.tables).write.parquet(
            commit.replace(args.name)
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "segue", description="Playlist co-occurrence jobs on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, (handler, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then print the current directories of each output dataset."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    args.handler(spark, args)
    store = Store(spark, args.output)
    for name in sorted(store.datasets):
        print(name, *store.folders(name), sep="\t")
