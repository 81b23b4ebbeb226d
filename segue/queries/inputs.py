"""Input loaders shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segue.jobs.build import ArtefactWriter, build_from_corpus
from segue.operators.corpus import Corpus, fit_corpora, fit_corpus
from segue.operators.request_lines import parse_requests, split_requests
from segue.operators.seeds import encode_requests
from segue.plans.staging import new_scratch_path
from segue.sources.store import Store
from segue.sources.tables import read_table


def archive(
    spark: SparkSession, sf_dir: str, entity: str = "track", ordered: bool = True
) -> Corpus:
    """Load the playlist archive as a corpus for one entity. Set ``ordered`` if sequences are needed."""
    return fit_corpus(read_table(spark, sf_dir, "playlist_tracks"), entity, ordered)


def load_archive_corpora(
    spark: SparkSession, sf_dir: str, ordered: bool = True
) -> dict[str, Corpus]:
    """Load the playlist archive as one corpus per entity."""
    return fit_corpora(read_table(spark, sf_dir, "playlist_tracks"), ordered=ordered)


def build_archive_store(
    spark: SparkSession, sf_dir: str, *writers: ArtefactWriter, ordered: bool = True
) -> Store:
    """Build a scratch store by running the artefact ``writers`` on the archive's track corpus."""
    corpus = archive(spark, sf_dir, ordered=ordered)
    return build_from_corpus(corpus, new_scratch_path(spark, "model"), writers)


def load_challenge_requests(
    spark: SparkSession, sf_dir: str, corpus: Corpus
) -> DataFrame:
    """Load the challenge playlists as requests, encoded with the vocabulary of ``corpus``."""
    playlists = read_table(spark, sf_dir, "challenge_playlists")
    return encode_requests(playlists, corpus.vocabulary, corpus.entity)


def load_line_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the request lines and return the valid requests."""
    valid_requests, _ = split_requests(
        parse_requests(read_table(spark, sf_dir, "request_lines"))
    )
    return valid_requests
