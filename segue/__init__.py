"""Co-occurrence analytics and playlist continuation on Apache Spark."""

from segue.kernels.turns import Rules
from segue.operators.corpus import Corpus, fit_corpora, fit_corpus
from segue.operators.recommender import continue_sequences, ranked_picks, recommend
from segue.operators.seeds import encode_requests
from segue.operators.vocabulary import decode_items, encode_items
from segue.sources.store import Store

__all__ = [
    "Corpus",
    "Rules",
    "Store",
    "continue_sequences",
    "decode_items",
    "encode_items",
    "encode_requests",
    "fit_corpora",
    "fit_corpus",
    "ranked_picks",
    "recommend",
]
