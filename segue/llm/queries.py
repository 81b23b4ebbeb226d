"""Corpus operators with production settings, exposed as ``query(spark, sf_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from segue.llm.chat import audit_formatting, format_conversations, turns_to_events
from segue.llm.collocations import mine_collocations
from segue.llm.columns import null_to_empty
from segue.llm.decontamination import mark_leaks
from segue.llm.html_extraction import extract_main_text
from segue.llm.jaccard_join import find_near_duplicate_groups
from segue.llm.line_dedup import dedup_lines
from segue.llm.mixing import cyclic_weights, plan_mix
from segue.llm.packing import pack_documents, unpack_pieces
from segue.llm.quality_classifier import fit_classifier
from segue.llm.quality_rules import evaluate_documents
from segue.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from segue.llm.suffix_dedup import find_repeats

N_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
N_FOLDS = 5
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the table stored at ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def hash_tree_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot among 16 shards, and its shard after scaling out to 17."""
    text_bytes = null_to_empty("text").cast("binary")
    summary_df = read_corpus(spark, sf_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(summary_df, build_uniform_layout(N_SHARDS)).select(
        *summary_df.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(col("doc_id"), build_uniform_layout(N_SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document stats for removing all occurrences of repeated 200-byte substrings, first included."""
    deduped_df = find_repeats(read_corpus(spark, sf_dir), length=200, keep_first=False)
    n_bytes = octet_length(null_to_empty("text")).cast("bigint")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def pareto_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling through 5, 2, 1 in name order."""
    docs = read_corpus(spark, sf_dir)
    copies_df = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).ledger()
    return copies_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def adaptive_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the thresholds for its language and source."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_documents(read_corpus(spark, sf_dir)).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def partenum_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking at Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_corpus(spark, sf_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum containment."""
    flagged_df = mark_leaks(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "benchmark")
    )
    return flagged_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.containment), 0) AS containment",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document stats for keeping each line only in the first document that contains it."""
    return dedup_lines(read_corpus(spark, sf_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS split FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) < 10 OR doc_id = min(doc_id) OVER (PARTITION BY key) AS kept FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT kept) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (kept), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def template_html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the labels of the 20% holdout set."""
    docs = read_corpus(spark, sf_dir)
    is_holdout = crc32(col("doc_id").cast("string")) % N_FOLDS == 0
    classifier = fit_classifier(
        docs, read_corpus(spark, sf_dir, "labels").where(~is_holdout)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return classifier.score(docs).select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def chat_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each stored conversation, parsed back from its formatted text."""
    events_df = turns_to_events(read_corpus(spark, sf_dir, "conversations"))
    return audit_formatting(format_conversations(events_df))


CHAT_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS role, coalesce(text, '') AS text,
        row_number() OVER (ORDER BY turn NULLS LAST, role NULLS FIRST, text NULLS FIRST) AS place
    FROM conversations
), whole AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS transcript,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY place) AS masked
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256, length(masked) AS loss_chars,
    sha256(masked) AS loss_sha256,
    length(transcript) + n_turns * (length('<|im_start|><|im_sep|><|im_end|>') - 2) + len(regexp_extract_all(
        transcript, '\\|</?s>|\[/?INST\]|<</?SYS>>|<\|(im_start|im_sep|im_end|endoftext)\|>'
    )) AS formatted_chars
FROM whole
"""


def best_fit_packing(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in 4096-token sequences, with a checksum of its token ids.

    :param tokenizer_dir: directory containing ``TOKENIZER_FILE``; defaults to ``$TOKENIZER_DIR``
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return unpack_pieces(
        pack_documents(read_corpus(spark, sf_dir), tokenizer_file)
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2000 bigram and trigram collocations per language, ranked by association score."""
    return mine_collocations(read_corpus(spark, sf_dir))


PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, phrase, count(*) AS f, string_split(phrase, ' ') AS words
    FROM (
        SELECT lang, unnest(list_transform(
            range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
        )) AS phrase
        FROM pieces, range(1, 4) AS widths(width))
    GROUP BY lang, phrase HAVING f >= 10
), absorbed AS (
    SELECT lang, short.phrase
    FROM (SELECT lang, f, unnest([words[:2], words[2:]]) AS words FROM counts WHERE len(words) = 3) long
    JOIN counts short USING (lang, words) WHERE 100 * long.f >= 50 * short.f
), scored AS (
    SELECT cut.lang, cut.phrase, cut.f AS a, head.f AS l, rest.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts ANTI JOIN absorbed USING (lang, phrase)) cut
    JOIN counts head ON head.lang = cut.lang AND head.words = cut.words[:k]
    JOIN counts rest ON rest.lang = cut.lang AND rest.words = cut.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cut.lang, cut.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
