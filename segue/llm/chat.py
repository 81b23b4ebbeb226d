"""Rebuild conversations from an event log and render them as training text with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    dense_rank,
    expr,
    isnotnull,
    length,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from segue.llm.columns import null_safe_join_key, null_to_empty
from segue.plans.joins import SkewedRows, broadcast_if_small
from segue.plans.partitioning import repartition_by_keys
from segue.plans.ranking import OrderedGroups, find_large_groups
from segue.plans.staging import as_scratch_table, stage

# Event types. A delta appends its text; all others discard the message's previous text.
START, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "start",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

# Strings that widely used tokenizers read as control tokens.
COMMON_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of every control token. This prevents text from injecting a turn, and is reversible.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: Sequence[str] = COMMON_CONTROL_TOKENS

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "A control string needs at least two characters and no backslash"
            )
        markers = (self.opening, self.separator, self.closing)
        if any(
            marker.startswith(marker[offset:])
            for marker in markers
            for offset in range(1, len(marker))
        ):
            raise ValueError(
                "A marker must not end as it begins, or a text could complete it early"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens. These never appear unescaped in a rendered role or text."""
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control tokens in ``text``."""
        token_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        # A single lookahead rejects most characters before the alternatives are tried one by one.
        first_chars = re.escape("".join(sorted({token[0] for token in self.controls})))
        return regexp_replace(
            text, rf"(?=[\\{first_chars}])(?:\\|{token_pattern})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of turns, each with its original ``role`` and ``text``."""

        def parse_turn(rendered: Column) -> Column:
            body = substr(rendered, lit(len(self.opening) + 1))
            role, text = (
                split_part(body, lit(self.separator), lit(part)) for part in (1, 2)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.filter(
            split(formatted, re.escape(self.closing)), lambda rendered: rendered != ""
        )
        return transform(turns, parse_turn)

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by the loss mask."""
        spans = transform(
            loss_spans, lambda span: formatted.substr(span["start"] + 1, span["length"])
        )
        return self.unescape(array_join(spans, ""))


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_piece: int = 256,
) -> DataFrame:
    """Reduce an event log to messages and render them as training text.

    Equivalent to :func:`reduce_events_to_messages` followed by :func:`render_messages`, which document
    the edge cases.

    The log is shuffled once by conversation, then sorted, reduced and rendered within each partition.
    Only conversations too large for one task are repartitioned further, by message and then by piece.
    """
    valid_events = _filter_valid_events(events).withColumn(
        "conversation", null_safe_join_key("conv_id")
    )
    skewed_keys = find_large_groups(valid_events, ["conversation"])
    splitter = SkewedRows(valid_events, "conversation")
    unskewed_events = (
        splitter.join(skewed_keys, "left_anti") if skewed_keys.n_rows else valid_events
    )
    position = (
        row_number().over(Window.partitionBy("conv_id").orderBy(*_turn_sort_keys())) - 1
    )
    turns = reduce_events_to_messages(
        repartition_by_keys(unskewed_events, "conv_id")
    ).withColumn("place", position)
    pieces = _render_turns(turns, template, trained_roles, turns_per_piece)
    if not skewed_keys.n_rows:
        return pieces
    skewed_messages = as_scratch_table(
        reduce_events_to_messages(splitter.join(skewed_keys, "left_semi"))
    )
    return pieces.unionByName(
        render_messages(skewed_messages, template, trained_roles, turns_per_piece)
    )


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert each row of ``conv_id``, ``turn``, ``role`` and ``text`` into a start event.

    Messages are ordered by turn, nulls last. Rows that share a turn, including duplicates, remain
    separate messages, ordered by role and then text. Only these tied rows are shuffled, and they may be
    arbitrarily skewed towards one turn.
    """
    keyed = turns.select(
        "conv_id", "turn", "role", "text", xxhash64("conv_id", "turn").alias("key")
    )
    tied_keys = stage(keyed.groupBy("key").count().where("count > 1").select("key"))
    numbered = keyed.withColumn("place", lit(0).cast("bigint"))
    if tied_keys.n_rows:
        ties = OrderedGroups(
            keyed.join(broadcast_if_small(tied_keys), "key", "left_semi"),
            ["key"],
            ["role", "text"],
        )
        numbered = numbered.join(
            broadcast_if_small(tied_keys), "key", "left_anti"
        ).unionByName(ties.numbered().drop("length"))
    message_key = "struct(turn IS NULL AS is_last, turn, place)"
    return numbered.selectExpr(
        "conv_id",
        f"{message_key} AS message_id",
        f"{message_key} AS seq",
        f"'{START}' AS kind",
        "role",
        "text",
    )


def reduce_events_to_messages(events: DataFrame) -> DataFrame:
    """Return each message's final state: ``conv_id``, ``message_id``, first ``seq``, ``role`` and ``text``.

    ``events`` has ``conv_id``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``, in any order;
    the first three may be of any orderable type. Events are partitioned by message, so a large
    conversation is spread across many tasks, and only deltas that are part of the final text are collected.

    The last non-null role wins. A deleted message is dropped unless it is later started, edited or
    regenerated. Null texts and roles become empty strings, null ids are grouped like any other value,
    and a null ``seq`` sorts last. Events of a null or unknown kind are ignored. Redelivered events are
    deduplicated; other ties in ``seq`` are broken by putting deltas last and then by content. Texts are
    never truncated, other columns are ignored, and empty input yields no messages.
    """
    kind, step = col("kind"), col("step")
    message_window = Window.partitionBy("conv_id", "message_id")
    ordered_window = message_window.orderBy(
        asc_nulls_last("seq"), kind == DELTA, "kind", "role", "text"
    )
    ranked_events = (
        _filter_valid_events(events)
        .withColumn("step", dense_rank().over(ordered_window))
        .withColumn(
            "live",
            step >= F.max(when(kind != DELTA, step).otherwise(0)).over(message_window),
        )
    )
    messages = ranked_events.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("seq"),
        null_to_empty(max_by("role", when(isnotnull("role"), step))).alias("role"),
        concat_in_order(step, when(col("live"), col("text"))).alias("text"),
        bool_or(col("live") & (kind == DELETE)).alias("deleted"),
    )
    return messages.where("NOT deleted").drop("deleted")


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_piece: int = 256,
) -> DataFrame:
    """Render the output of :func:`reduce_events_to_messages` as training text.

    Returns ``conv_id``, ``piece``, ``formatted`` and ``loss_spans``. Each conversation is split into
    pieces of ``turns_per_piece`` turns so that row size does not grow with the number of turns. Pieces
    are numbered from 0 and concatenate to the full text. A loss span holds the ``start`` (0-based, within
    its piece) and ``length`` of a trained role's rendered text, both in code points.
    """
    keyed = messages.select(
        "conv_id",
        "message_id",
        "seq",
        "role",
        "text",
        null_safe_join_key("conv_id").alias("key"),
    )
    turns = OrderedGroups(keyed, ["key"], _turn_sort_keys()).numbered()
    return _render_turns(turns, template, trained_roles, turns_per_piece)


def audit_formatting(
    pieces: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered pieces and compute per-conversation counts and checksums to compare with the source.

    ``n_turns`` and ``turns_sha256`` cover the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the text in the loss mask, and ``formatted_chars`` is the
    rendered length. Pieces are parsed independently, but SHA-256 needs the whole text in a single row.
    """
    formatted = col("formatted")
    piece = col("piece")
    parsed = pieces.withColumn("turns", template.parse(formatted))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        concat_in_order(piece, array_join(lines, "")).alias("transcript"),
        concat_in_order(
            piece, template.masked_text(formatted, col("loss_spans"))
        ).alias("masked"),
        F.sum(length(formatted)).alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        length("masked").cast("bigint").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def concat_in_order(sort_key: Column, text: Column) -> Column:
    """Build an aggregate that concatenates non-null ``text`` by ascending ``sort_key``.

    Duplicate ``(sort_key, text)`` pairs are included once.
    """
    parts = collect_set(when(text.isNotNull(), struct(sort_key, text.alias("text"))))
    return array_join(sort_array(parts)["text"], "")


def _filter_valid_events(events: DataFrame) -> DataFrame:
    return events.select("conv_id", "message_id", "seq", "kind", "role", "text").where(
        col("kind").isin(*KINDS)
    )


def _turn_sort_keys() -> list[Column]:
    return [asc_nulls_last("seq"), asc_nulls_last("message_id")]


def _render_turns(
    turns: DataFrame,
    template: ChatTemplate,
    trained_roles: Sequence[str],
    turns_per_piece: int,
) -> DataFrame:
    """Render turns into pieces. The ``place`` column must hold each turn's position in its conversation."""
    escaped = turns.withColumns(
        {
            "piece": expr(f"place DIV {turns_per_piece}"),
            "head": concat(
                lit(template.opening),
                template.escape(col("role")),
                lit(template.separator),
            ),
            "body": template.escape(col("text")),
        }
    )
    rendered = concat("head", "body", lit(template.closing))
    tail_length = length("body") + len(template.closing)
    end_offset = F.sum(length("head") + tail_length).over(
        Window.partitionBy("conv_id", "piece").orderBy("place")
    )
    span = struct(
        (end_offset - tail_length).cast("int").alias("start"),
        length("body").alias("length"),
    )
    return (
        escaped.withColumn("span", when(col("role").isin(*trained_roles), span))
        .groupBy("conv_id", "piece")
        .agg(
            concat_in_order(col("place"), rendered).alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )
