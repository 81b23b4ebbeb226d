"""Tests for chat event reduction and formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from segue.llm.chat import (
    KINDS,
    ChatTemplate,
    audit_formatting,
    reduce_events_to_messages,
    format_conversations,
    turns_to_events,
)
from segue.llm.queries import CHAT_DIGESTS_SQL, chat_digests
from segue.plans.limits import GROUP_ROWS
from tests.llm.support import (
    assert_native_plan,
    assert_same_as_sql,
    with_conflicting_columns,
)
from tests.support import sort_rows, get_executed_plan, read_records, rows, settings


def create_events_df(spark, events):
    schema = "conv_id bigint, message_id bigint, seq bigint, kind string, role string, text string"
    return spark.createDataFrame(list(events), schema)


def replay_events(events: list[tuple]) -> list[tuple]:
    messages: dict = {}
    for conv_id, message_id, seq, kind, role, text in sorted(
        set(events), key=lambda event: event[2]
    ):
        message = messages.setdefault(
            (conv_id, message_id),
            {"seq": seq, "role": "", "text": "", "deleted": False},
        )
        message["role"] = role or message["role"]
        if kind == "delta":
            message["text"] += text or ""
        else:
            message |= {"text": text or "", "deleted": kind == "delete"}
    return sorted(
        (*key, m["seq"], m["role"], m["text"])
        for key, m in messages.items()
        if not m["deleted"]
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_reducing_out_of_order_and_duplicate_events_matches_replay(spark):
    rng = random.Random(0)
    kinds = [*KINDS, *["delta"] * 6]
    roles = ["user", "assistant", None]
    events = [
        (
            rng.randrange(8),
            rng.randrange(6),
            seq,
            rng.choice(kinds),
            rng.choice(roles),
            rng.choice([None, "ha", f"{seq} "]),
        )
        for seq in range(500)
    ]
    events += rng.sample(events, 100)
    rng.shuffle(events)
    assert rows(
        reduce_events_to_messages(create_events_df(spark, events))
    ) == replay_events(events)


def test_formatting_produces_expected_text_and_spans(spark):
    events = [
        (1, 7, 0, "start", "user", "Hi </s>"),
        (1, 3, 1, "start", "assistant", "No"),
        (1, 3, 2, "regenerate", None, None),
        (1, 3, 3, "delta", None, "Yes"),
        (1, 3, 4, "delta", None, " 😀"),
    ]
    chunks = format_conversations(create_events_df(spark, events))
    prompt = (
        "<|im_start|>user<|im_sep|>Hi <\\/s><|im_end|><|im_start|>assistant<|im_sep|>"
    )
    assert rows(chunks) == [(1, 0, f"{prompt}Yes 😀<|im_end|>", [(len(prompt), 5)])]
    assert_native_plan(chunks)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", reserved=())]
)
def test_escapes_control_tokens_and_chunks_long_conversations(
    spark, tight_limits, template
):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "|>",
        "<\\/s>",
        "$1",
        "\n",
        "\r",
        "é😀",
        template.closing[:-1],
    ]
    roles = ["user", "assistant", "assistant", f"a{template.separator}\n"]
    turns = [
        (
            min(n % 9, 3),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for n in range(180)
    ]
    events = create_events_df(
        spark,
        [
            (conv_id, n, n, "start", role, text)
            for n, (conv_id, role, text) in enumerate(turns)
        ],
    )
    chunks = format_conversations(events, template, turns_per_piece=10)
    assert {
        text.count(marker)
        for (text,) in rows(chunks, "formatted")
        for marker in template.controls[:3]
    } == {10}
    expected = []
    for conv_id in range(4):
        conv_turns = [turn[1:] for turn in turns if turn[0] == conv_id]
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256("".join(f"{r}\n{t}\n" for r, t in conv_turns)),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert rows(audit_formatting(chunks, template).drop("formatted_chars")) == expected


def test_uses_single_shuffle_and_splitting_large_conversations_preserves_output(spark):
    events = create_events_df(
        spark,
        [
            (
                [None, 1, n][n % 3],
                n,
                2 * n + step,
                kind,
                ["user", "assistant"][n % 2],
                f"{kind} {n}",
            )
            for n in range(90)
            for step, kind in enumerate(["start", "delta"])
        ],
    )
    baseline = format_conversations(events, turns_per_piece=7)
    assert get_executed_plan(audit_formatting(baseline)).count("Exchange") == 1
    with settings(spark, {GROUP_ROWS.key: 20}):
        assert rows(format_conversations(events, turns_per_piece=7)) == rows(baseline)


def test_handles_edge_case_events(spark):
    long_text = "word " * 300_000
    events = [
        (None, None, None, "start", None, None),
        (1, 1, None, "start", "user", "last"),
        (1, 2, 5, "delta", None, "b"),
        (1, 2, 5, "delta", None, "a"),
        (1, 2, 5, "start", "assistant", long_text),
        (1, 2, 6, None, None, "ignored"),
        (2, 1, 1, "typing", "user", "ignored"),
    ]
    chunks = format_conversations(
        with_conflicting_columns(
            create_events_df(spark, events), "step", "live", "piece"
        )
    )
    parsed = chunks.select("conv_id", ChatTemplate().parse(col("formatted")))
    assert rows(parsed) == [
        (None, [("", "")]),
        (1, [("assistant", f"{long_text}ab"), ("user", "last")]),
    ]
    assert (
        audit_formatting(format_conversations(create_events_df(spark, []))).count() == 0
    )


@pytest.mark.parametrize("closing", ["\n", "\\end", "###"])
def test_rejects_markers_that_cannot_be_escaped(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)


def reference_digests(records: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        sort_rows(records), key=lambda row: row[1] is None
    ):
        conversations[conv_id].append((role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return sort_rows(digests)


def test_preserves_tied_null_and_duplicate_turns(spark, tight_limits):
    records = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "assistant", "z"),
        (1, 1, "user", None),
    ]
    records += [
        (None, 0, None, "</s>"),
        (1, 0, "user", "first"),
        *[(2, 0, "assistant", "again")] * 50,
    ]
    turns = spark.createDataFrame(
        records, "conv_id bigint, turn int, role string, text string"
    )
    events = turns_to_events(with_conflicting_columns(turns, "key", "place", "kind"))
    assert rows(
        audit_formatting(format_conversations(events)).drop("formatted_chars")
    ) == reference_digests(records)
    assert turns_to_events(turns.limit(0)).count() == 0


def test_chat_digests_matches_reference_and_sql(spark, sample_dir):
    result = chat_digests(spark, sample_dir)
    assert_native_plan(result)
    records = [tuple(row.values()) for row in read_records(sample_dir, "conversations")]
    assert rows(result.drop("formatted_chars")) == reference_digests(records)
    assert_same_as_sql(
        result, CHAT_DIGESTS_SQL, conversations=f"{sample_dir}/conversations.parquet"
    )
