"""Tests for the chat template and its lossless round trip. All conversations are synthetic."""

import random
import re
from hashlib import sha256
from itertools import batched, groupby
from math import ceil

import pytest
from pyspark.sql.functions import lit

from shelfpulse.llm.chat_audit import compute_chat_digests
from shelfpulse.llm.chat_format import format_chats, parse_turns
from shelfpulse.schemas import LONG, STRING, schema
from tests.support import create_df, sort_rows, rows

TURN_SCHEMA = schema(conv_id=LONG, turn=LONG, role=STRING, text=STRING)
FRAGMENTS = (
    *"<>[]|\\/s\n$é😀",
    "INST",
    "<|end|>",
    "<|more|>",
    "<|role|>",
    "</s>",
    "[/INST]",
    "<s>",
)


def generate_adversarial_turns() -> list[tuple]:
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "<|text|>assistant"]
    turns = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(9))),
        )
        for conv_id in (None, *range(40))
        for turn in range(-2, 300 if conv_id == 0 else rng.randint(0, 9))
    ]
    turns += [(1, None, "user", "no turn"), (2, 0, "assistant", None), *turns[:9]]
    turns.append((50, 0, "assistant", "<" + "\\" * 100_000 + "|é" * 100_000))
    rng.shuffle(turns)
    return turns


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    spark,
):
    turns = [
        (1, 2, "assistant", "é</s>"),
        (1, 1, "user", "[INST]"),
        (1, 0, "user", "a < b"),
    ]
    chats = format_chats(
        create_df(spark, [*turns, (1, 3, "assistant", None)], TURN_SCHEMA)
    )
    [(formatted, spans)] = rows(chats, "formatted", "loss_spans")
    assert formatted == (
        r"<s><|role|>user<|text|>a < b<|more|>[\INST]<|end|>"
        r"<|role|>assistant<|text|>é<\/s><|more|><|end|></s>"
    )
    assert [formatted[start : start + length] for start, length in spans] == [
        r"é<\/s>",
        "",
    ]
    assert not re.search("Python|Arrow|Pandas", chats._jdf.queryExecution().toString())


def test_segmented_chats_round_trip(spark):
    turns, expected = generate_adversarial_turns(), []
    normalized_turns = sort_rows(
        (*key, role or "", text or "") for *key, role, text in turns
    )
    for conv_id, group in groupby(normalized_turns, lambda turn: turn[0]):
        conv_turns = [turn[2:] for turn in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )
    turns_df = create_df(spark, turns, TURN_SCHEMA).withColumns(
        dict.fromkeys(["segment", "pieces"], lit(1))
    )
    chats = format_chats(turns_df, segment_turns=16)
    actual = rows(compute_chat_digests(chats))
    segments = chats.collect()

    assert [row[:5] for row in actual] == expected
    assert sum(row[5] for row in actual) == sum(len(row.formatted) for row in segments)
    assert sum(row.conv_id == 0 for row in segments) == 20
    for row in segments:
        assert re.findall(r"</?s>|\[/?INST\]", row.formatted) == ["<s>", "</s>"]


def test_short_conversation_is_one_row_regardless_of_turn_numbers(spark):
    turn_numbers = [None, -3, 0, 511, 512, 1_700_000_000]
    chats = format_chats(
        create_df(
            spark, [(1, turn, "user", str(turn)) for turn in turn_numbers], TURN_SCHEMA
        )
    )
    merged = "<|more|>".join(map(str, turn_numbers))
    assert rows(chats, "formatted") == [
        (f"<s><|role|>user<|text|>{merged}<|end|></s>",)
    ]


@pytest.mark.parametrize("broadcast_ids", [1, 10])
def test_splits_rows_with_duplicate_turn_numbers_into_segments(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("shelfpulse.llm.chat_format.MAX_BROADCAST_IDS", broadcast_ids)
    prefix = "é" * 100
    conversations = {
        None: [(None, "user", f"{prefix}{i % 23}") for i in range(70)],
        1: [(0, "user", "Hi"), *[(1, "assistant", "again")] * 50, (2, "user", "Bye")],
        2: [(0, "user", "zé😀a"[i % 4] * i) for i in range(17)],
        3: [(0, "user", "just fits")] * 16,
    }
    turns = [
        (conv_id, *turn)
        for conv_id, conv_turns in conversations.items()
        for turn in conv_turns
    ]
    expected = {
        (conv_id, segment): (list(chunk), ceil(len(conv_turns) / 16))
        for conv_id, conv_turns in conversations.items()
        for segment, chunk in enumerate(
            batched((turn[1:] for turn in sort_rows(conv_turns)), 16)
        )
    }
    chats = format_chats(create_df(spark, turns, TURN_SCHEMA), segment_turns=16)
    actual = chats.withColumn("turns", parse_turns("formatted")).collect()

    assert len(actual) == len(expected)
    assert {
        (row.conv_id, row.segment): (row.turns, row.n_segments) for row in actual
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(
        format_chats(create_df(spark, [], TURN_SCHEMA))
    ).isEmpty()
