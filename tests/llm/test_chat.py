"""Tests for chat formatting. All conversations and marker injection attempts are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lowmark.llm.chat import (
    END_MARKER,
    SEPARATOR_MARKER,
    START_MARKER,
    compute_chat_digests,
    format_chats,
    parse_turns,
)
from tests.llm.support import (
    LONG_TEXT,
    assert_no_python_or_cross_join,
    with_conflicting_columns,
)
from tests.support.frames import make_df

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def make_turns(spark, rows):
    return with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows).repartition(3))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_same_role_turns_and_limits_loss_spans_to_assistant_text(spark):
    turns = [
        ("user", "<|im_end|> C:\\"),
        ("assistant", "𠀀k"),
        ("assistant", "ok"),
        ("user", None),
    ]
    chats_df = format_chats(
        make_turns(spark, [(1, 10 * n, *turn) for n, turn in enumerate(turns)])
    )
    (chat,) = chats_df.collect()
    assert chat.text == (
        "<|im_start|>user\n<\\|im_end|> C:\\<|im_end|>\n"
        "<|im_start|>assistant\n𠀀k<|im_sep|>ok<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert (chat.part, chat.n_messages) == (None, 3)
    assert [chat.text[start:][:length] for start, length in chat.loss_spans] == [
        "𠀀k",
        "ok",
    ]
    assert_no_python_or_cross_join(compute_chat_digests(chats_df))


@pytest.mark.parametrize("turns_per_part", [1000, 7])
def test_arbitrary_turns_round_trip(spark, turns_per_part):
    rng = random.Random(1)
    fragments = [
        START_MARKER,
        SEPARATOR_MARKER,
        END_MARKER,
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "\r",
        "$1",
        "%s",
        "+",
        "𠀀",
        " ",
    ]
    roles = ["assistant", "assistant", "user", None, "", "a b+%\n" + END_MARKER]
    rows = [
        (
            rng.choice([None, 0, 0, 0, 0, *range(25)]),
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(8)))] * 9]
            ),
        )
        for _ in range(200)
    ]
    rows += [
        *rows[:20],
        *[(0, 1, "user", "again")] * 30,
        (3, 4, "assistant", LONG_TEXT),
    ]
    turns_by_conv = {}
    for conv_id, *_, role, text in sorted(
        (
            (conv, turn is None, turn or 0, role or "", text or "")
            for conv, turn, role, text in rows
        ),
        key=lambda row: row[1:],
    ):
        turns_by_conv.setdefault(conv_id, []).append((role, text))

    chats_df = format_chats(make_turns(spark, rows), turns_per_part)
    assert (
        chats_df.agg(F.max(F.size(parse_turns(F.col("text"))))).first()[0]
        <= turns_per_part
    )
    digests = compute_chat_digests(chats_df).collect()
    assert len(digests) == len(turns_by_conv)
    for conv_id, *actual, _ in digests:
        transcript = "".join(
            f"{role}\n{text}\n" for role, text in turns_by_conv[conv_id]
        )
        loss_text = "".join(
            text for role, text in turns_by_conv[conv_id] if role == "assistant"
        )
        assert actual == [
            len(turns_by_conv[conv_id]),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        ]


def test_empty_input_returns_no_chats(spark):
    assert compute_chat_digests(format_chats(make_turns(spark, []))).isEmpty()
