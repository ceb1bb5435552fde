r"""Format conversations as training text with a loss mask, using only column expressions.

A message is ``<|im_start|>role\ntext<|im_end|>\n``. Consecutive turns with the same role are merged
into one message, with ``<|im_sep|>`` between their texts. Text is escaped to prevent marker
injection: a backslash is inserted wherever ``<`` and ``|`` are separated by zero or more
backslashes. Roles are percent-encoded. The original turns can therefore always be recovered.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowmark.llm.frames import with_global_position
from lowmark.operators.skew import broadcast_if_small, lookup
from lowmark.sources.workspace import materialize

START_MARKER = "<|im_start|>"
SEPARATOR_MARKER = "<|im_sep|>"
END_MARKER = "<|im_end|>\n"
ASSISTANT_ROLE = "assistant"
TURNS_PER_PART = 1024


def format_chats(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as transcripts.

    The result has ``conv_id``, ``part``, ``n_messages``, ``text`` and ``loss_spans``: the
    zero-based ``start`` and the ``length``, in code points, of each assistant text. A conversation
    is one row with a null ``part``. One with more than ``turns_per_part`` turns is never collected
    into a single row; it is split into parts of that size, numbered from 0, which concatenate to
    its transcript.

    A null text or role is treated as empty, and null ids form one conversation. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows are kept as separate turns.
    Other columns are ignored, and empty input gives empty output.
    """
    df = turns.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    turn_struct = F.struct(F.col("turn").isNull(), "turn", "role", "text")
    return (
        _assign_parts(df, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .withColumn("messages", _merge_consecutive_turns(F.col("turns")))
        .select(
            "conv_id",
            "part",
            F.size("messages").alias("n_messages"),
            F.array_join(F.transform("messages", _render_message), "").alias("text"),
            _compute_loss_spans(F.col("messages")).alias("loss_spans"),
        )
    )


def escape_markers(text: Column) -> Column:
    """Escape text so that it cannot contain a chat marker."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse ``escape_markers``."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(transcript: Column) -> Column:
    """Parse a transcript into its original turns, as an array of ``role`` and ``text`` structs."""

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        role = F.url_decode(header)
        texts = F.split(
            F.substr(message, F.length(header) + 2), re.escape(SEPARATOR_MARKER)
        )
        return F.transform(
            texts, lambda text: _named_struct(role=role, text=unescape(text))
        )

    pattern = f"(?s){re.escape(START_MARKER)}(.*?){re.escape(END_MARKER)}"
    return F.flatten(
        F.transform(F.regexp_extract_all(transcript, F.lit(pattern)), parse_message)
    )


def extract_loss_text(transcript: Column, spans: Column) -> Column:
    """Return the training target: the text of each loss span, unescaped and concatenated."""
    texts = F.transform(
        spans, lambda span: transcript.substr(span["start"] + 1, span["length"])
    )
    return F.array_join(F.transform(texts, unescape), "")


def compute_chat_digests(chats: DataFrame) -> DataFrame:
    """Parse transcripts and summarize each conversation with counts and SHA-256 digests.

    Used to verify that formatting is lossless. SHA-256 digests of parts cannot be combined, so the
    parts of a long conversation are collected into one row here. All others need no shuffle.
    """
    turns = parse_turns(F.col("text"))
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    parts = chats.withColumn("turns", turns).select(
        "conv_id",
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.length("text").cast("bigint").alias("formatted_chars"),
        F.array_join(lines, "").alias("lines"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "lines", "loss")))
    reassembled = (
        parts.filter("part IS NOT NULL")
        .groupBy("conv_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")],
            *[
                F.array_join(sorted_parts[name], "").alias(name)
                for name in ("lines", "loss")
            ],
        )
    )
    conversations = parts.filter("part IS NULL").drop("part").unionByName(reassembled)
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts, numbering their turns with a distributed sort."""
    unsplit = df.withColumn("part", F.lit(None).cast("bigint"))
    turn_counts = df.groupBy("conv_id").count()
    long_ids = materialize(
        turn_counts.filter(F.col("count") > turns_per_part).drop("count"), "long-chats"
    )
    if long_ids.isEmpty():
        return unsplit
    long_ids = broadcast_if_small(long_ids)
    sort_keys = [
        F.col("conv_id"),
        F.asc_nulls_last("turn"),
        F.col("role"),
        F.col("text"),
    ]
    ordered = with_global_position(
        lookup(df, long_ids, ["conv_id"], "left_semi", True), *sort_keys
    )
    offsets = ordered.groupBy("conv_id").agg(F.min("position").alias("opening"))
    part = F.floor((F.col("position") - F.col("opening")) / turns_per_part).alias(
        "part"
    )
    split = lookup(ordered, offsets, ["conv_id"], match_nulls=True).select(
        *df.columns, part
    )
    return lookup(unsplit, long_ids, ["conv_id"], "left_anti", True).union(split)


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into ``role`` and ``texts`` structs."""

    def append_turn(messages: Column, turn: Column) -> Column:
        role = F.url_encode(turn.role)
        text = escape_markers(turn.text)
        last = F.try_element_at(messages, F.lit(-1))
        preceding = F.slice(messages, 1, F.size(messages) - 1)
        merged = _named_struct(role=role, texts=F.array_append(last.texts, text))
        return F.when(last.role == role, F.array_append(preceding, merged)).otherwise(
            F.array_append(messages, _named_struct(role=role, texts=F.array(text)))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _render_header(message: Column) -> Column:
    return F.concat(F.lit(START_MARKER), message.role, F.lit("\n"))


def _render_message(message: Column) -> Column:
    return F.concat(
        _render_header(message),
        F.array_join(message.texts, SEPARATOR_MARKER),
        F.lit(END_MARKER),
    )


def _compute_loss_spans(messages: Column) -> Column:
    """Compute the span of each assistant text, following the layout of ``_render_message``."""

    def advance(cursor: Column, offset: Column | int) -> Column:
        return _named_struct(at=cursor.at + offset, spans=cursor.spans)

    def scan_message(cursor: Column, message: Column) -> Column:
        def scan_text(acc: Column, text: Column) -> Column:
            appended = F.array_append(
                acc.spans, _named_struct(start=acc.at, length=F.length(text))
            )
            spans = F.when(message.role == ASSISTANT_ROLE, appended).otherwise(
                acc.spans
            )
            return _named_struct(
                at=acc.at + F.length(text) + len(SEPARATOR_MARKER), spans=spans
            )

        after_header = advance(cursor, F.length(_render_header(message)))
        return F.aggregate(
            message.texts,
            after_header,
            scan_text,
            lambda acc: advance(acc, len(END_MARKER) - len(SEPARATOR_MARKER)),
        )

    initial = _named_struct(
        at=F.lit(0), spans=F.array().cast("array<struct<start:int,length:int>>")
    )
    return F.aggregate(messages, initial, scan_message).spans


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
